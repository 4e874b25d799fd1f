import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelgrade.llm import simhash
from panelgrade.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from panelgrade.llm.simhash import HammingIndex, window_fingerprints
from panelgrade.sources.inputs import create_small_df
from tests.llm import corpus

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    corpus.make_prose(900 + i, size)
    for i, size in enumerate((5, 14, 19, 33, 39, 59, 140, 700))
]


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def buried(passage, seed=0):
    return f"{corpus.make_prose(seed, 37)} {passage} {corpus.make_prose(seed + 1, 21)}"


def best_similarity(text, item):
    """Return the highest weighted containment of the item's shingles in any item-sized window."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", value.casefold()) for value in (text, item)
    )

    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def sum_weights(shingles):
        return sum(len("".join(shingle).encode()) for shingle in shingles)

    windows = (
        get_shingles(text_words[i : i + len(item_words)])
        for i in range(len(text_words))
    )
    return max(
        sum_weights(window & get_shingles(item_words)) for window in windows
    ) / sum_weights(get_shingles(item_words))


@pytest.mark.parametrize("sizes", [[1, 4, 9], [255], [3, 300, 900]])
def test_fingerprint_is_bitwise_majority_of_window_hashes(monkeypatch, sizes):
    monkeypatch.setattr(simhash, "WINDOWS_PER_STEP", 50)
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 700, np.uint64)
    hashes[100:420] = (1 << 64) - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes), strict=True):
        bit_counts = [bits[i : i + size].sum(axis=0) for i in range(701 - size)]
        expected = [
            sum(1 << bit for bit in range(64) if 2 * counts[bit] > size)
            for counts in bit_counts
        ]
        assert actual.tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(monkeypatch, radius):
    monkeypatch.setattr(simhash, "PAIRS_PER_STEP", 64)
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 13)) for i in range(2000)
    ]
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    batches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert {pair for batch in batches for pair in zip(*batch)} == {
        (i, j)
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(fingerprints)
        if (query ^ fingerprint).bit_count() <= radius
    }


def test_detects_lightly_edited_items_without_overestimating_similarity():
    rng = random.Random(6)
    texts = [
        buried(corpus.replace_random_words(rng, BENCHMARK_ITEMS[5], 1 + i % 6), i)
        for i in range(120)
    ]
    index = ItemIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), MatchConfig()
    )
    n_detected = n_expected = 0
    for text, leaks in zip(
        texts, index.leaks(pa.array(texts)).to_pylist(), strict=True
    ):
        similarity = best_similarity(text, BENCHMARK_ITEMS[5])
        n_expected += similarity >= 0.8
        for leak in leaks:
            assert (
                leak["item_id"] == 5 and 0.8 <= leak["similarity"] <= similarity + 1e-12
            )
            n_detected += 1
    assert n_detected >= 0.9 * n_expected > 30


@pytest.mark.parametrize("item_no", range(1, 6))
def test_truncated_item_is_detected_iff_similarity_meets_threshold(item_no):
    words = BENCHMARK_ITEMS[item_no].split()
    trim_sizes = range(len(words) // 3)
    texts = [
        buried(" ".join(words[head : len(words) - tail]))
        for head in trim_sizes
        for tail in trim_sizes
    ]
    index = ItemIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), MatchConfig()
    )
    expected = [
        best_similarity(text, BENCHMARK_ITEMS[item_no]) >= 0.8 for text in texts
    ]
    assert list(map(bool, index.leaks(pa.array(texts)).to_pylist())) == expected
    assert 1 < sum(expected) < len(texts)


@pytest.mark.parametrize("max_indexed_bytes", [1 << 20, 2500])
def test_detects_every_item_at_any_offset(spark, max_indexed_bytes):
    transforms_by_offset = {
        0: lambda item: item,
        37: buried,
        1: lambda item: "«Start»\n" + item.upper().replace(" ", ",  ") + "!!",
        20_000: lambda item: f"{corpus.make_prose(3, 20_000)} {item}",
    }
    injected = [
        (offset, i)
        for offset in transforms_by_offset
        for i in range(len(BENCHMARK_ITEMS))
    ]
    texts = [transforms_by_offset[offset](BENCHMARK_ITEMS[i]) for offset, i in injected]
    halves = BENCHMARK_ITEMS[5].split()[:30], BENCHMARK_ITEMS[5].split()[30:]
    texts += [
        *map(" ".join, halves),
        buried(" ".join(reversed(BENCHMARK_ITEMS[5].split()))),
        buried(""),
    ]
    items_df = make_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS)))
    leaks_df = find_leaks(
        corpus.make_docs_from_texts(spark, texts),
        items_df,
        MatchConfig(),
        max_indexed_bytes,
    )
    assert corpus.to_multiset(
        leaks_df.collect(), "doc_id", "first_word", "item_id", "similarity"
    ) == Counter((doc_id, *leak, 1.0) for doc_id, leak in enumerate(injected))


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (None, buried(BENCHMARK_ITEMS[1])),
        (6, f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"),
        (6, f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"),
    ]
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, corpus.EDGE_CASE_ROWS + contaminated_rows)
    )
    edge_case_items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (3, None),
        (4, ""),
        (5, "ka"),
    ]
    items_df = make_benchmark_df(spark, edge_case_items)
    clean_rows = drop_contaminated(docs_df, items_df).collect()
    assert corpus.to_multiset(
        clean_rows, "doc_id", "text", "lang", "source"
    ) == Counter(corpus.EDGE_CASE_ROWS)
    corpus.assert_clashing_columns_preserved(clean_rows)
    report = summarize_contamination(docs_df, items_df).collect()
    assert len(report) == len(corpus.EDGE_CASE_ROWS) + 3
    flagged = Counter(
        (row.doc_id, row.n_items, row.item_id) for row in report if row.contaminated
    )
    assert flagged == Counter([(None, 1, 1), (6, 2, None), (6, 2, None)])


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        drop_contaminated(
            corpus.make_docs_from_texts(spark, BENCHMARK_ITEMS),
            make_benchmark_df(spark, []),
        ).count()
        == 8
    )
    assert (
        summarize_contamination(
            corpus.make_docs_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1])]),
        ).collect()
        == []
    )
