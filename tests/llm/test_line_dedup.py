import random
import re
from collections import Counter

import pytest

from panelgrade.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from panelgrade.operators import joins
from panelgrade.session import stage_table
from tests.helpers import settings
from tests.llm import corpus


def lines(seed, n_lines):
    return [corpus.make_prose(seed * 10_000 + n, 6, "south") for n in range(n_lines)]


def split_into_chunks(text):
    byte_lines = text.encode().split(b"\n")
    return [
        b"\n".join(byte_lines[start:end])
        for start, end in ChunkingConfig().between_boundaries(byte_lines)
    ]


def brute_force_dedup(texts):
    """Deduplicate chunks sequentially across texts by comparing their exact bytes."""
    seen, results = set(), []
    for text in map(str.encode, texts):
        removed = set()
        for start, end in sorted(ChunkingConfig().spans(text)):
            if text[start:end] in seen:
                removed.update(
                    range(text.count(b"\n", 0, start), text.count(b"\n", 0, end) + 1)
                )
            seen.add(text[start:end])
        deduped = b"\n".join(
            line for n, line in enumerate(text.split(b"\n")) if n not in removed
        )
        results.append((deduped.decode(), len(removed), len(text) - len(deduped)))
    return results


def test_chunks_cover_text_and_span_multiple_lines():
    text = "\n".join(lines(1, 300))
    chunks = split_into_chunks(text)
    assert b"\n".join(chunks) == text.encode()
    assert all(b"\n" in chunk for chunk in chunks) and 80 < len(chunks) < 120


def test_prepending_lines_changes_only_nearby_chunks():
    passage = lines(1, 200)
    before = set(split_into_chunks("\n".join(passage)))
    for n_added in range(1, 8):
        assert (
            len(before - set(split_into_chunks("\n".join(lines(2, n_added) + passage))))
            <= 2
        )


@pytest.mark.parametrize(("hash_bits", "max_broadcast_rows"), [(63, 1000), (2, 0)])
def test_removes_later_duplicates_despite_hash_collisions(
    spark, monkeypatch, hash_bits, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", max_broadcast_rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    shared = [
        lines(1, 25),
        lines(2, 12),
        [corpus.make_prose(3, 51)],
        ["", " "],
        ["Home"],
    ]
    doc_parts = [
        [lines(10 + n, n % 5), *rng.choices(shared, k=2), lines(99 + n, 3)]
        for n in range(40)
    ]
    texts = [
        "\n".join(sum(parts, [])) + "\n" * (n % 2) for n, parts in enumerate(doc_parts)
    ]
    texts += [texts[0], "\n".join(lines(5, 9)), "Home", "Home"]
    actual = remove_repeated_chunks(
        corpus.make_docs_from_texts(spark, texts), ChunkingConfig(hash_bits=hash_bits)
    )
    actual = (
        actual.orderBy("doc_id")
        .select("text", "n_lines_removed", "n_bytes_removed")
        .collect()
    )
    assert list(map(tuple, actual)) == brute_force_dedup(texts)
    assert [row.text for row in actual[-4:]] == ["", *texts[-3:]]
    for passage in (shared[0][12], shared[2][0]):
        assert sum(row.text.count(passage) for row in actual) == 1


def test_removes_entire_duplicate_passage_and_preserves_surrounding_lines(spark):
    rng = random.Random(1)
    layouts = [
        [51],
        [1, 50],
        [50, 1],
        [26, 25],
        [2, 90, 3],
        [17] * 3,
        [13] * 4,
        [2] * 8,
    ]
    layouts += [
        [rng.randint(1, 40) for _ in range(n_lines)] for n_lines in range(8, 40)
    ]
    texts, expected = [], []
    for n, layout in enumerate(layouts):
        passage = [
            corpus.make_prose(f"{n}/{i}", n_words) for i, n_words in enumerate(layout)
        ]
        for copy_no in range(6):
            before, after = (
                lines(2 * len(texts) + side, rng.randrange(6)) for side in (0, 1)
            )
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy_no else texts[-1])
    actual = (
        remove_repeated_chunks(corpus.make_docs_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected


def test_chunk_overlap_is_bounded_even_for_short_lines():
    sizes = random.Random(2).choices([1, 1, 1, 2, 9, 70], k=2000)
    text = "\n".join(
        corpus.make_prose(n, size) for n, size in enumerate(sizes)
    ).encode()
    coverage = Counter(
        offset for span in ChunkingConfig().spans(text) for offset in range(*span)
    )
    assert max(coverage.values()) <= 2 * ChunkingConfig().passage_lines + 1


def test_both_joins_reuse_one_document_shuffle(spark, capsys):
    docs = stage_table(
        corpus.make_docs_from_texts(
            spark, ["\n".join(lines(n % 3, 9)) for n in range(9)]
        )
    )
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_auto_broadcast_conf):
        actual = remove_repeated_chunks(docs)
        assert sum(row.n_lines_removed for row in actual.collect()) == 54
        actual.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    shuffles = Counter(
        (reused, *sorted(set(re.findall(r"(\w+)#", keys))))
        for reused, keys in re.findall(
            r"(Reused)?Exchange .*?hashpartitioning(.*)", plan
        )
    )
    assert (
        shuffles["", *sorted(docs.columns)]
        == shuffles["Reused", *sorted(docs.columns)]
        == 1
    )
    assert (
        shuffles["", "row_key"] == 2
    ), "only the two tables of spans are shuffled to the joins"


def test_preserves_columns_for_edge_case_rows(spark):
    long_text = "\n".join(lines(1, 9000))
    rows = [*corpus.EDGE_CASE_ROWS, (None, long_text), (20, long_text), (20, long_text)]
    docs = corpus.with_clashing_columns(corpus.make_docs_df(spark, rows))
    actual = remove_repeated_chunks(
        docs.selectExpr("*", "'old' AS n_lines_removed")
    ).collect()
    expected = [(*row[:2], 0) for row in rows if row != (None, long_text)]
    assert corpus.to_multiset(actual, "doc_id", "text", "n_lines_removed") == Counter(
        [*expected, (None, "", 9000)]
    )
    corpus.assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(corpus.make_docs_df(spark, [])).collect() == []
