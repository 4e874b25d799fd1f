import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelgrade.llm import near_dedup
from panelgrade.llm.components import connected_components
from panelgrade.llm.minhash_forest import MinHashForest
from panelgrade.llm.near_dedup import (
    JaccardSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from panelgrade.llm.texts import RaggedArray, mix64
from panelgrade.sources.inputs import create_small_df
from tests.llm import corpus


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def brute_force_near_duplicates(texts, shingle_size, threshold_pct):
    """Return a multiset of (doc_id, n_shingles, component_id) using all-pairs comparison."""
    sets = []
    for text in texts:
        words = corpus.split_words((text or "").encode().lower().decode())
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        sets.append({tuple(words[n : n + shingle_size]) for n in range(n_shingles)})
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(range(len(sets)), edges)
    return Counter((n, len(shingles), roots[n]) for n, shingles in enumerate(sets))


def make_adversarial_corpus():
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "a b",
        "A\tB",
        "b a",
        "a b c",
        "x x x x",
    ]
    texts += [corpus.make_prose(100 + n, rng.randint(1, 200)) for n in range(60)]
    # Pairs on either side of the similarity threshold.
    for n in range(80):
        text = corpus.make_prose(200 + n, rng.randint(60, 160))
        texts += [text, corpus.replace_random_words(rng, text, rng.randint(1, 4))]
    # A chain of overlapping windows; the first and last do not overlap.
    chain_words = corpus.make_prose(7, 400).split()
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 6)]
    # Large clusters with and without the original text; many members match only a few others.
    texts += [
        corpus.replace_random_words(rng, corpus.make_prose(8, 150), n % 7)
        for n in range(200)
    ]
    texts += [
        corpus.replace_random_words(rng, corpus.make_prose(9, 60), 1 + n % 2)
        for n in range(200)
    ]
    # Many documents dominated by the same boilerplate passage.
    texts += [
        f"{corpus.make_prose(10, 80)} {corpus.make_prose(400 + n, 3 + n % 30)}"
        for n in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_dedup, "HOLDERS_PER_BLOCK", 16)
    texts = make_adversarial_corpus()
    actual = find_near_duplicates(
        corpus.make_docs_from_texts(spark, texts), JaccardSimilarity(size, percent)
    ).collect()
    assert corpus.to_multiset(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_duplicates(texts, size, percent)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    rng = random.Random(1)
    texts = [
        corpus.replace_random_words(rng, corpus.make_prose(8, 200), min(n, 1 + n % 4))
        for n in range(1500)
    ]
    actual = find_near_duplicates(corpus.make_docs_from_texts(spark, texts)).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(pair_counts) < 3 * len(texts)


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    docs = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, corpus.EDGE_CASE_ROWS)
    )
    deduped = drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        [1, 3, 4, 5, None, None, 6, 6, 7, 9]
    )
    corpus.assert_clashing_columns_preserved(deduped)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus.make_docs_df(spark, [])).collect() == []


def test_region_collision_rate_matches_lsh_probability():
    members = mix64(np.arange(500 * 100, dtype=np.uint64) + 1).reshape(500, 100)
    forest = MinHashForest(n_trees=20)
    left_regions, right_regions = (
        forest.keys(RaggedArray(part.ravel(), np.arange(501) * 90))
        .flatten()
        .field("region")
        .to_numpy()
        for part in (members[:, :90], members[:, 10:])
    )
    assert (left_regions == right_regions).mean() == pytest.approx(0.8**5, abs=0.02)


def test_splits_only_regions_exceeding_leaf_size():
    regions = [0, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3]
    path_prefixes = [0, 1, 2, 3, 1, 1, 1, 2, 2, 2, 0]
    paths = [(prefix << 56) + n for n, prefix in enumerate(path_prefixes)]
    batch = pa.record_batch({"region": regions, "path": paths, "node": range(11)})
    actual = pa.Table.from_batches(MinHashForest(1, leaf_size=3).neighbours([batch]))
    pairs = set(zip(actual["low"].to_pylist(), actual["high"].to_pylist()))
    leaf_pairs = {
        pair for start in (1, 4, 7) for pair in combinations(range(start, start + 3), 2)
    }
    assert pairs == leaf_pairs | {(6, 7)} | {
        (node, node) for node in (0, *range(4, 11))
    }


def test_finds_connected_components_across_multiple_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000), 60)
    edges = [*zip(path, path[1:]), *((5000, n) for n in range(1000, 1060))]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(60)]
    edges_df = create_small_df(spark, map(sorted, edges), "low long, high long")
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, links_per_task=50).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
