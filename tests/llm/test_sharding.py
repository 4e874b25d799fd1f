import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from panelgrade.llm.sharding import (
    assign_shards,
    text_group_key,
    with_shards,
    write_shards,
)
from panelgrade.operators import joins
from panelgrade.sources.inputs import create_small_df
from tests.llm import corpus


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = {shard: [] for shard in range(n_shards)}
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = list(map(len, slots_by_shard.values()))
    assert max(sizes) - min(sizes) <= 1


def test_colocates_duplicate_texts_and_splits_hot_key(spark):
    texts = ["flood"] * 300 + [f"alone {n}" for n in range(503)]
    texts += [f"group {n}" for n in range(30) for _ in range(2 + n % 4)]
    docs = corpus.make_docs_from_texts(spark, texts)
    assignments = assign_shards(docs, 8, text_group_key())
    assert "Python" not in assignments._jdf.queryExecution().executedPlan().toString()
    actual = assignments.collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
    assert_balanced_and_contiguous(actual, 8)
    shard_counts_by_text = defaultdict(Counter)
    for row in actual:
        shard_counts_by_text[texts[row.doc_id]][row.shard] += 1
    assert all(len(shard_counts_by_text[f"group {n}"]) == 1 for n in range(30))
    assert max(shard_counts_by_text["flood"].values()) > 2 * 300 / 8
    assert sorted(actual) == sorted(
        assign_shards(docs.repartition(3), 8, text_group_key()).collect()
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(4)
    edges = [
        pair for n in range(0, 240, 4) for pair in combinations(range(n, n + 4), 2)
    ]
    edges += [tuple(rng.sample(range(240), 2)) for _ in range(10)]
    dirty_edges = [(None, 1), (2, 2), (3, 999), edges[0], edges[0][::-1]]
    edges_df = create_small_df(spark, edges + dirty_edges, "one long, other long")
    actual = assign_shards(
        corpus.make_docs_from_texts(spark, ["text"] * 240), 4, links=edges_df
    ).collect()
    assert_balanced_and_contiguous(actual, 4)
    shard_by_doc = {row.doc_id: row.shard for row in actual}
    # Random assignment would cut about three quarters of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.2 * len(edges)


def test_assigns_unique_slots_to_edge_case_rows_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    rows = corpus.EDGE_CASE_ROWS + [(50, "one row, many times", None, None)] * 600
    docs = corpus.with_clashing_columns(corpus.make_docs_df(spark, rows)).selectExpr(
        "*", "'old' AS Shard"
    )
    actual = with_shards(docs, 5, text_group_key()).collect()
    assert corpus.to_multiset(actual, "doc_id", "text", "lang", "source") == Counter(
        rows
    )
    assert_balanced_and_contiguous(actual, 5)
    corpus.assert_clashing_columns_preserved(actual)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        with_shards(corpus.make_docs_from_texts(spark, "abcdefg"), 3), f"{tmp_path}/out"
    )
    for shard, n_rows in enumerate((3, 2, 2)):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(corpus.make_docs_df(spark, []), 40, text_group_key()).collect()
        == []
    )
