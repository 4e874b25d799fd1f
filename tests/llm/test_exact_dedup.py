import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from panelgrade.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    aggregate_heavy_hitters,
    misra_gries,
)
from tests.llm import corpus


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(0)
    stream = [b"%d" % int(rng.paretovariate(0.7)) for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": stream[i : i + 170]}) for i in range(0, 5000, 170)
    ]
    (summary,) = misra_gries(batches, n_counters=9)
    estimates = dict(zip(*summary.to_pydict().values()))
    assert len(estimates) <= 9
    for digest, count in Counter(stream).items():
        assert count - 500 <= estimates.get(digest, 0) <= count


def test_only_true_heavy_hitters_are_broadcast(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 10 = 1 THEN 'less' ELSE string(id) END"
    df = spark.range(0, 900, 1, 5).selectExpr(
        f"binary({digest_expr}) AS digest", "id AS rank"
    )
    assert [tuple(row) for row in aggregate_heavy_hitters(df, 10).collect()] == [
        (b"third", 897, 300)
    ]


@pytest.mark.parametrize("max_heavy", [1, 4, 10_000])
def test_duplicate_groups_match_reference_for_any_heavy_hitter_limit(spark, max_heavy):
    rows = corpus.EDGE_CASE_ROWS + [
        (100 + i, "flood" if i % 2 else f"Flood {i // 4}") for i in range(60)
    ]
    actual = find_exact_duplicates(
        corpus.make_docs_df(spark, rows), max_heavy
    ).collect()
    ids_by_digest = {}
    for doc_id, text, *_ in rows:
        ids_by_digest.setdefault(
            hashlib.sha256((text or "").encode()).hexdigest(), []
        ).append(doc_id)
    max_ids = {
        digest: max(ids, key=lambda x: (x is not None, x or 0))
        for digest, ids in ids_by_digest.items()
    }
    assert corpus.to_multiset(
        actual, "doc_id", "text_sha256", "keep_id", "group_size"
    ) == Counter(
        (doc_id, digest, max_ids[digest], len(ids))
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    )
    deduped_rows = [row for row in actual if row.kept]
    assert corpus.to_multiset(deduped_rows, "text_sha256", "doc_id") == Counter(
        max_ids.items()
    )


def test_removes_duplicates_and_preserves_all_columns(spark):
    docs_df = corpus.make_docs_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b"), (3, None)]
    )
    deduped_rows = drop_exact_duplicates(
        corpus.with_clashing_columns(docs_df)
    ).collect()
    assert corpus.to_multiset(deduped_rows, "doc_id", "text") == Counter(
        [(2, "a"), (None, "b"), (3, None)]
    )
    corpus.assert_clashing_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(corpus.make_docs_df(spark, [])).collect() == []
