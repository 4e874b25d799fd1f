"""Exact deduplication that avoids data skew by keeping frequent texts out of the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and the
top-ranked row of each is broadcast, so their rows are deduplicated without a shuffle. Only the
remaining digests are shuffled, and each accounts for a bounded fraction of the rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lower,
    sha2,
    struct,
    unhex,
)

from panelgrade.llm.rows import ROW_KEY, apply_decisions, stage_row_metadata
from panelgrade.session import stage_table

MAX_HEAVY_DIGESTS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    max_heavy_hitters: int = MAX_HEAVY_DIGESTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's key, id, keep_id, group_size, kept and text_sha256.

    Texts of any length are compared by SHA-256; null text is treated as empty. Exactly one row per
    group is kept, even if rows are identical: the one with the largest id, with null ids ranked
    lowest. Empty input gives an empty result, and other columns are not returned.

    A text that occurs in more than 1 / ``max_heavy_hitters`` of all rows is never shuffled. This
    setting does not affect the result.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    digests = stage_row_metadata(
        docs, id_column, unhex(sha2(text, 256)).alias("digest")
    )
    digests = digests.withColumn(
        "rank", struct(f"{ROW_KEY}.id", f"{ROW_KEY}.hash", "row_no")
    )

    heavy_hitters = broadcast(aggregate_heavy_hitters(digests, max_heavy_hitters))
    frequent_rows = digests.join(heavy_hitters, "digest")
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return frequent_rows.unionByName(infrequent_rows).select(
        ROW_KEY,
        col("rank.id").alias(id_column),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("winner.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    max_heavy_hitters: int = MAX_HEAVY_DIGESTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    decisions = find_exact_duplicates(docs, max_heavy_hitters, id_column, text_column)
    return apply_decisions(docs, id_column, decisions, col("kept"))


def aggregate_heavy_hitters(digests: DataFrame, max_heavy_hitters: int) -> DataFrame:
    """Return the max rank and row count of each digest in over 1 / ``max_heavy_hitters`` of rows.

    With 2 * ``max_heavy_hitters`` counters, the merged summaries undercount by less than half the
    threshold. Every heavy hitter's estimate therefore exceeds half the threshold, and fewer than
    2 * ``max_heavy_hitters`` digests can qualify as candidates.
    """
    threshold = digests.count() / max_heavy_hitters
    summarize = partial(misra_gries, n_counters=2 * max_heavy_hitters)
    candidates = (
        digests.select("digest")
        .mapInArrow(summarize, "digest binary, estimate long")
        .groupBy("digest")
        .agg(F.sum("estimate").alias("estimate"))
        .filter(col("estimate") > threshold / 2)
    )
    return stage_table(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("rank").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(threshold, 1))
    )


def misra_gries(
    batches: Iterable[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``n_counters`` digests, each undercounted by at most rows / (n_counters + 1)."""
    summary = None
    for batch in batches:
        updates = pa.table(
            {"digest": batch["digest"], "estimate": np.ones(len(batch), np.int64)}
        )
        merged = updates if summary is None else pa.concat_tables([summary, updates])
        totals = merged.group_by("digest", use_threads=False).aggregate(
            [("estimate", "sum")]
        )
        counts = totals["estimate_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        summary = pa.table({"digest": totals["digest"], "estimate": counts}).filter(
            counts > 0
        )
    if summary is not None:
        yield from summary.to_batches()
