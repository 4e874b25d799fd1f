"""Mix sources to target weights, solving a subset-sum problem to meet each source's budget.

Each source is first repeated in full as many times as its target allows. The remaining budget is
fitted on the source's histogram of exact document lengths, which is small regardless of the number
of documents. Bounded-knapsack dynamic programming determines how many documents of each length get
an extra copy, and a seeded random ordering selects which ones.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelgrade.functions.samples import SEED
from panelgrade.llm.rows import ROW_KEY, apply_decisions, stage_row_metadata
from panelgrade.llm.texts import TextBatch, map_text_batches
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import with_prefix_sum
from panelgrade.session import stage_table

# Budget reserved for the knapsack solver; a larger size is tried only if there is no exact fit.
KNAPSACK_SIZES = (1 << 12, 1 << 16, 1 << 20)


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    Attributes:
        weights: a mapping from source name to weight, with 0 for unlisted sources; or a sequence
            assigned cyclically to the sources in code point order, with the null source last.
        budget: the size of the mix, as a multiple of the total size of all documents.
        max_copies: the maximum number of copies of a document. A source's shortfall is
            redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = SEED

    def weight(self) -> Column:
        """Return an expression for a source's weight, based on the source and source_no columns."""
        if not isinstance(self.weights, Mapping):
            pattern = lit([float(weight) for weight in self.weights])
            return pattern[col("source_no") % len(self.weights)]
        names = [name for name in self.weights if name is not None]
        weight_map = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(self.weights[name]) for name in names]),
        )
        null_weight = when(
            col("source.name").isNull(), float(self.weights.get(None, 0))
        )
        return coalesce(
            null_weight, try_element_at(weight_map, "source.name"), lit(0.0)
        )


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(TextBatch.from_arrow(texts).words().offsets))

    return map_text_batches(text_column, "long", count_words)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the row key, id, size, source_size, target and copies for every row.

    ``size`` is a document's length in tokens and defaults to its ``word_count``. Documents are
    never truncated, and each source gets as close to its target as the knapsack solver allows, with
    ties going to the lower total. A document whose size is 0 or null gets one copy per full
    repetition of its source. Null is treated as a regular source, and every row is counted
    separately, including duplicates and rows without an id. The plan is deterministic regardless of
    partitioning. Empty input gives empty output, and other columns are not returned.
    """
    size = greatest(word_count() if size is None else size, lit(0)).cast("long")
    source = struct(col(source_column).cast("string").alias("name"))
    row_metadata = stage_row_metadata(
        docs, id_column, source.alias("source"), size.alias("size")
    )
    histogram = stage_table(row_metadata.groupBy("source", "size").count())
    targets = _compute_source_targets(histogram, config)

    def compute_quotas(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("size")
        source_no, remaining_budget = (
            bins[name][0].as_py() for name in ("source_no", "left")
        )
        rng = random.Random(f"{config.seed}/{source_no}")
        n_extra = fit_budget(
            bins["size"].to_numpy(), bins["count"].to_numpy(), remaining_budget, rng
        )
        return bins.append_column("n_more", pa.array(n_extra))

    length_bins = join_lookup(histogram, targets, ["source"])
    quota_schema = length_bins.withColumn("n_more", col("count")).schema.toNullable()
    quotas = stage_table(
        length_bins.groupBy("source_no").applyInArrow(compute_quotas, quota_schema)
    )
    candidates = join_lookup(row_metadata, quotas, ["source", "size"]).withColumn(
        "draw", xxhash64(lit(config.seed), ROW_KEY)
    )
    sort_keys = ["draw", ROW_KEY, "row_no"]
    ranked = with_prefix_sum(
        candidates.drop("source", "count", "left"),
        "rank",
        lit(1),
        ["source_no", "size"],
        sort_keys,
    )
    return ranked.select(
        ROW_KEY,
        col(ROW_KEY)["id"].alias(id_column),
        "size",
        "source_size",
        "target",
        (col("n_whole") + (col("rank") < col("n_more")).cast("long")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row, with all its columns, repeated the number of times set by ``plan_mix``."""
    decisions = plan_mix(docs, config, size, id_column, source_column)
    return apply_decisions(docs, id_column, decisions, col("copies"))


def _compute_source_targets(histogram: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full repetitions and remaining budget."""
    sizes = histogram.groupBy("source").agg(
        F.sum(expr("size * count")).alias("source_size")
    )
    sort_keys = [col("source.name").asc_nulls_last()]
    numbered = with_prefix_sum(sizes, "source_no", lit(1), [], sort_keys)
    sources = stage_table(numbered.withColumn("weight", config.weight()))
    size = col("source_size")
    weight = col("weight")
    capacity = (size * config.max_copies).cast("double")

    # Water-filling: raise the budget per unit of weight until no more sources reach capacity.
    unit_budget, n_exhausted = 0.0, None
    while True:
        is_exhausted = weight * unit_budget >= capacity
        stats = sources.agg(
            count_if(is_exhausted).alias("n_used_up"),
            F.sum(size * config.budget - capacity * is_exhausted.cast("int")).alias(
                "unspent"
            ),
            F.sum(when(~is_exhausted, weight)).alias("open_weight"),
        ).first()
        if stats.n_used_up == n_exhausted or not stats.open_weight:
            break
        unit_budget = max(unit_budget, stats.unspent / stats.open_weight)
        n_exhausted = stats.n_used_up

    target = least(weight * unit_budget, capacity)
    n_full_copies = coalesce(floor(try_divide(F.round(target), size)), lit(0))
    remaining_budget = F.round(target).cast("long") - n_full_copies * size
    target_columns = {
        "target": target,
        "n_whole": n_full_copies,
        "left": remaining_budget,
    }
    return stage_table(sources.withColumns(target_columns).drop("weight"))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return how many documents to select for each of the ascending ``lengths`` to meet ``budget``.

    Most of the budget is allocated proportionally across all lengths, to preserve the source's
    length distribution. The knapsack solver fits the remainder.
    """
    solutions = []
    for reserve in KNAPSACK_SIZES:
        quotas = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), rng
        )
        quotas += _solve_knapsack(
            lengths, counts - quotas, budget - int(quotas @ lengths), rng
        )
        solutions.append(quotas)
        if quotas @ lengths == budget or reserve >= budget:
            break
    return min(
        solutions, key=lambda quotas: (abs(quotas @ lengths - budget), quotas @ lengths)
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Allocate the same fraction per length within ``budget``; shorter lengths absorb rounding."""
    fraction = budget / max(lengths @ counts, 1)
    quotas, deficit = np.zeros_like(counts), 0.0
    for i in np.flatnonzero(lengths)[::-1]:
        deficit += fraction * lengths[i] * counts[i]
        rounded_quota = max(int(deficit / lengths[i] + rng.random()), 0)
        quotas[i] = min(rounded_quota, counts[i], budget // lengths[i])
        deficit -= quotas[i] * lengths[i]
        budget -= quotas[i] * lengths[i]
    return quotas


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: random.Random
) -> np.ndarray:
    """Return per-length quotas, bounded by ``counts``, whose total size is closest to ``budget``.

    Uses binary splitting: documents of each length are grouped into bundles of 1, 2, 4 and so on,
    which can form any count. Storing the bundle that first reached each sum is enough to backtrack.
    """
    max_sum = 2 * budget
    bundles = []
    for i in np.flatnonzero(lengths):
        n_remaining = min(counts[i], max_sum // lengths[i])
        n_docs = 1
        while n_remaining > 0:
            bundles.append((i, min(n_docs, n_remaining)))
            n_remaining = n_remaining - n_docs
            n_docs = 2 * n_docs
    rng.shuffle(bundles)

    is_reachable = np.zeros(max_sum + 1, bool)
    backpointers = np.zeros(max_sum + 1, np.int32)
    is_reachable[0] = True
    for bundle_idx, (i, n_docs) in enumerate(bundles):
        if is_reachable[budget]:
            break
        bundle_size = lengths[i] * n_docs
        sums = bundle_size + np.flatnonzero(
            is_reachable[:-bundle_size] > is_reachable[bundle_size:]
        )
        is_reachable[sums], backpointers[sums] = True, bundle_idx

    sums = np.flatnonzero(is_reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        i, n_docs = bundles[backpointers[total]]
        quotas[i] += n_docs
        total -= lengths[i] * n_docs
    return quotas
