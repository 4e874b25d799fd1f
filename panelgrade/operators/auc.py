"""Compute the exact ROC AUC for runs of any size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    try_divide,
)

from panelgrade.functions.samples import is_finite
from panelgrade.operators.joins import hot_key_filter
from panelgrade.operators.ordering import SLICE, sum_before

_CURVE = ("run_id", "class_index")

# Spark sizes tasks by compressed input, which expands many times over when scores are exploded.
SCORES_PER_TASK = 500_000


def class_auc(scored_df: DataFrame) -> DataFrame:
    """Compute n_positive, n_negative and auc per logged run and class_index.

    AUC is the fraction of positive-negative pairs in which the positive row scores higher, with
    ties counted as half; it is null if there are no pairs. A normal run needs one shuffle and one
    task. A skewed run needs several, because its scores are range-partitioned into slices.
    """
    labelled_df = scored_df.filter(col("label_index").isNotNull()).select(
        "run_id", "row_no", "label_index", "class_scores"
    )
    is_hot = hot_key_filter(labelled_df, ["run_id"])
    if is_hot is None:
        return _compute_auc(_count_scores_single_slice(labelled_df))
    hot_counts_df = _count_scores_multi_slice(labelled_df.filter(is_hot))
    return _compute_auc(hot_counts_df).unionByName(
        _compute_auc(_count_scores_single_slice(labelled_df.filter(~is_hot)))
    )


def _estimate_num_tasks(labelled_df: DataFrame) -> int:
    n_scores = labelled_df.agg(F.sum(array_size("class_scores"))).first()[0] or 0
    n_cores = labelled_df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_scores / SCORES_PER_TASK), n_cores)


def _count_scores_single_slice(labelled_df: DataFrame) -> DataFrame:
    partitioned_df = labelled_df.repartition(_estimate_num_tasks(labelled_df), "run_id")
    return _count_per_score(partitioned_df).withColumn(SLICE, lit(0))


def _count_scores_multi_slice(labelled_df: DataFrame) -> DataFrame:
    """Count scores with a salted pre-aggregation, so a frequent score cannot overload one task."""
    n_tasks = _estimate_num_tasks(labelled_df)
    salted_df = labelled_df.withColumn("part", pmod(F.hash("row_no"), lit(n_tasks)))
    return (
        _count_per_score(salted_df.repartitionById(n_tasks, "part"), "part")
        .repartitionByRange(n_tasks, *_CURVE, "score")
        .groupBy(*_CURVE, "score")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives")))
        .withColumn(SLICE, spark_partition_id())
        .repartitionById(n_tasks, SLICE)
    )


def _count_per_score(labelled_df: DataFrame, *group_cols: str) -> DataFrame:
    is_positive = col("label_index") == col("class_index")
    positives = count_if(is_positive)
    negatives = count_if(~is_positive)
    return (
        labelled_df.distinct()
        .select("*", posexplode("class_scores").alias("class_index", "score"))
        .filter(is_finite(col("score")))
        .groupBy(*group_cols, *_CURVE, "score")
        .agg(positives.alias("positives"), negatives.alias("negatives"))
    )


def _compute_auc(score_counts_df: DataFrame) -> DataFrame:
    """Compute AUC from cumulative negative counts within and across slices, without pairing rows."""
    positives = col("positives")
    negatives = col("negatives")
    slice_negatives_below = (
        sum_before(negatives, [*_CURVE, SLICE], ["score"]) + negatives / 2
    )
    slice_totals_df = (
        score_counts_df.withColumn("wins", positives * slice_negatives_below)
        .groupBy(*_CURVE, SLICE)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    # Count pairs as doubles to avoid bigint overflow.
    prior_slice_negatives = sum_before(negatives, _CURVE, [SLICE]).cast("double")
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        slice_totals_df.withColumn(
            "wins", col("wins") + positives * prior_slice_negatives
        )
        .groupBy(*_CURVE)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(F.sum("wins"), n_pairs).alias("auc"),
        )
    )
