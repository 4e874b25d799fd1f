"""Metrics for logged validation runs.

The log has one row per run and holdout sample, plus some duplicates. Deduplication keys include the
row number, so a run that dominates the log is spread across all tasks instead of causing skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    ln,
    try_subtract,
)

from panelgrade.functions.bitsets import bit_mask, word_index
from panelgrade.operators import metrics
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import with_prefix_sum
from panelgrade.session import materialize

# Keyword arguments that map ``metrics`` parameters to the columns of ``logged_outcomes``.
OUTCOME_COLUMNS = {
    "actual": "label_index",
    "predicted": "predicted_index",
    "weight": "n_rows",
}

PROBABILITY_KINDS = ("logistic", "forest")

# Clip probabilities so log loss stays finite when the true class has zero probability.
MIN_PROBABILITY = 1e-15


def has_outcome() -> Column:
    """Return a predicate matching logged rows with both a label and a prediction."""
    return col("label_index").isNotNull() & col("predicted_index").isNotNull()


def logged_outcomes(scored_df: DataFrame) -> DataFrame:
    """Return partial confusion counts: run_id, label_index, predicted_index and n_rows.

    One confusion matrix cell may span several rows. Adjacent row numbers are packed into one bitset
    word, which deduplicates like ``distinct`` but shuffles only a fraction of the rows.
    """
    row_no = col("row_no")
    return (
        scored_df.filter(has_outcome())
        .groupBy(
            "run_id", "label_index", "predicted_index", word_index(row_no).alias("word")
        )
        .agg(bit_count(bit_or(bit_mask(row_no))).alias("n_rows"))
        .drop("word")
    )


def run_scores(scored_df: DataFrame) -> DataFrame:
    """Compute n_rows, accuracy, weighted_precision and f1 for each run with labeled predictions."""
    metrics_df = metrics.evaluate(
        logged_outcomes(scored_df), ["run_id"], **OUTCOME_COLUMNS
    )
    return metrics_df.select("run_id", "n_rows", "accuracy", "weighted_precision", "f1")


def restore_grades(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Decode logged indices to quality and predicted_quality, deduplicate, and add grade_error."""
    quality = get("class_values", col("label_index"))
    predicted = get("class_values", col("predicted_index"))
    return (
        join_lookup(
            scored_df, runs_df.select("run_id", "class_values"), ["run_id"], "left"
        )
        .select(
            "run_id",
            "row_no",
            quality.alias("quality"),
            predicted.alias("predicted_quality"),
        )
        .distinct()
        .withColumn("grade_error", try_subtract("predicted_quality", "quality"))
    )


def log_loss(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute n_rows, log_loss and true-class mean_probability per run that logs probabilities."""
    losses_df = (
        scored_df.select(
            "run_id", "row_no", get("class_scores", "label_index").alias("p")
        )
        .filter(col("p").between(0, 1))
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("n_rows"),
            avg(-ln(greatest("p", lit(MIN_PROBABILITY)))).alias("log_loss"),
            avg("p").alias("mean_probability"),
        )
    )
    probabilistic_runs_df = runs_df.filter(col("model_kind").isin(*PROBABILITY_KINDS))
    return losses_df.join(probabilistic_runs_df, "run_id", "left_semi")


def rank_within_holdout(scored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Rank runs by F1 within each holdout set, adding the set's best logistic F1 as a baseline.

    Ranks use a distributed prefix sum, so a holdout set may have any number of runs.
    """
    rounded_f1 = F.round("f1", metrics.F1_DECIMALS).alias("level")
    metrics_df = materialize(
        run_scores(scored_df)
        .join(runs_df, "run_id")
        .select("run_id", "holdout_id", "model_kind", "n_rows", "f1", rounded_f1)
    )
    counts_df = metrics_df.groupBy("holdout_id", "level").agg(
        count("*").alias("n_runs")
    )
    ranks_df = with_prefix_sum(
        counts_df, "n_above", col("n_runs"), ["holdout_id"], [desc("level")]
    )
    baselines_df = (
        metrics_df.filter(col("model_kind") == "logistic")
        .groupBy("holdout_id")
        .agg(F.max("f1").alias("baseline_f1"))
    )
    ranked_runs_df = join_lookup(
        metrics_df, materialize(ranks_df), ["holdout_id", "level"]
    )
    return join_lookup(ranked_runs_df, baselines_df, ["holdout_id"], "left").select(
        "run_id",
        "holdout_id",
        "model_kind",
        "n_rows",
        "f1",
        (col("n_above") + 1).cast("int").alias("f1_rank"),
        "baseline_f1",
    )
