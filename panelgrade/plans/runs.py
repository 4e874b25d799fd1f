"""Reports on the validation runs logged in scoring_runs and scored_rows."""

from pyspark.sql import DataFrame, SparkSession

from panelgrade.jobs.run_metrics import record_run_metrics
from panelgrade.operators import metrics, runs
from panelgrade.operators.auc import class_auc
from panelgrade.operators.bootstrap import f1_intervals
from panelgrade.operators.paired_runs import compare_runs
from panelgrade.session import make_work_path
from panelgrade.sources.inputs import read_table


def run_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, with each cell's share of its actual class."""
    return metrics.confusion_counts(
        _read_outcomes(spark, data_dir), ["run_id"], **runs.OUTCOME_COLUMNS
    )


def run_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per run and class to expose classes with zero recall."""
    totals = metrics.class_totals(
        _read_outcomes(spark, data_dir), ["run_id"], **runs.OUTCOME_COLUMNS
    )
    class_metrics = metrics.with_class_metrics(totals).drop("n_rows", "n_scored")
    return class_metrics.withColumnRenamed("class", "class_index")


def run_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's accuracy, weighted precision and weighted F1."""
    table = record_run_metrics(
        *_read_scoring_log(spark, data_dir), make_work_path(spark, "metrics")
    )
    return table.read().drop("reported_f1")


def run_predictions_to_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged class indices to grades using each run's class order."""
    return runs.restore_grades(*_read_scoring_log(spark, data_dir))


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by F1 within each holdout set, with its best logistic run as the baseline."""
    return runs.rank_within_holdout(*_read_scoring_log(spark, data_dir))


def run_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of runs on the same holdout set.

    Counts the samples that both runs, only one or neither classified correctly.
    """
    return compare_runs(*_read_scoring_log(spark, data_dir))


def run_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss for runs with predicted probabilities, which F1 ignores."""
    return runs.log_loss(*_read_scoring_log(spark, data_dir))


def run_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and class."""
    return class_auc(read_table(spark, data_dir, "scored_rows"))


def run_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each run's F1, since holdout sets are often small."""
    return f1_intervals(_read_outcomes(spark, data_dir))


def _read_scoring_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "scored_rows"), read_table(
        spark, data_dir, "scoring_runs"
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.logged_outcomes(read_table(spark, data_dir, "scored_rows"))
