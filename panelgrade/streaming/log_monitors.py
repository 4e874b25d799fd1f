"""Streaming monitors for in-progress validation runs and grid searches.

Both jobs deduplicate the stream and keep running aggregates in Spark's state store. Each batch
upserts the changed aggregates and recomputes metrics only for the affected runs or searches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, max_by, to_date, when

from panelgrade.functions.samples import NUM_FOLDS
from panelgrade.operators.metrics import class_f1, class_totals
from panelgrade.operators.runs import OUTCOME_COLUMNS, has_outcome
from panelgrade.operators.searches import FIT_KEY, POINT, has_score, is_scored_fit
from panelgrade.streaming.job import StreamJob, deduplicate_stream

_RUN_DAY_KEY = ("run_id", "scored_day")
_RUN_CONFUSION_KEY = (*_RUN_DAY_KEY, "label_index", "predicted_index")


class RunF1Monitor(StreamJob):
    """Maintains each run's cumulative weighted F1 as of the end of each day in ``metrics``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cells = self._table(
            "cells",
            "run_id bigint, scored_day date, label_index int, predicted_index int, n_rows bigint",
            key=_RUN_CONFUSION_KEY,
        )
        self.metrics = self._table(
            "metrics",
            "run_id bigint, scored_day date, n_rows bigint, n_so_far bigint, f1_so_far double",
            key=_RUN_DAY_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        outcomes_df = stream_df.filter(has_outcome()).withColumn(
            "scored_day", to_date("scored_at")
        )
        return (
            deduplicate_stream(
                outcomes_df.select("row_no", *_RUN_CONFUSION_KEY), ["run_id", "row_no"]
            )
            .groupBy(*_RUN_CONFUSION_KEY)
            .agg(count("*").alias("n_rows"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cells.upsert(batch_df, batch_id)
        self.metrics.upsert(
            _compute_cumulative_f1(self._cells.lookup(batch_df.select("run_id"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


def _compute_cumulative_f1(confusion_df: DataFrame) -> DataFrame:
    """Compute cumulative weighted F1 from daily confusion matrix counts.

    A class's term in the weighted F1 changes only on days when the class occurs, so the sum of all
    terms is the running total of these deltas. Each window partition holds one row per day.
    """
    class_window = Window.partitionBy("run_id", "class").orderBy("scored_day")
    run_window = Window.partitionBy("run_id").orderBy("scored_day")
    true_positives, actual, predicted = (
        F.sum(name).over(class_window) for name in ("n_hits", "n_actual", "n_predicted")
    )
    return (
        class_totals(confusion_df, _RUN_DAY_KEY, **OUTCOME_COLUMNS)
        .withColumn("term", actual * class_f1(true_positives, actual, predicted))
        .withColumn("change", col("term") - lag("term", default=0.0).over(class_window))
        .groupBy(*_RUN_DAY_KEY)
        .agg(F.sum("n_actual").alias("n_rows"), F.sum("change").alias("change"))
        .withColumn("n_so_far", F.sum("n_rows").over(run_window))
        .withColumn("f1_so_far", F.sum("change").over(run_window) / col("n_so_far"))
    )


class SearchProgressMonitor(StreamJob):
    """Maintains each search's attempt, failure and fit counts and best mean F1 in ``progress``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._fits = self._table(
            "fits",
            "search_id bigint, max_depth int, max_iter int, step_size double, fold_no int, "
            "n_attempts bigint, n_failed bigint, f1 double",
            key=FIT_KEY,
        )
        self.progress = self._table(
            "progress",
            "search_id bigint, n_attempts bigint, n_failed bigint, n_scored bigint, "
            "n_complete bigint, best_mean_f1 double",
            key=["search_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(
                stream_df.select(*FIT_KEY, "attempt", "f1"), [*FIT_KEY, "attempt"]
            )
            .groupBy(*FIT_KEY)
            .agg(
                count("*").alias("n_attempts"),
                count_if(~has_score()).alias("n_failed"),
                max_by("f1", when(has_score(), col("attempt"))).alias("f1"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._fits.upsert(batch_df, batch_id)
        self.progress.upsert(
            _summarize_progress(self._fits.lookup(batch_df.select("search_id"))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.progress.read()


def _summarize_progress(fits_df: DataFrame) -> DataFrame:
    score = when(is_scored_fit(), col("f1"))
    attempt_totals = [F.sum(name).alias(name) for name in ("n_attempts", "n_failed")]
    is_complete = col("n_folds") == NUM_FOLDS
    return (
        fits_df.groupBy("search_id", *POINT)
        .agg(
            *attempt_totals, count(score).alias("n_folds"), avg(score).alias("mean_f1")
        )
        .groupBy("search_id")
        .agg(
            *attempt_totals,
            F.sum("n_folds").alias("n_scored"),
            count_if(is_complete).alias("n_complete"),
            F.max(when(is_complete, col("mean_f1"))).alias("best_mean_f1"),
        )
    )
