"""Run each streaming job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from panelgrade.session import make_work_path
from panelgrade.sources.inputs import stream_table
from panelgrade.sources.model_catalog import ModelCatalog
from panelgrade.streaming.feed_monitors import DailyF1Monitor, ClassIndexMonitor
from panelgrade.streaming.ingest import IngestJob, make_line_batch_reader
from panelgrade.streaming.log_monitors import RunF1Monitor, SearchProgressMonitor
from panelgrade.streaming.scoring import ScoreAsOfArrival, ScoreWithNewest


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into typed and quarantine tables; return the counts per file."""
    job = IngestJob(
        spark, make_work_path(spark, "ingest"), make_line_batch_reader(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "csv_lines"))


def stream_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every revision in the feed exactly once with the latest model."""
    job = ScoreWithNewest(
        spark, make_work_path(spark, "scoring"), ModelCatalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_samples"))


def stream_score_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every revision in the feed with the model that was active at its arrival time."""
    job = ScoreAsOfArrival(
        spark, make_work_path(spark, "scoring"), ModelCatalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_samples")).drop(
        "quality"
    )


def stream_daily_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest logistic model's F1 per measurement date.

    Scores are updated as corrections and late labels arrive.
    """
    model = ModelCatalog(spark, data_dir).newest("logistic")
    job = DailyF1Monitor(spark, make_work_path(spark, "daily-f1"), model)
    return job.catch_up(stream_table(spark, data_dir, "incoming_samples"))


def stream_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's class counts and order, flagging classes unseen by the latest model."""
    job = ClassIndexMonitor(
        spark, make_work_path(spark, "classes"), ModelCatalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "incoming_samples"))


def stream_run_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each validation run's cumulative F1 by day as its predictions are logged."""
    job = RunF1Monitor(spark, make_work_path(spark, "run-f1"))
    return job.catch_up(stream_table(spark, data_dir, "scored_rows"))


def stream_search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track attempts, failures, completed fits and best mean F1 for each running grid search."""
    job = SearchProgressMonitor(spark, make_work_path(spark, "search-progress"))
    return job.catch_up(stream_table(spark, data_dir, "search_trials"))
