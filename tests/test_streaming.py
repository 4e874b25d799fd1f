"""Check that streams match batch results across micro-batch boundaries, crashes and restarts."""

from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from panelgrade.plans import streams_sql
from panelgrade.plans.files_sql import TYPED_RECORDS
from panelgrade.plans.shared_sql import COMPLETE
from panelgrade.schema import FEATURES
from panelgrade.sources.inputs import stream_table
from panelgrade.sources.model_catalog import CATALOG_TABLES, ModelCatalog
from panelgrade.streaming.feed_monitors import DailyF1Monitor, ClassIndexMonitor
from panelgrade.streaming.ingest import IngestJob, make_line_batch_reader
from panelgrade.streaming.log_monitors import RunF1Monitor, SearchProgressMonitor
from panelgrade.streaming.scoring import ScoreAsOfArrival, ScoreWithNewest
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    stop_at_commit,
    write_table,
)

TABLES = odd_tables.build()


@dataclass
class StreamHarness:
    """Hold a streaming job's input and output directories and feed it data incrementally."""

    data_dir: str
    folder: str
    catalog: ModelCatalog

    def run(self, make_job, table_name, failing_commits):
        """Stream a table in three batches, crashing the second at each of ``failing_commits``."""
        rows = TABLES[table_name]
        batch_size = len(rows) // 3
        for batch_id, batch in enumerate(
            [rows[:batch_size], rows[batch_size:-batch_size], rows[-batch_size:]]
        ):
            write_table(self.data_dir, table_name, batch, part=batch_id)
            for name in failing_commits if batch_id == 1 else ():
                with stop_at_commit(name), pytest.raises(
                    StreamingQueryException, match=name
                ):
                    self._catch_up(make_job(), table_name)
            job = self._catch_up(make_job(), table_name)
        return job

    def _catch_up(self, job, table_name):
        job.catch_up(stream_table(job.spark, self.data_dir, table_name))
        return job


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def site(session, tmp_path):
    data_dir = f"{tmp_path}/data"
    for name in (*CATALOG_TABLES, "csv_files"):
        write_table(data_dir, name, TABLES[name], part="first")
    return StreamHarness(data_dir, f"{tmp_path}/job", ModelCatalog(session, data_dir))


def test_ingest_resumes(session, site):
    reader = make_line_batch_reader(session, site.data_dir)
    job = site.run(
        lambda: IngestJob(session, site.folder, reader), "csv_lines", ["counts"]
    )
    assert_matches_sql(job.result(), streams_sql.INGESTED_LINE_COUNTS, site.data_dir)
    assert_matches_sql(job.records.read(), TYPED_RECORDS, site.data_dir)
    assert job.quarantine.read().count() == job.result().toPandas().n_rejected.sum()


def test_scoring_resumes(session, site):
    job = site.run(
        lambda: ScoreWithNewest(session, site.folder, site.catalog),
        "incoming_samples",
        ["quarantine"],
    )
    assert_matches_sql(
        job.result(), streams_sql.LATEST_MODEL_PREDICTIONS, site.data_dir
    )
    incomplete_sql = f"SELECT DISTINCT sample_id, revision FROM incoming_samples WHERE NOT {COMPLETE}"
    quarantined_df = job.quarantine.read().select("sample_id", "revision")
    assert_matches_sql(quarantined_df, incomplete_sql, site.data_dir)


def test_point_in_time_scoring_resumes(session, site):
    job = site.run(
        lambda: ScoreAsOfArrival(session, site.folder, site.catalog),
        "incoming_samples",
        ["predictions"],
    )
    predictions_df = job.result().drop("quality")
    assert_matches_sql(
        predictions_df, streams_sql.PREDICTIONS_AS_OF_ARRIVAL, site.data_dir
    )


def test_daily_f1_resumes(session, site):
    model = site.catalog.newest("logistic")
    job = site.run(
        lambda: DailyF1Monitor(session, site.folder, model),
        "incoming_samples",
        ["metrics", "samples"],
    )
    assert_matches_sql(job.result(), streams_sql.DAILY_F1, site.data_dir)


def test_class_index_monitor_resumes(session, site):
    job = site.run(
        lambda: ClassIndexMonitor(session, site.folder, site.catalog),
        "incoming_samples",
        ["samples", "classes"],
    )
    assert_matches_sql(job.result(), streams_sql.FEED_CLASS_INDEX, site.data_dir)


def test_run_f1_resumes(session, site):
    job = site.run(
        lambda: RunF1Monitor(session, site.folder), "scored_rows", ["metrics"]
    )
    assert_matches_sql(job.result(), streams_sql.CUMULATIVE_RUN_F1, site.data_dir)


def test_search_progress_resumes(session, site):
    job = site.run(
        lambda: SearchProgressMonitor(session, site.folder),
        "search_trials",
        ["progress"],
    )
    assert_matches_sql(job.result(), streams_sql.SEARCH_PROGRESS, site.data_dir)


def test_rejects_checkpoint_older_than_output_tables(session, site):
    write_table(site.data_dir, "search_trials", TABLES["search_trials"])
    job = SearchProgressMonitor(session, site.folder)
    job.progress.upsert(job.progress.read(), position=5)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        job.catch_up(stream_table(session, site.data_dir, "search_trials"))


def test_bulk_duplicates_are_dropped_before_state_store(session, site):
    write_table(site.data_dir, "search_trials", TABLES["search_trials"][:1] * 30_000)
    job = SearchProgressMonitor(session, site.folder)
    query = job.start(stream_table(session, site.data_dir, "search_trials"))
    query.awaitTermination()
    metrics = {
        op.operatorName: op.customMetrics for op in query.lastProgress.stateOperators
    }
    assert metrics["dedupe"]["numDroppedDuplicateRows"] < 10
    assert all("rocksdbSstFileSize" in op_metrics for op_metrics in metrics.values())
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    assert collect_sorted_rows(job.result().select("n_attempts")) == [(1,)]


@pytest.mark.parametrize("job_class", [ScoreWithNewest, ScoreAsOfArrival])
def test_running_stream_loads_newly_published_model(session, site, job_class):
    saved_at = odd_tables.START + timedelta(days=30)

    def write_sample(sample_id, received_at):
        row = (sample_id, 1, None, None, received_at, *[1.0] * len(FEATURES), None)
        write_table(site.data_dir, "incoming_samples", [row], part=sample_id)

    write_sample(1, saved_at - timedelta(microseconds=1))
    job = job_class(session, site.folder, site.catalog)
    query = job.start(
        stream_table(session, site.data_dir, "incoming_samples"), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        catalog_entry = (
            77,
            "m/77",
            "logistic",
            saved_at,
            [42],
            FEATURES,
            odd_tables.NO_PARAMS,
        )
        write_table(
            site.data_dir, "linear_weights", [(77, 0, 0.0, [0.0] * 11)], part="new"
        )
        write_table(site.data_dir, "saved_models", [catalog_entry], part="new")
        write_sample(2, saved_at)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result().select("sample_id", "model_id")) == [
        (1, 1),
        (2, 77),
    ]
    assert job.result().where("predicted_quality = 42").count() == 1
