"""Maintain a table of predictions for the latest revision of each sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, to_date, unix_date

from panelgrade.models.classifiers import Classifier
from panelgrade.operators.revisions import latest_per_key
from panelgrade.schema import SAMPLE_KEY
from panelgrade.sources.outputs import OutputTable

CURRENT_PREDICTION_SCHEMA = (
    "sample_id bigint, revision int, lab_id bigint, quality int, predicted_quality int"
)


def merge_predictions(
    feed: DataFrame, model: Classifier, output_dir: str
) -> OutputTable:
    """Upsert predictions for the feed's new or changed days into ``output_dir``, oldest first.

    New samples are inserted and higher revisions replace stored rows; duplicates and lower
    revisions are ignored. Each day is committed together with its fingerprint, so a restart resumes
    after the last committed day, and a day is reprocessed whenever it gains a row. Change detection
    reads three columns of the feed; rows for the pending days are then read and scored once.
    """
    spark = feed.sparkSession
    table = OutputTable(
        spark, output_dir, CURRENT_PREDICTION_SCHEMA, SAMPLE_KEY, newest_by="revision"
    )
    feed = feed.withColumn("day", unix_date(to_date("received_at")))
    fingerprint = F.sum(F.hash(*SAMPLE_KEY, "revision").cast("decimal(18)")).cast(
        "string"
    )
    stored_fingerprints = table.properties
    daily_fingerprints = feed.groupBy("day").agg(fingerprint).collect()
    pending = {
        day: fp
        for day, fp in daily_fingerprints
        if stored_fingerprints.get(str(day)) != fp
    }
    if not pending:
        return table

    # Filter on the raw column so predicate pushdown lets the scan skip earlier days.
    pushdown_filter = col("received_at") >= date_from_unix_date(lit(min(pending)))
    pending_df = feed.filter(pushdown_filter & col("day").isin(list(pending)))
    scored_df = pending_df.withColumn("predicted_quality", model.prediction())
    staged_parts = table.stage_by(
        "day", latest_per_key(scored_df, ["day", *SAMPLE_KEY], "revision")
    )
    for day in sorted(staged_parts):
        table.commit(staged_parts[day], properties={str(day): pending[day]})
    return table
