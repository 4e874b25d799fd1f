"""Streaming jobs that score incoming samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from panelgrade.functions.samples import is_complete
from panelgrade.models.classifiers import Classifier
from panelgrade.operators.scoring import predict_with_selected_model
from panelgrade.schema import TABLE_SCHEMAS
from panelgrade.session import stage_table
from panelgrade.sources.model_catalog import CatalogEntry, ModelCatalog
from panelgrade.streaming.job import StreamJob, deduplicate_stream

PREDICTION_SCHEMA = "sample_id bigint, revision int, model_id bigint, quality int, predicted_quality int"


class ScoreWithNewest(StreamJob):
    """Appends one row per sample revision to ``predictions``, or to ``quarantine`` if incomplete.

    Each batch is scored with the latest model in the catalog, so publishing a model also
    deploys it.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: ModelCatalog):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._models: dict[int, Classifier] = {}
        self.predictions = self._table("predictions", PREDICTION_SCHEMA)
        self.quarantine = self._table("quarantine", TABLE_SCHEMAS["incoming_samples"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, ["sample_id", "revision"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        entries, model_id = self._choose_models(batch_df)
        pending_df = batch_df.filter(is_complete()).withColumn(
            "model_id", model_id.cast("bigint")
        )
        *earlier_groups, last_group = self._catalog.groups(entries)
        scored_dfs = []
        for group in earlier_groups:
            in_group = (
                col("model_id")
                .isin([entry.model_id for entry in group])
                .eqNullSafe(True)
            )
            scored_dfs.append(
                stage_table(self._score(pending_df.filter(in_group), group))
            )
            pending_df = pending_df.filter(~in_group)
        scored_dfs.append(self._score(pending_df, last_group))
        self.predictions.append(reduce(DataFrame.unionByName, scored_dfs), batch_id)
        self.quarantine.append(batch_df.filter(~is_complete()), batch_id)

    def _score(self, df: DataFrame, entries: list[CatalogEntry]) -> DataFrame:
        prediction = predict_with_selected_model(self._load(entries), col("model_id"))
        return df.withColumn("predicted_quality", prediction)

    def result(self) -> DataFrame:
        return self.predictions.read()

    def _choose_models(self, batch_df: DataFrame) -> tuple[list[CatalogEntry], Column]:
        """Return the catalog entries the batch needs and an expression for each row's model ID."""
        latest_entry = self._catalog.newest_entry()
        return [latest_entry], lit(latest_entry.model_id)

    def _load(self, entries: list[CatalogEntry]) -> dict[int, Classifier]:
        """Return the requested models, loading cache misses and evicting all other models."""
        uncached_entries = [
            entry for entry in entries if entry.model_id not in self._models
        ]
        loaded_models = self._models | self._catalog.load(uncached_entries)
        self._models = {
            entry.model_id: loaded_models[entry.model_id] for entry in entries
        }
        return self._models


class ScoreAsOfArrival(ScoreWithNewest):
    """Scores each row with the latest model as of its received_at timestamp.

    Model selection depends only on the row, so replays and backfills give the same predictions.
    Rows received before the first model was saved get a null model ID and prediction.
    """

    def _choose_models(self, batch_df: DataFrame) -> tuple[list[CatalogEntry], Column]:
        min_ts, max_ts = batch_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        entries = self._catalog.entries()
        active_entries = [entry for entry in entries if entry.saved_at <= min_ts][-1:]
        active_entries += [
            entry for entry in entries if min_ts < entry.saved_at <= max_ts
        ]
        cases_newest_first = [
            when(col("received_at") >= _saved_at_literal(entry), entry.model_id)
            for entry in reversed(active_entries)
        ]
        return active_entries, coalesce(*cases_newest_first, lit(None))


def _saved_at_literal(entry: CatalogEntry) -> Column:
    return lit(entry.saved_at.isoformat()).cast("timestamp_ntz")
