"""Streaming metrics over the latest revision of each sample in the feed.

A correction retracts the previous revision's contribution. Both jobs therefore keep a narrow state
table of each sample's latest revision, and apply only the deltas from each batch.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from panelgrade.functions.samples import is_complete
from panelgrade.functions.scores import index_of
from panelgrade.models.classifiers import Classifier
from panelgrade.operators.labels import with_label_index
from panelgrade.operators.metrics import evaluate
from panelgrade.schema import SAMPLE_KEY
from panelgrade.sources.model_catalog import ModelCatalog
from panelgrade.streaming.job import StreamJob, increment_counts, revised_counts

log = logging.getLogger(__name__)

# Maximum number of grades listed in a warning; the output table contains all of them.
MAX_GRADES_LOGGED = 10

_CONFUSION_KEY = ("measured_day", "quality", "predicted_quality")
_CONFUSION_KEY_FIELDS = "measured_day date, quality int, predicted_quality int"


class DailyF1Monitor(StreamJob):
    """Maintains a model's weighted F1 per measurement date in ``metrics``.

    Samples are scored only once, on arrival, so use a separate output directory for each model.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Classifier):
        super().__init__(spark, folder)
        self._model = model
        self._samples = self._table(
            "samples",
            f"sample_id bigint, revision int, {_CONFUSION_KEY_FIELDS}",
            key=SAMPLE_KEY,
        )
        self._cells = self._table(
            "cells", f"{_CONFUSION_KEY_FIELDS}, n_samples bigint", key=_CONFUSION_KEY
        )
        self.metrics = self._table(
            "metrics",
            "measured_day date, n_scored bigint, n_graded bigint, f1 double",
            key=["measured_day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A revision that cannot be scored gets a null date but still retracts the previous one.
        return stream.select(
            "sample_id",
            "revision",
            when(is_complete(), to_date("measured_at")).alias("measured_day"),
            "quality",
            self._model.prediction().alias("predicted_quality"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with revised_counts(self._samples, batch, _CONFUSION_KEY, batch_id) as deltas:
            increment_counts(self._cells, deltas, batch_id)
            confusion = self._cells.lookup(deltas.select("measured_day"))
            self.metrics.upsert(
                evaluate(confusion, ["measured_day"], weight="n_samples"), batch_id
            )

    def result(self) -> DataFrame:
        return self.metrics.read().filter(col("n_scored") > 0)


class ClassIndexMonitor(StreamJob):
    """Maintains each grade's count, label index and index in the latest model in ``classes``."""

    def __init__(self, spark: SparkSession, folder: str, catalog: ModelCatalog):
        super().__init__(spark, folder)
        self._catalog = catalog
        self._samples = self._table(
            "samples", "sample_id bigint, revision int, quality int", key=SAMPLE_KEY
        )
        self._counts = self._table(
            "counts", "quality int, n_samples bigint", key=["quality"]
        )
        self.classes = self._table(
            "classes", "quality int, n_samples bigint, label_index int, model_index int"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sample_id", "revision", "quality")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with revised_counts(self._samples, batch, ["quality"], batch_id) as deltas:
            increment_counts(self._counts, deltas, batch_id)
        counts = self._counts.read().filter(col("n_samples") > 0)
        model_classes = self._catalog.newest_entry().classes
        self.classes.replace(
            with_label_index(counts.withColumnRenamed("n_samples", "n_rows"), "quality")
            .withColumnRenamed("n_rows", "n_samples")
            .withColumn("model_index", index_of(model_classes, col("quality")))
        )
        unseen_classes = (
            self.classes.read().filter("model_index IS NULL").orderBy("label_index")
        )
        if top_unseen_grades := [
            row.quality for row in unseen_classes.take(MAX_GRADES_LOGGED)
        ]:
            log.warning(
                "the newest model does not know grades such as %s", top_unseen_grades
            )

    def result(self) -> DataFrame:
        return self.classes.read()
