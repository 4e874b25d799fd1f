"""Encode labels and assemble features for the training and validation sets, and save for reuse."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelgrade.functions.samples import is_complete
from panelgrade.operators.features import assemble_features
from panelgrade.operators.labels import ClassIndex
from panelgrade.operators.sample_sets import SampleSets, union_sets
from panelgrade.schema import FEATURES
from panelgrade.sources.outputs import OutputTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedSets:
    """Saved training and validation sets, with the metadata needed to decode them.

    Attributes:
        rows: set_name, sample_id, label_index and the ``features`` vector.
        skipped: skipped row counts, keyed by set name and reason.
    """

    rows: DataFrame
    index: ClassIndex
    features: list[str]
    skipped: dict[tuple[str, str], int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load the output of ``prepare_sets``."""
        table = OutputTable.open(spark, path)
        metadata = table.properties
        skipped = {
            (set_name, reason): n_rows
            for set_name, reason, n_rows in metadata["skipped"]
        }
        return cls(
            table.read(), ClassIndex(**metadata["index"]), metadata["features"], skipped
        )

    def as_samples(self) -> SampleSets:
        """Convert both sets back to the feature and grade columns that training jobs expect."""
        values = col("values")
        samples = self.rows.withColumn("values", vector_to_array("features")).select(
            "set_name",
            "sample_id",
            *(values[i].alias(name) for i, name in enumerate(self.features)),
            self.index.decode(col("label_index")).alias("quality"),
        )
        train, validation = (
            samples.filter(col("set_name") == name).drop("set_name")
            for name in ("train", "validation")
        )
        return SampleSets(train, validation)


def prepare_sets(sets: SampleSets, output_dir: str) -> PreparedSets:
    """Write the valid rows of both sets, overwriting any previous output.

    Rows, class order and feature list are committed atomically, so they stay consistent.
    """
    spark = sets.train.sparkSession
    class_index = ClassIndex.fit(sets.train)
    samples = union_sets(sets.train, sets.validation)
    reason_col = (
        when(col("quality").isNull(), "missing_quality")
        .when(~col("quality").isin(class_index.classes), "unseen_class")
        .when(~is_complete(), "invalid_feature")
    )
    skipped = sorted(
        samples.filter(reason_col.isNotNull())
        .groupBy("set_name", reason_col)
        .count()
        .collect()
    )
    for set_name, reason, n_rows in skipped:
        log.info("skipping %d rows of the %s set: %s", n_rows, set_name, reason)
    prepared = assemble_features(class_index.encode(samples, "skip"), "skip").select(
        "set_name", "sample_id", "label_index", "features"
    )
    metadata = {"index": vars(class_index), "features": FEATURES, "skipped": skipped}
    OutputTable(spark, output_dir, prepared.schema).replace(prepared, metadata)
    return PreparedSets.read(spark, output_dir)
