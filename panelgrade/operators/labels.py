"""Label encoding: maps grades to zero-based indices by descending training frequency.

An index is fitted once, on the training set, and persisted with the model. Refitting it on other
data would silently map the same indices to different grades.
"""

from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    format_string,
    lit,
    posexplode,
    raise_error,
    try_divide,
)

from panelgrade.errors import InputError, StorageError
from panelgrade.functions.scores import class_at, index_of
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import with_prefix_sum
from panelgrade.session import materialize
from panelgrade.sources.documents import JsonDocument
from panelgrade.sources.inputs import create_small_df

type OnInvalid = Literal["error", "skip", "keep"]

# A column with higher cardinality is a measurement or an ID rather than a class label.
MAX_CLASSES = 10_000


def class_counts(rows: DataFrame, label_col: str) -> DataFrame:
    """Return the row count (n_rows) for each non-null value of ``label_col``."""
    return (
        rows.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias("n_rows"))
    )


def class_order(label_col: str) -> list[Column]:
    """Return StringIndexer's sort order: frequency descending, then string value (10 before 3)."""
    return [desc("n_rows"), col(label_col).cast("string").asc()]


def build_label_index(rows: DataFrame, label_col: str) -> DataFrame:
    """Return n_rows and label_index per class, for labels of any type and cardinality."""
    return with_label_index(class_counts(rows, label_col), label_col)


def with_label_index(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Add label_index to a DataFrame of per-class row counts (n_rows)."""
    indexed_df = with_prefix_sum(
        counts_df, "label_index", lit(1), [], class_order(label_col)
    )
    return indexed_df.withColumn("label_index", col("label_index").cast("int"))


@dataclass(frozen=True)
class ClassIndex:
    """A fitted label encoder holding the grades in index order and their training row counts."""

    classes: list[int]
    counts: list[int]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit an index on the non-null values of the quality column."""
        if (index := cls.fit_if_few(samples)) is None:
            raise InputError(f"quality has more than {MAX_CLASSES} distinct values")
        return index

    @classmethod
    def fit_if_few(cls, samples: DataFrame) -> Self | None:
        """Like ``fit``, but return None if there are more than ``MAX_CLASSES`` distinct grades."""
        counts_df = class_counts(samples, "quality")
        class_rows = counts_df.orderBy(*class_order("quality")).take(MAX_CLASSES + 1)
        if len(class_rows) > MAX_CLASSES:
            return None
        return cls(
            [row.quality for row in class_rows], [row.n_rows for row in class_rows]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read an index written by ``save``."""
        payload = JsonDocument(spark, path).read()
        if payload is None:
            raise StorageError(f"there is no class index at {path}")
        return cls(**payload)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index as a single JSON file, overwriting any existing file."""
        JsonDocument(spark, path).write(vars(self))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with quality, n_rows and label_index."""
        rows = zip(self.classes, self.counts, range(len(self.classes)), strict=True)
        return create_small_df(
            spark, rows, "quality int, n_rows bigint, label_index int"
        )

    def encode(self, samples: DataFrame, on_invalid: OnInvalid = "error") -> DataFrame:
        """Encode each sample's quality in a new label_index column.

        ``on_invalid`` controls how null or unseen grades are handled: fail the job ('error'), drop
        the row ('skip') or assign one extra index after the last class ('keep').
        """
        index = index_of(self.classes, col("quality"))
        match on_invalid:
            case "error":
                error = raise_error(
                    format_string("quality %s is not in training", "quality")
                )
                return samples.withColumn("label_index", coalesce(index, error))
            case "skip":
                return samples.filter(index.isNotNull()).withColumn(
                    "label_index", index
                )
            case "keep":
                unknown_index = lit(len(self.classes))
                return samples.withColumn("label_index", coalesce(index, unknown_index))
        raise ValueError(f"on_invalid must be error, skip or keep, not {on_invalid!r}")

    def decode(self, label_index: Column) -> Column:
        """Map an index back to its grade, or to null for the unknown-class index."""
        return class_at(self.classes, label_index)

    def binary_targets(self, samples: DataFrame) -> DataFrame:
        """Explode samples by class, adding class_index, class_quality and a one-vs-rest target."""
        grades = lit(self.classes).cast("array<int>")
        exploded_df = samples.select(
            "*", posexplode(grades).alias("class_index", "class_quality")
        )
        is_positive = col("quality") == col("class_quality")
        return exploded_df.withColumn("target", is_positive.cast("int"))


def index_and_restore(samples: DataFrame, train: DataFrame) -> DataFrame:
    """Add label_index and the decoded restored_quality, using an index fitted on ``train``.

    Null or unseen grades get one extra index after the last class, which decodes to null. Any
    cardinality is supported: a small index is inlined as literals and a large one is joined.
    """
    if index := ClassIndex.fit_if_few(train):
        decoded_quality = index.decode(col("label_index"))
        return index.encode(samples, "keep").withColumn(
            "restored_quality", decoded_quality
        )
    columns = "quality", "label_index", col("quality").alias("restored_quality")
    index_df = materialize(build_label_index(train, "quality").select(*columns))
    return join_lookup(samples, index_df, ["quality"], "left").fillna(
        index_df.count(), ["label_index"]
    )


def compare_class_distributions(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return each grade's row count and share of labeled rows in the train and validation sets."""
    counts_df = materialize(
        class_counts(train, "quality")
        .withColumnRenamed("n_rows", "train_rows")
        .join(class_counts(validation, "quality"), "quality", "full")
        .withColumnRenamed("n_rows", "validation_rows")
        .fillna(0)
    )
    n_train, n_validation = counts_df.agg(
        F.sum("train_rows"), F.sum("validation_rows")
    ).first()
    return counts_df.select(
        "*",
        try_divide("train_rows", lit(n_train)).alias("train_share"),
        try_divide("validation_rows", lit(n_validation)).alias("validation_share"),
    )
