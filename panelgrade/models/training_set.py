"""Prepare and partition samples for model training."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from panelgrade.errors import InputError
from panelgrade.functions.samples import NUM_FOLDS, fold_number, is_usable
from panelgrade.models.fit_memory import max_concurrent_fits, tree_row_bytes
from panelgrade.operators.features import assemble_features
from panelgrade.operators.labels import ClassIndex
from panelgrade.schema import FEATURES, SAMPLE_KEY
from panelgrade.session import materialize

# Below this row count, task startup takes longer than a pass over the data.
MIN_ROWS_PER_TASK = 30_000

MAX_ROWS_PER_TASK = 1_000_000

# Tree training caches each partition as a single block and reads it in full on every pass.
MAX_CACHED_BYTES_PER_TASK = 128 * 2**20


def fit_partitions(n_rows: int, n_cores: int, trees_per_pass: int = 1) -> int:
    """Return the partition count: one per core, subject to per-task minimum work and max rows."""
    max_useful_tasks = math.ceil(n_rows * trees_per_pass / MIN_ROWS_PER_TASK)
    return max(min(n_cores, max_useful_tasks), math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


def tree_partitions(
    n_rows: int, n_features: int, n_cores: int, trees_per_pass: int = 1
) -> int:
    """Return the ``fit_partitions`` count, increased if needed to meet the per-task cache limit."""
    cache_bytes = n_rows * tree_row_bytes(n_features, trees_per_pass)
    min_partitions = math.ceil(cache_bytes / MAX_CACHED_BYTES_PER_TASK)
    if min_partitions > n_cores:
        # Round up to a multiple of the core count, since every pass waits for its last task.
        return n_cores * math.ceil(min_partitions / n_cores)
    return max(min_partitions, fit_partitions(n_rows, n_cores, trees_per_pass))


@dataclass(frozen=True)
class TrainingSet:
    """The valid rows of a sample table, with a class index shared across fits.

    Attributes:
        samples: the key, feature, quality and fold_no columns.
        vectors: the same rows with label, features, fold_no and row_hash columns.
        index: the class index of the full dataset, shared by all folds.
        features: the feature column names, in vector order.
    """

    samples: DataFrame
    vectors: DataFrame
    index: ClassIndex
    features: list[str]
    is_pinned: bool = False

    @classmethod
    def from_samples(
        cls,
        samples: DataFrame,
        key: Sequence[str] = SAMPLE_KEY,
        features: Sequence[str] = FEATURES,
        index_all_rows: bool = False,
    ) -> Self:
        """Encode labels and assemble feature vectors for the graded, complete samples.

        Grades may be numbers or strings. With ``index_all_rows``, the grades of incomplete samples
        also count towards the class order.
        """
        valid_df = samples.filter(is_usable(features)).select(
            *key, *features, "quality", fold_number(key).alias("fold_no")
        )
        index = ClassIndex.fit(valid_df)
        if not index.classes:
            raise InputError("there is no training row with a grade and all features")
        if index_all_rows:
            classes = ClassIndex.fit(samples).classes
            valid_counts = dict(zip(index.classes, index.counts, strict=True))
            index = ClassIndex(
                classes, [valid_counts.get(grade, 0) for grade in classes]
            )
        # Providing the class count saves Spark ML a pass over the data. It requires at least two.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(index.classes), 2)}
        }
        vectors_df = assemble_features(index.encode(valid_df), "keep", features).select(
            col("label_index").cast("double").alias("label", metadata=label_metadata),
            "features",
            "fold_no",
            xxhash64(*valid_df.columns).alias("row_hash"),
        )
        return cls(valid_df, vectors_df, index, list(features))

    @property
    def spark(self) -> SparkSession:
        return self.samples.sparkSession

    @property
    def n_rows(self) -> int:
        """The number of rows that the index was fitted on."""
        return sum(self.index.counts)

    def tree_bytes(self, trees_per_pass: int = 1) -> int:
        """Estimate the bytes cached on the executors by one tree fit on ``n_rows`` rows."""
        return self.n_rows * tree_row_bytes(len(self.features), trees_per_pass)

    def n_tasks(self, n_fits: int = 1) -> int:
        """Return the task count per fit when ``n_fits`` fits share the cluster's cores."""
        return fit_partitions(self.n_rows, self._cores_per_fit(n_fits))

    def _cores_per_fit(self, n_fits: int) -> int:
        return math.ceil(self.spark.sparkContext.defaultParallelism / n_fits)

    def spread(self) -> DataFrame:
        """Return the vectors for a non-randomized fit, shuffling only if most cores would idle."""
        n_tasks = self.n_tasks()
        if 2 * self.vectors.rdd.getNumPartitions() < n_tasks:
            return self.vectors.repartition(n_tasks, "row_hash")
        return self.vectors.coalesce(n_tasks)

    def pinned(self, n_fits: int = 1, trees_per_pass: int = 1) -> Self:
        """Return this set with its vectors partitioned and sorted by row hash in shared storage.

        Spark ML's trees generate random numbers per partition, so a seed alone does not make
        training reproducible. Pinning gives deterministic, balanced partitions for the same rows
        and cluster size, regardless of input order or executor loss. Trainers pin a set
        automatically; call this first to reuse the materialized result across fits.
        """
        if self.is_pinned:
            return self
        n_concurrent = max_concurrent_fits(
            self.spark, self.tree_bytes(trees_per_pass), n_fits
        )
        n_cores = self._cores_per_fit(n_concurrent)
        n_tasks = tree_partitions(
            self.n_rows, len(self.features), n_cores, trees_per_pass
        )
        partitioned_df = self.vectors.repartition(n_tasks, "row_hash")
        sorted_df = materialize(partitioned_df.sortWithinPartitions("row_hash"))
        return replace(self, vectors=sorted_df, is_pinned=True)

    def fold_sizes(self) -> list[int]:
        """Return the row count of each fold. Raise ``InputError`` if any fold is empty."""
        fold_counts = dict(self.samples.groupBy("fold_no").count().collect())
        if len(fold_counts) < NUM_FOLDS:
            raise InputError(
                f"{self.n_rows} training rows do not fill {NUM_FOLDS} folds"
            )
        return [fold_counts[fold_no] for fold_no in range(NUM_FOLDS)]

    def without_fold(self, fold_no: int) -> Self:
        """Return a copy that excludes the given fold."""
        is_train_fold = col("fold_no") != fold_no
        return replace(
            self,
            samples=self.samples.filter(is_train_fold),
            vectors=self.vectors.filter(is_train_fold),
        )

    def fingerprint(self) -> int:
        """Return an order-independent hash of all rows and their fold assignments."""
        return self.vectors.agg(bit_xor("row_hash")).first()[0]
