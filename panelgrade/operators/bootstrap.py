"""Bootstrap confidence intervals for the weighted F1 of logged runs.

F1 depends only on the confusion matrix, and sampling rows with replacement is a multinomial draw
over its cells. Each run is therefore aggregated to its confusion matrix first, which makes the
resampling cost independent of the row count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, collect_list, sort_array

from panelgrade.functions.samples import SEED

RESAMPLES = 500
CONFIDENCE = 0.95

# Number of runs whose resamples are scored in one chunk, using a few megabytes of memory.
RUNS_PER_STEP = 32


def f1_intervals(
    outcomes_df: DataFrame,
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute n_rows, f1, f1_low and f1_high for each run in ``runs.logged_outcomes``.

    Results are reproducible: resampling depends only on the seed, run ID and confusion matrix.
    """
    # Fix the partition count: Spark sizes partitions by bytes, which does not reflect the CPU cost.
    n_partitions = int(
        outcomes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cell = array("label_index", "predicted_index", F.sum("n_rows"))
    return (
        outcomes_df.groupBy("run_id", "label_index", "predicted_index")
        .agg(cell.alias("cell"), F.sum("n_rows").alias("n_rows"))
        .repartition(n_partitions, "run_id")
        .groupBy("run_id")
        .agg(
            sort_array(collect_list("cell")).alias("cells"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumn("interval", _bootstrap_interval(confidence, resamples, seed))
        .select("run_id", "n_rows", "interval.*")
    )


def _bootstrap_interval(confidence: float, resamples: int, seed: int) -> Column:
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample_counts(run_id: int, counts: np.ndarray) -> np.ndarray:
        """Return the observed counts followed by one row per resample, with a column per cell."""
        rng = np.random.default_rng([seed, run_id % 2**64])
        n_rows = counts.sum()
        return np.vstack([counts, rng.multinomial(n_rows, counts / n_rows, resamples)])

    def sum_by_group(
        values: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the columns of ``values`` by group."""
        flat_indices = np.arange(len(values))[:, None] * n_groups + group_ids
        sums = np.bincount(flat_indices.ravel(), values.ravel(), len(values) * n_groups)
        return sums.reshape(-1, n_groups)

    def bootstrap_runs(run_ids: pa.Array, cells: pa.Array) -> pa.Array:
        n_cells = cells.value_lengths().to_numpy()
        y_true, y_pred, counts = cells.flatten().flatten().to_numpy().reshape(-1, 3).T
        counts_by_run = np.split(counts, np.cumsum(n_cells)[:-1])
        draws = np.hstack(
            list(map(resample_counts, run_ids.to_pylist(), counts_by_run))
        )

        cell_to_run = np.repeat(np.arange(len(cells)), n_cells)
        run_class_pairs = [np.tile(cell_to_run, 2), np.append(y_true, y_pred)]
        (class_to_run, _), class_ids = np.unique(
            run_class_pairs, axis=1, return_inverse=True
        )
        true_ids, pred_ids = class_ids.reshape(2, -1)
        support = sum_by_group(draws, true_ids, len(class_to_run))
        f1_denominator = support + sum_by_group(draws, pred_ids, len(class_to_run))
        tp = sum_by_group(
            draws[:, y_true == y_pred], true_ids[y_true == y_pred], len(class_to_run)
        )
        weighted_f1 = support * (2 * tp / np.maximum(f1_denominator, 1))
        f1 = sum_by_group(weighted_f1, class_to_run, len(cells)) / np.bincount(
            cell_to_run, counts
        )
        low, high = np.quantile(f1[1:], quantile_levels, axis=0)
        return pa.StructArray.from_arrays(
            [f1[0], low, high], ["f1", "f1_low", "f1_high"]
        )

    def bootstrap_batch(run_ids: pa.Array, cells: pa.Array) -> pa.Array:
        chunks = (
            slice(i, i + RUNS_PER_STEP) for i in range(0, len(cells), RUNS_PER_STEP)
        )
        return pa.concat_arrays(
            [bootstrap_runs(run_ids[chunk], cells[chunk]) for chunk in chunks]
        )

    return arrow_udf(bootstrap_batch, "f1 double, f1_low double, f1_high double")(
        "run_id", "cells"
    )
