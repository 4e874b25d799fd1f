"""Distributed prefix sums over groups that are too large for one task.

A window function shuffles an entire group to one task. To avoid this, rows are range-partitioned
into slices of roughly equal size. Windows then run within each slice and over the slice totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from panelgrade.session import materialize

SLICE = "_slice"


def with_slices(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and add a ``SLICE`` partition ID, non-decreasing in each group's ``order``.

    Partition boundaries are sampled, so materialize the result if it is read more than once.
    """
    return df.repartitionByRange(*group_cols, *order).withColumn(
        SLICE, spark_partition_id()
    )


def sum_before(
    value: Column | str, group_cols: Sequence[str], order: Sequence[Column | str]
) -> Column:
    """Return the exclusive prefix sum of ``value`` over a window. Use only for small groups."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` as ``output_col``, for groups of any size.

    ``order`` must have no ties. A ``value`` of 1 produces zero-based row numbers.
    """
    partitioned_df = materialize(with_slices(df, group_cols, order))
    slice_key = [*group_cols, SLICE]
    offsets_df = (
        partitioned_df.groupBy(*slice_key)
        .agg(F.sum(value).alias("_total"))
        .select(*slice_key, sum_before("_total", group_cols, [SLICE]).alias("_offset"))
    )
    prefix_sum = col("_offset") + sum_before(value, slice_key, order)
    return partitioned_df.join(offsets_df, slice_key).select(
        *df.columns, prefix_sum.alias(output_col)
    )
