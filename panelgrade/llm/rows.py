"""Compute per-document decisions on narrow metadata rows and join them back to the documents.

An operator scans the texts once and shuffles only a key and a few metrics per row. Ids may be null
or duplicated, so the key also includes a hash of the whole row. The documents are then read a
second time, and both reads must return the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from panelgrade.functions.samples import quote_column_name
from panelgrade.operators.joins import MAX_BROADCAST_ROWS, hot_key_filter
from panelgrade.session import materialize, stage_table

ROW_KEY = "row_key"


def row_key(docs: DataFrame, id_column: str) -> Column:
    """Build a non-null join key shared only by identical rows. It sorts by id, nulls last."""
    hash_inputs = []
    for name, dtype in docs.dtypes:
        value = col(quote_column_name(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    doc_id = col(id_column)
    fields = (
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(*hash_inputs).alias("hash"),
    )
    return struct(*fields).alias(ROW_KEY)


def stage_row_metadata(
    docs: DataFrame, id_column: str, *metadata_columns: Column
) -> DataFrame:
    """Stage each row's key, ``metadata_columns`` and a ``row_no`` that distinguishes duplicates."""
    metadata = docs.select(row_key(docs, id_column), *metadata_columns)
    return stage_table(metadata.withColumn("row_no", monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small. Expects staged, fixed-width rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def apply_decisions(
    docs: DataFrame,
    id_column: str,
    decisions: DataFrame,
    copies: Column,
    added_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each row of ``docs`` ``copies`` times, with the ``added_columns`` of its decision.

    ``decisions`` has one row, with its ``ROW_KEY``, for every row of ``docs``. Added columns
    replace columns of the same name; all other columns are preserved, regardless of name.
    """
    decisions = stage_table(
        decisions.select(ROW_KEY, copies.cast("int").alias("copies"), *added_columns)
    )
    keep_decisions = decisions.filter(col("copies") > 0)
    rows = docs.select(row_key(docs, id_column), struct("*").alias("row"))
    if decisions.groupBy(ROW_KEY).count().filter(col("count") > 1).isEmpty():
        joined = rows.join(broadcast_if_small(keep_decisions), ROW_KEY)
    else:
        joined = _join_with_skew_handling(
            rows.dropDuplicates([ROW_KEY]), keep_decisions
        )
    replicated = joined.withColumn("copies", explode(sequence(lit(1), "copies")))
    original_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return replicated.select(*original_columns, *added_columns)


def _join_with_skew_handling(
    distinct_rows: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Join hot keys separately, since Spark cannot split a skewed join after an aggregation."""
    is_hot = hot_key_filter(decisions, [ROW_KEY])
    if is_hot is None:
        return distinct_rows.join(decisions, ROW_KEY)
    hot_rows = materialize(distinct_rows.filter(is_hot)).join(
        decisions.filter(is_hot), ROW_KEY
    )
    return distinct_rows.join(decisions.filter(~is_hot), ROW_KEY).unionByName(hot_rows)
