"""Batch and streaming readers for the Parquet input tables.

A table ``name`` is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory.
"""

import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelgrade.schema import TABLE_SCHEMAS

NO_FILE_AGE_LIMIT = "36500d"

# A smaller factor is not worth a shuffle, and a larger one would produce tiny files.
MIN_REPARTITION_FACTOR = 4
MAX_REPARTITION_FACTOR = 32


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: str | StructType, *paths: str
) -> DataFrame:
    """Read zero or more Parquet directories with an explicit schema."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    The training and validation sets declare none, so that a missing column is detected instead of
    being read as nulls.
    """
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Files copied in with an old modification time must still be processed.
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
        # The file source only accepts a single file if its path is a glob pattern.
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has so few partitions that most cores would be idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if not 0 < n_partitions * MIN_REPARTITION_FACTOR <= n_cores:
        return df
    return df.repartition(min(n_partitions * MAX_REPARTITION_FACTOR, n_cores))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
