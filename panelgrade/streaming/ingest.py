"""Incrementally ingest delimited files into a typed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from panelgrade.operators import records
from panelgrade.schema import QUARANTINE_SCHEMA, RECORD_SCHEMA
from panelgrade.sources.delimited import DelimitedFileSet, read_files
from panelgrade.sources.inputs import (
    NO_FILE_AGE_LIMIT,
    read_table,
    repartition_if_needed,
)
from panelgrade.streaming.job import StreamJob, increment_counts

COUNTS_SCHEMA = (
    "file_id bigint, n_lines bigint, n_blank bigint, n_rejected bigint, n_incomplete bigint, "
    "n_ungraded bigint, n_graded bigint"
)

type BatchReader = Callable[[DataFrame], DelimitedFileSet]


class IngestJob(StreamJob):
    """Appends well-formed rows to ``records`` and malformed lines to ``quarantine``.

    Per-file line counts are maintained in ``counts``.

    ``batch_reader`` converts a micro-batch into files and lines. Use ``make_line_batch_reader``
    for a csv_lines stream and ``make_file_batch_reader`` for a ``watch_folder`` stream.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_reader: BatchReader):
        super().__init__(spark, folder)
        self._as_delivery = batch_reader
        self.records = self._table("records", RECORD_SCHEMA)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)
        self.counts = self._table("counts", COUNTS_SCHEMA, key=["file_id"])

    def read_batch(self, batch_df: DataFrame) -> DataFrame:
        return records.parse_lines(self._as_delivery(batch_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.append(records.typed_records(batch_df), batch_id)
        self.quarantine.append(records.unreadable_lines(batch_df), batch_id)
        increment_counts(self.counts, _count_lines(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def make_line_batch_reader(spark: SparkSession, data_dir: str) -> BatchReader:
    """Return a reader that pairs each micro-batch of lines with a fresh read of csv_files."""
    return lambda lines_df: DelimitedFileSet(
        read_table(spark, data_dir, "csv_files"), repartition_if_needed(lines_df)
    )


def make_file_batch_reader(spark: SparkSession, role: str, sep: str) -> BatchReader:
    """Return a reader that loads the files listed in each ``watch_folder`` micro-batch."""
    return lambda batch_df: read_files(
        spark, [uri for (uri,) in batch_df.collect()], role, sep
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Return a stream of new file paths. Files must be moved into the folder atomically."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", NO_FILE_AGE_LIMIT)
        .load(folder)
        .select("_metadata.file_path")
    )


def _count_lines(parsed_df: DataFrame) -> DataFrame:
    is_complete = ~records.has_reason("blank", *records.UNREADABLE, "missing_feature")
    return parsed_df.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        count_if(records.has_reason("blank")).alias("n_blank"),
        count_if(records.has_reason(*records.UNREADABLE)).alias("n_rejected"),
        count_if(records.has_reason("missing_feature")).alias("n_incomplete"),
        count_if(is_complete & col("quality").isNull()).alias("n_ungraded"),
        count_if(is_complete & col("quality").isNotNull()).alias("n_graded"),
    )
