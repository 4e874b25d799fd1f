"""Validate and load the delimited files landed in csv_files and csv_lines."""

from pyspark.sql import DataFrame, SparkSession

from panelgrade.jobs.load import load_files
from panelgrade.jobs.screening import read_quarantine, report_rejections
from panelgrade.operators import headers, records
from panelgrade.schema import FEATURES
from panelgrade.session import stage_table, make_work_path
from panelgrade.sources.delimited import DelimitedFileSet, read_landed_file_set
from panelgrade.sources.inputs import read_table


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalized column names and their feature indices."""
    return headers.header_columns(read_table(spark, data_dir, "csv_files"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to reveal schema drift or bad values that force a string type."""
    return headers.infer_types(read_landed_file_set(spark, data_dir))


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's columns against the declared schema and report any rejection reason."""
    return headers.check_files(read_landed_file_set(spark, data_dir))


def csv_load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into a single typed table and return it."""
    return load_files(
        read_landed_file_set(spark, data_dir), make_work_path(spark, "typed")
    ).rows()


def csv_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine and per-file report, and return each rejected line with its reason."""
    file_set = read_landed_file_set(spark, data_dir)
    output_dir = make_work_path(spark, "screening")
    report_rejections(file_set.files, _validate_lines(file_set), output_dir)
    return read_quarantine(spark, output_dir)


def csv_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status and blank, rejected and usable line counts for data producers."""
    file_set = read_landed_file_set(spark, data_dir)
    return records.file_report(file_set.files, _validate_lines(file_set))


def _validate_lines(file_set: DelimitedFileSet) -> DataFrame:
    return records.flag_unseen_classes(
        stage_table(records.parse_lines(file_set).drop(*FEATURES))
    )
