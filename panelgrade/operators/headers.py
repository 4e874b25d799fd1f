"""Header validation and column type inference for delimited files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from panelgrade.functions import cells
from panelgrade.operators.joins import join_lookup
from panelgrade.schema import FEATURE_HEADERS
from panelgrade.sources.delimited import DelimitedFileSet

GRADED_ROLES = ("train", "validate")

# Header names in the column order of the typed sample schema.
SAMPLE_HEADERS = [*FEATURE_HEADERS.values(), "quality"]

# Columns that hold the class label or its index and are never used as features.
CLASS_HEADERS = ("quality", "label")


def _parse_header_names() -> Column:
    return cells.header_names(col("header_line"), col("sep"))


def file_layouts(files_df: DataFrame) -> DataFrame:
    """Validate each file's header against the declared schema.

    Adds n_columns, status ('ok' or the first validation failure), is_standard (whether the file's
    lines can be parsed) and positions (the column index of each of ``SAMPLE_HEADERS``, or -1 if
    missing).
    """
    names = col("names")
    has_wrong_sep = (size(names) == 1) & get(names, 0).rlike(
        f"[{''.join(cells.SEPARATORS)}]"
    )
    missing_features = array_except(lit(list(FEATURE_HEADERS.values())), names)
    extra_columns = array_except(names, lit(SAMPLE_HEADERS))
    lacks_quality = col("file_role").isin(*GRADED_ROLES) & ~array_contains(
        names, "quality"
    )
    status = (
        when(names.isNull(), "empty")
        .when(has_wrong_sep, "wrong_separator")
        .when(size(array_distinct(names)) < size(names), "repeated_column")
        .when(size(missing_features) > 0, "missing_feature")
        .when(size(extra_columns) > 0, "extra_column")
        .when(lacks_quality, "missing_quality")
        .otherwise("ok")
    )
    positions = transform(
        lit(SAMPLE_HEADERS), lambda name: (array_position(names, name) - 1).cast("int")
    )
    return (
        files_df.withColumn("names", _parse_header_names())
        .select(
            *files_df.columns,
            coalesce(array_size(names), lit(0)).alias("n_columns"),
            status.alias("status"),
            positions.alias("positions"),
        )
        .withColumn("is_standard", col("status").isin("ok", "missing_quality"))
    )


def header_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per file and column, with file_id, column_no, column_name and feature_no."""
    names = col("names")
    class_positions = array_compact(
        transform(names, lambda name, pos: when(name.isin(*CLASS_HEADERS), pos))
    )
    columns_df = files_df.select(
        "file_id", _parse_header_names().alias("names")
    ).select(
        "file_id",
        class_positions.alias("class_positions"),
        posexplode(names).alias("column_no", "column_name"),
    )
    offset = size(F.filter("class_positions", lambda pos: pos < col("column_no")))
    feature_no = when(
        ~col("column_name").isin(*CLASS_HEADERS), col("column_no") - offset
    )
    return columns_df.select(
        "file_id", "column_no", "column_name", feature_no.alias("feature_no")
    )


def check_files(file_set: DelimitedFileSet) -> DataFrame:
    """Return each file's validation status, column count and non-blank line count."""
    line_counts_df = (
        file_set.lines.filter(~cells.is_blank(col("line_text")))
        .groupBy("file_id")
        .agg(count("*").alias("n_lines"))
    )
    return (
        file_layouts(file_set.files)
        .join(line_counts_df, "file_id", "left")
        .fillna(0, "n_lines")
        .select("file_id", "file_role", "n_columns", "n_lines", "status")
    )


def infer_types(file_set: DelimitedFileSet) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, in one pass over all files.

    Lines whose cell count does not match the header are ignored.
    """
    headers_df = file_set.files.select(
        "file_id", "sep", array_size(_parse_header_names()).alias("n_columns")
    )
    parsed_df = (
        join_lookup(file_set.lines, headers_df, ["file_id"])
        .filter(~cells.is_blank(col("line_text")))
        .withColumn("cells", cells.split_cells(col("line_text"), col("sep")))
    )
    valid_cells = when(size("cells") == col("n_columns"), col("cells"))
    column_stats_df = (
        parsed_df.select("file_id", posexplode(valid_cells).alias("column_no", "cell"))
        .withColumn("text", cells.cell_text(col("cell")))
        .withColumn("rank", cells.cell_type_rank(col("text")))
        .groupBy("file_id", "column_no")
        .agg(count("rank").alias("n_values"), F.max("rank").alias("rank"))
    )
    data_type = coalesce(get(lit(list(cells.CELL_TYPES)), col("rank")), lit("string"))
    return (
        header_columns(file_set.files)
        .join(column_stats_df, ["file_id", "column_no"], "left")
        .fillna(0, "n_values")
        .select(
            "file_id",
            "column_no",
            "column_name",
            "n_values",
            data_type.alias("inferred_type"),
        )
    )
