"""Read delimited files into two DataFrames: one row per file, and one row per numbered line.

Spark's CSV reader applies one header and separator to all files in a scan and cannot report the
line number of a malformed record. Source files vary in column order and contain malformed data, so
they are read as text and parsed by ``operators.records``, each using its own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    xxhash64,
)

from panelgrade.errors import InputError
from panelgrade.functions.cells import SEPARATORS
from panelgrade.operators.joins import join_lookup
from panelgrade.operators.ordering import sum_before
from panelgrade.session import materialize, stage_table
from panelgrade.sources.inputs import (
    escape_glob,
    read_table,
    create_small_df,
    repartition_if_needed,
)

ROLES = ("train", "validate", "test")

# Detect the separator per file: a semicolon if the header contains one, otherwise a comma.
AUTO_SEPARATOR = "auto"
SEPARATOR_CHOICES = (*SEPARATORS, AUTO_SEPARATOR)


@dataclass(frozen=True)
class DelimitedFileSet:
    """A set of delimited files.

    Attributes:
        files: file_id, file_path, file_role, sep and header_line (null for an empty file).
        lines: file_id, line_no (starting at 2) and line_text.
        with_unlisted: whether orphan lines, whose file is not in ``files``, are included and
            rejected (True) or ignored (False).
    """

    files: DataFrame
    lines: DataFrame
    with_unlisted: bool = True

    def only(self, *roles: str, sep: str | None = None) -> Self:
        """Filter the files by role and, optionally, by separator."""
        files = self.files.filter(col("file_role").isin(*roles))
        if sep is not None:
            files = files.filter(col("sep") == sep)
        return replace(self, files=files, with_unlisted=False)

    def without(self, excluded_files: DataFrame) -> Self:
        """Exclude the files whose file_id is in ``excluded_files``."""
        files = self.files.join(excluded_files, "file_id", "left_anti")
        return replace(self, files=files, with_unlisted=False)

    def union(self, other: Self) -> Self:
        """Return the union of two file sets, which must be disjoint."""
        return replace(
            self,
            files=self.files.unionByName(other.files),
            lines=self.lines.unionByName(other.lines),
            with_unlisted=self.with_unlisted and other.with_unlisted,
        )


def read_landed_file_set(spark: SparkSession, data_dir: str) -> DelimitedFileSet:
    """Read a file set from the csv_files and csv_lines landing tables."""
    lines = repartition_if_needed(read_table(spark, data_dir, "csv_lines"))
    return DelimitedFileSet(read_table(spark, data_dir, "csv_files"), lines)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted URIs of the files at ``path`` (a file, directory or glob pattern)."""
    try:
        return sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error


def compute_file_id(uri: Column, role: str) -> Column:
    """Hash the role and URI into an id that is stable across runs. A file may have many roles."""
    return xxhash64(lit(role), regexp_replace(uri, ":///", ":/"))


def read_file_set(
    spark: SparkSession, path: str, role: str, sep: str
) -> DelimitedFileSet:
    """Read the UTF-8 files at ``path`` (a file, directory or glob pattern)."""
    return read_files(spark, list_files(spark, path), role, sep)


def read_files(
    spark: SparkSession, uris: Sequence[str], role: str, sep: str
) -> DelimitedFileSet:
    """Read the given files. A large file is split across tasks like any other text file."""
    if sep not in SEPARATOR_CHOICES or role not in ROLES:
        raise InputError(
            f"need a separator of {SEPARATOR_CHOICES} and a role of {ROLES}"
        )
    lines = _read_numbered_lines(spark, uris, role)
    headers = lines.filter((col("block") == 0) & (col("line_no") == 1)).select(
        "file_id", col("line_text").alias("header_line")
    )
    file_metadata = create_small_df(
        spark, [(uri,) for uri in uris], "file_path string"
    ).select(
        compute_file_id(col("file_path"), role).alias("file_id"),
        "file_path",
        lit(role).alias("file_role"),
        lit(sep).alias("sep"),
    )
    files = file_metadata.join(headers, "file_id", "left")
    if sep == AUTO_SEPARATOR:
        files = files.withColumn(
            "sep", expr("if(contains(header_line, ';'), ';', ',')")
        )
    return DelimitedFileSet(
        materialize(files), lines.filter(col("line_no") > 1).drop("block")
    )


def _read_numbered_lines(
    spark: SparkSession, uris: Sequence[str], role: str
) -> DataFrame:
    """Read each file's lines and number them from 1 without shuffling them.

    A line's number is its position in its block plus the line counts of the file's earlier blocks.
    The text is staged because Spark may split files differently on a rescan after executor loss.
    """
    paths = [escape_glob(unquote(uri)) for uri in uris]
    raw_lines = stage_table(
        spark.read.text(paths, lineSep="\n").select(
            compute_file_id(col("_metadata.file_path"), role).alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    lines_before = sum_before("n_lines", ["file_id"], ["block"])
    line_offsets = materialize(
        raw_lines.groupBy("file_id", "block")
        .agg(F.min("place").alias("first_place"), count("*").alias("n_lines"))
        .select(
            "file_id", "block", (lines_before + 1 - col("first_place")).alias("shift")
        )
    )
    return join_lookup(raw_lines, line_offsets, ["file_id", "block"]).select(
        "file_id", "block", (col("place") + col("shift")).alias("line_no"), "line_text"
    )
