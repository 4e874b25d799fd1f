"""Parse delimited files using their header columns instead of the declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    rint,
    size,
    transform,
    when,
)

from panelgrade.functions import cells
from panelgrade.functions.samples import is_complete, is_finite, feature_aliases
from panelgrade.operators.headers import CLASS_HEADERS
from panelgrade.operators.joins import join_lookup
from panelgrade.schema import LINE_KEY
from panelgrade.session import materialize, stage_table
from panelgrade.sources.delimited import DelimitedFileSet


@dataclass(frozen=True)
class NumericCells:
    """Delimited files parsed once into numeric arrays for reuse across models.

    Attributes:
        files: file_id, file_path, file_role, the header ``names``, and ``refusal`` (the rejection
            reason, or null).
        lines: file_id, line_no, line_text and ``values`` for each non-blank line. A value is finite
            only if its cell is numeric. ``values`` is null if the file is rejected or the line's
            cell count does not match the header.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def parse(cls, file_set: DelimitedFileSet) -> Self:
        names = col("names")
        line = col("line_text")
        sep = col("sep")
        has_duplicates = size(array_distinct(names)) < size(names)
        rejection_reason = when(names.isNull(), "empty").when(
            has_duplicates, "repeated_column"
        )
        files_df = file_set.files.withColumn(
            "names", cells.header_names(col("header_line"), sep)
        )
        files_df = materialize(
            files_df.withColumn("refusal", rejection_reason).drop("header_line")
        )

        n_columns = when(col("refusal").isNull(), size(names)).alias("width")
        fallback_values = transform(cells.split_cells(line, sep), cells.cell_number)
        lines_df = (
            join_lookup(
                file_set.lines,
                files_df.select("file_id", "sep", n_columns),
                ["file_id"],
            )
            .filter(~cells.is_blank(line))
            .withColumn(
                "values", coalesce(cells.cell_values(line, sep), fallback_values)
            )
            .withColumn("values", when(size("values") == col("width"), col("values")))
        )
        return cls(
            files_df, stage_table(lines_df.select(*LINE_KEY, "line_text", "values"))
        )

    def training_columns(self) -> DataFrame:
        """Return each labeled training file's columns with ``use``: feature, class or no_number."""
        labeled_df = self.files.filter(
            "file_role = 'train' AND refusal IS NULL"
        ).filter(array_contains("names", "quality"))
        numeric_counts_df = (
            join_lookup(
                self.lines, labeled_df.select("file_id"), ["file_id"], "left_semi"
            )
            .select("file_id", posexplode("values").alias("column_no", "value"))
            .filter(is_finite(col("value")))
            .groupBy("file_id", "column_no")
            .agg(count("*").alias("n_numbers"))
        )
        column_role = (
            when(col("column_name").isin(*CLASS_HEADERS), "class")
            .when(col("n_numbers") > 0, "feature")
            .otherwise("no_number")
        )
        return (
            labeled_df.select(
                "file_id", posexplode("names").alias("column_no", "column_name")
            )
            .join(numeric_counts_df, ["file_id", "column_no"], "left")
            .select("file_id", "column_no", "column_name", column_role.alias("use"))
        )

    def statuses(self, features: Sequence[str]) -> DataFrame:
        """Validate each file against ``features``, adding a status: 'ok' or a rejection reason."""
        has_missing_feature = size(array_except(lit(list(features)), "names")) > 0
        status = coalesce(
            "refusal", when(has_missing_feature, "missing_feature"), lit("ok")
        )
        return self.files.withColumn("status", status)

    def samples(self, features: Sequence[str]) -> DataFrame:
        """Extract samples from the files that have all ``features``, resolving columns by name.

        Returns file_id, line_no, line_text, the features named by ``feature_aliases``, quality if
        it is a whole number within int range, and a ``reason`` if the line cannot be scored.
        """
        headers = lit([*features, "quality"])
        aliases = feature_aliases(features)
        indices = transform(
            headers, lambda name: (array_position("names", name) - 1).cast("int")
        )
        valid_df = self.statuses(features).filter("status = 'ok'")
        lines_df = join_lookup(
            self.lines, valid_df.select("file_id", indices.alias("at")), ["file_id"]
        )
        *values, grade = (
            expr(f"get(values, at[{i}])") for i in range(len(features) + 1)
        )
        quality = when(
            (grade == rint(grade)) & cells.fits_int(grade), grade.cast("int")
        )
        is_incomplete = ~is_complete(aliases)
        reason = when(isnull("values"), "malformed").when(
            is_incomplete, "missing_feature"
        )
        return lines_df.withColumns(dict(zip(aliases, values, strict=True))).select(
            *LINE_KEY,
            "line_text",
            *aliases,
            quality.alias("quality"),
            reason.alias("reason"),
        )
