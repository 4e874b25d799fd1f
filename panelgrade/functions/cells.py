"""Expressions for parsing headers, cells and numbers in delimited files.

All patterns use possessive quantifiers, so matching takes linear time and constant stack space
on lines of any length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from panelgrade.functions.samples import is_finite

SEPARATORS = (";", ",")

# Column types from narrowest to widest; each accepts all values of the preceding types.
CELL_TYPES = ("int", "bigint", "double", "string")

_HEADER_NOISE = '"\r\ufeff'
_INTEGER = r"[+-]?+[0-9]++"
_PLAIN_NUMBER = r"\d++\.?+\d*+"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMERIC_CELL = rf' *+(?:{_NUMBER}|NaN|"(?:{_NUMBER}|NaN)?+")?+ *+'


def _per_separator(sep: Column, build_expr: Callable[[str], Column]) -> Column:
    """Build one expression per supported separator, so each pattern is compiled only once."""
    return coalesce(*(when(sep == delim, build_expr(delim)) for delim in SEPARATORS))


def header_names(header: Column, sep: Column) -> Column:
    """Split a header line into names without quotes, byte-order marks, CRs or padding."""
    cleaned = translate(header, _HEADER_NOISE, "")
    return transform(split(cleaned, sep), lambda name: trim(name))


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces, ignoring a trailing CR."""
    return ltrim(line).isin("", "\r")


def split_cells(line: Column, sep: Column) -> Column:
    """Split a line on separators outside double quotes. An unclosed quote extends to the end."""
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)

    def split_quoted(delim: str) -> Column:
        cell_pattern = rf'{delim}((?:[^"{delim}]++|"[^"]*+"?+)*+)'
        return regexp_extract_all(concat(lit(delim), text), lit(cell_pattern))

    return when(line.contains('"'), _per_separator(sep, split_quoted)).otherwise(
        split(text, sep)
    )


def cell_text(cell: Column) -> Column:
    """Trim a cell, then strip one pair of enclosing quotes."""
    text = trim(cell)
    is_quoted = text.startswith('"') & text.endswith('"') & (length(text) > 1)
    return when(is_quoted, substring(text, 2, length(text) - 2)).otherwise(text)


def cell_number(cell: Column) -> Column:
    """Parse a cell as a double, or null if non-numeric. Large values may overflow to infinity."""
    text = cell_text(cell)
    return when(text.rlike(rf"\A{_NUMBER}\z"), text.try_cast("double"))


def fits_int(value: Column) -> Column:
    """Return true if the value is within the signed 32-bit range."""
    return value.between(-(2**31), 2**31 - 1)


def cell_type_rank(text: Column) -> Column:
    """Return the ``CELL_TYPES`` index of a cell's narrowest type, or null for an empty cell."""
    is_short_decimal = text.rlike(r"\A\d{1,9}+\.\d*+\z")
    int_value = when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))
    is_number = text.rlike(rf"\A{_NUMBER}\z") & is_finite(text.try_cast("double"))
    return (
        when(text == "", None)
        .when(is_short_decimal, CELL_TYPES.index("double"))
        .when(fits_int(int_value), CELL_TYPES.index("int"))
        .when(int_value.isNotNull(), CELL_TYPES.index("bigint"))
        .when(is_number | (text == "NaN"), CELL_TYPES.index("double"))
        .otherwise(CELL_TYPES.index("string"))
    )


def cell_values(line: Column, sep: Column) -> Column:
    """Parse a line into doubles, with NaN for missing cells; null if any cell is non-numeric.

    Numeric lines have no quoted separators, so one regex match and a plain split replace a
    quote-aware split and per-cell matching. Most lines contain plain numbers and need no cleaning.
    """

    def parse(delim: str) -> Column:
        is_plain = line.rlike(rf"\A{_PLAIN_NUMBER}(?:{delim}{_PLAIN_NUMBER})*+\r?\z")
        is_numeric = line.rlike(rf"\A{_NUMERIC_CELL}(?:{delim}{_NUMERIC_CELL})*+\r?\z")
        text = concat(lit(delim), line, lit(delim))
        for char in '" \r':
            text = replace(text, lit(char))
        # Adjacent empty cells share a separator, so one pass fills only every other one.
        for _ in range(2):
            text = replace(text, lit(delim * 2), lit(f"{delim}NaN{delim}"))
        return split(
            when(is_plain, line).when(is_numeric, btrim(text, lit(delim))), delim
        )

    return _per_separator(sep, parse).cast("array<double>")
