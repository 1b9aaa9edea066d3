"""Fixed-width text: cut each line into named, stripped fields with Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (carriage returns, tabs, no-break spaces, ...).
# Spark's trim() removes only the space character.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def cut_field(line: Column, start: int, end: int) -> Column:
    """Characters ``[start, end)`` of ``line`` (zero-based), stripped; empty becomes NULL.

    A line shorter than ``start`` gives an empty field, as slicing does.
    """
    return F.nullif(strip_whitespace(F.substring(line, start + 1, end - start)), F.lit(""))


def number_or_null(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, otherwise NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def cut_fixed_width(
    df: DataFrame,
    layout: Iterable[tuple[str, int, int]],
    line_col: str = "line",
    numeric: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """One output row per input line, with a column per ``(name, start, end)`` field.

    Fields named in ``numeric`` become doubles (NULL when not a number). Columns named
    in ``keep`` are carried through unchanged.
    """
    numeric = set(numeric)
    line = F.col(line_col)
    fields = []
    for name, start, end in layout:
        text = cut_field(line, start, end)
        fields.append((number_or_null(text) if name in numeric else text).alias(name))
    return df.select(*fields, *keep)


def read_fixed_width(
    spark, path: str, layout: Iterable[tuple[str, int, int]], numeric: Iterable[str] = ()
) -> DataFrame:
    """Read text files at ``path`` and cut every line, blank ones included, by ``layout``."""
    return cut_fixed_width(spark.read.text(path), layout, line_col="value", numeric=numeric)
