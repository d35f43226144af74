"""String and number parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(col: Column) -> Column:
    """Numeric text as a double; null for null, empty or non-numeric text.

    A plain cast also takes type suffixes and names such as ``1d`` or ``NaN``,
    so the text is checked first.
    """
    return F.when(col.rlike(NUMBER), col.try_cast("double"))


def clean_label(col: Column) -> Column:
    """Trim surrounding white space (any Unicode space, including no-break and
    ideographic spaces) and lower-case, e.g. ' Member' -> 'member'."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def empty_to_null(col: Column) -> Column:
    """An empty string becomes null; other values pass through."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def decimal_label(col: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value,
    with at least one fractional digit: 0.0, 9.5, 10.0.

    Spark writes very small and very large doubles in scientific notation
    (1.0E-4); those are re-expanded through an exact decimal of the same
    digits, trailing zeros dropped.
    """
    text = col.cast("string")
    expanded = F.regexp_replace(text.cast("decimal(38,18)").cast("string"), r"0+$", "")
    expanded = F.when(expanded.endswith("."), F.concat(expanded, F.lit("0"))).otherwise(expanded)
    sci = text.contains("E") & ~F.isnan(col) & (F.abs(col) < 1e20)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(sci, expanded).otherwise(text)
