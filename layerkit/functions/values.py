"""Expressions over loosely typed values from JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of infinity that are nulled before typing, exactly as written.
INFINITY_SPELLINGS = ["Infinity", "-Infinity", "inf", "-inf"]

# A value counts as numeric text when it is an optional sign, digits, an
# optional fraction and an optional exponent ("007" counts, "NaN" does not).
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def scrub_infinity_text(col: Column) -> Column:
    """NULL for infinity spellings; other text, ``INF`` and ``NaN`` unchanged."""
    return F.when(col.isin(INFINITY_SPELLINGS), F.lit(None).cast("string")).otherwise(col)


def is_numeric_text(col: Column) -> Column:
    """Whether a text value parses as a number by the shared rule."""
    return col.rlike(NUMERIC_TEXT)
