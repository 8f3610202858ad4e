"""String expressions: white-space trimming and ticker normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters stripped from both ends of symbols: space, tab,
# line feed, carriage return, vertical tab and form feed (Python's str.strip
# set for ASCII text). Spark's plain trim() removes spaces only.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def dotted_to_dashed(col: Column | str) -> Column:
    """Rewrite share-class tickers such as ``ABC.B`` to ``ABC-B``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, ".", "-")


def upper_unicode(col: Column | str) -> Column:
    """Upper-case by full Unicode rules (``ß`` becomes ``SS``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)
