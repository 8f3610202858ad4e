"""Parse CSV files that landed as binary cells, one file per row.

A landing table keeps each file as ``content`` bytes. Parsing stays a set of
column expressions: decode the bytes, split the lines, ``posexplode`` them and
take each line apart with a regular expression. Every file is handled inside one task and
files spread over all executors, so nothing passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a landed country file, in header order.
COUNTRY_COLUMNS = ["country", "country_common", "iso2", "iso3", "iso_num"]

# A cell after its comma. Quoted cells may hold commas; "" stands for a quote; backslash is an ordinary character.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _cells(line: Column) -> Column:
    """The cells of one line, however many; quotes removed, an empty unquoted cell NULL."""
    def plain(cell: Column) -> Column:
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).when(cell != "", cell)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)), plain)


def csv_rows(
    files: DataFrame,
    columns: Sequence[str],
    content: str = "content",
    encoding: str = "ISO-8859-1",
    line_break: str = "\r\n",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per data line of every file, with ``columns`` as strings.

    The first line of a file is its header and cells are placed by header
    name. Cells are not trimmed; an empty cell is NULL; text such as ``NA``
    is kept. Columns named in ``keep`` are carried from the file row, and
    ``_header`` lists each file's header names for validation.
    """
    text = F.decode(F.col(content), encoding)
    with_header = files.select(
        *keep,
        F.split(text, re.escape(line_break)).alias("_lines"),
    ).select(
        *keep,
        _cells(F.element_at("_lines", 1)).alias("_header"),
        F.posexplode(F.slice("_lines", 2, 1 << 30)).alias("_line_no", "_line"),
    )
    data = with_header.filter(F.col("_line") != "")
    cells = _cells(F.col("_line"))
    out = [F.col(k) for k in keep]
    for name in columns:
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(cells, pos)).alias(name))
    return data.select(*out, F.col("_header"), (F.col("_line_no") + 2).alias("_line_no"))


def missing_header_columns(files: DataFrame, columns: Sequence[str], content: str = "content",
                           encoding: str = "ISO-8859-1", line_break: str = "\r\n") -> DataFrame:
    """Files whose header lacks a required column, with the missing names."""
    text = F.decode(F.col(content), encoding)
    first_line = F.substring_index(text, line_break, 1)
    header = _cells(first_line)
    missing = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~F.array_contains(header, c))
    return files.select("*", missing.alias("missing_columns")).filter(F.size("missing_columns") > 0)


def integer_or_null(col: Column | str) -> Column:
    """Cell text read as a 64-bit integer; NULL when empty or not an integer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))

