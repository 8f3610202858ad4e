"""Key derivation: zero-padded codes and row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_code(col: Column | str, width: int = 4) -> Column:
    """Write an integer code in decimal, zero-padded to at least ``width``.

    Spark's ``lpad`` truncates longer values (``12345`` would become
    ``1234``); here the width is a minimum, so long codes are kept whole.
    The sign is dropped and NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.abs(c.cast("bigint")).cast("string")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def record_hash(*cols: Column | str, sep: str = "||") -> Column:
    """Lower-case hex SHA-256 of the columns joined by ``sep``.

    NULL values are skipped together with their separator (``concat_ws``
    semantics), so ``(a, NULL, b)`` and ``(a, b, NULL)`` hash alike; all
    NULL hashes the empty string.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
