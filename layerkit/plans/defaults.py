"""Default run parameters of the jobs when called as ``job(spark, base_dir)``.

Jobs that model a scheduled run take their clock as a parameter; these are
the values used when the caller gives none. Instants are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Run date and time of history loads: the day after the data's time span.
RUN_DATE = dt.date(2026, 1, 1)
RUN_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)
# Cut-over instant splitting earlier batches from later ones.
SPLIT_TIME = dt.datetime(2025, 1, 1, tzinfo=UTC)
# Instant of point-in-time lookups.
AS_OF_TIME = dt.datetime(2025, 1, 1, tzinfo=UTC)
PREVIEW_ROWS = 20
TOP_K = 20
ID_START = 1000


def latest_value(df: DataFrame, col: str):
    """The largest value of a column (one scalar; ``None`` when empty)."""
    return df.agg(F.max(col)).first()[0]
