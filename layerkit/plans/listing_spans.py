"""Distinct listed symbols over any span of file dates, from one stored summary per exchange and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.operators import sinks
from layerkit.sources.tables import path_exists, read_table
from layerkit.workspace import new_run_dir

# 2**14 registers: a relative standard error of about 0.8 %, so 5 % is more than six deviations away.
SKETCH_BITS = 14


def summarise_new_dates(listings: DataFrame, path: str) -> None:
    """Store a distinct-count sketch for each exchange and file date that ``path`` lacks.

    Only rows of new dates are read: the dates are known from the stored folder, and
    the filter on them reaches the scan. Sketches merge before the shuffle.
    """
    spark = listings.sparkSession
    if path_exists(spark, path):
        # One value per stored file date.
        known = [r.file_date for r in spark.read.parquet(path).select("file_date").distinct().collect()]
        listings = listings.filter(~F.col("file_date").isin(known))
    symbol = F.nullif(strip_ws("symbol"), F.lit(""))
    sketches = listings.groupBy("exchange", "file_date").agg(F.hll_sketch_agg(symbol, SKETCH_BITS).alias("symbols"))
    sinks.rebalanced(sketches, "file_date").write.mode("append").parquet(path)


def span_distincts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct symbols for every exchange and pair of its file dates, both included.

    For each first date the sketches of the following dates are merged one after the
    other, so a span costs one merge, however long it is.
    """
    first = summaries.select("exchange", F.col("file_date").alias("first_date"))
    spans = first.join(summaries.withColumnRenamed("file_date", "last_date"), "exchange").filter("first_date <= last_date")
    so_far = Window.partitionBy("exchange", "first_date").orderBy("last_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("exchange", "first_date", "last_date",
                        F.hll_sketch_estimate(F.hll_union_agg("symbols").over(so_far)).cast("double").alias("symbols"))


def listing_span_distincts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Estimate how many different symbols each exchange listed over any span of file dates.

    With the ``state_dir`` of an earlier run, only new file dates are read.
    """
    path = f"{state_dir or new_run_dir(spark, 'listing_span_distincts')}/listing_symbols"
    summarise_new_dates(read_table(spark, base_dir, "screener_rows"), path)
    return span_distincts(spark.read.parquet(path))
