"""Landing objects and layer tables (bronze, silver, gold) on Parquet.

The write modes differ in what survives a rerun:

- :func:`append_table` adds rows, so a rerun duplicates them;
- :func:`overwrite_partitions` replaces only the partitions present in the
  new rows and keeps the others (a rerun changes nothing);
- :func:`replace_table` replaces the whole content and schema.

Tables are session-catalog Parquet tables at explicit locations. Without a
transactional table format there is no atomic commit, so history tables are
staged to a separate path first and then replace the table (one writer).
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerkit.functions.times import batch_date
from layerkit.operators.cleaning import require_columns
from layerkit.sources.tables import path_exists


class Lakehouse:
    """Layer namespaces (``<ns>_landing``, ``<ns>_bronze`` ...) under one root folder."""

    LAYERS = ("bronze", "silver", "gold")

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        for layer in self.LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                      f"LOCATION '{self.root}/{layer}'")

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def staged(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate result that several later steps read, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_by_date(rows: DataFrame, landing_root: str, ts: str = "ingested_time") -> DataFrame:
    """Land a batch as Parquet, one folder per landing-zone date; return what it landed.

    A rerun for a date replaces that date's folder. Only the folders written
    now are read back, however many earlier dates the landing zone holds.
    """
    seen = Observation()
    (rebalanced(rows.withColumn("batch_date", batch_date(ts)).observe(seen, F.collect_set("batch_date").alias("dates")),
                "batch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(landing_root))
    try:
        dates = sorted(seen.get["dates"])
    except Py4JJavaError:  # the planner saw that there are no rows and dropped the observation with them
        dates = []
    read = rows.sparkSession.read.schema(rows.schema).option("basePath", landing_root)
    return read.parquet(*[f"{landing_root}/batch_date={d}" for d in dates]) if dates else rows.limit(0)


# CSV as landed: header line, fields with a comma, quote or line break
# double-quoted with quotes doubled, NULL as an empty unquoted field, UTF-8.
# Timestamps keep microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                     "emptyValue": '""', "encoding": "UTF-8", "lineSep": "\n",
                     "timestampFormat": CSV_TIMESTAMP_FORMAT,
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
                    "encoding": "UTF-8", "mode": "FAILFAST", "timestampFormat": CSV_TIMESTAMP_FORMAT}


def land_csv(df: DataFrame, path: str) -> str:
    """Write header CSV files into ``path``, replacing an earlier landing there."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_landed_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def rebalanced(df: DataFrame, *partition_cols: str | None) -> DataFrame:
    """Bring the rows of each table partition together before they are written.

    Otherwise every task writes a file into every partition. Spark splits
    partitions that are large and joins small ones at run time.
    """
    cols = [c for c in partition_cols if c]
    return df.hint("rebalance", *cols) if cols else df


def create_table_as(df: DataFrame, table: str, path: str, partition_col: str | None = None) -> None:
    """Create a catalog table from ``df`` at ``path``; fails if it exists."""
    w = rebalanced(df, partition_col).write.format("parquet").option("path", path)
    if partition_col:
        w = w.partitionBy(partition_col)
    w.saveAsTable(table)


def append_table(df: DataFrame, table: str, path: str, partition_col: str | None = None) -> None:
    """Append rows without checks; creates the table when it is missing."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_table_as(df, table, path, partition_col)
        return
    w = rebalanced(df, partition_col).write.format("parquet").mode("append").option("path", path)
    if partition_col:
        w = w.partitionBy(partition_col)
    w.saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str, path: str, partition_col: str,
                         required: Iterable[str] | None = None) -> None:
    """Replace the partitions present in ``df``; keep all others.

    The required columns are checked before anything is written. The write
    goes to the table's path with dynamic partition overwrite, then the
    catalog learns the partitions and drops cached file listings. A folder
    that an earlier session filled is registered again and kept. A column that
    is new in ``df`` joins the table; older partitions read as null there.
    """
    if required is not None:
        require_columns(df, list(required))
    spark = df.sparkSession
    registered = spark.catalog.tableExists(table)
    if not registered and not path_exists(spark, path):
        create_table_as(df, table, path, partition_col)
        return
    known = (spark.table(table) if registered else spark.read.option("mergeSchema", "true").parquet(path)).schema
    require_columns(df, known.names)
    added = [f for f in df.schema if f.name not in known.names]
    schema = StructType([*(f for f in known if f.name != partition_col), *added, df.schema[partition_col]])
    (rebalanced(df.select(*schema.names), partition_col).write.format("parquet").mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))
    if added or not registered:
        # The table is external: only its catalog entry is replaced, the files stay.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def replace_table(df: DataFrame, table: str, path: str, partition_col: str | None = None) -> None:
    """Replace the table's whole content and schema at ``path``.

    Static partition overwrite makes sure no partition of an earlier write
    survives, whatever the session's partition-overwrite setting.
    """
    w = (rebalanced(df, partition_col).write.format("parquet").mode("overwrite")
           .option("path", path).option("partitionOverwriteMode", "static"))
    if partition_col:
        w = w.partitionBy(partition_col)
    w.saveAsTable(table)
    df.sparkSession.catalog.refreshTable(table)


def insert_by_position(df: DataFrame, table: str, *partition_cols: str) -> None:
    """Insert rows into an existing table by column position."""
    rebalanced(df, *partition_cols).write.insertInto(table, overwrite=False)


def replace_staged(df: DataFrame, table: str, path: str, staging_path: str,
                   partition_col: str | None = None) -> None:
    """Stage the full result, then replace the table with the staged copy.

    A table cannot be overwritten by a query that reads it; staging first
    also means a failure mid-way never leaves a half-written table. The
    staged copy is unpartitioned: only the final table needs the layout.
    """
    df.write.mode("overwrite").parquet(staging_path)
    staged = df.sparkSession.read.schema(df.schema).parquet(staging_path)
    replace_table(staged, table, path, partition_col)


def declare_table(spark: SparkSession, table: str, ddl_columns: str, path: str,
                  partition_cols: Iterable[str] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with typed columns at ``path``."""
    parts = list(partition_cols)
    partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet"
              f"{partitioned} LOCATION '{path}'")
