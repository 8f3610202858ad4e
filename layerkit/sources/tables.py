"""Reading the stored tables of a data folder and of the catalog."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files up to this size are handed to executors whole to read their schemas.
SMALL_FILE_BYTES = 32 << 20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Only the columns a query selects are read and its filters are pushed
    into the Parquet scan, because the plan stays declarative.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a catalog table ``database.table`` exists."""
    return spark.catalog.tableExists(name)


def require_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, raising ``ValueError`` naming it when missing."""
    if not table_exists(spark, name):
        raise ValueError(f"table {name} does not exist")
    return spark.table(name)


def require_stored_columns(spark: SparkSession, folders: Sequence[str], required: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every Parquet file in ``folders`` has the required columns.

    A folder without files has none. One job reads the schemas of all small
    files, however many folders there are. Large files are opened one by one;
    their number is bounded by the amount of data.
    """
    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = [pq.read_schema(pa.BufferReader(content.as_buffer())) for content in batch.column("content")]
            lacking = [[c for c in required if c not in schema.names] for schema in schemas]
            yield pa.RecordBatch.from_arrays([batch.column("folder"), pa.array(lacking, pa.list_(pa.string()))], ["folder", "missing"])

    files = spark.read.format("binaryFile").load(list(folders)).withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))
    small = files.filter(F.col("length") <= SMALL_FILE_BYTES).select("folder", "content") \
        .mapInArrow(missing, "folder string, missing array<string>")
    large = [(r.folder, [c for c in required if c not in spark.read.parquet(r.path).columns])
             for r in files.filter(F.col("length") > SMALL_FILE_BYTES).select("folder", "path").collect()]
    checked = small.unionByName(spark.createDataFrame(large, small.schema)) if large else small
    found, lacking = checked.agg(F.count_distinct("folder"), F.max(F.when(F.size("missing") > 0, F.struct("missing", "folder")))).first()
    if lacking:
        raise ValueError(f"missing required columns: {', '.join(lacking.missing)} in {lacking.folder}")
    if found < len(set(folders)):
        raise ValueError(f"{len(set(folders)) - found} of {len(set(folders))} folders hold no files")
