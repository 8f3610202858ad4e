"""Where jobs put the tables they write.

Every job that writes (landing objects, bronze/silver/gold tables, staged
history) writes below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so that
runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: on a cluster a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running layerkit jobs"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/layerkit-rdd")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return f"{shared_root(spark)}/layerkit/{label}-{uuid.uuid4().hex[:12]}"


def new_namespace(prefix: str) -> str:
    """A unique catalog namespace so that concurrent runs never share tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
