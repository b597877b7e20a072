"""Session helpers: reading tables and locating the shared scratch folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Uses the directory already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  Only a local session may have neither; it
    gets a folder under the SQL warehouse directory.  On a cluster that would be
    another folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder, unique to this call, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kstable-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then start from files that outlive any executor, and the steps
    before run once however often the result is read.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def completed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``root`` starting with ``prefix`` whose write finished
    (they hold a ``_SUCCESS`` marker).  Works on any Hadoop file system."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)
