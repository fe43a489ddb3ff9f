"""Reading the landed tables and locating shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names the folder where published result tables go. When it is
# unset, results go under the session's checkpoint folder.
OUTPUT_DIR_SETTING = "spark.aforo.output.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_dir(spark: SparkSession) -> str:
    """Folder for published result tables: the ``spark.aforo.output.dir``
    setting, else a folder in the session's warehouse folder (where Spark
    keeps managed tables)."""
    value = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if value:
        return value.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/aforo"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several later passes read: a reliable
    checkpoint, which survives the loss of executors. It goes to the session's
    ``spark.checkpoint.dir``, or where that is unset to a folder beside the
    managed tables, which all executors share too."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(checkpoint_dir(spark) or f"{warehouse}/checkpoints")
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write a small derived table to the shared folder and read it again. Unlike after
    a checkpoint, the planner then knows its true size: a join broadcasts it while it is
    small, so the large side is not shuffled, and shuffles both sides once it is not."""
    spark = df.sparkSession
    path = f"{(checkpoint_dir(spark) or output_dir(spark)).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
