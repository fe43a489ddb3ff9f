"""Publishing result tables.

A published table is replaced without deleting anything: every write goes to
a fresh version folder, and a one-row record appended to the table's log
makes it the current version. Readers resolve the current version through
the log, so a half-written version is never seen and an earlier version can
still be read or removed later by a retention job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_FOLDER = "_log"


def _version_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as the new current version of table ``name`` under
    ``root`` and return the folder written."""
    spark = df.sparkSession
    version = _version_id()
    table = f"{root.rstrip('/')}/{name}"
    path = f"{table}/v={version}"
    if partition_by:
        # Let adaptive execution size the write tasks per partition value:
        # hot values (one busy year) are split, sparse ones packed together,
        # instead of every task writing a small file for every value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    record = spark.createDataFrame(
        [(name, version, path, fmt, list(partition_by))],
        "table string, version string, path string, format string, partition_by array<string>",
    )
    record.coalesce(1).write.mode("append").json(f"{table}/{LOG_FOLDER}")
    return path


def current_version(spark: SparkSession, root: str, name: str) -> dict | None:
    """The log record of the current version of ``name``, or None where nothing
    is published yet; any other read error is raised."""
    log = f"{root.rstrip('/')}/{name}/{LOG_FOLDER}"
    try:
        records = spark.read.schema(
            "table string, version string, path string, format string, partition_by array<string>"
        ).json(log)
        row = records.orderBy(F.desc("version")).limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0].asDict() if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    record = current_version(spark, root, name)
    if record is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.format(record["format"]).load(record["path"])
