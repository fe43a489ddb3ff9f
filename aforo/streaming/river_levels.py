"""Monthly river levels maintained from the feed read as a stream.

Readings arrive in any order, late relative to their observation time and
sometimes more than once. The stream types and filters each reading, drops
repeated ``reading_id`` values with Spark's streaming de-duplication (its
state is partitioned by id across the state store, and no watermark is set,
so a copy arriving arbitrarily late is still recognised), and keeps a
streaming aggregation per gauge and month. The aggregation state holds one
row per gauge-month, bounded by the calendar.

Each micro-batch publishes the complete monthly table as a new version, so
re-running a batch after a failure rewrites the same content. The checkpoint
folder records which files and ids were seen: a restarted query resumes
without losing or double counting readings.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aforo.functions.parsing import month_start
from aforo.sources import river
from aforo.sources.sinks import current_version, publish, read_published
from aforo.sources.tables import checkpoint_dir, output_dir

TABLE = "river_levels_streaming"
OUTPUT_SCHEMA = "station_code string, month date, n bigint, level double, last_received timestamp_ntz"


def monthly_levels(readings: DataFrame) -> DataFrame:
    """Valid readings in the basin box and under the ceiling, each id once,
    aggregated per gauge and calendar month: count, mean level and the
    latest arrival time. Works on a stream or on a batch table.

    Every id seen is remembered, so a copy is recognised however late it arrives.
    """
    typed = river.typed_readings(readings)
    valid = typed.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("value").isNotNull() & F.col("observed_at").isNotNull()
    )
    kept = river.under_ceiling(river.in_box(valid)).dropDuplicates(["reading_id"])
    return kept.groupBy("station_code", month_start("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("level"), F.max("received_at").alias("last_received")
    )


def start_monthly_levels(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    out_root: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files landing in ``folder`` (and its
    subfolders) whose names match ``pattern``; each batch publishes the
    complete monthly table under ``out_root``."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}
    schema = spark.read.options(**options).parquet(folder).schema
    stream = spark.readStream.schema(schema).options(**options).parquet(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, out_root, TABLE)

    writer = monthly_levels(stream).writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_checkpoint(spark: SparkSession, source: str, out_root: str) -> str:
    """A checkpoint folder for the stream from ``source`` into the tables
    under ``out_root``, inside the shared checkpoint folder: stable across
    restarts of the same stream, fresh for a new sink."""
    base = checkpoint_dir(spark) or f"{out_root}/_checkpoints"
    tag = hashlib.sha1(f"{source}|{out_root}".encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/streams/{TABLE}/{tag}"


def river_levels_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the landed feed until all files are processed,
    then return the current monthly table."""
    table = f"{root.rstrip('/')}/river_readings.parquet"
    out = output_dir(spark)
    # As a glob, the path may be one file or a folder of part files; a stream takes a plain path only as a folder.
    source = f"{table[:-1]}[{table[-1]}]"
    query = start_monthly_levels(spark, source, stream_checkpoint(spark, table, out), out)
    query.awaitTermination()
    if current_version(spark, out, TABLE) is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return read_published(spark, out, TABLE).select("station_code", "month", "n", "level", "last_received")
