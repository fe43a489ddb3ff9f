"""Climate index series (El Niño-style indices) from text lines or tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.parsing import month_end_of
from aforo.sources import index_text
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table

# The training calendar of the index series (month ends, inclusive).
SERIES_START = "2015-01-31"
SERIES_END = "2026-03-31"


def index_series_from_lines(lines: DataFrame, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Month-end labelled index values parsed from raw text lines."""
    return index_text.index_series(index_text.parse_index_lines(lines), start, end)


def index_series_from_table(wide: DataFrame, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Month-end labelled index values from year-by-month tables; null cells drop."""
    long = index_text.unpivot_index_table(wide)
    out = long.select("source", F.last_day("month").alias("month_end"), "value")
    in_range = F.col("month_end").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return out.where(in_range & F.col("value").isNotNull())


def climate_index_series(spark: SparkSession, root: str) -> DataFrame:
    """Per index source, monthly values 2015-01..2026-03 from text lines; published."""
    series = index_series_from_lines(read_table(spark, root, "index_lines"))
    path = publish(series, output_dir(spark), "climate_index_series")
    return spark.read.parquet(path)


def climate_index_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Per index source, monthly values 2015-01..2026-03 from the table layout."""
    return index_series_from_table(read_table(spark, root, "index_wide"))


def unpivot_months(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-month index tables as one row per source and month."""
    long = index_text.unpivot_index_table(read_table(spark, root, "index_wide"))
    return long.select("source", "month", "value")


def month_end_date(spark: SparkSession, root: str) -> DataFrame:
    """Each index year and calendar month with its month-end date."""
    wide = read_table(spark, root, "index_wide")
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    return wide.select("source", "yr", months).select("source", "yr", "month", month_end_of("yr", "month").alias("month_end"))
