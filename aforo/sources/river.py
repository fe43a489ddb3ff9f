"""The river-level feed: typing, de-duplication and quarantine.

The feed lands every field as text and repeats some records as exact copies
(same ``reading_id``). A reading is valid when its latitude, longitude and
value are plain decimal text and its observation time is a real
``yyyy-MM-dd'T'HH:mm:ss.SSS`` timestamp. Parsing is a projection in the scan
stage; de-duplication is one shuffle on ``reading_id``, which spreads evenly
however skewed the gauges are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.parsing import decimal_text, feed_timestamp
from aforo.operators import filters

RAW_COLUMNS = ["reading_id", "station_code", "latitude", "longitude", "value", "observed_at", "unit", "sensor", "received_at"]
TYPED_COLUMNS = ["reading_id", "station_code", "lat", "lon", "value", "observed_at", "unit", "sensor", "received_at"]

# Default basin box and technical ceiling of the river feed (metres).
BASIN_BOX = {"lat_min": 4.0, "lat_max": 5.5, "lon_min": -74.5, "lon_max": -73.5}
LEVEL_CEILING = 5.0


def typed_readings(raw: DataFrame) -> DataFrame:
    """Every feed row with coordinates, value and time typed (null where the
    text does not parse), repeats kept."""
    return raw.select(
        "reading_id",
        "station_code",
        decimal_text("latitude").alias("lat"),
        decimal_text("longitude").alias("lon"),
        decimal_text("value").alias("value"),
        feed_timestamp("observed_at").alias("observed_at"),
        "unit",
        "sensor",
        "received_at",
    )


def _is_valid() -> F.Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("value").isNotNull() & F.col("observed_at").isNotNull()


def valid_rows(raw: DataFrame) -> DataFrame:
    """Every valid feed row, typed, repeats kept."""
    return typed_readings(raw).where(_is_valid())


def one_per_id(df: DataFrame) -> DataFrame:
    """Keep one row per ``reading_id``.

    The feed repeats a reading only as an exact copy, so distinct rows are
    distinct ids; a distinct over the selected columns runs as a hash
    aggregation (partial before the shuffle), where keeping the first row
    per id would sort. The shuffle spreads by the whole row, evenly however
    skewed the gauges are.
    """
    return df.distinct()


def valid_readings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One typed row per valid ``reading_id``, with ``columns`` (default all).

    Copies share their validity, so invalid rows are dropped before the
    de-duplication shuffle, which then moves only valid rows of the needed
    columns.
    """
    return one_per_id(valid_rows(raw).select(*(columns or TYPED_COLUMNS)))


def invalid_readings(raw: DataFrame) -> DataFrame:
    """Readings that fail to parse, once each, with their raw text."""
    parsed = raw.withColumn(
        "_ok",
        decimal_text("latitude").isNotNull()
        & decimal_text("longitude").isNotNull()
        & decimal_text("value").isNotNull()
        & feed_timestamp("observed_at").isNotNull(),
    )
    return parsed.where(~F.col("_ok")).select(*RAW_COLUMNS).distinct()


def in_box(df: DataFrame, lat: str = "lat", lon: str = "lon", box: dict | None = None) -> DataFrame:
    """Keep rows inside the inclusive basin box; null coordinates drop."""
    b = box or BASIN_BOX
    return filters.box_filter(df, lat, lon, (b["lat_min"], b["lat_max"]), (b["lon_min"], b["lon_max"]))


def under_ceiling(df: DataFrame, value: str = "value", ceiling: float = LEVEL_CEILING) -> DataFrame:
    """Keep rows with ``value <= ceiling``; null values drop, there is no
    lower bound."""
    return filters.ceiling_filter(df, value, ceiling)


def basin_readings(
    raw: DataFrame, box: dict | None = None, ceiling: float = LEVEL_CEILING, columns: list[str] | None = None
) -> DataFrame:
    """Valid readings inside the basin box and at or below the ceiling.

    The box and ceiling are applied before de-duplication (copies agree on
    them), so the shuffle moves only rows that survive.
    """
    kept = under_ceiling(in_box(valid_rows(raw), box=box), ceiling=ceiling)
    return one_per_id(kept.select(*(columns or TYPED_COLUMNS)))
