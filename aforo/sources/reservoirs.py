"""Daily reservoir storage: typing, exact-repeat removal and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.parsing import feed_day

RAW_COLUMNS = ["obs_date", "reservoir_code", "reservoir_name", "region", "useful_volume", "capacity"]
TYPED_COLUMNS = ["day", "reservoir_code", "reservoir_name", "region", "useful_volume", "capacity"]


def typed_reservoirs(raw: DataFrame) -> DataFrame:
    """Distinct rows with ``day`` parsed; rows whose date does not parse drop.

    Exact repeats are removed on the raw columns first, so two spellings of
    one day (``2019-01-05`` and ``2019/01/05``) stay two rows.
    """
    distinct = raw.select(*RAW_COLUMNS).dropDuplicates()
    typed = distinct.withColumn("day", feed_day("obs_date"))
    return typed.where(F.col("day").isNotNull()).select(*TYPED_COLUMNS)


def quarantined_reservoirs(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose date is null or does not parse."""
    distinct = raw.select(*RAW_COLUMNS).dropDuplicates()
    return distinct.where(feed_day("obs_date").isNull())
