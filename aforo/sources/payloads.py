"""Landed point-climate payloads: JSON bodies with per-month maps.

Each body holds ``properties.parameter.{PRECTOTCORR, T2M_MAX, T2M_MIN}``,
each an object from ``YYYYMM`` (month 13 is the annual figure) to a number.
The body is parsed once into a variant; the three maps are extracted from it
and exploded over the union of their month keys, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.parsing import key_to_month

# Feed parameter names and the measures they become.
PARAMETERS = {"PRECTOTCORR": "precipitation_mm", "T2M_MAX": "temp_max_c", "T2M_MIN": "temp_min_c"}
# The feed's marker for a missing value.
FILL_VALUE = -999.0


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_v", F.try_parse_json("body"))


def flatten_payloads(payloads: DataFrame, id_cols: tuple[str, ...] = ("payload_id", "station_code")) -> DataFrame:
    """One row per payload and valid month key with the three measures.

    Month keys are the union of the keys of the parameter objects present;
    a missing object or key, or the fill value, gives null. Keys whose last
    two digits are not 01..12 drop. Invalid JSON gives no rows.
    """
    p = _parsed(payloads).where(F.col("_v").isNotNull())
    maps = {
        measure: F.try_variant_get("_v", f"$.properties.parameter.{name}", "map<string,double>")
        for name, measure in PARAMETERS.items()
    }
    p = p.select(*id_cols, *[m.alias(f"_m_{k}") for k, m in maps.items()])
    keys = F.array()
    for k in maps:
        keys = F.array_union(keys, F.coalesce(F.map_keys(F.col(f"_m_{k}")), F.array().cast("array<string>")))
    rows = p.select(*id_cols, *[f"_m_{k}" for k in maps], F.explode(keys).alias("_key"))
    key = F.col("_key").try_cast("bigint")
    rows = rows.withColumn("year_month", key).where(F.pmod(F.col("year_month"), F.lit(100)).between(1, 12))

    def measure(k: str) -> F.Column:
        v = F.element_at(F.col(f"_m_{k}"), F.col("_key"))
        return F.when(v != FILL_VALUE, v)

    return rows.select(
        *id_cols,
        "year_month",
        key_to_month("year_month").alias("month"),
        *[measure(k).alias(k) for k in maps],
    )


def invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is not valid JSON, for the quarantine."""
    return _parsed(payloads).where(F.col("_v").isNull()).drop("_v")


def latest_fetch(flat: DataFrame, keys: tuple[str, ...] = ("station_code", "year_month")) -> DataFrame:
    """One row per station and month from payloads flattened with their
    ``fetched_at``: each measure comes from the latest fetch that has a value
    for it (ties by payload id), so a fill value in a re-fetch keeps the
    earlier value. A partially aggregated group-by; no window."""
    order = F.struct("fetched_at", "payload_id")
    measures = list(PARAMETERS.values())
    return flat.groupBy(*keys).agg(
        F.first("month").alias("month"),
        *[F.max_by(m, F.when(F.col(m).isNotNull(), order)).alias(m) for m in measures],
        F.count_distinct("payload_id").alias("fetches"),
    )
