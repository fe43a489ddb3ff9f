"""Laboratory results: typing, detection limits and quarantine.

Results land as text: decimal commas, words, and detection limits such as ``<0,5``,
which say that the true value lies below (or above) the number given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aforo.functions.parsing import clean_numeric_text, feed_timestamp
from aforo.functions.text import fold_names, trim_space

TYPED_COLUMNS = [
    "result_id", "sampled_at", "station_code", "water_body", "municipality", "parameter", "qualifier", "value", "unit", "lab",
]


def _is_readable() -> Column:
    return clean_numeric_text("result").isNotNull() & feed_timestamp("sample_date").isNotNull()


def typed_results(raw: DataFrame) -> DataFrame:
    """Results with a number and a sample time, detection limits kept as their value
    and marked by ``qualifier`` (``<``, ``>`` or null)."""
    first = F.substring(trim_space("result"), 1, 1)
    typed = raw.where(_is_readable()).withColumns(
        {
            "sampled_at": feed_timestamp("sample_date"),
            "qualifier": F.when(first.isin("<", ">"), first),
            "value": clean_numeric_text("result"),
        }
    )
    return typed.select(*TYPED_COLUMNS)


def unreadable_results(raw: DataFrame) -> DataFrame:
    """All other results, with their raw text."""
    return raw.where(~_is_readable())


def body_results(raw: DataFrame) -> DataFrame:
    """Readable results of named water bodies: ``body`` folded and trimmed, ``parameter``
    trimmed, and ``is_limit`` where the text holds ``<`` or ``>`` anywhere."""
    rows = raw.select(
        trim_space(fold_names("water_body")).alias("body"),
        trim_space("parameter").alias("parameter"),
        "station_code",
        feed_timestamp("sample_date").alias("sampled_at"),
        clean_numeric_text("result").alias("value"),
        F.col("result").rlike("[<>]").alias("is_limit"),
    )
    return rows.dropna(subset=["body", "sampled_at", "value"])
