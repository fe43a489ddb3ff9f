"""Row filters, all plain predicates that Spark evaluates in the scan stage
(and pushes into the Parquet reader where the column is stored typed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.text import fold_names, trim_space


def box_filter(df: DataFrame, lat: str, lon: str, lat_range: tuple[float, float], lon_range: tuple[float, float]) -> DataFrame:
    """Rows inside an inclusive latitude/longitude box; null coordinates drop."""
    return df.where(F.col(lat).between(*lat_range) & F.col(lon).between(*lon_range))


def ceiling_filter(df: DataFrame, col: str, ceiling: float) -> DataFrame:
    """Rows with ``col <= ceiling``; nulls drop and there is no lower bound."""
    return df.where(F.col(col) <= ceiling)


def keyword_filter(df: DataFrame, col: str, keywords: Sequence[str], fold: bool = True) -> DataFrame:
    """Rows whose upper-cased text contains any keyword; with ``fold`` the
    text also has acute accents folded, so 'Río' matches 'RIO'. Null text
    never matches. Keywords are matched literally."""
    text = fold_names(col) if fold else F.upper(F.col(col))
    match = F.lit(False)
    for k in keywords:
        match = match | text.contains(k)
    return df.where(F.coalesce(match, F.lit(False)))


def membership_filter(df: DataFrame, col: str, values: Sequence[str], trim: bool = True) -> DataFrame:
    """Rows whose value (trimmed of surrounding spaces when ``trim``) equals
    one of ``values`` exactly; case and accents matter."""
    c = trim_space(col) if trim else F.col(col)
    return df.where(c.isin(list(values)))


def date_range_filter(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose date lies in the inclusive range; nulls drop."""
    return df.where(F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
