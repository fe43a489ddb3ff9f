"""Scaling to [0, 1] and standard scores.

Fitting and applying are separate, so a caller can fit on a training period
and apply to all periods. Whole-table fits return one row of statistics to
the driver (two numbers per column); per-series fits stay a DataFrame joined
on the series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _filled(c: str, fill: float | None) -> Column:
    return F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    # A constant column scales to 0, not 0.5 as some scalers do.
    return F.when(hi > lo, (x - lo) / (hi - lo)).when(x.isNotNull(), F.lit(0.0))


def fit_minmax(df: DataFrame, cols: Sequence[str], fill: float | None = 0.0) -> dict[str, tuple]:
    """Minimum and maximum of each column over the whole table, after nulls
    become ``fill`` (``fill=None`` leaves nulls out)."""
    if not cols:
        return {}
    aggs = []
    for c in cols:
        x = _filled(c, fill).cast("double")
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def apply_minmax(
    df: DataFrame, stats: dict[str, tuple], fill: float | None = 0.0, suffix: str = ""
) -> DataFrame:
    """Scale with fitted ranges: ``(x - min) / (max - min)``, 0 for a constant
    column. Output columns are ``column + suffix``."""
    out = {}
    for c, (lo, hi) in stats.items():
        x = _filled(c, fill).cast("double")
        out[c + suffix] = _scaled(x, F.lit(lo).cast("double"), F.lit(hi).cast("double"))
    return df.withColumns(out)


def minmax_scale(df: DataFrame, cols: Sequence[str], fill: float | None = 0.0, suffix: str = "") -> DataFrame:
    """Fit and apply whole-table min-max scaling to ``cols``."""
    return apply_minmax(df, fit_minmax(df, cols, fill), fill, suffix)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("year_month",)) -> list[str]:
    """Integer and floating columns, minus those named in ``exclude`` in any case."""
    skip = {e.lower() for e in exclude}
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name.lower() not in skip]


def minmax_scale_numeric(df: DataFrame, exclude: Sequence[str] = ("year_month",), fill: float | None = 0.0) -> DataFrame:
    """Min-max scale every numeric column except the excluded keys; the table
    comes back unchanged when it has no numeric column."""
    cols = numeric_columns(df, exclude)
    return minmax_scale(df, cols, fill) if cols else df


def minmax_scale_by(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    fill: float | None = 0.0,
    suffix: str = "",
) -> DataFrame:
    """Min-max scale each column within each group of ``keys``.

    The ranges are a group-by joined back on the keys: Spark aggregates
    partially before shuffling, and adaptive execution broadcasts the
    one-row-per-group side when its measured size is small.
    """
    aggs = []
    for c in cols:
        x = _filled(c, fill).cast("double")
        aggs += [F.min(x).alias(f"_lo_{c}"), F.max(x).alias(f"_hi_{c}")]
    ranges = df.groupBy(*keys).agg(*aggs)
    joined = df.join(ranges, list(keys), "left")
    out = {c + suffix: _scaled(_filled(c, fill).cast("double"), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")) for c in cols}
    drop = [f"_lo_{c}" for c in cols] + [f"_hi_{c}" for c in cols]
    return joined.withColumns(out).drop(*drop)


def minmax_scale_over(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], fill: float | None = 0.0, suffix: str = ""
) -> DataFrame:
    """Per-group min-max scaling with a window; for data already reduced to
    one row per series and period, whose groups the calendar bounds."""
    w = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        x = _filled(c, fill).cast("double")
        out[c + suffix] = _scaled(x, F.min(x).over(w), F.max(x).over(w))
    return df.withColumns(out)


def zscore_over(df: DataFrame, keys: Sequence[str], col: str, out_col: str = "z") -> DataFrame:
    """``(x - mean) / population std`` within each group; 0 when the group is
    constant. For series reduced to periods, whose size the calendar bounds."""
    w = Window.partitionBy(*keys)
    x = F.col(col)
    mean, sd = F.avg(x).over(w), F.stddev_pop(x).over(w)
    return df.withColumn(out_col, F.when(sd > 0, (x - mean) / sd).when(x.isNotNull(), F.lit(0.0)))
