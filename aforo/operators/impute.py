"""Filling missing values from means, from similar rows, and by regression."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_mean_impute(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    out_col: str | None = None,
) -> DataFrame:
    """Fill nulls with the mean of the same calendar month across years,
    within each series; a month with no value in any year stays null.

    Rows with a null date fall in no month group and are left as they are.
    The mean is a window over (series, calendar month): one shuffle, no join.
    """
    out_col = out_col or value_col
    moy = F.month(F.col(date_col))
    w = Window.partitionBy(*keys, moy)
    season = F.when(F.col(date_col).isNotNull(), F.avg(value_col).over(w))
    return df.withColumn(out_col, F.coalesce(F.col(value_col), season))


def mean_impute(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str | None = None) -> DataFrame:
    """Fill nulls with the mean of the column within each series (``keys``),
    or over the whole table when ``keys`` is empty."""
    out_col = out_col or value_col
    if keys:
        mean = F.avg(value_col).over(Window.partitionBy(*keys))
        return df.withColumn(out_col, F.coalesce(F.col(value_col), mean))
    value = df.agg(F.avg(value_col)).collect()[0][0]
    return df.withColumn(out_col, F.coalesce(F.col(value_col), F.lit(value).cast("double")))


def mean_impute_from(df: DataFrame, value_col: str, donor: DataFrame, donor_col: str) -> DataFrame:
    """Fill nulls with one mean taken from a donor table before any join,
    the way the training master fills the climate index."""
    value = donor.agg(F.avg(donor_col)).collect()[0][0]
    return df.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(value).cast("double")))


def _fill_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str], fill: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``fill`` to each group's ``cols``, scaled to [0, 1] (constants to 0) in
    ``order_col`` order, and put what it gives in the place of missing values, scaled
    back. Columns without any value in a group stay null. Adds ``imputed``, the number
    of values filled. A group must fit in a task: use it on months, not on readings."""
    cols = list(cols)

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order_col, kind="stable", ignore_index=True)
        values = rows[cols].to_numpy(dtype=np.float64, copy=True)
        used = np.flatnonzero(~np.isnan(values).all(axis=0))
        if len(used):
            part = values[:, used]
            low, width = np.nanmin(part, axis=0), np.nanmax(part, axis=0) - np.nanmin(part, axis=0)
            filled = fill((part - low) / np.where(width > 0, width, 1)) * width + low
            values[:, used] = np.where(np.isnan(part), filled, part)
        missing = rows[cols].isna().to_numpy().sum(axis=1) - np.isnan(values).sum(axis=1)
        return rows.assign(**{c: values[:, i] for i, c in enumerate(cols)}, imputed=missing.astype("int32"))

    out = df.select(*keys, order_col, *[F.col(c).cast("double").alias(c) for c in cols])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    return out.groupBy(*keys).applyInPandas(of_group, f"{schema}, imputed int")


def knn_impute(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str], neighbours: int = 5) -> DataFrame:
    """Fill nulls with the mean of the group's nearest complete rows.

    Columns are scaled to [0, 1] per group; a row's distance is its mean squared
    difference, to nine decimals, over the columns that it has. Ties go to the earlier
    row. A row without any value takes the mean of all complete rows; a group without
    complete rows is not filled. Adds ``imputed``, the number of values filled.
    """

    def fill(values: np.ndarray) -> np.ndarray:
        missing = np.isnan(values)
        complete = values[~missing.any(axis=1)]
        out = values.copy()
        for i in np.flatnonzero(missing.any(axis=1)) if len(complete) else ():
            has = ~missing[i]
            nearest = complete
            if has.any():
                distance = np.round(((complete[:, has] - values[i, has]) ** 2).mean(axis=1), 9)
                nearest = complete[np.argsort(distance, kind="stable")[:neighbours]]
            out[i, missing[i]] = nearest[:, missing[i]].mean(axis=0)
        return out

    return _fill_groups(df, keys, order_col, cols, fill)


def chained_impute(
    df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str], rounds: int = 10, ridge: float = 0.001
) -> DataFrame:
    """Fill nulls by linear regressions on the group's other columns, in rounds.

    Columns are scaled to [0, 1] per group and missing values start as their column's
    mean. In each round every column with missing values, in order, is fitted on the
    others where it is observed, with ``ridge`` times the sum of squared slopes added to
    the squared errors, and its missing values become the predictions. Adds
    ``imputed``, the number of values filled.
    """

    def fill(values: np.ndarray) -> np.ndarray:
        missing = np.isnan(values)
        out = np.where(missing, np.nanmean(values, axis=0), values)
        for _ in range(rounds):
            for j in np.flatnonzero(missing.any(axis=0)):
                gap, others = missing[:, j], np.delete(out, j, axis=1)
                known, target = others[~gap], out[~gap, j]
                centre = known.mean(axis=0)
                spread = known - centre
                slopes = np.linalg.solve(spread.T @ spread + ridge * np.eye(others.shape[1]), spread.T @ (target - target.mean()))
                out[gap, j] = target.mean() + (others[gap] - centre) @ slopes
        return out

    return _fill_groups(df, keys, order_col, cols, fill)
