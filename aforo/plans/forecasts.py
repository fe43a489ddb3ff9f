"""Simple forecasts of the next month's river level: the error that a trained network
has to beat.

They use the same training windows as a network would. A basin has one window a month,
so fitting it in one task is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.plans import basins
from aforo.plans.basins import BASIN, MEASURES
from aforo.sources.sinks import publish
from aforo.sources.tables import materialize, output_dir, read_table

LEVEL = MEASURES.index("level")
LAST_TRAINING_MONTH = "2023-12-01"


def _linear(samples: pd.DataFrame) -> pd.DataFrame:
    """Predict one basin's validation targets by ridge regression on its training samples."""
    train, rest = samples[samples["split"] == "train"], samples[samples["split"] != "train"]
    out = rest[[BASIN, "month"]].assign(linear=None)
    if len(train) and len(rest):
        known, target = np.stack(train["values"]), train["target"].to_numpy()
        centre = known.mean(axis=0)
        spread = known - centre
        slopes = np.linalg.solve(spread.T @ spread + np.eye(known.shape[1]), spread.T @ (target - target.mean()))
        out["linear"] = target.mean() + (np.stack(rest["values"]) - centre) @ slopes
    return out


def level_forecasts(panel: DataFrame, filled: DataFrame) -> DataFrame:
    """Forecasts of every validation month with an observed level, in metres, one row per
    method: the level of the month before (``last_month``), the mean of the calendar month
    over the training years (``calendar_month``), and a regression on the whole window
    (``linear``). A method that has nothing to learn from gives no row."""
    samples = basins.training_windows(filled)
    flat = samples.select(BASIN, "month", F.flatten("window").alias("values"), "target", "split")
    linear = flat.groupBy(BASIN).applyInPandas(_linear, f"{BASIN} string, month date, linear double")
    ranges = filled.groupBy(BASIN).agg(F.min("level").alias("_low"), F.max("level").alias("_high"))

    trained = F.when(F.col("month") <= F.to_date(F.lit(LAST_TRAINING_MONTH)), F.col("level"))
    usual = F.avg(trained).over(Window.partitionBy(BASIN, F.month("month")))
    observed = panel.select(BASIN, F.add_months("month", -1).alias("month"), F.col("level").alias("observed"), usual.alias("_usual"))

    rows = samples.where(F.col("split") == "validation").select(BASIN, "month", F.element_at("window", -1)[LEVEL].alias("_last"))
    rows = rows.join(linear, [BASIN, "month"]).join(observed.where(F.col("observed").isNotNull()), [BASIN, "month"]).join(ranges, BASIN)
    in_metres = lambda c: F.col(c) * (F.col("_high") - F.col("_low")) + F.col("_low")
    methods = {"last_month": in_metres("_last"), "calendar_month": F.col("_usual"), "linear": in_metres("linear")}
    named = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), c.alias("forecast")) for m, c in methods.items()]))
    out = rows.select(BASIN, F.add_months("month", 1).alias("month"), "observed", named)
    return out.where(F.col("forecast").isNotNull())


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute and root mean squared error per basin and method."""
    error = F.col("forecast") - F.col("observed")
    return forecasts.groupBy(BASIN, "method").agg(
        F.count(F.lit(1)).alias("months"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def forecast_baselines(spark: SparkSession, root: str) -> DataFrame:
    """The errors of three simple forecasts per basin; the forecasts are published next to
    the observed levels."""
    panel = materialize(basins.build_panel(spark, root))
    index = basins.monthly_index(read_table(spark, root, "index_lines"))
    filled = basins.fill_panel(panel, read_table(spark, root, "basin_links"), index)
    path = publish(level_forecasts(panel, filled), output_dir(spark), "level_forecasts")
    return forecast_errors(spark.read.parquet(path))
