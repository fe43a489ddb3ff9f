"""Values that a reader or an average could alter on the way."""

import datetime as dt
import os

from aforo.operators.series import monthly_mean
from aforo.sources.index_text import read_index_files


def test_index_sources_keep_leading_zeros(spark, tmp_folder):
    path = os.path.join(tmp_folder, "index")
    rows = [("007", "2020 1 1.0 0.5 0.5"), ("12", "2020 1 2.0 0.5 1.5")]
    spark.createDataFrame(rows, "source string, line string").write.partitionBy("source").text(path)
    assert sorted(map(tuple, read_index_files(spark, path).collect())) == rows


def test_monthly_mean_of_a_constant_series_is_constant(spark):
    days = [(dt.datetime(2024, month, day), 0.1) for month, last in ((1, 2), (2, 4), (3, 11)) for day in range(1, last)]
    means = monthly_mean(spark.createDataFrame(days, "at timestamp_ntz, level double"), "at", ["level"])
    assert {r["level"] for r in means.collect()} == {0.1}
