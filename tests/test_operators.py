"""Generic operators on small rows built here, against hand-worked answers."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from aforo.functions import month_index
from aforo.operators import audits, impute, profiling, reshape, scaling, series
from aforo.sources import river


def d(s):
    return dt.date.fromisoformat(s)


def test_ceiling_filter_worked_example(spark):
    df = spark.createDataFrame([(0.5,), (1.2,), (248.0,), (5.0,), (-1.0,), (None,)], "value double")
    assert sorted(r[0] for r in river.under_ceiling(df).collect()) == [-1.0, 0.5, 1.2, 5.0]


def test_box_filter_edges_and_nulls(spark):
    df = spark.createDataFrame([(4.0, -74.5), (5.5, -73.5), (5.51, -74.0), (None, -74.0), (4.5, None)], "lat double, lon double")
    assert river.in_box(df).count() == 2


def test_monthly_mean_worked_example(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.0), (dt.datetime(2024, 1, 15), 3.0), (dt.datetime(2024, 2, 1), 5.0)], "t timestamp_ntz, v double")
    got = sorted((r["month"], r["v"]) for r in series.monthly_mean(df, "t", ["v"]).collect())
    assert got == [(d("2024-01-01"), 2.0), (d("2024-02-01"), 5.0)]


def test_sparse_and_dense_months(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 10), 1.0), (dt.datetime(2024, 4, 2), 3.0)], "t timestamp_ntz, v double")
    sparse = series.monthly_mean(df, "t", ["v"], keys=[])
    assert sparse.count() == 2
    df = df.withColumn("k", F.lit("a"))
    dense = series.densify_months(series.monthly_mean(df, "t", ["v"], keys=["k"]), ["k"])
    got = sorted((r["month"], r["v"]) for r in dense.collect())
    assert got == [(d("2024-02-01"), 1.0), (d("2024-03-01"), None), (d("2024-04-01"), 3.0)]


def _series(spark, values):
    rows = [("s", i, v) for i, v in enumerate(values)] + [("empty", i, None) for i in range(3)]
    return spark.createDataFrame(rows, "k string, i int, v double")


def test_linear_interpolation(spark):
    out = series.interpolate_linear(_series(spark, [None, 1.0, None, None, 4.0, None]), ["k"], "i", "v")
    got = {k: [r["v"] for r in sorted(out.where(F.col("k") == k).collect(), key=lambda r: r["i"])] for k in ["s", "empty"]}
    assert got == {"s": [1.0, 1.0, 2.0, 3.0, 4.0, 4.0], "empty": [None, None, None]}


def test_linear_interpolation_by_position(spark):
    df = spark.createDataFrame([("s", d("2024-01-01"), 1.0), ("s", d("2024-02-01"), None), ("s", d("2024-04-01"), 4.0)], "k string, m date, v double")
    out = series.interpolate_linear(df, ["k"], "m", "v", position=month_index("m"))
    assert [r["v"] for r in out.orderBy("m").collect()] == [1.0, 2.0, 4.0]


def test_forward_backward_fill(spark):
    out = series.fill_forward_backward(_series(spark, [None, 1.0, None, None, 4.0, None]), ["k"], "i", ["v"])
    got = [r["v"] for r in out.where(F.col("k") == "s").orderBy("i").collect()]
    assert got == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert [r["v"] for r in out.where(F.col("k") == "empty").collect()] == [None] * 3


def test_lags_and_diffs_bridge_gaps(spark):
    df = spark.createDataFrame([("a", 201501, 1.0), ("a", 201503, 4.0), ("a", 201504, None), ("b", 201501, 2.0)], "k string, ym int, v double")
    out = series.add_diffs(series.add_lags(df, ["k"], "ym", {"lag": ("v", 1)}), ["k"], "ym", {"dv": "v"})
    got = {(r["k"], r["ym"]): (r["lag"], r["dv"]) for r in out.collect()}
    assert got == {("a", 201501): (None, None), ("a", 201503): (1.0, 3.0), ("a", 201504): (4.0, None), ("b", 201501): (None, None)}


def test_repeated_key_stops_the_job(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0)], "k string, ym int, v double")
    with pytest.raises((PySparkException, Py4JJavaError), match="repeated"):
        series.fail_on_repeated_key(df, ["k"], "ym", "station month").collect()


def test_positional_calendar_weekly(spark):
    df = spark.createDataFrame([("a", i) for i in range(6)], "k string, i int")
    out = series.positional_calendar(df, ["k"], "i", "2015-01-04")
    assert [r["month"] for r in out.orderBy("i").collect()] == [d("2015-01-01")] * 4 + [d("2015-02-01")] * 2


def test_seasonal_then_overall_mean(spark):
    rows = [("r", d("2024-01-01"), 10.0), ("r", d("2025-01-01"), None), ("r", d("2024-02-01"), 40.0), ("r", d("2024-03-01"), None)]
    df = spark.createDataFrame(rows, "k string, m date, v double")
    seasonal = impute.seasonal_mean_impute(df, ["k"], "m", "v")
    assert [r["v"] for r in seasonal.orderBy("m").collect()] == [10.0, 40.0, None, 10.0]
    overall = impute.mean_impute(seasonal, ["k"], "v")
    assert [r["v"] for r in overall.orderBy("m").collect()] == [10.0, 40.0, 20.0, 10.0]


def test_seasonal_impute_worked_example(spark):
    rows = [("x", d("2024-01-01"), 10.0), ("x", d("2025-01-01"), None), ("x", d("2024-02-01"), 20.0)]
    out = impute.seasonal_mean_impute(spark.createDataFrame(rows, "k string, fecha date, valor double"), ["k"], "fecha", "valor")
    assert [r["valor"] for r in out.orderBy("fecha").collect()] == [10.0, 20.0, 10.0]


def test_minmax_scaling(spark):
    df = spark.createDataFrame([(None, 3.0), (10.0, 3.0), (20.0, 3.0)], "a double, b double")
    out = scaling.minmax_scale(df, ["a", "b"])
    assert [(r["a"], r["b"]) for r in out.collect()] == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_minmax_scaling_per_group_and_constant(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 3.0), ("h", 7.0), ("h", 7.0)], "k string, x double")
    got = sorted((r["k"], r["x"], r["x_n"]) for r in scaling.minmax_scale_by(df, ["k"], ["x"], suffix="_n").collect())
    assert got == [("g", 1.0, 0.0), ("g", 3.0, 1.0), ("h", 7.0, 0.0), ("h", 7.0, 0.0)]


def test_numeric_columns_skip_keys(spark):
    df = spark.createDataFrame([(201501, 1, 2.0, "t")], "Year_Month bigint, n int, x double, s string")
    assert scaling.numeric_columns(df) == ["n", "x"]


def test_zscore_constant_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, x double")
    got = sorted((r["k"], r["z"]) for r in scaling.zscore_over(df, ["k"], "x").collect())
    assert got == [("a", -1.0), ("a", 1.0), ("b", 0.0)]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = profiling.describe_columns(df, ["x"]).collect()[0]
    assert (r["count"], r["min"], r["q25"], r["median"], r["q75"], r["max"]) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    single = profiling.describe_columns(spark.createDataFrame([(1.0,)], "x double"), ["x"]).collect()[0]
    assert single["std"] is None


def test_pairwise_correlation(spark):
    rows = [(1.0, 1.0, 5.0), (2.0, 5.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0)]
    out = profiling.correlation_matrix(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    got = {(r["column_a"], r["column_b"]): r["r"] for r in out.collect()}
    assert got[("a", "b")] == pytest.approx(0.5)
    assert got[("a", "c")] is None and got[("b", "c")] is None


def test_top_k_ties_by_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "p string")
    got = [(r["rank"], r["p"], r["n"]) for r in profiling.top_k_frequent(df, "p", 2).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_audit_dataset_example(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    r = audits.audit_dataset(df).collect()[0]
    assert (r["rows"], r["columns"], r["null_values"], r["duplicate_rows"]) == (2, 2, 2, 1)


def test_audit_counts_rows_only_where_equal_ones_meet(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (1, None), (None, None), (1, None)], "a int, b string")
    for audit in (audits.audit_dataset(df), audits.duplicate_rows(df)):
        assert audit.collect()[0]["duplicate_rows"] == 2
        plan = audit._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan.rpartition("Exchange hashpartitioning")[2]
    r = audits.audit_dataset(df).collect()[0]
    assert (r["rows"], r["null_values"]) == (5, 6)


def test_null_profile_keeps_zero_columns(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "x", None)], "a int, b string, c string")
    assert [(r["column_name"], r["nulls"]) for r in audits.null_profile(df).collect()] == [("a", 0), ("b", 1), ("c", 1)]


def test_stage_counts(spark):
    df = spark.range(10)
    out = audits.stage_counts([("all", df), ("even", df.where("id % 2 = 0")), ("none", df.where("id < 0"))])
    assert [(r["step"], r["stage"], r["rows"], r["lost"]) for r in out.orderBy("step").collect()] == [
        (1, "all", 10, 0), (2, "even", 5, 5), (3, "none", 0, 5),
    ]


def test_pivot_to_map_fills_missing_series(spark):
    rows = [("B", 1, "s1", 1.0), ("B", 1, "s2", None), ("B", 2, "s1", 3.0), ("C", 1, "s3", 4.0)]
    df = spark.createDataFrame(rows, "g string, t int, s string, v double")
    out = reshape.pivot_to_map(df, ["g", "t"], ["g"], "s", {"v": "v_"})
    got = {(r["g"], r["t"]): r["cells"] for r in out.collect()}
    assert got == {("B", 1): {"v_s1": 1.0, "v_s2": 0.0}, ("B", 2): {"v_s1": 3.0, "v_s2": 0.0}, ("C", 1): {"v_s3": 4.0}}


def test_pivot_to_map_rejects_repeats(spark):
    df = spark.createDataFrame([("B", 1, "s1", 1.0), ("B", 1, "s1", 2.0)], "g string, t int, s string, v double")
    with pytest.raises((PySparkException, Py4JJavaError), match="repeated"):
        reshape.pivot_to_map(df, ["g", "t"], ["g"], "s", {"v": "v_"}).collect()


def test_positional_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("x", 1.0, None, 3.0)], "k string, m1 double, m2 double, m3 double")
    got = [(r["pos"], r["value"]) for r in reshape.positional_unpivot(df, ["k"], ["m1", "m2", "m3"]).collect()]
    assert got == [(1, 1.0), (2, None), (3, 3.0)]


def test_results_survive_repartitioning(spark):
    rows = [("s%d" % (i % 7), i, float(i % 5) if i % 3 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, i int, v double")
    a = series.interpolate_linear(df, ["k"], "i", "v").orderBy("k", "i").collect()
    b = series.interpolate_linear(df.repartition(13), ["k"], "i", "v").orderBy("k", "i").collect()
    assert a == b


def test_repeat_checks_survive_counting(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)], "k string, ym int, v double")
    with pytest.raises((PySparkException, Py4JJavaError), match="repeated"):
        series.fail_on_repeated_key(df, ["k"], "ym", "station month").count()
    rows = spark.createDataFrame([("B", 1, "s1", 1.0), ("B", 1, "s1", 2.0)], "g string, t int, s string, v double")
    with pytest.raises((PySparkException, Py4JJavaError), match="repeated"):
        reshape.pivot_to_map(rows, ["g", "t"], ["g"], "s", {"v": "v_"}).count()


def test_generic_filters(spark):
    from aforo.operators import filters

    names = spark.createDataFrame([("Río Altaverde",), ("RIO ALTAVERDE ",), ("río altaverde",), ("Otro",), (None,)], "w string")
    assert filters.keyword_filter(names, "w", ["RIO ALTAVERDE"]).count() == 3
    assert filters.keyword_filter(names, "w", ["RIO ALTAVERDE"], fold=False).count() == 1
    codes = spark.createDataFrame([(" AGG-R00-000",), ("agg-r00-000",), ("AGG-R00-001",)], "c string")
    assert filters.membership_filter(codes, "c", ["AGG-R00-000"]).count() == 1
    assert filters.membership_filter(codes, "c", ["AGG-R00-000"], trim=False).count() == 0
    days = spark.createDataFrame([(d("2015-01-01"),), (d("2024-12-31"),), (d("2025-01-01"),), (None,)], "day date")
    assert filters.date_range_filter(days, "day", "2015-01-01", "2024-12-31").count() == 2


def test_profiling_options(spark):
    df = spark.createDataFrame([("b", 1.0, 2.0, 3.0), ("a", 2.0, 4.0, 1.0), ("c", 3.0, 6.0, 2.0)], "p string, x_a double, x_b double, y double")
    assert [r["p"] for r in profiling.distinct_values(df, "p", first=2).collect()] == ["a", "b"]
    pairs = [(r["column_a"], r["column_b"]) for r in profiling.correlation_matrix(df, ["x_a", "x_b", "y"], prefix="x_").collect()]
    assert pairs == [("x_a", "x_b")]


def test_quartiles_of_many_different_values(spark):
    """A million different values in one group, copies and null keys in others."""
    many = spark.range(1_000_000).select(F.lit("many").alias("k"), (F.col("id") * 7919 % 1_000_000 / 8).alias("x"))
    few = spark.createDataFrame([(None, 2.0)] * 5 + [(None, 9.0)] * 4 + [("none", None)], "k string, x double")
    got = {r["k"]: tuple(r)[2:] for r in profiling.describe_columns(many.unionByName(few), ["x"], keys=["k"]).collect()}
    assert got["many"][0] == 1_000_000 and got["many"][3:] == (0.0, 249_999.75 / 8, 499_999.5 / 8, 749_999.25 / 8, 999_999 / 8)
    assert got[None][0] == 9 and got[None][3:] == (2.0, 2.0, 2.0, 9.0, 9.0)
    assert got["none"] == (0, None, None, None, None, None, None, None)
