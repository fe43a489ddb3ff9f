"""Series operators against plain-Python versions on random small series
(nulls, single rows and all-null series included)."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aforo.operators import series
from aforo.plans.water_quality import conform
from aforo.sources.delimited import read_headed_csv

values = st.lists(st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)), min_size=1, max_size=12)
many = st.lists(values, min_size=1, max_size=4)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def linear_expected(vs):
    seen = [(i, v) for i, v in enumerate(vs) if v is not None]
    out = []
    for i, v in enumerate(vs):
        if v is not None:
            out.append(v)
            continue
        before = [(j, w) for j, w in seen if j < i]
        after = [(j, w) for j, w in seen if j > i]
        if before and after:
            (i0, v0), (i1, v1) = before[-1], after[0]
            out.append(v0 + (v1 - v0) * (i - i0) / (i1 - i0))
        elif before:
            out.append(before[-1][1])
        elif after:
            out.append(after[0][1])
        else:
            out.append(None)
    return out


def fill_expected(vs):
    out, last = [], None
    for v in vs:
        last = v if v is not None else last
        out.append(last)
    first = next((v for v in vs if v is not None), None)
    return [first if v is None else v for v in out]


def frame(spark, groups):
    rows = [(f"s{g}", i, v) for g, vs in enumerate(groups) for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "k string, i int, v double")


def by_series(df, col="v"):
    out = {}
    for r in df.orderBy("k", "i").collect():
        out.setdefault(r["k"], []).append(r[col])
    return out


@SETTINGS
@given(groups=many)
def test_interpolation_matches_plain_python(spark, groups):
    got = by_series(series.interpolate_linear(frame(spark, groups), ["k"], "i", "v"))
    for g, vs in enumerate(groups):
        assert got[f"s{g}"] == pytest.approx(linear_expected(vs))


@SETTINGS
@given(groups=many)
def test_fill_matches_plain_python(spark, groups):
    got = by_series(series.fill_forward_backward(frame(spark, groups), ["k"], "i", ["v"]))
    for g, vs in enumerate(groups):
        assert got[f"s{g}"] == fill_expected(vs)


@SETTINGS
@given(months=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=8, unique=True))
def test_densify_skips_no_month(spark, months):
    base = dt.date(2019, 11, 1)

    def month(n):
        return dt.date(base.year + (base.month - 1 + n) // 12, (base.month - 1 + n) % 12 + 1, 1)

    rows = [("g", month(n), float(n)) for n in months]
    dense = series.densify_months(spark.createDataFrame(rows, "k string, month date, v double"), ["k"]).collect()
    got = {r["month"]: r["v"] for r in dense}
    assert sorted(got) == [month(n) for n in range(min(months), max(months) + 1)]
    assert all(got[month(n)] == (float(n) if n in months else None) for n in range(min(months), max(months) + 1))


def test_conform_requires_every_hint(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00.000", "x")], "sample_date string, parameter string")
    with pytest.raises(ValueError, match="water"):
        conform(df)


def test_csv_by_name_with_missing_column(spark, tmp_folder):
    path = os.path.join(tmp_folder, "a.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('capacity,reservoir_code,obs_date\n10.5,E1,2019-01-05\n"x",E2,\n')
    types = {"obs_date": "string", "reservoir_code": "string", "useful_volume": "double", "capacity": "double"}
    got = sorted((tuple(r) for r in read_headed_csv(spark, tmp_folder, types).collect()), key=lambda r: r[1])
    assert got == [("2019-01-05", "E1", None, 10.5), (None, "E2", None, None)]
