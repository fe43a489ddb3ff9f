"""Column functions on small rows built here, odd cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aforo.functions import (
    clean_numeric_text,
    decimal_text,
    feed_day,
    feed_timestamp,
    fold_names,
    key_to_month,
    month_end_of,
    percent_decode,
    percent_encode_url,
    valid_year_month,
    year_month_key,
    year_month_to_date,
)


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_valid_year_month_examples(spark):
    values = ["201501", "201512", "201513", "bad", "201500", None, "201501.0", " 201502 ", "", "ANN", " 2015-1", "NaN", "-201501"]
    assert one_column(spark, values, valid_year_month) == [
        True, True, False, False, False, False, True, True, False, False, False, False, False,
    ]


def test_year_month_key_takes_integer_part(spark):
    assert one_column(spark, ["201501.0", "201507.9", "201513", None], year_month_key) == [201501, 201507, None, None]


def test_year_month_to_date(spark):
    got = one_column(spark, ["201502", "201501.0", "bad", "201513", "000001", "000101"], year_month_to_date)
    assert got == [dt.date(2015, 2, 1), dt.date(2015, 1, 1), None, None, None, dt.date(1, 1, 1)]


def test_key_to_month_guards_year_range(spark):
    assert one_column(spark, [201501, 999912, 1000001, -201501], key_to_month, "bigint") == [
        dt.date(2015, 1, 1), dt.date(9999, 12, 1), None, None,
    ]


def test_clean_numeric_text_worked_examples(spark):
    assert one_column(spark, ["<1,5", ">2.0", " 3 "], clean_numeric_text) == [1.5, 2.0, 3.0]


def test_clean_numeric_text_odd_cases(spark):
    values = ["1,234", "1.234,5", "nan", "1d", "ND", "N.D.", "", None, ">2000", "0x1p3", "Infinity"]
    assert one_column(spark, values, clean_numeric_text) == [1.234, None, None, None, None, None, None, None, 2000.0, None, None]


def test_decimal_text_rejects_non_decimal(spark):
    values = ["2.621", " 1.5 ", "\t2\n", "-1", "+3", "1e3", "NaN", "ERR", "-", "1,234", "", None, "0x10", "Infinity", "1d"]
    assert one_column(spark, values, decimal_text) == [
        2.621, 1.5, 2.0, -1.0, 3.0, 1000.0, None, None, None, None, None, None, None, None, None,
    ]


def test_feed_timestamp_only_real_times(spark):
    values = [
        "2024-01-15T06:30:00.000",
        "2024-02-29T23:59:59.999",
        "2023-02-29T00:00:00.000",
        "2024-13-01T00:00:00.000",
        "0000-00-00",
        "2021/05/07 10:00",
        "2024-01-15T24:00:00.000",
        "2024-01-15T06:30:60.000",
        None,
    ]
    assert one_column(spark, values, feed_timestamp) == [
        dt.datetime(2024, 1, 15, 6, 30),
        dt.datetime(2024, 2, 29, 23, 59, 59, 999000),
        None, None, None, None, None, None, None,
    ]


def test_feed_timestamp_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 does not exist in New York on this day; it is a valid naive time.
        assert one_column(spark, ["2024-03-10T02:30:00.000"], feed_timestamp) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_feed_day_layouts(spark):
    values = ["2019-01-05", "2019/01/05", "2019-01-05 00:00:00", "2019-01/05", "2019-02-30", "05/01/2019", None]
    assert one_column(spark, values, feed_day) == [
        dt.date(2019, 1, 5), dt.date(2019, 1, 5), dt.date(2019, 1, 5), None, None, None, None,
    ]


def test_month_end_of_leap_years(spark):
    df = spark.createDataFrame([(2024, 2), (2023, 2), (2024, 13), (2024, 12)], "y int, m int")
    got = [r[0] for r in df.select(month_end_of("y", "m")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2023, 2, 28), None, dt.date(2024, 12, 31)]


def test_fold_names_law(spark):
    names = ["Bogotá", "BOGOTA", "bogotá", "Cañaverde", "Pueblo Ámbar ", "güicán"]
    got = one_column(spark, names, fold_names)
    assert got == ["BOGOTA", "BOGOTA", "BOGOTA", "CAÑAVERDE", "PUEBLO AMBAR ", "GÜICAN"]


def test_percent_decode(spark):
    values = ["ReservasHidr%C3%A1ulicasenMasa.csv", "a+b%C3%A1", "x%2F50%25", "bad%zz%", "%FF", "plain name"]
    got = one_column(spark, values, percent_decode)
    assert got == ["ReservasHidráulicasenMasa.csv", "a+bá", "x/50%", "bad%zz%", "�", "plain name"]


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://example.com/ReservasHidráulicasenMasa.csv", "https://example.com/ReservasHidr%C3%A1ulicasenMasa.csv"),
        ("https://x.y/á b?c=%20", "https://x.y/%C3%A1%20b?c=%20"),
        ("https://x.y/a*b+c~d_e.f-g", "https://x.y/a%2Ab%2Bc~d_e.f-g"),
        ("https://x.y/%2F50%25", "https://x.y/%2F50%25"),
    ],
)
def test_percent_encode_url(spark, url, expected):
    assert one_column(spark, [url], percent_encode_url) == [expected]
