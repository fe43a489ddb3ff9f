"""High-water events on small made-up gauges."""

import datetime as dt

import pytest

from aforo.plans import hydrology

START = dt.datetime(2020, 1, 1)


def readings(spark, levels):
    """One reading per (gauge, hour, level), with ids in order."""
    rows = [(i, gauge, START + dt.timedelta(hours=hour), level) for i, (gauge, hour, level) in enumerate(levels)]
    return spark.createDataFrame(rows, "reading_id long, station_code string, observed_at timestamp_ntz, level double")


def test_gaps_of_up_to_72_hours_stay_one_event(spark):
    thresholds = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "station_code string, threshold double")
    levels = readings(
        spark,
        [("a", 20, 2.0), ("a", 30, 0.5), ("a", 92, 3.0), ("a", 93, 3.0), ("a", 166, 2.5), ("b", 23, 1.0), ("b", 24, 1.5)],
    )
    got = sorted(tuple(r) for r in hydrology.high_water(levels.union(levels), thresholds).collect())
    at = lambda hour: START + dt.timedelta(hours=hour)
    assert got == [
        ("a", at(20), at(93), 3, 1.0, 3.0, at(92)),
        ("a", at(166), at(166), 1, 1.0, 2.5, at(166)),
        ("b", at(24), at(24), 1, 1.0, 1.5, at(24)),
    ]


def test_threshold_is_the_least_level_that_enough_readings_keep_to(spark):
    levels = readings(spark, [("a", i, float(i)) for i in range(1, 101)] + [("b", i, 2.0) for i in range(5)])
    assert {tuple(r) for r in hydrology.usual_levels(levels).collect()} == {("a", 95.0), ("b", 2.0)}


def test_events_shorter_than_a_day_are_refused(spark):
    with pytest.raises(ValueError):
        hydrology.high_water(None, None, hours=12)
