"""The streaming monthly levels: restart, late rows and repeated ids."""

import datetime as dt
import os
import shutil

import pytest

from aforo.sources.sinks import current_version, read_published
from aforo.streaming import river_levels
from aforo.streaming.river_levels import TABLE, monthly_levels, start_monthly_levels

SCHEMA = (
    "reading_id bigint, station_code string, latitude string, longitude string, value string, "
    "observed_at string, unit string, sensor string, received_at timestamp_ntz"
)


def reading(i, station, value, observed, received, lat="4.5", lon="-74.0"):
    # Made-up feed rows for the test.
    return (i, station, lat, lon, value, observed, "m", "radar", received)


def test_stream_restarts_without_losing_or_double_counting(spark, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    out = os.path.join(tmp_folder, "tables")
    checkpoint = os.path.join(tmp_folder, "checkpoint")
    t0 = dt.datetime(2024, 1, 10)
    first = [
        reading(1, "G1", "1.0", "2024-01-05T10:00:00.000", t0),
        reading(2, "G1", "3.0", "2024-01-20T10:00:00.000", t0),
        reading(3, "G2", "2.0", "2024-02-01T00:00:00.000", t0),
        reading(4, "G2", "9.0", "2024-02-02T00:00:00.000", t0),  # above the ceiling
        reading(5, "G2", "ERR", "2024-02-02T00:00:00.000", t0),  # does not parse
    ]
    late = dt.datetime(2024, 4, 1)
    second = [
        reading(1, "G1", "1.0", "2024-01-05T10:00:00.000", t0),  # a copy arriving again
        reading(6, "G1", "5.0", "2024-01-25T00:00:00.000", late),  # two months late
        reading(7, "G3", "2.5", "2024-03-01T00:00:00.000", late, lat="9.0"),  # outside the box
    ]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part1"))
    q = start_monthly_levels(spark, landing, checkpoint, out, pattern="*.parquet")
    q.awaitTermination()
    after_first = {(r["station_code"], r["month"]): (r["n"], r["level"]) for r in read_published(spark, out, TABLE).collect()}
    assert after_first == {("G1", dt.date(2024, 1, 1)): (2, 2.0), ("G2", dt.date(2024, 2, 1)): (1, 2.0)}

    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "part2"))
    q = start_monthly_levels(spark, landing, checkpoint, out, pattern="*.parquet")
    q.awaitTermination()
    final = read_published(spark, out, TABLE).collect()
    got = {(r["station_code"], r["month"]): (r["n"], r["level"], r["last_received"]) for r in final}
    assert got == {("G1", dt.date(2024, 1, 1)): (3, 3.0, late), ("G2", dt.date(2024, 2, 1)): (1, 2.0, t0)}

    batch = monthly_levels(spark.createDataFrame(first + second, SCHEMA))
    assert sorted(tuple(r) for r in batch.collect()) == sorted(tuple(r) for r in final)


def test_table_may_be_a_file_or_a_folder_that_grows(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(river_levels, "output_dir", lambda session: os.path.join(tmp_folder, "tables"))
    t0 = dt.datetime(2024, 1, 10)
    first = [reading(1, "G1", "1.0", "2024-01-05T10:00:00.000", t0), reading(2, "G1", "3.0", "2024-01-20T10:00:00.000", t0)]
    more = [reading(1, "G1", "1.0", "2024-01-05T10:00:00.000", t0), reading(3, "G1", "2.0", "2024-01-21T00:00:00.000", t0)]
    folder, single = os.path.join(tmp_folder, "parts"), os.path.join(tmp_folder, "single")
    table = os.path.join(folder, "river_readings.parquet")

    def levels(root):
        return [(r["station_code"], r["n"], r["level"]) for r in river_levels.river_levels_streaming(spark, root).collect()]

    spark.createDataFrame(first, SCHEMA).repartition(2).write.parquet(table)
    assert levels(folder) == [("G1", 2, 2.0)]
    spark.createDataFrame(more, SCHEMA).coalesce(1).write.mode("append").parquet(table)
    assert levels(folder) == [("G1", 3, 2.0)]

    os.mkdir(single)
    part = next(name for name in os.listdir(table) if name.endswith(".parquet"))
    shutil.copy(os.path.join(table, part), os.path.join(single, "river_readings.parquet"))
    assert levels(single)[0][0] == "G1"


def test_only_an_absent_table_counts_as_unpublished(spark, tmp_folder):
    assert current_version(spark, tmp_folder, "nothing") is None
    with pytest.raises(Exception, match="(?i)no.*filesystem"):
        current_version(spark, "unknownstore://tables", "nothing")
