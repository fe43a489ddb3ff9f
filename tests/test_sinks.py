"""Publishing replaces the current version without deleting the earlier one."""

import os

from aforo.sources.sinks import current_version, publish, read_published


def test_publish_replaces_current_version(spark, tmp_folder):
    first = publish(spark.createDataFrame([(1,)], "x int"), tmp_folder, "t")
    second = publish(spark.createDataFrame([(2,), (3,)], "x int"), tmp_folder, "t")
    assert first != second
    assert sorted(r["x"] for r in read_published(spark, tmp_folder, "t").collect()) == [2, 3]
    assert current_version(spark, tmp_folder, "t")["path"] == second
    assert os.path.isdir(first.replace("file:", ""))


def test_publish_partitioned(spark, tmp_folder):
    df = spark.createDataFrame([(2020, 1.0), (2021, 2.0)], "year int, v double")
    path = publish(df, tmp_folder, "p", partition_by=["year"])
    assert sorted(n for n in os.listdir(path) if not n.startswith((".", "_"))) == ["year=2020", "year=2021"]
    assert read_published(spark, tmp_folder, "p").count() == 2


def test_missing_table(spark, tmp_folder):
    assert current_version(spark, tmp_folder, "nothing") is None
