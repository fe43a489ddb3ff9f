"""Published tables: every audit row recomputed in Python from the published
tables themselves, and the quarantine tables of the ingests holding exactly
the rows the typed tables leave out."""

import os

import pytest

from aforo.jobs import JOBS
from aforo.sources.sinks import read_published
from aforo.sources.tables import output_dir


def _cells(row):
    for v in row:
        if isinstance(v, dict):
            yield from v.values()
        else:
            yield v


def _hashable(row):
    return tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in row)


def test_publish_with_audits(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    audit = {r["artifact"]: r.asDict() for r in JOBS["publish_with_audits"](spark, tables).collect()}
    widths = {"climate_master": 3, "river_level_series": 4, "water_quality_matrix": 3, "climate_index_series": 3}
    assert set(audit) == set(widths)
    out = output_dir(spark)
    basins = read_published(spark, out, "climate_master_audit").select("basin_code", "rows").collect()
    assert audit["climate_master"]["rows"] == sum(r["rows"] for r in basins) and len(basins) > 1
    for name, width in widths.items():
        rows = [tuple(r) for r in read_published(spark, out, name).select(*JOBS[name](spark, tables).columns).collect()]
        a = audit[name]
        assert a["rows"] == len(rows)
        assert a["columns"] == width
        assert a["null_values"] == sum(v is None for r in rows for v in _cells(r))
        assert a["duplicate_rows"] == len(rows) - len({_hashable(r) for r in rows})
        if name == "climate_master":
            assert a["outside_0_1_range"] == sum(v is not None and not 0 <= v <= 1 for r in rows for v in _cells(r) if isinstance(v, float))
        else:
            assert a["outside_0_1_range"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantines(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    out = output_dir(spark)
    raw = spark.read.parquet(os.path.join(tables, "river_readings.parquet"))
    valid_ids = {r["reading_id"] for r in JOBS["river_readings_ingest"](spark, tables).select("reading_id").collect()}
    bad = read_published(spark, out, "river_readings_quarantine")
    assert bad.columns == raw.columns
    bad_ids = [r["reading_id"] for r in bad.select("reading_id").collect()]
    assert len(bad_ids) == len(set(bad_ids))
    assert not valid_ids & set(bad_ids)
    assert valid_ids | set(bad_ids) == {r["reading_id"] for r in raw.select("reading_id").distinct().collect()}

    typed = JOBS["reservoir_ingest"](spark, tables).count()
    held = read_published(spark, out, "reservoir_daily_quarantine").count()
    assert typed + held == spark.read.parquet(os.path.join(tables, "reservoir_daily.parquet")).distinct().count()

    typed_ids = [r["result_id"] for r in JOBS["lab_results_ingest"](spark, tables).select("result_id").collect()]
    held_ids = [r["result_id"] for r in read_published(spark, out, "lab_results_quarantine").collect()]
    raw = spark.read.parquet(os.path.join(tables, "lab_results.parquet"))
    assert held_ids and sorted(typed_ids + held_ids) == sorted(r["result_id"] for r in raw.select("result_id").collect())

    flat_ids = {r["payload_id"] for r in JOBS["climate_payload_flatten"](spark, tables).select("payload_id").collect()}
    held_ids = {r["payload_id"] for r in read_published(spark, out, "climate_payloads_quarantine").select("payload_id").collect()}
    assert not flat_ids & held_ids
