"""The fused, enriched and final master tables, checked against the jobs
they are built from and against the properties a training table needs."""

import datetime as dt
import os

import pytest

from aforo.jobs import JOBS


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _next_month(d):
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def test_fused_master(spark, tables):
    fused = JOBS["fused_master"](spark, tables).collect()
    by_basin = {}
    for r in fused:
        by_basin.setdefault(r["basin_code"], []).append(r)
    assert len({(r["basin_code"], r["month"]) for r in fused}) == len(fused)
    for rows in by_basin.values():
        months = sorted(r["month"] for r in rows)
        assert all(_next_month(a) == b for a, b in zip(months, months[1:])), "months must be consecutive"
        for col in ("features", "level", "level_norm", "quality"):
            present = [r[col] is not None for r in rows]
            assert all(present) or not any(present), f"{col} must be filled everywhere once it has a value"

    master = {(r["basin_code"], r["year_month"]): r["features"] for r in JOBS["climate_master"](spark, tables).collect()}
    for r in fused:
        key = (r["basin_code"], r["month"].year * 100 + r["month"].month)
        if key in master:
            assert r["features"] == pytest.approx(master[key])

    stations = {r["station_code"]: r["basin_code"] for r in spark.read.parquet(os.path.join(tables, "stations.parquet")).collect()}
    sums = {}
    for r in JOBS["river_level_series"](spark, tables).collect():
        if r["station_code"] in stations:
            key = (stations[r["station_code"]], r["month_end"].replace(day=1))
            s = sums.setdefault(key, [0.0, 0])
            s[0] += r["level"]
            s[1] += 1
    fused_levels = {(r["basin_code"], r["month"]): r["level"] for r in fused}
    for key, (total, n) in sums.items():
        assert fused_levels[key] == pytest.approx(total / n)


def test_enriched_and_final_masters(spark, tables):
    fused = JOBS["fused_master"](spark, tables)
    enriched = JOBS["enriched_master"](spark, tables).collect()
    assert len(enriched) == fused.count()
    assert all(r["climate_index"] is not None and r["reservoir_volume"] is not None for r in enriched)

    final = JOBS["final_training_table"](spark, tables).collect()
    assert len(final) == len(enriched)
    for r in final:
        for name in ("level", "level_norm", "climate_index", "reservoir_volume"):
            assert 0.0 <= r[name] <= 1.0
        for name in ("features", "quality"):
            if r[name] is not None:
                assert all(0.0 <= v <= 1.0 for v in r[name].values())


def test_enrichment_uses_every_source_region_and_year(spark, tables):
    rows = {r["month"]: r for r in JOBS["enriched_master"](spark, tables).collect()}
    sources = {}
    for line in spark.read.parquet(f"{tables}/index_lines.parquet").select("source", "line").collect():
        parts = (line["line"] or "").split()
        if len(parts) >= 3 and parts[0].isdigit() and parts[2] != "n/a" and float(parts[2]) > -99:
            sources.setdefault((int(parts[0]), int(parts[1])), []).append(float(parts[2]))
    early = [m for m in rows if m.year < 2015 and (m.year, m.month) in sources]
    assert early
    for month in early:
        values = sources[month.year, month.month]
        assert rows[month]["climate_index"] == pytest.approx(sum(values) / len(values))
