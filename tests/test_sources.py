"""Source jobs without SQL statements, checked against plain-Python versions
computed row by row from the same tables."""

import json
import os
import urllib.parse

import pandas as pd
import pytest

from aforo.jobs import JOBS
from aforo.sources.delimited import read_headed_csv

FOLDERS = ["sf0.01", "odd"]


def table(data_dir, folder, name):
    return pd.read_parquet(os.path.join(data_dir, folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_file_manifest_matches_urllib(spark, data_dir, folder):
    listing = table(data_dir, folder, "file_listing")
    keep = listing[(listing["type"] == "file") & listing["download_url"].notna() & (listing["download_url"] != "")]
    expected = {
        int(r.entry_id): (
            urllib.parse.unquote(r.name, errors="replace"),
            urllib.parse.quote(r.download_url, safe=":/?&=%"),
            None if pd.isna(r.size) else int(r.size),
        )
        for r in keep.itertuples()
    }
    got = {r["entry_id"]: (r["file_name"], r["safe_url"], r["size"]) for r in JOBS["raw_file_manifest"](spark, os.path.join(data_dir, folder)).collect()}
    assert got == expected


def _payload_rows(payloads):
    rows = {}
    for p in payloads.itertuples():
        try:
            body = json.loads(p.body)
        except (json.JSONDecodeError, TypeError):
            continue
        params = ((body or {}).get("properties") or {}).get("parameter") or {}
        maps = {m: params.get(k) for k, m in [("PRECTOTCORR", "p"), ("T2M_MAX", "a"), ("T2M_MIN", "b")]}
        keys = set()
        for m in maps.values():
            if isinstance(m, dict):
                keys |= set(m)
        for k in keys:
            if not k.lstrip("-").isdigit() or not 1 <= int(k) % 100 <= 12:
                continue

            def value(m):
                v = m.get(k) if isinstance(m, dict) else None
                return None if v is None or float(v) == -999.0 else float(v)

            rows[(int(p.payload_id), int(k))] = (p.station_code, value(maps["p"]), value(maps["a"]), value(maps["b"]))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_flatten_matches_json(spark, data_dir, folder):
    expected = _payload_rows(table(data_dir, folder, "climate_payloads"))
    out = JOBS["climate_payload_flatten"](spark, os.path.join(data_dir, folder)).collect()
    got = {(r["payload_id"], r["year_month"]): (r["station_code"], r["precipitation_mm"], r["temp_max_c"], r["temp_min_c"]) for r in out}
    assert got == expected
    for r in out:
        assert r["month"].year * 100 + r["month"].month == r["year_month"]


def _clean_climate(raw):
    v = pd.to_numeric(raw["year_month"].str.strip().where(raw["year_month"].str.strip().str.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", na=False)), errors="coerce")
    keep = raw[(v % 100 >= 1) & (v % 100 <= 12)].copy()
    keep["year_month"] = v[keep.index].astype("int64")
    return keep.drop_duplicates()


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_station_matrix_matches_pandas(spark, data_dir, folder):
    raw = table(data_dir, folder, "climate_monthly")
    stations = table(data_dir, folder, "stations")[["station_code", "basin_code"]]
    rows = _clean_climate(raw).merge(stations, on="station_code")
    expected = {}
    for basin, g in rows.groupby("basin_code"):
        members = sorted(g["station_code"].unique())
        for key, k in g.groupby("year_month"):
            cells = {}
            for s in members:
                hit = k[k["station_code"] == s]
                for m in ["precipitation_mm", "temp_max_c", "temp_min_c"]:
                    v = hit[m].iloc[0] if len(hit) else None
                    cells[f"{m}_{s}"] = 0.0 if v is None or pd.isna(v) else float(v)
            expected[(basin, int(key))] = cells
    got = {(r["basin_code"], r["year_month"]): r["cells"] for r in JOBS["pivot_station_matrix"](spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k])


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_climate_master_matches_pandas(spark, data_dir, folder):
    raw = table(data_dir, folder, "climate_monthly")
    stations = table(data_dir, folder, "stations")[["station_code", "basin_code"]]
    rows = _clean_climate(raw).sort_values(["station_code", "year_month"])
    rows["lag"] = rows.groupby("station_code")["precipitation_mm"].shift(1)
    rows = rows.merge(stations, on="station_code")
    expected = {}
    for basin, g in rows.groupby("basin_code"):
        g = g.copy()
        for c in ["precipitation_mm", "lag"]:
            x = g[c].fillna(0.0)
            lo, hi = x.min(), x.max()
            g[c + "_s"] = (x - lo) / (hi - lo) if hi > lo else 0.0
        members = sorted(g["station_code"].unique())
        for key, k in g.groupby("year_month"):
            cells = {}
            for s in members:
                hit = k[k["station_code"] == s]
                cells[f"Precipitacion_mm_{s}"] = float(hit["precipitation_mm_s"].iloc[0]) if len(hit) else 0.0
                cells[f"Prec_Lag1_{s}"] = float(hit["lag_s"].iloc[0]) if len(hit) else 0.0
            expected[(basin, int(key))] = cells
    got = {(r["basin_code"], r["year_month"]): r["features"] for r in JOBS["climate_master"](spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_pivot_mean_matches_pandas(spark, data_dir, folder):
    lab = table(data_dir, folder, "lab_results")
    ok_ts = lab["sample_date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}", na=False)
    lab = lab[ok_ts].copy()
    lab["ts"] = pd.to_datetime(lab["sample_date"], format="%Y-%m-%dT%H:%M:%S.%f", errors="coerce")
    plain = lab["result"].str.fullmatch(r"\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*", na=False)
    lab["v"] = pd.to_numeric(lab["result"].where(plain).str.strip(), errors="coerce")
    lab = lab[lab["ts"].notna() & lab["v"].notna()]
    means = lab.groupby(["ts", "parameter"])["v"].mean()
    expected = {}
    for (ts, p), v in means.items():
        expected.setdefault(ts.to_pydatetime(), {})[p] = v
    got = {r["sample_ts"]: r["means"] for r in JOBS["pivot_mean"](spark, os.path.join(data_dir, folder)).collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_quantiles_within_rank_error(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = {}
    for r in JOBS["river_readings_ingest"](spark, tables).select("station_code", "value").collect():
        exact.setdefault(r["station_code"], []).append(r["value"])
    for r in JOBS["approx_quartiles"](spark, tables).collect():
        values = sorted(exact[r["station_code"]])
        n = len(values)
        assert r["n"] == n and r["q1"] <= r["median"] <= r["q3"]
        for q, p in [(r["q1"], 0.25), (r["median"], 0.5), (r["q3"], 0.75)]:
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_p99_cap(spark, data_dir, folder):
    rows = JOBS["outlier_cap_p99"](spark, os.path.join(data_dir, folder)).collect()
    by_gauge = {}
    for r in rows:
        by_gauge.setdefault(r["station_code"], []).append(r)
        assert r["capped"] == min(r["value"], r["p99"])
    for gauge in by_gauge.values():
        values = sorted(r["value"] for r in gauge)
        n, p99 = len(values), gauge[0]["p99"]
        assert len({r["p99"] for r in gauge}) == 1
        assert sum(v < p99 for v in values) - 0.01 * n - 1 <= 0.99 * n <= sum(v <= p99 for v in values) + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_fetch_prefers_latest_value(spark, data_dir, folder):
    payloads = table(data_dir, folder, "climate_payloads")
    flat = _payload_rows(payloads)
    order = {int(p.payload_id): (p.fetched_at, int(p.payload_id)) for p in payloads.itertuples()}
    best = {}
    for (pid, key), (station, *values) in flat.items():
        slot = best.setdefault((station, key), [None, None, None, set()])
        slot[3].add(pid)
        for i, v in enumerate(values):
            if v is not None and (slot[i] is None or order[pid] > slot[i][0]):
                slot[i] = (order[pid], v)
    expected = {k: tuple(None if s is None else s[1] for s in v[:3]) + (len(v[3]),) for k, v in best.items()}
    out = JOBS["payload_latest_fetch"](spark, os.path.join(data_dir, folder)).collect()
    got = {(r["station_code"], r["year_month"]): (r["precipitation_mm"], r["temp_max_c"], r["temp_min_c"], r["fetches"]) for r in out}
    assert got == expected


def test_doubled_quotes_in_headed_csv(spark, tmp_folder):
    # An invented reservoir name with quotes and a comma in it.
    with open(f"{tmp_folder}/a.csv", "w", encoding="utf-8") as file:
        file.write('name,volume\n"Emb. ""El, Alto""",1.5\n')
    row = read_headed_csv(spark, tmp_folder, {"name": "string", "volume": "double"}).first()
    assert (row["name"], row["volume"]) == ('Emb. "El, Alto"', 1.5)
