"""The basin jobs against plain Python on the same panel, row by row."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from aforo.jobs import JOBS
from aforo.plans import basins

MEASURES = basins.MEASURES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def panel(spark, tables):
    """Per basin its months in order, each as a dict with None for missing values."""
    rows = sorted(basins.build_panel(spark, tables).collect(), key=lambda r: (r["basin_code"], r["month"]))
    by_basin = defaultdict(list)
    for r in rows:
        by_basin[r["basin_code"]].append(r.asDict())
    return dict(by_basin)


def number(month):
    return month.year * 12 + month.month - 1


def collected(spark, tables, job, *keys):
    rows = JOBS[job](spark, tables).collect()
    found = {tuple(r[k] for k in keys): r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def close(a, b):
    return (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def plain_episodes(tables):
    wide = pd.read_parquet(os.path.join(tables, "index_wide.parquet")).drop_duplicates()
    values = defaultdict(dict)
    for r in wide.itertuples():
        for m in range(12):
            v = getattr(r, f"m{m + 1:02d}")
            if pd.notna(v) and v != -99.9:
                values[r.source][int(r.yr) * 12 + m] = v
    found = {}
    for source, by_month in values.items():
        mean = {m: round((by_month[m - 1] + v + by_month[m + 1]) / 3, 2) for m, v in by_month.items() if m - 1 in by_month and m + 1 in by_month}
        for phase, side in (("el_nino", 1), ("la_nina", -1)):
            inside = {m for m, v in mean.items() if v * side >= 0.5}
            for first in sorted(m for m in inside if m - 1 not in inside):
                last = first
                while last + 1 in inside:
                    last += 1
                if last - first >= 4:
                    peak = max((mean[m] for m in range(first, last + 1)), key=abs)
                    found[source, first] = (phase, last, last - first + 1, peak)
    return found, set(wide["source"])


def test_episodes_are_unbroken_runs(spark, tables):
    rows = collected(spark, tables, "climate_phase_episodes", "source", "start_month")
    got = {(s, number(m)): (r["phase"], number(r["end_month"]), r["months"], r["peak"]) for (s, m), r in rows.items()}
    assert got and got == plain_episodes(tables)[0]


def test_phase_response(spark, tables, panel):
    episodes, sources = plain_episodes(tables)
    phase_of = {(source, m): phase for (source, first), (phase, last, *_) in episodes.items() for m in range(first, last + 1)}
    links = pd.read_parquet(os.path.join(tables, "basin_links.parquet")).set_index("basin_code")["index_source"]
    want = {}
    for basin, rows in panel.items():
        source = links.get(basin)
        if source not in sources:
            continue
        groups = defaultdict(list)
        for r in rows:
            groups[phase_of.get((source, number(r["month"])), "neutral")].append(r)
        for phase, own in groups.items():
            means = {"months": len(own)}
            for c in ("precipitation", "level"):
                known = [r for r in own if r[c] is not None]
                normals = [np.mean([q[c] for q in rows if q[c] is not None and q["month"].month == r["month"].month]) for r in known]
                means |= {c: np.mean([r[c] for r in known]) if known else None, f"{c}_normal": np.mean(normals) if known else None}
            want[basin, phase] = means
    got = collected(spark, tables, "basin_phase_response", "basin_code", "phase")
    assert got.keys() == want.keys()
    assert all(close(got[k][c], v) for k, means in want.items() for c, v in means.items())


def test_driver_lags(spark, tables, panel):
    want = {}
    for basin, rows in panel.items():
        by_month = {number(r["month"]): r for r in rows}
        for driver in basins.DRIVERS:
            for lag in range(13):
                pairs = [(by_month[m - lag][driver], r["level"]) for m, r in by_month.items() if m - lag in by_month]
                pairs = [p for p in pairs if None not in p]
                if len(pairs) >= 2 and all(len(set(side)) > 1 for side in zip(*pairs)):
                    want[basin, driver, lag] = (len(pairs), np.corrcoef(np.array(pairs).T)[0, 1])
    got = collected(spark, tables, "level_driver_lags", "basin_code", "driver", "lag")
    assert got.keys() == want.keys()
    assert all(got[k]["pairs"] == n and got[k]["r"] == pytest.approx(r, abs=1e-6) for k, (n, r) in want.items())


def scaled_columns(rows):
    """The basin's columns with any value, with their least value and width."""
    ranges = {}
    for c in MEASURES:
        known = [r[c] for r in rows if r[c] is not None]
        if known:
            ranges[c] = (min(known), max(known) - min(known))
    return {c: [None if r[c] is None else (r[c] - low) / width if width else 0.0 for r in rows] for c, (low, width) in ranges.items()}, ranges


def test_nearest_months_fill_gaps(spark, tables, panel):
    got = collected(spark, tables, "knn_impute", "basin_code", "month")
    assert len(got) == sum(map(len, panel.values()))
    for basin, rows in panel.items():
        scaled, _ = scaled_columns(rows)
        complete = [i for i, r in enumerate(rows) if all(r[c] is not None for c in scaled)]
        for i, r in enumerate(rows):
            has, gaps = [c for c in scaled if r[c] is not None], [c for c in scaled if r[c] is None]
            near = complete
            if has:
                near = sorted(complete, key=lambda j: (round(sum((scaled[c][i] - scaled[c][j]) ** 2 for c in has) / len(has), 9), j))[:5]
            want = r | {c: math.fsum(rows[j][c] for j in near) / len(near) for c in gaps if near}
            row = got[basin, r["month"]]
            assert row["imputed"] == (len(gaps) if near else 0)
            assert all(close(row[c], want[c]) for c in MEASURES), (basin, r["month"], row, want)


def test_chained_regressions_fill_gaps(spark, tables, panel):
    """Each fit is solved as least squares with the penalty as extra rows."""
    got = collected(spark, tables, "mice_impute", "basin_code", "month")
    for basin, rows in panel.items():
        scaled, ranges = scaled_columns(rows)
        values = np.array([scaled[c] for c in scaled], dtype=float).T
        gaps = np.isnan(values)
        values = np.where(gaps, np.nanmean(values, axis=0), values)
        for _ in range(10):
            for j in range(len(scaled)):
                if gaps[:, j].any():
                    x = np.column_stack([np.delete(values, j, axis=1), np.ones(len(rows))])
                    penalty = np.sqrt(0.001) * np.eye(x.shape[1])[:-1]
                    known = ~gaps[:, j]
                    fit = np.linalg.lstsq(np.vstack([x[known], penalty]), np.append(values[known, j], np.zeros(len(penalty))), rcond=None)[0]
                    values[gaps[:, j], j] = x[gaps[:, j]] @ fit
        for i, r in enumerate(rows):
            row = got[basin, r["month"]]
            assert row["imputed"] == gaps[i].sum()
            for j, c in enumerate(scaled):
                low, width = ranges[c]
                want = r[c] if r[c] is not None else values[i, j] * width + low
                assert row[c] == pytest.approx(want, rel=1e-5, abs=1e-5 * max(width, 1e-3)), (basin, r["month"], c)
            assert all(row[c] is None for c in MEASURES if c not in scaled)


def test_training_windows(spark, tables, panel):
    got = collected(spark, tables, "basin_training_windows", "basin_code", "month")
    with_level = {b: rows for b, rows in panel.items() if any(r["level"] is not None for r in rows)}
    assert {b for b, _ in got} == {b for b, rows in with_level.items() if len(rows) > 12}
    assert len(got) == sum(max(0, len(rows) - 12) for rows in with_level.values())
    for basin, rows in with_level.items():
        filled = []
        last = next(r["level"] for r in rows if r["level"] is not None)
        for r in rows:
            last = last if r["level"] is None else r["level"]
            filled.append(last)
        low, width = min(filled), max(filled) - min(filled)
        levels = [(v - low) / width if width else 0.0 for v in filled]
        for t in range(11, len(rows) - 1):
            row = got[basin, rows[t]["month"]]
            assert [len(w) for w in row["window"]] == [5] * 12
            assert [w[1] for w in row["window"]] == pytest.approx(levels[t - 11 : t + 1])
            assert row["target"] == pytest.approx(levels[t + 1])
            assert row["split"] == ("train" if rows[t + 1]["month"].year <= 2023 else "validation")
            assert all(0 <= v <= 1 for w in row["window"] for v in w)


def test_backtest_hides_each_known_month(spark, tables):
    from aforo.plans.reservoirs import monthly_on_calendar
    from aforo.sources.reservoirs import typed_reservoirs
    from aforo.sources.tables import read_table

    series = defaultdict(dict)
    for r in monthly_on_calendar(typed_reservoirs(read_table(spark, tables, "reservoir_daily"))).collect():
        if r["observed"] is not None:
            series[r["reservoir_code"]][number(r["month"])] = r["observed"]
    want = defaultdict(list)
    for code, known in series.items():
        for m, v in known.items():
            others = {k: x for k, x in known.items() if k != m}
            same = [x for k, x in others.items() if k % 12 == m % 12]
            before, after = max((k for k in others if k < m), default=None), min((k for k in others if k > m), default=None)
            if same:
                want[code, "monthly_mean"].append(np.mean(same) - v)
            if others:
                want[code, "overall_mean"].append(np.mean(list(others.values())) - v)
                if before is None or after is None:
                    line = others[after if before is None else before]
                else:
                    line = np.interp(m, [before, after], [others[before], others[after]])
                want[code, "linear"].append(line - v)
    got = collected(spark, tables, "imputation_backtest", "reservoir_code", "method")
    assert got.keys() == want.keys()
    for key, errors in want.items():
        r = got[key]
        assert r["months"] == len(errors)
        assert (r["mae"], r["rmse"]) == pytest.approx((np.mean(np.abs(errors)), np.sqrt(np.mean(np.square(errors)))), rel=1e-6, abs=1e-3)


def test_report_compares_with_earlier_years_only(spark, tables, panel):
    got = collected(spark, tables, "basin_monthly_report", "basin_code", "month", "indicator")
    assert len(got) == sum(r[c] is not None for rows in panel.values() for r in rows for c in MEASURES)
    for (basin, month, indicator), r in got.items():
        then = [
            p[indicator]
            for p in panel[basin]
            if p["month"].month == month.month and p["month"] < month and p[indicator] is not None
        ]
        now = round(r["value"], 6)
        assert r["years"] == len(then) and close(r["normal"], np.mean(then) if then else None)
        assert (r["higher"], r["lower"]) == (sum(round(v, 6) > now for v in then), sum(round(v, 6) < now for v in then))


def test_forecast_errors(spark, tables, panel):
    """Each method again in plain Python; the regression as least squares with the
    penalty as extra rows."""
    samples = collected(spark, tables, "basin_training_windows", "basin_code", "month")
    want = defaultdict(list)
    for basin, rows in panel.items():
        known = [r["level"] for r in rows if r["level"] is not None]
        if not known:
            continue
        low, width = min(known), max(known) - min(known)
        mine = [(m, s) for (b, m), s in samples.items() if b == basin]
        train = [s for _, s in mine if s["split"] == "train"]
        if train:
            x = np.array([np.append(np.ravel(s["window"]), 1.0) for s in train])
            penalty = np.eye(x.shape[1])[:-1]
            y = np.append([s["target"] for s in train], np.zeros(len(penalty)))
            fit = np.linalg.lstsq(np.vstack([x, penalty]), y, rcond=None)[0]
        level = {number(r["month"]): r["level"] for r in rows}
        for month, s in mine:
            at = number(month) + 1
            if s["split"] == "train" or level[at] is None:
                continue
            want[basin, "last_month"].append(s["window"][-1][1] * width + low - level[at])
            same = [v for m, v in level.items() if v is not None and m % 12 == at % 12 and m < 2024 * 12]
            if same:
                want[basin, "calendar_month"].append(np.mean(same) - level[at])
            if train:
                want[basin, "linear"].append(np.append(np.ravel(s["window"]), 1.0) @ fit * width + low - level[at])
    got = collected(spark, tables, "forecast_baselines", "basin_code", "method")
    assert got.keys() == want.keys()
    for key, errors in want.items():
        r = got[key]
        assert r["months"] == len(errors)
        assert (r["mae"], r["rmse"]) == pytest.approx((np.mean(np.abs(errors)), np.sqrt(np.mean(np.square(errors)))), rel=1e-6)
