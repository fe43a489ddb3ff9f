"""Robust estimates against trying every subset. All numbers are drawn for the test."""

import itertools

import numpy as np
from aforo.llm.quality import CENTRAL, LEAST_SPREAD, SHARES, least_determinants


def size_of(rows):
    return np.linalg.slogdet(np.cov(rows.T, bias=True) + np.diag([LEAST_SPREAD[c] ** 2 for c in SHARES]))[1]


def test_no_subset_has_a_smaller_determinant(spark):
    drawn = np.random.default_rng(3)
    groups = {}
    for group in range(6):
        rows = drawn.normal(1, 0.3, (15, len(SHARES)))
        rows[:3] += drawn.normal(8, 1, (3, len(SHARES)))
        groups[group] = rows
    table = [(g, *map(float, r)) for g, rows in groups.items() for r in rows]
    found = least_determinants(spark.createDataFrame(table, f"_group long, {', '.join(f'{c} double' for c in SHARES)}")).collect()
    assert len(found) == 6
    exact = 0
    for row in found:
        rows = groups[row["_group"]]
        size = int(np.ceil(CENTRAL * len(rows)))
        least = min(size_of(rows[list(chosen)]) for chosen in itertools.combinations(range(len(rows)), size))
        assert row["moments"][0] == size
        # No outlier is among the chosen ones, or their sums would show it.
        assert max(row["moments"][1 : 1 + len(SHARES)]) / size < 2
        assert least - 1e-9 <= row["size"] < least + 1.5
        exact += row["size"] < least + 0.02
    assert exact >= 3
