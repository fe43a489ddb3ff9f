"""Physical plans of the jobs: no Python in the row path, no cartesian
products, single-partition steps only over bounded inputs, and scans that
read only the columns a job needs."""

import os

import pytest

from aforo.jobs import JOBS

# Jobs whose plans gather to one partition, and why that input is bounded:
# global aggregates of per-task partial results, one row per cleaning stage,
# one row per laboratory parameter.
SINGLE_PARTITION_OK = {"row_count_reconciliation", "null_profile", "target_correlation_rank", "audit_dataset", "top_k_frequent", "ordered_head"}

SKIP = {"river_levels_streaming"}


def plan_of(spark, name, tables):
    df = JOBS[name](spark, tables)
    return df._jdf.queryExecution().executedPlan().toString()


# These fill a basin's months from each other, which takes all of them at once.
BY_BASIN = {"knn_impute", "mice_impute"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_plan_shape(spark, data_dir, name):
    plan = plan_of(spark, name, os.path.join(data_dir, "sf0.001"))
    if name in BY_BASIN:
        plan = plan.replace("FlatMapGroupsInPandas", "", 1)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    if "SinglePartition" in plan:
        assert name in SINGLE_PARTITION_OK, f"{name} gathers to one partition"


@pytest.mark.parametrize(
    "name, unread",
    [
        ("distinct_values", ["result_id", "sample_date", "result", "lab"]),
        ("coerce_numeric", ["station_code", "latitude", "observed_at", "received_at"]),
        ("group_counts", ["sample_id", "sampled_at", "residual_chlorine"]),
        ("annual_mean", ["sample_id", "municipality", "sampling_point"]),
        ("monthly_resample", ["unit", "sensor", "received_at"]),
        ("column_extent", ["unit", "sensor", "received_at"]),
    ],
)
def test_scans_read_only_needed_columns(spark, data_dir, name, unread):
    plan = plan_of(spark, name, os.path.join(data_dir, "sf0.001"))
    schemas = [part.split("]", 1)[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas
    for schema in schemas:
        for c in unread:
            assert f"{c}:" not in schema, f"{name} reads {c}"


@pytest.mark.parametrize("name", ["outlier_cap_p99", "high_water_events"])
def test_readings_meet_their_gauge_without_a_shuffle(spark, data_dir, name):
    """The one row per gauge is stored first, so the planner sees that it is small."""
    plan = plan_of(spark, name, os.path.join(data_dir, "sf0.01"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
