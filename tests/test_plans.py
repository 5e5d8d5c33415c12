"""Physical plan shape: pushdown, pruning, shuffles, and no Python evaluation."""

from __future__ import annotations

import os

import pytest

from routepulse import jobs

_FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    ["route_actuals", "gps_segments", "ordered_gps_trace", "daily_route_kpis", "route_alerts", "orders_with_actuals",
     "routes_without_orders", "unmatched_orders", "threshold_alerts"],
)
def test_no_python_or_nested_loop_nodes(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for node in _FORBIDDEN:
        assert node not in plan, (name, node)


def test_route_actuals_scans_pings_once_and_shuffles_them_once(spark, tables):
    plan = _plan(jobs.route_actuals(spark, tables))
    assert plan.count("FileScan parquet") == 1
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2, shuffles
    assert any("_chunk_hi" in line for line in shuffles)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(route_id)" in scan
    assert "speed_kmh" not in scan and "received_at" not in scan


def test_orders_are_shuffled_only_as_route_key_partial_aggregates(spark, tables):
    plan = _plan(jobs.route_day_counts(spark, tables))
    lines = plan.splitlines()
    scan_at = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "delivery_orders" in line]
    assert scan_at
    # Below each orders exchange there is a partial aggregate.
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(route_id" in line and "station_id" in line:
            assert "HashAggregate" in lines[i + 1]


def test_alerts_are_a_narrow_pass(spark):
    from routepulse.operators.alerts import route_alerts, threshold_alerts

    board = spark.createDataFrame(
        [(None, "ST-1", "R-1", 90.0, 5.0, 90.0, 30.0, 20.0)],
        "route_date date, station_id string, route_id string, otd_pct double, defect_rate_pct double, "
        "first_attempt_pct double, idle_ratio_pct double, dist_variance_km double",
    )
    plan = _plan(route_alerts(board))
    assert "Exchange" not in plan and "Generate" in plan
    kpis = spark.createDataFrame([("S", None, 0.5, 0.5, 0.5, 0.5)],
                                 "supplier string, month date, on_time_rate double, defect_rate double, "
                                 "compliance_rate double, avg_savings_rate double")
    assert "Exchange" not in _plan(threshold_alerts(kpis))
    assert route_alerts(board).count() == 5
