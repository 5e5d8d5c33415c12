"""Properties that must hold whatever the data layout."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routepulse import jobs
from routepulse.operators.alerts import threshold_alerts
from routepulse.operators.gps import route_actuals
from routepulse.operators.kpis import daily_route_kpis
from routepulse.plans import reports
from routepulse.sources import (
    scan_defects_optional,
    scan_delivery_orders,
    scan_gps_logs,
    scan_routes,
    table_path,
)


def _bag(df, digits=9):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = os.path.join(data_root, "odd")
    return (
        scan_delivery_orders(spark, table_path(d, "delivery_orders")),
        scan_routes(spark, table_path(d, "routes")),
        scan_gps_logs(spark, table_path(d, "gps_logs")),
        scan_defects_optional(spark, table_path(d, "defects")),
    )


def _board(orders, routes, gps, defects):
    return daily_route_kpis(orders, routes, route_actuals(gps), defects)


@pytest.mark.parametrize("seed", [1, 2])
def test_scoreboard_does_not_depend_on_layout_or_order(inputs, seed):
    orders, routes, gps, defects = inputs
    baseline = _bag(_board(orders, routes, gps, defects))

    def shuffled(df, n):
        return df.withColumn("_r", F.rand(seed)).repartition(n).sortWithinPartitions("_r").drop("_r")

    reordered = _board(shuffled(orders, 7), shuffled(routes, 3), shuffled(gps, 11), shuffled(defects, 2))
    assert _bag(reordered) == baseline


def test_repeated_defect_reports_change_nothing(inputs):
    orders, routes, gps, defects = inputs
    assert _bag(_board(orders, routes, gps, defects.unionByName(defects))) == _bag(_board(orders, routes, gps, defects))


def test_coordinate_less_pings_leave_distance_unchanged(inputs):
    _, _, gps, _ = inputs
    blanked = gps.limit(500).withColumn("lat", F.lit(None).cast("double")).withColumn("seq", F.col("seq") + 10**12)
    before = {r.route_id: r.actual_km for r in route_actuals(gps).collect()}
    after = {r.route_id: r.actual_km for r in route_actuals(gps.unionByName(blanked)).collect()}
    assert set(after) == set(before)
    for rid, km in before.items():
        assert after[rid] == pytest.approx(km, rel=1e-12, abs=1e-9)


def test_orders_sum_to_joined_rows_with_unique_routes(spark, inputs):
    orders, routes, gps, defects = inputs
    unique_routes = routes.dropDuplicates(["route_id", "station_id", "region", "carrier_id"])
    board = _board(orders, unique_routes, gps, defects)
    assert board.agg(F.sum("orders")).collect()[0][0] == orders.count()


def test_rule_order_and_union_laws(spark, data_root):
    from routepulse import config

    kpis = jobs.scan_supplier_kpis_job(spark, os.path.join(data_root, "odd"))
    rules = list(config.SUPPLIER_RULES)
    everything = _bag(threshold_alerts(kpis, rules=rules))
    assert _bag(threshold_alerts(kpis, rules=rules[::-1])) == everything
    split = _bag(threshold_alerts(kpis, rules=rules[:2])) + _bag(threshold_alerts(kpis, rules=rules[2:]))
    assert split == everything


def test_refresh_rerun_gives_the_same_reports(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    inputs = reports.RouteReportInputs(
        orders=table_path(d, "delivery_orders"),
        routes=table_path(d, "routes"),
        gps_logs=table_path(d, "gps_logs"),
        defects=table_path(d, "defects"),
    )
    kpis, alerts = os.path.join(scratch, "kpis"), os.path.join(scratch, "alerts")
    reports.refresh_route_reports(spark, inputs, kpis, alerts, single_file=True)
    first = (_read_text(kpis), _read_text(alerts))
    kpis, alerts = os.path.join(scratch, "kpis-2"), os.path.join(scratch, "alerts-2")
    reports.refresh_route_reports(spark, inputs, kpis, alerts, single_file=True)
    assert (_read_text(kpis), _read_text(alerts)) == first
    lines = first[0].splitlines()
    assert lines[0].startswith("route_date,station_id,region,carrier_id,route_id,route_type,orders")
    keys = [ln.split(",")[:6] for ln in lines[1:]]
    assert len(keys) == len({tuple(k) for k in keys})


def _read_text(folder: str) -> str:
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
