"""Hand-worked edge cases of the flags, joins, scoreboard and alerts."""

from __future__ import annotations

import math

import pytest
from builders import defect, defects_df, gps_df, order, orders_df, ping, route, routes_df

from routepulse.operators.alerts import route_alerts
from routepulse.operators.gps import route_actuals
from routepulse.operators.kpis import daily_route_kpis


def scoreboard(spark, orders, routes, pings=(), defects=()):
    return daily_route_kpis(
        orders_df(spark, list(orders)),
        routes_df(spark, list(routes)),
        route_actuals(gps_df(spark, list(pings))),
        defects_df(spark, list(defects)),
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_delivery_at_promise_is_on_time(spark):
    row = one(scoreboard(spark, [order(delivered_at="2024-03-04 16:00:00")], [route()]))
    assert row.otd_pct == 100.0


def test_delivered_without_promise_counts_as_delivered_not_on_time(spark):
    row = one(scoreboard(spark, [order(promised_at=None)], [route()]))
    assert (row.delivered, row.otd_pct) == (1, 0.0)


def test_undelivered_first_attempts_exceed_hundred_percent(spark):
    orders = [order("O-1", delivered_at=None), order("O-2", delivered_at=None)]
    board = scoreboard(spark, orders, [route()])
    row = one(board)
    assert (row.otd_pct, row.first_attempt_pct) == (0.0, 200.0)
    kinds = {r.kpi_alert for r in route_alerts(board).collect()}
    assert "On-Time Delivery below target" in kinds
    assert "First-Attempt Delivery below target" not in kinds


def test_two_defects_on_one_order_count_once(spark):
    orders = [order("O-1"), order("O-2")]
    row = one(scoreboard(spark, orders, [route()], defects=[defect("O-1"), defect("O-1", "late")]))
    assert row.defect_rate_pct == 50.0


def test_other_carrier_gives_separate_row_without_route_fields(spark):
    orders = [order("O-1"), order("O-2", carrier_id="C-X")]
    pings = [ping(at="2024-03-04 08:00:00", seq=1), ping(at="2024-03-04 16:00:00", seq=2)]
    rows = {r.carrier_id: r for r in scoreboard(spark, orders, [route()], pings).collect()}
    unmatched = rows["C-X"]
    assert unmatched.route_date is None and unmatched.route_type is None
    assert unmatched.dist_variance_km is None
    assert unmatched.duration_vs_sla_hr == 0.0  # 8 h of GPS against the 8 h default target


def test_null_carrier_matches_null_carrier(spark):
    row = one(scoreboard(spark, [order(carrier_id=None)], [route(carrier_id=None)]))
    assert row.route_type == "Prime"


def test_repeated_route_row_doubles_counts(spark):
    row = one(scoreboard(spark, [order("O-1"), order("O-2", delivered_at=None)], [route(), route()]))
    assert (row.orders, row.delivered) == (4, 2)


def test_route_without_orders_has_no_row(spark):
    rows = scoreboard(spark, [order()], [route(), route("R-2")]).collect()
    assert [r.route_id for r in rows] == ["R-1"]


def test_deliveries_without_gps(spark):
    orders = [order(f"O-{i}") for i in range(3)]
    board = scoreboard(spark, orders, [route()])
    row = one(board)
    assert row.stops_per_hour == 30.0
    assert row.duration_vs_sla_hr is None and row.dist_variance_km is None and row.idle_ratio_pct is None
    kinds = {r.kpi_alert for r in route_alerts(board).collect()}
    assert not {"Idle Time High", "Distance over plan", "Distance under plan"} & kinds


def test_path_bridges_coordinate_less_ping(spark):
    pings = [ping(lat=0.0, lon=0.0, seq=1), ping(at="2024-03-04 10:01:00", lat=None, lon=None, seq=2),
             ping(at="2024-03-04 10:02:00", lat=0.0, lon=1.0, seq=3)]
    row = one(route_actuals(gps_df(spark, pings)))
    assert round(row.actual_km, 6) == 111.194927
    assert row.active_seconds == 180


def test_single_ping_is_under_plan(spark):
    board = scoreboard(spark, [order()], [route(planned_km=50.0)], [ping()])
    assert one(board).dist_variance_km == -50.0
    texts = [r.details for r in route_alerts(board, only=["distance"]).collect()]
    assert texts == ["Actual distance was 50.0 km under plan (threshold 10.0 km)"]


def test_engine_never_on_has_no_idle_ratio(spark):
    row = one(scoreboard(spark, [order()], [route()], [ping(engine_on=0, idle_flag=1)]))
    assert row.idle_ratio_pct is None


def test_untimed_ping_comes_last_and_has_no_time(spark):
    pings = [ping(at=None, lat=1.0, lon=0.0, seq=1), ping(lat=0.0, lon=0.0, seq=2),
             ping(at="2024-03-04 11:00:00", lat=0.0, lon=1.0, seq=3)]
    row = one(route_actuals(gps_df(spark, pings)))
    assert (row.actual_start.hour, row.actual_end.hour) == (10, 11)
    # (0,0) -> (0,1) -> (1,0): the untimed fix is visited last.
    one_degree = 111.19492664455873
    assert math.isclose(row.actual_km, one_degree + math.sqrt(2) * one_degree, rel_tol=1e-3)


def test_unrouted_ping_is_ignored(spark):
    rows = route_actuals(gps_df(spark, [ping(route_id=None), ping(seq=2)])).collect()
    assert [(r.route_id, r.active_seconds) for r in rows] == [("R-1", 60)]


def test_rounded_on_time_at_threshold_does_not_fire(spark):
    orders = [order(f"O-{i}", delivered_at="2024-03-04 17:00:00" if i < 126 else "2024-03-04 15:00:00")
              for i in range(2500)]
    board = scoreboard(spark, orders, [route()])
    assert one(board).otd_pct == 95.0
    assert route_alerts(board, only=["on_time"]).count() == 0


@pytest.mark.parametrize(
    ("values", "fired"),
    [
        ({"idle_ratio_pct": 25.0}, set()),
        ({"dist_variance_km": 10.0}, set()),
        ({"dist_variance_km": -10.0}, set()),
        ({"idle_ratio_pct": 25.1}, {"Idle Time High"}),
        ({"dist_variance_km": -10.01}, {"Distance under plan"}),
    ],
)
def test_thresholds_are_strict(spark, values, fired):
    base = {"otd_pct": 100.0, "defect_rate_pct": 0.0, "first_attempt_pct": 100.0, "idle_ratio_pct": 10.0,
            "dist_variance_km": 0.0}
    base.update(values)
    row = spark.createDataFrame(
        [(None, "ST-1", "R-1", *base.values())],
        "route_date date, station_id string, route_id string, otd_pct double, defect_rate_pct double, "
        "first_attempt_pct double, idle_ratio_pct double, dist_variance_km double",
    )
    assert {r.kpi_alert for r in route_alerts(row).collect()} == fired


@pytest.mark.parametrize(
    ("variance", "printed"),
    [(22.25, "22.2"), (24.45, "24.4"), (42.05, "42.0"), (45.95, "46.0"), (74.05, "74.0"), (79.65, "79.7"),
     (-1234.56, "1234.6")],
)
def test_alert_text_follows_the_binary_value(spark, variance, printed):
    row = spark.createDataFrame(
        [(None, "ST-1", "R-1", 100.0, 0.0, 100.0, 0.0, variance)],
        "route_date date, station_id string, route_id string, otd_pct double, defect_rate_pct double, "
        "first_attempt_pct double, idle_ratio_pct double, dist_variance_km double",
    )
    details = one(route_alerts(row)).details
    assert details.startswith(f"Actual distance was {printed} km")


def test_null_ratios_never_fire(spark):
    row = spark.createDataFrame(
        [(None, "ST-1", "R-1", None, None, None, None, None)],
        "route_date date, station_id string, route_id string, otd_pct double, defect_rate_pct double, "
        "first_attempt_pct double, idle_ratio_pct double, dist_variance_km double",
    )
    assert route_alerts(row).count() == 0
