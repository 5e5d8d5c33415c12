"""Results worked out by hand for small made-up tables, with null keys, repeated rows and repeated routes."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from builders import gps_df, order, orders_df, ping, route, routes_df

from routepulse import schemas
from routepulse.operators import alerts, gps, kpis, orders, routes

DAY = date(2024, 3, 4)


def _bag(df, *columns):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def pings(spark):
    """R-1 idles for one of three pings with the engine on, R-2 never has it on, R-3 has a single ping."""
    rows = [
        ping(seq=1, idle_flag=1),
        ping(seq=2, at="2024-03-04 11:00:00", lat=43.0),
        ping(seq=3, at="2024-03-04 13:30:00", lat=43.0),
        ping("R-2", seq=4, engine_on=0, idle_flag=1),
        ping("R-2", seq=5, at=None, engine_on=None, idle_flag=None),
        ping("R-3", seq=6, lat=None),
        ping(None, seq=7, idle_flag=1),
    ]
    return gps_df(spark, rows)


@pytest.fixture(scope="module")
def planned(spark):
    rows = [route(), route(), route("R-2", planned_km=None), route("R-3", planned_km=8.0), route("R-4"), route(None)]
    return routes_df(spark, rows)


@pytest.fixture(scope="module")
def received(spark):
    rows = [
        order("O-1"),
        order("O-1"),
        order("O-2", "R-2", region=None),
        order("O-3", None),
        order("O-4", "R-9"),
        order(None, "R-3", carrier_id="C-2"),
    ]
    return orders_df(spark, rows)


def test_idle_share_of_engine_time(pings):
    # R-1: 1 idle ping of 3 with the engine on. R-2 and the ping without a route have no share.
    assert _bag(gps.idle_ratio(pings), "route_id", "idle_ratio") == Counter([("R-1", 0.333333), ("R-2", None), ("R-3", 0.0)])


def test_driven_minus_planned_distance(pings, planned):
    # One degree of latitude on a sphere of 6371 km is 111.194927 km; R-1 was planned with 50 km, twice.
    found = _bag(routes.distance_variance(planned, gps.route_path_km(pings)), "route_id", "dist_var_km")
    assert found == Counter([("R-1", 61.194927), ("R-1", 61.194927), ("R-2", None), ("R-3", -8.0), ("R-4", None), (None, None)])


def test_engine_hours_of_each_planned_route(pings, planned):
    # One minute for each ping with the engine on: R-1 has three, R-3 one. Repeated routes count once.
    found = _bag(routes.active_hours(planned, gps.route_actuals(pings)), "route_id", "active_hours")
    assert found == Counter([("R-1", 0.05), ("R-2", 0.0), ("R-3", 0.016667), ("R-4", 0.0), (None, 0.0)])


def test_orders_take_the_plan_by_four_keys_and_the_trace_by_route(pings, planned, received):
    # O-1 came twice and its route is planned twice. O-3 has a plan but, without a route id, no trace.
    found = _bag(
        orders.orders_with_actuals(received, planned, gps.route_actuals(pings)),
        "order_id", "planned_km", "idle_seconds", "actual_km",
    )
    assert found == Counter(
        [("O-1", 50.0, 60, 111.194927)] * 4
        + [("O-2", None, 60, 0.0), ("O-3", 50.0, None, None), ("O-4", None, None, None), (None, None, 0, 0.0)]
    )


def test_routes_without_pings(pings, planned):
    assert _bag(routes.routes_without_gps(planned, pings), "route_id") == Counter([("R-4",), (None,)])


def test_orders_and_routes_that_lack_each_other(received, planned):
    # Null keys match null keys: O-3 belongs to the route without an id. O-2 lacks the region of its route.
    assert _bag(orders.unmatched_orders(received, planned), "order_id") == Counter([("O-2",), ("O-4",), (None,)])
    assert _bag(orders.routes_without_orders(planned, received), "route_id") == Counter([("R-2",), ("R-3",), ("R-4",)])


def _board(spark, *rows):
    return spark.createDataFrame(rows, schemas.DAILY_ROUTE_KPIS).repartition(4)


def _row(route_id, station="ST-1", day=DAY, otd=99.0, idle=10.0):
    return (day, station, "East", "C-1", route_id, "Prime", 40, 40, otd, 0.0, 99.0, 10.0, 0.0, 0.0, idle)


def test_scoreboard_positions_put_nulls_last(spark):
    board = _board(spark, _row("R-2"), _row(None), _row("R-1", day=None), _row("R-9", station="ST-0"), _row("R-1"), _row("R-1", station=None))
    found = {r["position"]: (r["route_date"], r["station_id"], r["route_id"]) for r in kpis.ordered_scoreboard(board).collect()}
    assert found == {
        1: (DAY, "ST-0", "R-9"),
        2: (DAY, "ST-1", "R-1"),
        3: (DAY, "ST-1", "R-2"),
        4: (DAY, "ST-1", None),
        5: (DAY, None, "R-1"),
        6: (None, "ST-1", "R-1"),
    }


def test_alert_positions_follow_the_scoreboard(spark):
    # R-1 breaches on-time and idle time, R-2 only idle time, R-3 nothing.
    board = _board(spark, _row("R-2", idle=90.0), _row("R-3"), _row("R-1", otd=10.0, idle=90.0))
    found = alerts.ordered_route_alerts(board).orderBy("position").collect()
    assert [r["position"] for r in found] == [1, 2, 3]
    assert [r["route"] for r in found] == ["R-1", "R-1", "R-2"]


def test_station_day_sums_counts_instead_of_averaging_rates(spark):
    made = "route_date date, station_id string, orders long, delivered long, on_time_orders long, first_attempt_orders long, defective_orders long"
    rows = [(DAY, "ST-1", 90, 80, 80, 40, 0), (DAY, "ST-1", 10, 20, 0, 10, 10), (None, None, 1, 0, 0, 0, 0)]
    found = kpis.station_day_rollup(spark.createDataFrame(rows, made), kpis.KpiSettings(min_order_base=1))
    columns = ("station_id", "routes", "orders", "delivered", "otd_pct", "defect_rate_pct", "first_attempt_pct")
    assert _bag(found, *columns) == Counter([("ST-1", 2, 100, 100, 80.0, 10.0, 50.0), (None, 1, 1, 0, 0.0, 0.0, 0.0)])
