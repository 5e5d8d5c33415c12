"""Reviews for planners and managers against results worked out by hand; all rows are made up for the tests."""

from collections import Counter
from datetime import date

import pytest
from builders import defect, defects_df, gps_df, order, orders_df, ping, route, routes_df

from routepulse import schemas
from routepulse.operators import gps, reviews


def _bag(df, *columns):
    return Counter(tuple(round(v, 3) if isinstance(v, float) else v for v in row) for row in df.select(*columns).collect())


def test_promises_move_to_the_minute_that_holds_the_share(spark):
    # 19 of 20 deliveries are 30 s late or better, one is three hours late; the other station could promise earlier.
    rows = [order(station_id=" st-1", promised_at="2024-03-04 16:00:00", delivered_at="2024-03-04 16:00:30")] * 19
    rows += [order(station_id="ST-1", promised_at="2024-03-04 16:00:00", delivered_at="2024-03-04 19:00:00")]
    rows += [order(station_id="ST-2", promised_at="2024-03-04 16:00:00", delivered_at="2024-03-04 15:00:30"), order(delivered_at=None), order(promised_at=None)]
    found = reviews.promise_shifts(orders_df(spark, rows))
    assert _bag(found, *found.columns) == Counter([("ST-1", 16, 20, 0, 1), ("ST-2", 16, 1, 1, -59)])
    assert reviews.promise_shifts(orders_df(spark, rows), 1.0).where("station_id = 'ST-1'").first()["shift_minutes"] == 180


def test_lateness_by_factor_and_pair(spark):
    # 2024-03-04 is a Monday. The second order matches no route; the third has no promise.
    rows = [order(), order(route_id="R-9", delivered_at="2024-03-04 17:00:00"), order(promised_at=None), order(delivered_at=None)]
    found = reviews.late_delivery_factors(orders_df(spark, rows), routes_df(spark, [route(driver_id="D-1")]))
    rows = {(r["factor_1"], r["value_1"], r["factor_2"], r["value_2"]): (r["deliveries"], r["not_on_time"], round(r["lift"], 3)) for r in found.collect()}
    assert rows["driver_id", "D-1", None, None] == (2, 1, 0.75)
    assert rows["driver_id", None, None, None] == (1, 1, 1.5)
    assert rows["hour", "16", "weekday", "1"] == (2, 1, 0.75)
    assert rows["hour", None, "weekday", None] == (1, 1, 1.5)
    assert all(n[0] > 0 for n in rows.values())
    assert sum(n[0] for key, n in rows.items() if key[0] == "carrier_id" and key[2] == "station_id") == 3


def test_lateness_without_late_deliveries_has_no_lift(spark):
    found = reviews.late_delivery_factors(orders_df(spark, [order()]), routes_df(spark, []))
    assert {r["lift"] for r in found.collect()} == {None}


def test_defects_stay_in_the_backlog_until_resolved(spark):
    rows = [
        defect("O-1", " NDR", "2024-03-05 09:00:00", "2024-03-07 08:00:00"),
        defect("O-1", " NDR", "2024-03-05 09:00:00", "2024-03-07 08:00:00"),  # a copy
        defect("O-2", "ndr", "2024-03-06 09:00:00", "2024-03-01 09:00:00"),  # resolved before it was reported
        defect("O-3", None, "2024-03-06 09:00:00"),
        defect("O-4", "late", None),
    ]
    found = reviews.defect_backlog(defects_df(spark, rows))
    assert _bag(found, "day", "defect_type", "opened", "resolved", "open_at_end", "oldest_open_days") == Counter(
        [
            (date(2024, 3, 5), "ndr", 1, 0, 1, 0),
            (date(2024, 3, 6), "ndr", 1, 1, 1, 1),
            (date(2024, 3, 7), "ndr", 0, 1, 0, None),
            (date(2024, 3, 5), None, 0, 0, 0, None),
            (date(2024, 3, 6), None, 1, 0, 1, 0),
            (date(2024, 3, 7), None, 0, 0, 1, 1),
        ]
    )


def test_streaks_end_at_months_without_a_breach(spark):
    def month(supplier, m, on_time, defects=0.0):
        return (supplier, m, on_time, defects, 1.0, 1.0)

    rows = [
        month("Acme", date(2023, 12, 1), 0.9), month("ACME ", date(2024, 1, 1), 0.8), month("acme", date(2024, 1, 1), 0.99),
        month("Acme", date(2024, 3, 1), 0.7, 0.05), month("Acme", date(2024, 4, 1), float("nan"), 0.03), month("Acme", None, 0.1),
    ]
    found = reviews.supplier_breach_streaks(spark.createDataFrame(rows, schemas.SUPPLIER_KPIS))
    assert _bag(found, *found.columns) == Counter(
        [
            ("acme", "on_time_rate", date(2023, 12, 1), date(2024, 1, 1), 2, 0.8, "WARN"),
            ("acme", "on_time_rate", date(2024, 3, 1), date(2024, 3, 1), 1, 0.7, "WARN"),
            ("acme", "defect_rate", date(2024, 3, 1), date(2024, 4, 1), 2, 0.05, "CRITICAL"),
        ]
    )


@pytest.mark.parametrize("chunk_seconds", [600, 86_400])
def test_jumps_are_told_from_driven_distance(spark, chunk_seconds):
    # One degree of latitude is 111.195 km: there and back within minutes is a fault, in an hour it can be driven.
    rows = [
        ping(at="2024-03-04 10:00:00", lat=42.0, seq=1), ping(at="2024-03-04 10:05:00", lat=43.0, seq=2), ping(at="2024-03-04 11:05:00", lat=42.0, seq=3),
        ping(at="2024-03-04 11:06:00", lat=None, seq=4), ping(at=None, lat=43.0, seq=5), ping("R-2", lat=None, seq=6), ping(None, seq=7),
    ]
    chunking = gps.TraceChunking(width_seconds=chunk_seconds)
    found = gps.gps_distance_faults(gps_df(spark, [*rows, rows[1]]), chunking)
    assert _bag(found, *found.columns) == Counter([("R-1", 333.585, 111.195, 111.195, 111.195, 1), ("R-2", 0.0, 0.0, 0.0, 0.0, 0)])


def test_reviews_of_empty_tables_are_empty(spark):
    orders = orders_df(spark, [])
    found = [
        reviews.promise_shifts(orders), reviews.late_delivery_factors(orders, routes_df(spark, [])), reviews.defect_backlog(defects_df(spark, [])),
        reviews.supplier_breach_streaks(spark.createDataFrame([], schemas.SUPPLIER_KPIS)), gps.gps_distance_faults(gps_df(spark, [])),
    ]
    assert [df.count() for df in found] == [0] * 5
