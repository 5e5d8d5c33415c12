"""Scoreboard changes and alert history against the scoreboard recomputed day by day."""

from __future__ import annotations

import os
from datetime import date, timedelta

import duckdb
import pytest
from builders import defect, defects_df, gps_df, order, orders_df, ping, route, routes_df
from pyspark.sql import functions as F

from routepulse import jobs, schemas
from routepulse.operators import history
from routepulse.operators.gps import TraceChunking
from routepulse.operators.kpis_sql import DAILY_ROUTE_KPIS_SQL, ROUTE_ALERTS_SQL
from routepulse.plans.change_feed import publish_changes, read_changes

KEYS = len(schemas.SCOREBOARD_KEY)
ARRIVAL = {"delivery_orders": "updated_at", "gps_logs": "received_at", "defects": "created_at"}


def _as_of(tables_dir: str, day: date, late_routes: bool, sql: str) -> list[tuple]:
    """A statement over the rows that had arrived by the end of a day."""
    con = duckdb.connect()
    for name, column in {**ARRIVAL, "routes": "route_date"}.items():
        there = f"{column} IS NULL OR CAST({column} AS DATE) <= DATE '{day}'"
        if name == "routes":
            there = f"route_date < DATE '{day}'" if late_routes else "true"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet') WHERE {there}")
    return con.sql(sql).fetchall()


def _days(tables_dir: str) -> list[date]:
    parts = [f"SELECT CAST({c} AS DATE) AS day FROM read_parquet('{tables_dir}/{t}.parquet')" for t, c in ARRIVAL.items()]
    parts.append(f"SELECT route_date + 1 FROM read_parquet('{tables_dir}/routes.parquet')")
    low, high = duckdb.sql(f"SELECT CAST(min(day) AS DATE), CAST(max(day) AS DATE) FROM ({' UNION ALL '.join(parts)})").fetchall()[0]
    return [low + timedelta(days=n) for n in range((high - low).days + 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_give_the_scoreboard_of_every_day(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    changes: dict[date, list] = {}
    for row in jobs.scoreboard_changes(spark, tables_dir).collect():
        changes.setdefault(row.batch_date, []).append(row)
    board: dict[tuple, tuple] = {}
    for day in _days(tables_dir):
        for row in changes.pop(day, []):
            key, values = tuple(row[1 : KEYS + 1]), tuple(row[KEYS + 2 :])
            assert (row.change == "insert") == (key not in board)
            if row.change == "delete":
                assert set(values) == {None}
                del board[key]
            else:
                assert board.get(key) != values
                board[key] = values
        expected = {r[:KEYS]: r[KEYS:] for r in _as_of(tables_dir, day, True, DAILY_ROUTE_KPIS_SQL)}
        assert board.keys() == expected.keys(), day
        for key, values in expected.items():
            assert board[key] == pytest.approx(values), (day, key)
    assert not changes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_the_alerts_of_every_day(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    spans = jobs.route_alert_history(spark, tables_dir).collect()
    days = _days(tables_dir)
    for day in days:
        held = [s for s in spans if s.first_run <= day and (s.cleared_run is None or day < s.cleared_run)]
        expected = _as_of(tables_dir, day, False, ROUTE_ALERTS_SQL)
        got = [(s.route_date, s.station_id, s.route_id, s.kpi_alert) for s in held]
        assert sorted(got, key=repr) == sorted((r[:4] for r in expected), key=repr), day
        texts = {(*r[:4], r[4], r[5]) for r in expected}
        for s in held:
            if (s.cleared_run or days[-1] + timedelta(days=1)) == day + timedelta(days=1):
                assert (s.route_date, s.station_id, s.route_id, s.kpi_alert, s.details, s.severity) in texts


def _states(spark, chunking=TraceChunking()):
    orders = orders_df(spark, [order(updated_at="2024-03-04 17:00:00"), order("O-2", updated_at="2024-03-06 08:00:00")])
    pings = [ping(at=f"2024-03-04 10:0{k}:00", lat=42.0 + k / 100, seq=k, received_at=f"2024-03-0{4 + k % 2} 23:00:00") for k in range(5)]
    return history.scoreboard_by_day(
        orders.withColumn("arrived", F.to_date("updated_at")),
        routes_df(spark, [route()]).withColumn("arrived", F.date_add("route_date", 1)),
        gps_df(spark, pings).withColumn("arrived", F.to_date("received_at")),
        defects_df(spark, [defect(created_at="2024-03-07 09:00:00")]).withColumn("arrived", F.to_date("created_at")),
        chunking=chunking,
    )


def test_dateless_row_is_deleted_when_its_route_arrives(spark):
    rows = history.scoreboard_changes(_states(spark)).orderBy("batch_date", "change").collect()
    got = [(r.batch_date.day, r.change, r.route_date, r.orders, r.defect_rate_pct) for r in rows]
    assert got == [
        (4, "insert", None, 1, 0.0),
        (5, "delete", None, None, None),
        (5, "insert", date(2024, 3, 4), 1, 0.0),
        (6, "update", date(2024, 3, 4), 2, 0.0),
        (7, "update", date(2024, 3, 4), 2, 50.0),
    ]


def test_late_pings_across_small_chunks(spark):
    whole = {tuple(r) for r in _states(spark).collect()}
    assert {tuple(r) for r in _states(spark, TraceChunking(width_seconds=60)).collect()} == whole


def test_feed_goes_on_where_it_stopped(spark, scratch):
    changes = history.scoreboard_changes(_states(spark)).checkpoint()
    feed = f"{scratch}/feed"
    publish_changes(spark, changes, feed, through=date(2024, 3, 5))
    # A run that was stopped before it finished: its files lack the marker that Spark writes last.
    changes.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{feed}/stopped")
    publish_changes(spark, changes, feed, through=date(2024, 3, 7))
    publish_changes(spark, changes, feed, through=date(2024, 3, 7))
    assert sorted(map(repr, read_changes(spark, feed).collect())) == sorted(map(repr, changes.select(*read_changes(spark, feed).columns).collect()))
    assert {r.batch_date.day for r in read_changes(spark, feed, after=date(2024, 3, 5)).collect()} == {6, 7}


def test_an_unfinished_day_is_published_when_it_is_complete(spark, scratch):
    """Two runs on one day (made-up orders): the second sees an order that the first could not."""
    feed = f"{scratch}/feed"
    came = [order(updated_at="2024-03-04 17:00:00"), order("O-2", updated_at="2024-03-05 09:00:00"), order("O-3", updated_at="2024-03-05 15:00:00")]
    for known, through in ((came[:2], date(2024, 3, 4)), (came, date(2024, 3, 4)), (came, date(2024, 3, 5))):
        orders = orders_df(spark, known).withColumn("arrived", F.to_date("updated_at"))
        rest = [rows.withColumn("arrived", F.lit(None).cast("date")) for rows in (routes_df(spark, [route()]), gps_df(spark, [ping()]), defects_df(spark, []))]
        publish_changes(spark, history.scoreboard_changes(history.scoreboard_by_day(orders, *rest)), feed, through)
    rows = read_changes(spark, feed).where("batch_date > date'2024-01-01'").orderBy("batch_date").collect()
    assert [(r.batch_date.day, r.change, r.orders) for r in rows] == [(4, "insert", 1), (5, "update", 3)]
