"""The chunked trace scan against a brute-force scan of each whole route.

The chunked plan must not depend on how traces are cut: with tiny chunks,
forced hot-route splitting or the default, every operator must give what a
plain per-route window (or a Python loop) gives.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from builders import gps_df
from pyspark.sql import Window
from pyspark.sql import functions as F

from routepulse.functions import haversine_km
from routepulse.operators.gps import (
    TraceChunking,
    gps_segments,
    ordered_gps_trace,
    route_actuals,
    route_actuals_by_day,
    with_trace_chunks,
)

CHUNKINGS = {
    "default": TraceChunking(),
    "minute_chunks": TraceChunking(width_seconds=60, untimed_seq_span=2),
    "forced_hot": TraceChunking(target_chunk_rows=3, untimed_seq_span=3),
}


def _pings(n_routes: int = 4, seed: int = 7) -> list[tuple]:
    """Made-up traces: one hot route, repeated pings, equal times, untimed and
    coordinate-less pings, (0, 0) fixes and a jump."""
    rng = random.Random(seed)
    base = datetime(2024, 3, 4, 6, 0, 0)
    rows, seq = [], 0
    for r in range(n_routes):
        count = 400 if r == 0 else rng.randint(1, 40)
        for _ in range(count):
            seq += 1
            at = base + timedelta(seconds=rng.randint(0, 12 * 3600)) if rng.random() > 0.05 else None
            if rng.random() < 0.05 and rows:
                prev = rows[-1]
                at = prev[1]
            lat = None if rng.random() < 0.05 else 42.0 + rng.random() / 10
            lon = None if rng.random() < 0.03 else -71.0 + rng.random() / 10
            if rng.random() < 0.02:
                lat, lon = 0.0, 0.0
            if rng.random() < 0.01 and lat is not None:
                lat += 3.0
            row = (f"R-{r}", at, lat, lon, 20.0, rng.randint(0, 1), rng.randint(0, 1) if rng.random() > 0.02 else None,
                   seq, base + timedelta(days=1))
            rows.append(row)
            if rng.random() < 0.03:
                rows.append(row)  # an exact repeat of the ping
    rows.append((None, base, 1.0, 1.0, 0.0, 1, 1, seq + 1, base))
    return rows


def _brute_force_km(rows: list[tuple]) -> dict[str, float]:
    routes: dict[str, list[tuple]] = {}
    for r in rows:
        if r[0] is not None:
            routes.setdefault(r[0], []).append(r)
    far_future = datetime(9999, 1, 1)
    out = {}
    for rid, pings in routes.items():
        pings.sort(key=lambda p: (p[1] is None, p[1] or far_future, p[7]))
        fixes = [(p[2], p[3]) for p in pings if p[2] is not None and p[3] is not None]
        km = 0.0
        for (lat1, lon1), (lat2, lon2) in zip(fixes, fixes[1:]):
            p1, p2 = math.radians(lat1), math.radians(lat2)
            a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                math.radians(lon2 - lon1) / 2
            ) ** 2
            a = min(a, 1.0)
            km += 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))
        out[rid] = km
    return out


@pytest.fixture(scope="module")
def rows():
    return _pings()


@pytest.mark.parametrize("chunking", list(CHUNKINGS.values()), ids=list(CHUNKINGS))
def test_route_actuals_match_brute_force(spark, rows, chunking):
    got = {r.route_id: r for r in route_actuals(gps_df(spark, rows), chunking).collect()}
    expected_km = _brute_force_km(rows)
    assert set(got) == set(expected_km)
    for rid, km in expected_km.items():
        assert math.isclose(got[rid].actual_km, km, rel_tol=1e-9, abs_tol=1e-9), rid
        timed = [p[1] for p in rows if p[0] == rid and p[1] is not None]
        assert got[rid].actual_start == (min(timed) if timed else None)
        assert got[rid].actual_end == (max(timed) if timed else None)
        assert got[rid].active_seconds == 60 * sum(p[6] or 0 for p in rows if p[0] == rid)
        assert got[rid].idle_seconds == 60 * sum(p[5] or 0 for p in rows if p[0] == rid)


def test_forced_hot_route_is_split_into_many_chunks(spark, rows):
    chunked = with_trace_chunks(gps_df(spark, rows).where("route_id = 'R-0'"), CHUNKINGS["forced_hot"])
    assert chunked.select("_chunk_hi", "_chunk_lo").distinct().count() > 50


@pytest.mark.parametrize("chunking", list(CHUNKINGS.values()), ids=list(CHUNKINGS))
def test_segments_match_a_per_route_window(spark, rows, chunking):
    gps = gps_df(spark, rows)
    w = Window.partitionBy("route_id").orderBy(F.col("ts").asc_nulls_last(), "seq")
    fixes = gps.where("route_id is not null and lat is not null and lon is not null")
    naive = fixes.select(
        "route_id", "seq", "ts", "lat", "lon",
        haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon")).alias("segment_km"),
    )
    got = gps_segments(gps, chunking)

    def values(df):
        # Exact repeats share (route_id, seq): compare multisets, first fixes as -1.
        return sorted(
            (r.route_id, r.seq, -1.0 if r.segment_km is None else round(r.segment_km, 9)) for r in df.collect()
        )

    assert values(got) == values(naive)


@pytest.mark.parametrize("chunking", list(CHUNKINGS.values()), ids=list(CHUNKINGS))
def test_trace_positions_are_dense_and_ordered(spark, rows, chunking):
    got = ordered_gps_trace(gps_df(spark, rows), chunking).collect()
    by_route: dict[str, list] = {}
    for r in got:
        by_route.setdefault(r.route_id, []).append(r)
    far_future = datetime(9999, 1, 1)
    for rid, pings in by_route.items():
        pings.sort(key=lambda p: p.position)
        assert [p.position for p in pings] == list(range(1, len(pings) + 1))
        keys = [(p.ts is None, p.ts or far_future, p.seq) for p in pings]
        assert keys == sorted(keys), rid
    assert len(got) == sum(1 for r in rows if r[0] is not None)


def test_no_chunk_outgrows_its_target(spark):
    """One reset clock, or one timestamp for all pings, must not gather a route in one chunk (made-up pings)."""
    start = "timestamp_ntz'2024-03-04 08:00:00'"
    pings = spark.range(20_000).selectExpr("'R-1' route_id", f"{start} + make_dt_interval(0, 0, 0, id / 10) ts", "id seq")
    reset = pings.withColumn("ts", F.expr("if(seq = 7, timestamp_ntz'1970-01-01 00:00:00', ts)"))
    stuck = pings.withColumn("ts", F.expr(start))
    for rows in (pings, reset, stuck):
        chunks = with_trace_chunks(rows, TraceChunking(target_chunk_rows=500)).groupBy("route_id", "_chunk_hi", "_chunk_lo").count()
        assert chunks.agg(F.max("count")).first()[0] <= 1000


@pytest.mark.parametrize("chunking", CHUNKINGS.values(), ids=CHUNKINGS.keys())
def test_actuals_of_each_day_count_the_pings_known_by_then(spark, chunking):
    """Every tenth ping is late, and some are sent again on a later day (made-up pings)."""
    rng = random.Random(11)
    came = [(row, date(2024, 3, 4 + (rng.randint(1, 3) if rng.random() < 0.1 else 0))) for row in _pings(n_routes=3, seed=5)]
    came += [(row, date(2024, 3, 8)) for row, _ in came[:20]]
    gps = gps_df(spark, [row[:8] + (datetime.combine(day, datetime.min.time()),) for row, day in came]).withColumn("arrived", F.to_date("received_at"))
    by_day = {(r.route_id, r.arrived): r for r in route_actuals_by_day(gps, chunking).collect()}
    assert by_day.keys() == {(row[0], day) for row, day in came if row[0] is not None}
    for day in {day for _, day in came}:
        for r in route_actuals(gps.where(F.col("arrived") <= F.lit(day)), chunking).collect():
            if (r.route_id, day) in by_day:
                got = by_day[r.route_id, day]
                assert got.actual_km == pytest.approx(r.actual_km)
                assert [got[c] for c in r.asDict() if c != "actual_km"] == [r[c] for c in r.asDict() if c != "actual_km"]


def test_pings_are_not_repeated_for_the_days_of_their_chunk(spark):
    """An hour of pings that came in over ten days (made up): each day adds a summary, not all earlier pings again."""
    start = "timestamp_ntz'2024-03-04 08:00:00'"
    gps = spark.range(3_000).selectExpr(
        "'R-1' route_id", f"{start} + make_dt_interval(0, 0, 0, id) ts", "id seq", "42.0 + id / 10000 lat", "-71.0D lon",
        "0 idle_flag", "1 engine_on", "date_add(date'2024-03-04', cast(id div 300 as int)) arrived",
    )
    by_day = route_actuals_by_day(gps)
    assert [r.active_seconds for r in by_day.orderBy("arrived").collect()] == [60 * 300 * (k + 1) for k in range(10)]
    plan = by_day._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join" in line]
    assert len(joins) == 1, "only the summaries of chunks meet the days of their route"
