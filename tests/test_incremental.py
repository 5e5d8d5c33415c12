"""Incremental and streaming maintenance equal a full recomputation."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

from builders import defect, defects_df, gps_df, order, orders_df, ping, route, routes_df

from routepulse import schemas
from routepulse.operators.alerts import route_alerts
from routepulse.operators.gps import route_actuals
from routepulse.operators.kpis import daily_route_kpis
from routepulse.plans.incremental import ScoreboardStore
from routepulse.streaming import ingest_gps_stream, read_ingested_pings, run_scoreboard_stream


def _bag(df, digits=9):
    return Counter(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def _full(spark, orders, routes, pings, defects):
    return daily_route_kpis(
        orders_df(spark, orders), routes_df(spark, routes), route_actuals(gps_df(spark, pings)), defects_df(spark, defects)
    )


# Made-up arrivals: batch 1 is the day's first data, batch 2 brings a late
# ping, a corrected order, a defect on an old order and a route that makes
# earlier orders match, batch 3 only a defect.
BATCHES = [
    {
        "routes": [route("R-1"), route("R-2", route_type="Same-Day", station_id="ST-2")],
        "orders": [order("O-1"), order("O-2", delivered_at=None), order("O-3", route_id="R-3", station_id="ST-3"),
                   order("O-4", route_id="R-2", station_id="ST-2")],
        "pings": [ping(seq=1), ping(at="2024-03-04 12:00:00", lat=42.2, seq=2),
                  ping("R-2", seq=3, lat=40.0), ping("R-2", at="2024-03-04 11:00:00", seq=4, lat=40.1)],
        "defects": [defect("O-9")],
    },
    {
        "routes": [route("R-3", station_id="ST-3", planned_km=20.0)],
        "orders": [order("O-1", delivered_at="2024-03-04 18:00:00", updated_at="2024-03-05 09:00:00")],
        "pings": [ping(at="2024-03-04 11:00:00", lat=43.0, seq=5, received_at="2024-03-06 00:00:00")],
        "defects": [defect("O-4")],
    },
    {"routes": [], "orders": [], "pings": [], "defects": [defect("O-3"), defect(None)]},
]


def test_store_equals_full_recompute_after_every_batch(spark, scratch):
    store = ScoreboardStore(spark, os.path.join(scratch, "store"), buckets=4)
    seen = {"routes": [], "orders": [], "pings": [], "defects": []}
    for batch_id, batch in enumerate(BATCHES):
        for k, v in batch.items():
            seen[k] += v
        store.apply_batch(
            batch_id,
            delivery_orders=orders_df(spark, batch["orders"]),
            routes=routes_df(spark, batch["routes"]),
            gps_logs=gps_df(spark, batch["pings"]),
            defects=defects_df(spark, batch["defects"]),
        )
        expected = _full(spark, seen["orders"], seen["routes"], seen["pings"], seen["defects"])
        assert _bag(store.scoreboard()) == _bag(expected), batch_id
        assert _bag(store.alerts()) == _bag(route_alerts(expected))
        assert _bag(store.actuals()) == _bag(route_actuals(gps_df(spark, seen["pings"])))
    # The unmatched key of O-3 (no route before batch 2) is gone.
    keys = {(r.route_id, r.route_date) for r in store.scoreboard().collect()}
    assert ("R-3", None) not in keys and ("R-3", date(2024, 3, 4)) in keys


def test_rerunning_a_batch_changes_nothing(spark, scratch):
    root = os.path.join(scratch, "store")
    store = ScoreboardStore(spark, root, buckets=4)
    batch = BATCHES[0]
    args = dict(
        delivery_orders=orders_df(spark, batch["orders"]),
        routes=routes_df(spark, batch["routes"]),
        gps_logs=gps_df(spark, batch["pings"]),
        defects=defects_df(spark, batch["defects"]),
    )
    store.apply_batch(0, **args)
    before = _bag(store.scoreboard())
    assert store.apply_batch(0, **args) is None
    assert _bag(store.scoreboard()) == before


def test_batch_interrupted_before_commit_is_redone_cleanly(spark, scratch):
    root = os.path.join(scratch, "store")
    store = ScoreboardStore(spark, root, buckets=4)
    batch = BATCHES[0]
    # A run that stopped after it had received the orders and while it was receiving pings.
    store._receive("delivery_orders", 0, orders_df(spark, batch["orders"]))
    stopped = gps_df(spark, batch["pings"]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    stopped.parquet(os.path.join(root, "gps_logs", "0", "stopped"))
    assert store.committed_batches() == []
    store.apply_batch(
        0,
        delivery_orders=orders_df(spark, batch["orders"]),
        routes=routes_df(spark, batch["routes"]),
        gps_logs=gps_df(spark, batch["pings"]),
        defects=defects_df(spark, batch["defects"]),
    )
    expected = _full(spark, batch["orders"], batch["routes"], batch["pings"], batch["defects"])
    assert _bag(store.scoreboard()) == _bag(expected)


def _land(spark, df, folder, name):
    """Drop ``df`` into a landing folder as new files, the way an upstream writer would."""
    staging = os.path.join(os.path.dirname(folder), f"_staging_{os.path.basename(folder)}_{name}")
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_scoreboard_stream_restarts_without_loss_or_double_counting(spark, scratch):
    landing = {t: os.path.join(scratch, "landing", t) for t in ("orders", "gps", "defects")}
    routes_path = os.path.join(scratch, "routes.parquet")
    all_routes = BATCHES[0]["routes"] + BATCHES[1]["routes"]
    routes_df(spark, all_routes).write.parquet(routes_path)
    store_root, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")

    def run():
        return run_scoreboard_stream(
            spark, store_root, checkpoint, gps_source=landing["gps"], orders_source=landing["orders"],
            defects_source=landing["defects"], routes_path=routes_path, buckets=4,
        )

    seen = {"orders": [], "pings": [], "defects": []}
    for i, batch in enumerate(BATCHES[:2]):
        _land(spark, orders_df(spark, batch["orders"]), landing["orders"], f"part{i}")
        _land(spark, gps_df(spark, batch["pings"]), landing["gps"], f"part{i}")
        _land(spark, defects_df(spark, batch["defects"]), landing["defects"], f"part{i}")
        for k in seen:
            seen[k] += batch[k]
        store = run()  # a fresh query on the same checkpoint: a restart
        expected = _full(spark, seen["orders"], all_routes, seen["pings"], seen["defects"])
        assert _bag(store.scoreboard()) == _bag(expected)
    committed = store.committed_batches()
    store = run()  # nothing new arrived
    assert store.committed_batches() == committed
    assert _bag(store.scoreboard()) == _bag(expected)


def test_scoreboard_stream_holds_no_cached_batch(spark, scratch, monkeypatch):
    """A cached batch would give each task a whole file split in memory."""
    landing, cached = os.path.join(scratch, "gps"), []
    _land(spark, gps_df(spark, BATCHES[0]["pings"]), landing, "part0")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    apply_batch = ScoreboardStore.apply_batch

    def watched(store, batch_id, **tables):
        apply_batch(store, batch_id, **tables)
        cached.append(set(spark.sparkContext._jsc.getPersistentRDDs()) - before)

    monkeypatch.setattr(ScoreboardStore, "apply_batch", watched)
    store = run_scoreboard_stream(spark, os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint"), gps_source=landing, maintain=("route_actuals",))
    assert cached == [set()]
    assert _bag(store.actuals()) == _bag(route_actuals(gps_df(spark, BATCHES[0]["pings"])))


def test_gps_ingest_is_exactly_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "pings"), os.path.join(scratch, "checkpoint")
    first = [ping(seq=1), ping(seq=1), ping(route_id=None, at=None, lat=None, seq=2)]
    second = [ping("R-9", seq=3, received_at="2024-03-09 00:00:00")]
    _land(spark, gps_df(spark, first), landing, "a")
    ingest_gps_stream(spark, landing, table, checkpoint)
    _land(spark, gps_df(spark, second), landing, "b")
    ingest_gps_stream(spark, landing, table, checkpoint)
    ingest_gps_stream(spark, landing, table, checkpoint)
    got = read_ingested_pings(spark, table)
    assert got.schema == schemas.GPS_LOGS
    assert _bag(got) == _bag(gps_df(spark, first + second))


def test_changes_of_a_routes_table_reach_stored_rows(spark, scratch):
    store = ScoreboardStore(spark, os.path.join(scratch, "store"), buckets=4, maintain=("daily_route_kpis",))
    orders, pings = [order("O-1"), order("O-2", route_id="R-2")], [ping(seq=1), ping("R-2", seq=2)]
    plans = [[route()], [route(), route("R-2")], [route(planned_km=70.0), route("R-2")], [route("R-2")]]
    for batch_id, planned in enumerate(plans):
        new = {"delivery_orders": orders_df(spark, orders), "gps_logs": gps_df(spark, pings)} if batch_id == 0 else {}
        store.apply_batch(batch_id, static_routes=routes_df(spark, planned), defects=defects_df(spark, []), **new)
        assert _bag(store.scoreboard()) == _bag(_full(spark, orders, planned, pings, []))
