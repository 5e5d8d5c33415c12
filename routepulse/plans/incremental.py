"""Incremental maintenance of the route KPI scoreboard.

Input rows arrive in numbered batches (late pings, corrected orders, defects
on old orders, new or re-planned routes). After each batch the stored
scoreboard equals the full recomputation over every row received so far, but
the work follows the batch:

* **Traces.** Each route's trace is stored as one summary per hour. A batch sums
  up again only the hours that its pings fall in, and route actuals are merged
  from the hours.
* **Scoreboard.** Every scoreboard row belongs to one route_id. A batch recomputes
  the rows of the route_ids it touches: those of its orders, pings and routes,
  and of stored orders that its defects name.
* **Storage.** Every batch adds rows to each table, with its number; nothing is
  rewritten. The newest batch of an hour, or of a route_id, is what holds. A
  batch is one ordinary Spark write per table, and the scoreboard comes last:
  once Spark has marked that write as finished, the batch is done. A batch that
  was stopped runs again and keeps what was finished.

Alerts are a pure function of the scoreboard and are derived when read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routepulse import schemas
from routepulse.operators.alerts import route_alerts
from routepulse.operators.gps import DEFAULT_CHUNKING, TraceChunking, actuals_from_hours, trace_hours, with_trace_hour
from routepulse.operators.kpis import DEFAULT_KPI_SETTINGS, KpiSettings, daily_route_kpis
from routepulse.runtime import checkpoint_root, finished_writes

INPUT_SCHEMAS = {
    "delivery_orders": schemas.DELIVERY_ORDERS,
    "routes": schemas.ROUTES,
    "gps_logs": schemas.GPS_LOGS,
    "defects": schemas.DEFECTS,
}
MAINTAINED = ("route_actuals", "daily_route_kpis")
_HOUR = ("route_id", "untimed", "hour")
_TRACE_HOURS = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("untimed", T.IntegerType()),
        T.StructField("hour", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("idle_pings", T.LongType()),
        T.StructField("engine_pings", T.LongType()),
        *(T.StructField(c, T.DoubleType()) for c in ("km", "first_lat", "first_lon", "last_lat", "last_lon")),
    ]
)
#: The scoreboard with a checksum of the route's plan, to notice plans that change in a routes table.
_BOARD = T.StructType([*schemas.DAILY_ROUTE_KPIS.fields, T.StructField("plan", T.LongType())])


def _bucket(c: Column, buckets: int) -> Column:
    """Stable bucket of a key; a null key has its own fixed bucket."""
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose values in the columns of ``keys`` are among it (null equals null), or with another ``how`` not."""
    wanted = keys.toDF(*(f"_k_{c}" for c in keys.columns))
    return rows.join(wanted, reduce(Column.__and__, (rows[c].eqNullSafe(wanted[f"_k_{c}"]) for c in keys.columns)), how)


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What the newest batch of each key says."""
    latest = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where("batch = _latest").drop("batch", "_latest")


def _plans(routes: DataFrame) -> DataFrame:
    """A checksum of each route_id's rows in any order."""
    row = F.shiftrightunsigned(F.xxhash64(*schemas.ROUTE_JOIN_KEYS, "route_date", "route_type", "planned_km"), 24)
    return routes.groupBy("route_id").agg(F.sum(row).alias("plan"))


@dataclass
class ScoreboardStore:
    """A stored scoreboard (plus route actuals and alerts) kept current batch by batch."""

    spark: SparkSession
    root: str
    buckets: int = 64
    chunking: TraceChunking = DEFAULT_CHUNKING
    settings: KpiSettings = DEFAULT_KPI_SETTINGS
    maintain: Sequence[str] = field(default=MAINTAINED)

    # ------------------------------------------------------------ reading

    def _writes(self, table: str) -> dict[int, str]:
        """The finished write of each batch."""
        return {int(path.split("/")[-2]): path for path in finished_writes(self.spark, f"{self.root}/{table}/*/*")}

    def committed_batches(self) -> list[int]:
        return sorted(self._writes("scoreboard" if "daily_route_kpis" in self.maintain else "trace_hours"))

    def _rows(self, table: str, schema: T.StructType, batches: Sequence[int]) -> DataFrame:
        """All rows that these batches added to a table, with their ``batch``."""
        schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        paths = [path for batch, path in self._writes(table).items() if batch in batches]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _board(self) -> DataFrame:
        return _newest(self._rows("scoreboard", _BOARD, self.committed_batches()), ["route_id"])

    def scoreboard(self) -> DataFrame:
        return self._board().select(*schemas.DAILY_ROUTE_KPIS.fieldNames())

    def alerts(self) -> DataFrame:
        """Route alerts of the stored scoreboard: breaches that no longer
        hold are gone as soon as the scoreboard row changes."""
        return route_alerts(self.scoreboard())

    def actuals(self) -> DataFrame:
        """Route actuals after the last batch."""
        return actuals_from_hours(_newest(self._rows("trace_hours", _TRACE_HOURS, self.committed_batches()), _HOUR))

    # ------------------------------------------------------------ writing

    def _add(self, table: str, batch_id: int, rows: DataFrame) -> None:
        """Add a batch's rows to a table, unless a run that was stopped later has done so."""
        if batch_id not in self._writes(table):
            rows.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{self.root}/{table}/{batch_id}/{uuid.uuid4().hex}")

    def _receive(self, table: str, batch_id: int, rows: DataFrame) -> None:
        """Add input rows, sorted by a hash of their route (defects: order), so that a read of a few routes skips the rest."""
        key = "order_id" if table == "defects" else "route_id"
        known = rows.select(*INPUT_SCHEMAS[table].fieldNames(), _bucket(F.col(key), self.buckets).alias("bucket"))
        if table == "gps_logs":
            known = with_trace_hour(known, self.chunking)
        self._add(table, batch_id, known.sortWithinPartitions("bucket"))

    def _received(self, table: str, batches: Sequence[int], buckets: Sequence[int] | None = None) -> DataFrame:
        extra = [("bucket", T.IntegerType()), *([("untimed", T.IntegerType()), ("hour", T.LongType())] if table == "gps_logs" else [])]
        rows = self._rows(table, T.StructType([*INPUT_SCHEMAS[table].fields, *(T.StructField(*f) for f in extra)]), batches)
        return rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))

    def apply_batch(
        self,
        batch_id: int,
        delivery_orders: DataFrame | None = None,
        routes: DataFrame | None = None,
        gps_logs: DataFrame | None = None,
        defects: DataFrame | None = None,
        static_routes: DataFrame | None = None,
    ) -> DataFrame | None:
        """Receive one batch of new rows and bring the stored tables up to date.

        ``static_routes`` replaces the stored routes when routes are read as a
        table rather than received in batches; routes that changed there since
        they were last computed are recomputed too. Returns the recomputed
        scoreboard rows, or None when the batch was done already or no scoreboard
        is maintained. Batches must come in ascending order of their numbers; an
        earlier number than the last one is refused. A batch that was stopped must
        come again with the same rows.
        """
        committed = self.committed_batches()
        if batch_id in committed:
            return None
        if committed and batch_id < committed[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed[-1]}; give a late batch a new, higher number")
        given = {"delivery_orders": delivery_orders, "routes": routes, "gps_logs": gps_logs, "defects": defects}
        given = {table: rows for table, rows in given.items() if rows is not None}
        for table, rows in given.items():
            self._receive(table, batch_id, rows)
        batches = [*committed, batch_id]

        touched, buckets = None, None
        if committed:
            touched = self._touched(batch_id, committed, list(given), static_routes)
            buckets = [r[0] for r in touched.select(_bucket(F.col("route_id"), self.buckets)).distinct().collect()]

        if "gps_logs" in given:
            pings = self._received("gps_logs", [batch_id])
            if committed:
                late = pings.where("route_id is not null").select(*_HOUR).distinct()
                # Read twice: for crowded hours, and for the sums.
                pings = _among(self._received("gps_logs", batches, buckets), late).checkpoint()
            self._add("trace_hours", batch_id, trace_hours(pings, self.chunking))
        elif "daily_route_kpis" not in self.maintain:
            self._add("trace_hours", batch_id, self.spark.createDataFrame([], _TRACE_HOURS))
        if "daily_route_kpis" not in self.maintain:
            return None

        def only(rows: DataFrame) -> DataFrame:
            return rows if touched is None else _among(rows, touched)

        orders = only(self._received("delivery_orders", batches, buckets))
        planned = only(self._received("routes", batches, buckets) if static_routes is None else static_routes)
        actuals = actuals_from_hours(_newest(only(self._rows("trace_hours", _TRACE_HOURS, batches)), _HOUR))
        board = daily_route_kpis(orders, planned, actuals, self._received("defects", batches), self.settings)
        plans = _plans(planned).withColumnRenamed("route_id", "_p_route_id")
        board = board.join(plans, board["route_id"].eqNullSafe(plans["_p_route_id"]), "left").drop("_p_route_id")
        self._add("scoreboard", batch_id, board.select(*_BOARD.fieldNames()))
        return self._rows("scoreboard", schemas.DAILY_ROUTE_KPIS, [batch_id]).drop("batch")

    def _touched(self, batch_id: int, committed: Sequence[int], given: Sequence[str], static_routes: DataFrame | None) -> DataFrame:
        """The route_ids whose scoreboard rows the batch can change."""
        parts = [self._received(table, [batch_id]).select("route_id") for table in given if table != "defects"]
        if "defects" in given:
            reported = self._received("defects", [batch_id]).select("order_id").distinct()
            parts.append(_among(self._received("delivery_orders", committed), reported).select("route_id"))
        if static_routes is not None:
            plans = _plans(static_routes).toDF("_p_route_id", "_p_plan")
            known = self._board().select("route_id", "plan").distinct()
            compared = known.join(plans, known["route_id"].eqNullSafe(plans["_p_route_id"]), "left")
            parts.append(compared.where(~F.col("plan").eqNullSafe(F.col("_p_plan"))).select("route_id"))
        checkpoint_root(self.spark)
        return reduce(DataFrame.union, parts, self.spark.createDataFrame([], "route_id string")).distinct().checkpoint()


def _arrival_batches(df: DataFrame, arrival: Column, n_batches: int) -> Column:
    """Batch number 0..n-1 from an arrival time cut into equal ranges; missing times go to 0."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, arrival)
    bounds = df.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or lo == hi:
        return F.lit(0)
    width = (hi - lo) / n_batches
    idx = F.floor((micros - F.lit(lo)) / F.lit(width))
    return F.coalesce(F.least(F.greatest(idx, F.lit(0)), F.lit(n_batches - 1)), F.lit(0)).cast("int")


def replay_in_arrival_batches(
    spark: SparkSession,
    orders: DataFrame,
    routes: DataFrame,
    gps_logs: DataFrame,
    defects: DataFrame,
    store_root: str,
    n_batches: int = 4,
    buckets: int = 64,
) -> ScoreboardStore:
    """Feed existing tables to a store in ``n_batches`` batches by arrival time.

    Orders arrive by ``updated_at``, pings by ``received_at``, defects by
    ``created_at`` and routes by ``route_date``. Used to rebuild a store
    from history and to check the incremental path against a full refresh.
    """
    store = ScoreboardStore(spark, store_root, buckets=buckets, maintain=("daily_route_kpis",))
    tagged = {
        "delivery_orders": orders.withColumn("_batch", _arrival_batches(orders, F.col("updated_at"), n_batches)),
        "routes": routes.withColumn("_batch", _arrival_batches(routes, F.col("route_date").cast("timestamp_ntz"), n_batches)),
        "gps_logs": gps_logs.withColumn("_batch", _arrival_batches(gps_logs, F.col("received_at"), n_batches)),
        "defects": defects.withColumn("_batch", _arrival_batches(defects, F.col("created_at"), n_batches)),
    }
    for b in range(n_batches):
        part = {name: df.where(F.col("_batch") == b).drop("_batch") for name, df in tagged.items()}
        store.apply_batch(b, **part)
    return store
