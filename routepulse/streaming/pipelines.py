"""Structured Streaming jobs.

Inputs are file streams (a landing folder, or one file) read with the
declared schema, never inferred. Progress lives in a checkpoint folder, so a
stopped query restarts where it left off.

* :func:`ingest_gps_stream` appends pings to a typed ping table through the
  file sink, whose commit log makes the output exactly once.
* :func:`run_scoreboard_stream` keeps route actuals, the KPI scoreboard and
  the alert log current. GPS path length depends on trace order, so a late
  ping can change any earlier segment; rather than holding whole traces in
  streaming state, each micro-batch hands its rows to a
  :class:`~routepulse.plans.incremental.ScoreboardStore`, which recomputes
  just the touched routes from the stored rows. Micro-batch ids double as
  the store's batch ids, which makes a replayed micro-batch a no-op or an
  identical rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routepulse import schemas
from routepulse.plans.incremental import ScoreboardStore
from routepulse.runtime import hadoop_path_exists, is_directory
from routepulse.sources import scan_routes


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a glob matching only itself."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if name and hadoop_path_exists(spark, path) and not is_directory(spark, path):
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source_path(spark, path))


def ingest_gps_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append every ping of the source stream to ``table_dir`` exactly once.

    Nothing is dropped: late, out-of-order, repeated and invalid rows are kept
    as sent. With ``available_now`` the query processes what is there and
    stops; otherwise it keeps running and the handle is returned.
    """
    pings = read_stream(spark, source, schemas.GPS_LOGS, max_files_per_trigger=max_files_per_trigger)
    writer = pings.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    query = writer.trigger(availableNow=True).start(table_dir) if available_now else writer.start(table_dir)
    if available_now:
        query.awaitTermination()
    return query


def read_ingested_pings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ping table written by :func:`ingest_gps_stream` (committed files only)."""
    return spark.read.schema(schemas.GPS_LOGS).parquet(table_dir)


_KIND = "_stream_kind"


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn(_KIND, F.lit(kind))


def run_scoreboard_stream(
    spark: SparkSession,
    store_root: str,
    checkpoint_dir: str,
    gps_source: str,
    orders_source: str | None = None,
    defects_source: str | None = None,
    routes_path: str | None = None,
    maintain: Sequence[str] = ("route_actuals", "daily_route_kpis"),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = 64,
) -> ScoreboardStore:
    """Keep the stored route tables current from streaming orders, pings and defects.

    The streams are unioned into one query so that one checkpoint tracks all
    of them. ``routes_path`` is read as a table at every micro-batch. Every
    order row counts, corrections and repeats included; nothing is dropped
    for lateness. Without ``routes_path`` no order matches a route. With
    ``available_now=False`` the query keeps running after this returns; it is
    listed in ``spark.streams.active`` and stops with ``stop()``.
    """
    store = ScoreboardStore(spark, store_root, buckets=buckets, maintain=tuple(maintain))
    streams = [_tagged(read_stream(spark, gps_source, schemas.GPS_LOGS, max_files_per_trigger=max_files_per_trigger), "gps_logs")]
    if orders_source is not None:
        streams.append(
            _tagged(read_stream(spark, orders_source, schemas.DELIVERY_ORDERS, max_files_per_trigger=max_files_per_trigger), "delivery_orders")
        )
    if defects_source is not None:
        streams.append(
            _tagged(read_stream(spark, defects_source, schemas.DEFECTS, max_files_per_trigger=max_files_per_trigger), "defects")
        )
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s, allowMissingColumns=True)

    kinds = {
        "gps_logs": schemas.GPS_LOGS,
        "delivery_orders": schemas.DELIVERY_ORDERS,
        "defects": schemas.DEFECTS,
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a cached partition is a whole file split, several times as large as in the file, and each
        # part would read all of them. The store takes each part once, so the new files are read once a part.
        parts = {}
        for kind in ("gps_logs", "delivery_orders", "defects"):
            if kind == "delivery_orders" and orders_source is None:
                continue
            if kind == "defects" and defects_source is None:
                continue
            parts[kind] = batch.where(F.col(_KIND) == kind).select(*kinds[kind].fieldNames())
        routes = scan_routes(spark, routes_path) if routes_path is not None else None
        store.apply_batch(batch_id, static_routes=routes, **parts)

    writer = unioned.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return store
