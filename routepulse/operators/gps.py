"""GPS trace operators: valid fixes, trace order, segments and route actuals.

A route's trace is its pings ordered by ``ts`` (nulls last), then ``seq``.
Driven distance needs each valid fix paired with the previous valid fix of
the same route, an inherently ordered scan. A window partitioned by
``route_id`` alone would put a whole route in one task, and one route (a
stuck unit, say) can hold a large share of all pings. The scan is therefore
done in two levels:

1. Each route is cut into *chunks* by a function of the sort key that never
   decreases along the trace: ``floor(ts / width)`` for timed pings and
   ``floor(seq / width)`` for untimed ones, which sort after every timed
   ping. A window over ``(route_id, chunk)`` pairs fixes inside a chunk, and
   one aggregate per chunk keeps its first fix, last fix and inner length.
2. A window over the chunk summaries of each route (a few rows per route)
   supplies the bridge from one chunk's last fix to the next chunk's first.

Chunk width is one hour. An hour of a route that holds more than about
``target_chunk_rows`` pings is cut at evenly spaced pings of a sample, in trace
order. One wrong clock or one stuck timestamp therefore never gathers a whole
route in one chunk. The result is exact for any cuts: chunking only decides
where work is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routepulse import config
from routepulse.functions import haversine_km, hours_between

_CHUNK_KEYS = ("route_id", "_chunk_hi", "_chunk_lo")


@dataclass(frozen=True)
class TraceChunking:
    """How route traces are split for the ordered scan."""

    width_seconds: int = 3600
    target_chunk_rows: int = 200_000
    untimed_seq_span: int = 200_000


DEFAULT_CHUNKING = TraceChunking()


def trace_order() -> list:
    return [F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last()]


def has_position() -> Column:
    """Whether a ping carries both coordinates (not null, not NaN)."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")


def valid_gps_fixes(gps: DataFrame) -> DataFrame:
    """Pings carrying both coordinates; nothing else is checked."""
    return gps.where(has_position())


def _routed(gps: DataFrame) -> DataFrame:
    return gps.where(F.col("route_id").isNotNull())


#: Sampled pings for each chunk's worth of pings in a crowded hour.
_SAMPLED_PER_CHUNK = 200


def _crowded_hours(timed: DataFrame, target: int) -> DataFrame | None:
    """Where to cut each (route, hour) with more than about ``target`` timed pings; None if there is none.

    Pings are drawn by a hash, so every use of the cuts sees the same ones.
    """
    one_in = max(1, target // _SAMPLED_PER_CHUNK)
    sample = timed.where(F.pmod(F.xxhash64("_us", "_seq"), F.lit(one_in)) == 0)
    per_chunk = target // one_in
    hours = sample.groupBy("route_id", "_hour").agg(F.sort_array(F.collect_list(F.struct("_us", "_seq"))).alias("_drawn"))
    crowded = hours.where(F.size("_drawn") > per_chunk)
    cuts = crowded.select("route_id", "_hour", F.filter("_drawn", lambda ping, k: (k > 0) & (k % per_chunk == 0)).alias("_cuts"))
    return None if cuts.isEmpty() else cuts


def _micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))


def _hour(chunking: TraceChunking) -> Column:
    """The hour of a timed ping, the range of numbers of an untimed one."""
    timed = F.floor(_micros() / (chunking.width_seconds * 1_000_000))
    return F.when(F.col("ts").isNotNull(), timed).otherwise(F.floor(F.col("seq") / chunking.untimed_seq_span)).cast("bigint")


def with_trace_chunks(pings: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Add ``_chunk_hi``/``_chunk_lo``: a per-route chunk key that never decreases along the trace."""
    timed = F.col("ts").isNotNull()
    # A ping without a number comes last among those of its time.
    number = F.coalesce(F.col("seq"), F.lit(2**63 - 1))
    keyed = pings.select(*pings.columns, F.when(timed, 0).otherwise(1).alias("_chunk_hi"), _hour(chunking).alias("_hour"), _micros().alias("_us"), number.alias("_seq"))
    cuts = _crowded_hours(keyed.where(timed), chunking.target_chunk_rows)
    part = F.lit(0)
    if cuts is not None:
        keyed = keyed.join(cuts.withColumn("_chunk_hi", F.lit(0)), ["route_id", "_chunk_hi", "_hour"], "left")
        part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.struct("_us", "_seq"))), F.lit(0))
    return keyed.select(*pings.columns, "_chunk_hi", F.struct(F.col("_hour").alias("hour"), part.alias("part")).alias("_chunk_lo"))


def _chunked_fixes(gps: DataFrame, chunking: TraceChunking) -> DataFrame:
    """Valid routed fixes with their in-chunk predecessor, in-chunk segment and
    markers for the chunk's first and last fix."""
    fixes = with_trace_chunks(valid_gps_fixes(_routed(gps)), chunking)
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*trace_order())
    return (
        fixes.withColumn("_prev_lat", F.lag("lat").over(w))
        .withColumn("_prev_lon", F.lag("lon").over(w))
        .withColumn("_prev_ts", F.lag("ts").over(w))
        .withColumn("_is_first", F.row_number().over(w) == 1)
        .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull())
        .withColumn("_inner_km", haversine_km(F.col("_prev_lat"), F.col("_prev_lon"), F.col("lat"), F.col("lon")))
    )


def _chunk_links(fixes: DataFrame) -> DataFrame:
    """Per chunk of valid fixes: inner length and the bridge from the previous chunk's last fix.

    First and last fixes are picked by the window markers, so the aggregate
    keeps only numeric buffers and runs as a hash aggregate.
    """
    summary = fixes.groupBy(*_CHUNK_KEYS).agg(
        F.sum("_inner_km").alias("_inner_km"),
        F.max(F.when(F.col("_is_first"), F.col("lat"))).alias("_first_lat"),
        F.max(F.when(F.col("_is_first"), F.col("lon"))).alias("_first_lon"),
        F.max(F.when(F.col("_is_last"), F.col("lat"))).alias("_last_lat"),
        F.max(F.when(F.col("_is_last"), F.col("lon"))).alias("_last_lon"),
        F.max(F.when(F.col("_is_last"), F.col("ts"))).alias("_last_ts"),
    )
    w = Window.partitionBy("route_id").orderBy("_chunk_hi", "_chunk_lo")
    return (
        summary.withColumn("_entry_lat", F.lag("_last_lat").over(w))
        .withColumn("_entry_lon", F.lag("_last_lon").over(w))
        .withColumn("_entry_ts", F.lag("_last_ts").over(w))
        .withColumn(
            "_bridge_km",
            haversine_km(F.col("_entry_lat"), F.col("_entry_lon"), F.col("_first_lat"), F.col("_first_lon")),
        )
    )


def _chunk_summaries(pings: DataFrame) -> DataFrame:
    """Times, flag sums, inner length and first and last valid fix of each chunk.

    Every ping goes through the chunk window, valid or not: times and flag sums need them all, distance only
    the valid fixes. The previous valid fix comes from a growing frame that skips invalid pings; the first
    and last fix are picked by row number, so the aggregate keeps numeric buffers only.
    """
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*trace_order())
    return _scanned_summaries(pings, w, _CHUNK_KEYS, F.lit(0))


def _scanned_summaries(pings: DataFrame, w: WindowSpec, keys: Sequence[str], run: Column) -> DataFrame:
    """Summaries by ``keys`` of pings in the order of ``w``; fixes of different ``run`` are not connected."""
    valid = has_position()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    fix = F.when(valid, F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"), run.alias("run")))
    scanned = pings.withColumn("_valid", valid).select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.last(fix, ignorenulls=True).over(before).alias("_prev"),
    )
    connected = F.col("_valid") & (F.col("_prev.run") == run)
    inner = F.when(connected, haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon")))
    valid_rank = F.when(F.col("_valid"), F.col("_rn"))
    return scanned.groupBy(*keys).agg(
        F.min("ts").alias("_start"),
        F.max("ts").alias("_end"),
        F.sum("idle_flag").cast("bigint").alias("_idle"),
        F.sum("engine_on").cast("bigint").alias("_engine"),
        F.sum(inner).alias("_inner_km"),
        F.min_by("lat", valid_rank).alias("_first_lat"),
        F.min_by("lon", valid_rank).alias("_first_lon"),
        F.max_by("lat", valid_rank).alias("_last_lat"),
        F.max_by("lon", valid_rank).alias("_last_lon"),
    )


def _merged_summaries(parts: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One summary for each of ``keys`` from those of its consecutive parts, which ``order`` puts in trace order."""
    w = Window.partitionBy(*keys).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "*",
        F.row_number().over(w).alias("_place"),
        F.last("_last_lat", ignorenulls=True).over(before).alias("_entry_lat"),
        F.last("_last_lon", ignorenulls=True).over(before).alias("_entry_lon"),
    )
    bridge = haversine_km(F.col("_entry_lat"), F.col("_entry_lon"), F.col("_first_lat"), F.col("_first_lon"))
    valid_place = F.when(F.col("_first_lat").isNotNull(), F.col("_place"))
    return placed.groupBy(*keys).agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.sum("_idle").alias("_idle"),
        F.sum("_engine").alias("_engine"),
        (F.coalesce(F.sum("_inner_km"), F.lit(0.0)) + F.coalesce(F.sum(bridge), F.lit(0.0))).alias("_inner_km"),
        F.min_by("_first_lat", valid_place).alias("_first_lat"),
        F.min_by("_first_lon", valid_place).alias("_first_lon"),
        F.max_by("_last_lat", valid_place).alias("_last_lat"),
        F.max_by("_last_lon", valid_place).alias("_last_lon"),
    )


def _linked_chunks(chunks: DataFrame, keys: Sequence[str], seconds_per_ping: int) -> DataFrame:
    """Actuals per ``keys`` from its chunks, with the bridges between consecutive chunks that hold valid fixes."""
    before = Window.partitionBy(*keys).orderBy("_chunk_hi", "_chunk_lo").rowsBetween(Window.unboundedPreceding, -1)
    linked = chunks.withColumn("_entry_lat", F.last("_last_lat", ignorenulls=True).over(before)).withColumn(
        "_entry_lon", F.last("_last_lon", ignorenulls=True).over(before)
    )
    bridge = haversine_km(F.col("_entry_lat"), F.col("_entry_lon"), F.col("_first_lat"), F.col("_first_lon"))
    return linked.groupBy(*keys).agg(
        F.min("_start").alias("actual_start"),
        F.max("_end").alias("actual_end"),
        (F.coalesce(F.sum("_idle"), F.lit(0)) * seconds_per_ping).cast("bigint").alias("idle_seconds"),
        (F.coalesce(F.sum("_engine"), F.lit(0)) * seconds_per_ping).cast("bigint").alias("active_seconds"),
        (F.coalesce(F.sum("_inner_km"), F.lit(0.0)) + F.coalesce(F.sum(bridge), F.lit(0.0))).alias("actual_km"),
    )


_TRACE_COLUMNS = ("route_id", "ts", "seq", "lat", "lon", "idle_flag", "engine_on")


def _route_trace_summary(gps: DataFrame, chunking: TraceChunking, seconds_per_ping: int) -> DataFrame:
    """Route actuals in one pass over the routed pings."""
    pings = with_trace_chunks(_routed(gps).select(*_TRACE_COLUMNS), chunking)
    return _linked_chunks(_chunk_summaries(pings), ["route_id"], seconds_per_ping)


#: The columns of a summary under the names that stored hours have.
_HOUR_COLUMNS = {
    "_start": "started_at",
    "_end": "ended_at",
    "_idle": "idle_pings",
    "_engine": "engine_pings",
    "_inner_km": "km",
    "_first_lat": "first_lat",
    "_first_lon": "first_lon",
    "_last_lat": "last_lat",
    "_last_lon": "last_lon",
}


def with_trace_hour(pings: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Add ``untimed`` and ``hour``, the part of the trace that :func:`trace_hours` sums a ping up in."""
    hour = F.coalesce(_hour(chunking), F.lit(0))
    return pings.select("*", F.col("ts").isNull().cast("int").alias("untimed"), hour.alias("hour"))


def trace_hours(gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Each route's trace, hour by hour: times, flag sums, length, and first and last valid fix.

    An hour depends on its own pings only, and :func:`actuals_from_hours` merges hours into route actuals. A
    late ping therefore changes one row here. Pings without a time are summed up by ranges of ``seq``.
    """
    pings = with_trace_chunks(_routed(gps).select(*_TRACE_COLUMNS), chunking)
    chunks = _chunk_summaries(pings).withColumns({"untimed": F.col("_chunk_hi"), "hour": F.coalesce("_chunk_lo.hour", F.lit(0))})
    return _merged_summaries(chunks, ["route_id", "untimed", "hour"], "_chunk_lo").withColumnsRenamed(_HOUR_COLUMNS)


def actuals_from_hours(hours: DataFrame, seconds_per_ping: int = config.SECONDS_PER_PING) -> DataFrame:
    """Route actuals from the hours of the routes' traces."""
    names = {"untimed": "_chunk_hi", "hour": "_chunk_lo", **{stored: name for name, stored in _HOUR_COLUMNS.items()}}
    return _linked_chunks(hours.withColumnsRenamed(names), ["route_id"], seconds_per_ping)


def _arrival_runs(pings: DataFrame) -> DataFrame:
    """Summaries of each chunk's runs of neighbouring pings with the same ``arrived``, numbered by ``_run`` in trace order."""
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*trace_order(), "arrived")
    begins = F.coalesce(F.lag("arrived").over(w) != F.col("arrived"), F.lit(True))
    numbered = pings.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return _scanned_summaries(numbered, w, [*_CHUNK_KEYS, "_run", "arrived"], F.col("_run"))


def route_actuals_by_day(
    gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING, seconds_per_ping: int = config.SECONDS_PER_PING
) -> DataFrame:
    """Route actuals as they stood after each day (column ``arrived``) on which pings of the route arrived.

    A late ping changes the path only inside its own chunk, so a chunk is summed up again only for the days
    on which it received pings; a route's day then takes each chunk as it last stood. Each ping is read once:
    a chunk's neighbouring pings that arrived on one day are summed up as a run, and each of its days merges the
    runs known by then.
    """
    pings = with_trace_chunks(_routed(gps).select(*_TRACE_COLUMNS, "arrived"), chunking)
    runs = _arrival_runs(pings)
    days = F.array_sort(F.collect_set("arrived").over(Window.partitionBy(*_CHUNK_KEYS)))
    known = runs.withColumn("_days", days).withColumn("day", F.explode(F.filter("_days", lambda day: day >= F.col("arrived"))))
    following = Window.partitionBy(*_CHUNK_KEYS).orderBy("day")
    chunks = _merged_summaries(known, [*_CHUNK_KEYS, "day"], "_run").withColumn("next_day", F.lead("day").over(following))
    route_days = _routed(gps).select("route_id", "arrived").distinct()
    standing = route_days.join(chunks, "route_id").where("day <= arrived and (next_day is null or arrived < next_day)")
    return _linked_chunks(standing, ["route_id", "arrived"], seconds_per_ping)


def _timed_segments(gps: DataFrame, chunking: TraceChunking) -> DataFrame:
    """The valid fixes with the time of, and the distance from, the previous valid fix of their route."""
    fixes = _chunked_fixes(gps, chunking)
    entries = _chunk_links(fixes).select(*_CHUNK_KEYS, "_entry_lat", "_entry_lon", "_entry_ts")
    joined = fixes.join(entries, list(_CHUNK_KEYS), "left")
    first_in_chunk = F.col("_is_first")
    prev_lat = F.when(first_in_chunk, F.col("_entry_lat")).otherwise(F.col("_prev_lat"))
    prev_lon = F.when(first_in_chunk, F.col("_entry_lon")).otherwise(F.col("_prev_lon"))
    return joined.select(
        "route_id",
        "seq",
        "ts",
        "lat",
        "lon",
        haversine_km(prev_lat, prev_lon, F.col("lat"), F.col("lon")).alias("segment_km"),
        F.when(first_in_chunk, F.col("_entry_ts")).otherwise(F.col("_prev_ts")).alias("previous_ts"),
    )


def gps_segments(gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Each valid fix with the great-circle distance from the previous valid fix of its route.

    ``segment_km`` is null for a route's first fix; pings lacking a coordinate
    are bridged; an exact repeat of a fix gets 0.0.
    """
    return _timed_segments(gps, chunking).drop("previous_ts")


def gps_distance_faults(
    gps: DataFrame,
    chunking: TraceChunking = DEFAULT_CHUNKING,
    top_kmh: float = config.TOP_VAN_KMH,
    slack_km: float = config.GPS_SLACK_KM,
) -> DataFrame:
    """Each route's measured distance, parted into what the van drove and what GPS faults added.

    A segment is a jump when it is longer than ``slack_km`` plus the distance covered at ``top_kmh`` in the
    time between its fixes, and untimed when a fix has no time. Every route with a ping has a row; a part
    without segments is 0.0.
    """
    km, hours = F.col("segment_km"), hours_between("previous_ts", "ts")
    part = F.when(hours.isNull(), "untimed").when(km > slack_km + top_kmh * hours, "jump").otherwise("driven")
    parted = _timed_segments(gps, chunking).where("segment_km is not null").select("route_id", "segment_km", part.alias("part"))

    def length(of: Column) -> Column:
        return F.sum(F.when(of, km).otherwise(0.0))

    lengths = parted.groupBy("route_id").agg(
        F.sum("segment_km").alias("actual_km"),
        length(F.col("part") == "driven").alias("driven_km"),
        length(F.col("part") == "jump").alias("jump_km"),
        length(F.col("part") == "untimed").alias("untimed_km"),
        F.count(F.when(F.col("part") == "jump", 1)).alias("jumps"),
    )
    return _routed(gps).select("route_id").distinct().join(lengths, "route_id", "left").fillna(0)


def route_path_km(gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Driven km per route: path length through its valid fixes in trace order.

    Routes with pings but fewer than two valid fixes get 0.0.
    """
    return _route_trace_summary(gps, chunking, config.SECONDS_PER_PING).select("route_id", "actual_km")


def route_time_summary(gps: DataFrame, seconds_per_ping: int = config.SECONDS_PER_PING) -> DataFrame:
    """First/last ping time and idle/engine-on seconds per route.

    A plain grouped aggregate: partial aggregation collapses a hot route on
    the map side, so it shuffles one row per route per task.
    """
    return (
        _routed(gps)
        .groupBy("route_id")
        .agg(
            F.min("ts").alias("actual_start"),
            F.max("ts").alias("actual_end"),
            (F.coalesce(F.sum("idle_flag").cast("bigint"), F.lit(0)) * seconds_per_ping).cast("bigint").alias("idle_seconds"),
            (F.coalesce(F.sum("engine_on").cast("bigint"), F.lit(0)) * seconds_per_ping).cast("bigint").alias("active_seconds"),
        )
    )


def route_actuals(
    gps: DataFrame,
    chunking: TraceChunking = DEFAULT_CHUNKING,
    seconds_per_ping: int = config.SECONDS_PER_PING,
) -> DataFrame:
    """One row per routed trace: start, end, idle and engine-on seconds, driven km."""
    return _route_trace_summary(gps, chunking, seconds_per_ping)


def ordered_gps_trace(gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING) -> DataFrame:
    """Each routed ping with its 1-based place in its route's trace order.

    Positions are the ping's rank inside its chunk plus the number of pings
    in the route's earlier chunks.
    """
    pings = with_trace_chunks(_routed(gps), chunking)
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*trace_order())
    ranked = pings.withColumn("_rank", F.row_number().over(w))
    counts = ranked.groupBy(*_CHUNK_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("route_id").orderBy("_chunk_hi", "_chunk_lo").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranked.join(offsets, list(_CHUNK_KEYS)).select(
        "route_id", "seq", "ts", (F.col("_offset") + F.col("_rank")).cast("bigint").alias("position")
    )


def idle_spells(gps: DataFrame, chunking: TraceChunking = DEFAULT_CHUNKING, seconds_per_ping: int = config.SECONDS_PER_PING) -> DataFrame:
    """Each longest unbroken run of idle pings on a route: when, where and how long.

    A spell is known by how many other pings its route has before it. They are counted inside each chunk and
    added up over the chunks, so the pieces of a spell that runs through several chunks find each other.
    ``lat`` and ``lon`` come from the spell's first ping that has both.
    """
    pings = with_trace_chunks(_routed(gps).select("route_id", "ts", "seq", "lat", "lon", "idle_flag"), chunking)
    idle = F.coalesce(F.col("idle_flag") == 1, F.lit(False))
    w = Window.partitionBy(*_CHUNK_KEYS).orderBy(*trace_order())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = pings.select(
        *_CHUNK_KEYS, "ts", "seq", "lat", "lon",
        idle.alias("_idle"), F.row_number().over(w).alias("_rn"), F.sum((~idle).cast("int")).over(so_far).alias("_breaks"),
    )
    # One row for every run of idle pings in a chunk, with the ping that ended the run before it.
    runs = counted.groupBy(*_CHUNK_KEYS, "_breaks").agg(
        F.sum(F.col("_idle").cast("bigint")).alias("_n"),
        F.min(F.when(F.col("_idle"), F.col("ts"))).alias("_start"),
        F.max(F.when(F.col("_idle"), F.col("ts"))).alias("_end"),
        F.min_by("seq", F.when(F.col("_idle"), F.col("_rn"))).alias("_seq"),
        F.min_by(F.struct("lat", "lon"), F.when(F.col("_idle") & has_position(), F.col("_rn"))).alias("_place"),
    )
    breaks = runs.groupBy(*_CHUNK_KEYS).agg(F.max("_breaks").alias("_all"))
    earlier = Window.partitionBy("route_id").orderBy("_chunk_hi", "_chunk_lo").rowsBetween(Window.unboundedPreceding, -1)
    offsets = breaks.select(*_CHUNK_KEYS, F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_offset"))
    place = F.struct("_chunk_hi", "_chunk_lo")
    return (
        runs.where("_n > 0")
        .join(offsets, list(_CHUNK_KEYS))
        .groupBy("route_id", (F.col("_offset") + F.col("_breaks")).alias("_spell"))
        .agg(
            F.min_by("_seq", place).alias("first_seq"),
            F.min("_start").alias("started_at"),
            F.max("_end").alias("ended_at"),
            (F.sum("_n") * seconds_per_ping).cast("bigint").alias("idle_seconds"),
            F.min_by("_place", F.when(F.col("_place").isNotNull(), place)).alias("_place"),
        )
        .select("route_id", "first_seq", "started_at", "ended_at", "idle_seconds", "_place.lat", "_place.lon")
    )


def actual_hours(gps: DataFrame) -> DataFrame:
    """Hours from first to last timed ping per route; null when no ping has a time."""
    times = route_time_summary(gps)
    return times.select("route_id", hours_between("actual_start", "actual_end").alias("actual_hours"))


def idle_ratio(gps: DataFrame) -> DataFrame:
    """Idle seconds over engine-on seconds per route; null when the engine was never on."""
    times = route_time_summary(gps)
    return times.select(
        "route_id", F.try_divide(F.col("idle_seconds").cast("double"), F.col("active_seconds")).alias("idle_ratio")
    )


__all__ = [
    "DEFAULT_CHUNKING",
    "TraceChunking",
    "actuals_from_hours",
    "actual_hours",
    "gps_distance_faults",
    "gps_segments",
    "has_position",
    "idle_ratio",
    "idle_spells",
    "ordered_gps_trace",
    "route_actuals",
    "route_actuals_by_day",
    "route_path_km",
    "route_time_summary",
    "trace_hours",
    "valid_gps_fixes",
    "with_trace_chunks",
    "with_trace_hour",
]

