"""Where late and defective deliveries cluster on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.operators.gps import valid_gps_fixes
from routepulse.operators.orders import on_time_flag, with_defect_flag

#: Length of the time slices that are searched on their own, in lookback lengths.
_SLICE = 6


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def delivery_hotspots(orders: DataFrame, gps: DataFrame, defects: DataFrame, lookback_minutes: int = 10) -> DataFrame:
    """Deliveries, on-time and defective ones per map cell of a hundredth of a degree.

    A delivery lies where its route's last valid fix was, at most `lookback_minutes` before it and not after
    it (at one time, the fix with the highest seq). Deliveries without such a fix share the row with null
    cells, so every delivery counts in exactly one row.

    Both sides are first reduced to one row per route and moment. Routes are then cut into time slices, each
    searched on its own; a fix that a delivery of the next slice could still need is in both.
    """
    lookback = lookback_minutes * 60_000_000
    width = _SLICE * lookback
    flagged = with_defect_flag(orders.where(F.col("delivered_at").isNotNull()), defects)
    deliveries = (
        flagged.groupBy("route_id", _micros("delivered_at").alias("at"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum(on_time_flag()).alias("on_time"),
            F.sum("defect_flag").alias("defective"),
        )
        .withColumn("slice", F.floor(F.col("at") / width))
    )
    fixes = (
        valid_gps_fixes(gps)
        .where("route_id is not null and ts is not null")
        .groupBy("route_id", _micros("ts").alias("at"))
        .agg(F.max(F.struct("seq", "lat", "lon")).alias("fix"))
        .select("route_id", "at", F.struct("at", "fix.lat", "fix.lon").alias("fix"))
        .withColumn("slice", F.explode(F.sequence(F.floor(F.col("at") / width), F.floor((F.col("at") + lookback) / width))))
    )
    # At one moment the fix comes first: it has no deliveries, and nulls sort before values.
    until_now = Window.partitionBy("route_id", "slice").orderBy("at", F.col("deliveries").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = deliveries.unionByName(fixes, allowMissingColumns=True).withColumn("last", F.last("fix", ignorenulls=True).over(until_now))
    near = F.col("last.at") >= F.col("at") - lookback

    def cell(degrees: str) -> Column:
        return F.when(near, F.floor(F.lit(100.0) * F.col(f"last.{degrees}"))).cast("bigint").alias(f"{degrees}_cell")

    return (
        placed.where("deliveries is not null")
        .groupBy(cell("lat"), cell("lon"))
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("deliveries", "on_time", "defective")))
    )
