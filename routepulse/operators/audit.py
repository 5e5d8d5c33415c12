"""Input audit: how many rows would silently distort the scoreboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse import config, schemas
from routepulse.operators.gps import has_position


def _total(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _checks(counts: DataFrame, total: str, names: tuple[str, ...]) -> DataFrame:
    """One row per check from a one-row frame with a column for each."""
    rows = F.array(*(F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failed_rows")) for n in names))
    return counts.select(F.explode(rows).alias("check"), F.col(total).cast("bigint").alias("total_rows")).select("check.*", "total_rows")


def input_audit(orders: DataFrame, routes: DataFrame, gps: DataFrame, defects: DataFrame) -> DataFrame:
    """One row per check with the rows that fail it and all rows of its table, also when nothing fails.

    Repeats are rows beyond one per key: order id (null ids are not counted), the four route keys, ping
    number. References compare as exact text; the four route keys take null as equal to null, while a missing
    order id of a defect or route id of a ping is a broken reference. Every table is reduced to counts per key
    before it is compared with another, so a key with a large share of the rows costs no more than any other.
    """
    keys = list(schemas.ROUTE_JOIN_KEYS)
    planned = routes.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.sum((~F.coalesce(F.col("route_type").isin(*config.SLA_HOURS_BY_ROUTE_TYPE), F.lit(False))).cast("int")).alias("unknown"),
    )
    route_checks = planned.agg(
        _total("n").alias("total"), _total(F.col("n") - 1).alias("routes_repeated"), _total("unknown").alias("routes_unknown_type")
    )

    by_route = orders.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum((F.col("delivered_at").isNotNull() & F.col("promised_at").isNull()).cast("int")).alias("no_promise")
    )
    known = planned.select(*(F.col(k).alias(f"_r_{k}") for k in keys), F.lit(True).alias("_known"))
    matched = by_route.join(known, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys)), "left")
    order_checks = matched.agg(
        _total("n").alias("total"),
        _total(F.when(F.col("_known").isNull(), F.col("n"))).alias("orders_without_route"),
        _total("no_promise").alias("orders_without_promise"),
    )
    order_ids = orders.groupBy("order_id").agg(F.count("*").alias("n"))
    repeats = order_ids.agg(_total("n").alias("total"), _total(F.when(F.col("order_id").isNotNull(), F.col("n") - 1)).alias("orders_repeated"))

    reported = defects.groupBy("order_id").agg(F.count("*").alias("n"))
    defect_checks = reported.join(order_ids.select("order_id", F.lit(True).alias("_known")), "order_id", "left").agg(
        _total("n").alias("total"), _total(F.when(F.col("_known").isNull(), F.col("n"))).alias("defects_without_order")
    )

    traces = gps.groupBy("route_id").agg(
        F.count("*").alias("n"), F.sum((~has_position()).cast("int")).alias("no_position"), F.sum(F.col("ts").isNull().cast("int")).alias("no_time")
    )
    ping_checks = traces.join(routes.select("route_id", F.lit(True).alias("_known")).distinct(), "route_id", "left").agg(
        _total("n").alias("total"),
        _total(F.when(F.col("_known").isNull(), F.col("n"))).alias("pings_without_route"),
        _total("no_position").alias("pings_without_position"),
        _total("no_time").alias("pings_without_time"),
    )
    ping_repeats = gps.groupBy("seq").agg(F.count("*").alias("n")).agg(_total("n").alias("total"), _total(F.col("n") - 1).alias("pings_repeated"))

    parts = [
        _checks(frame, "total", tuple(c for c in frame.columns if c != "total"))
        for frame in (repeats, order_checks, route_checks, defect_checks, ping_repeats, ping_checks)
    ]
    return reduce(DataFrame.unionByName, parts)
