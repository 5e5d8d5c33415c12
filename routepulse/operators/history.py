"""The scoreboard's past: how it and its alerts stood after each day on which rows arrived.

All inputs carry ``arrived``, the day a row came in (null: it was there from the start). Nothing is replayed
day by day. Order counts add up over days, a route's trace is summed up again only where late pings fell
(``route_actuals_by_day``), and a scoreboard row is computed only for the days that touched its orders, its
planned route or its trace. The past never depends on later rows, so a rerun gives the same history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import schemas
from routepulse.operators.alerts import DEFAULT_ROUTE_THRESHOLDS, RouteAlertThresholds, route_alerts
from routepulse.operators.gps import DEFAULT_CHUNKING, TraceChunking, route_actuals_by_day
from routepulse.operators.kpis import DEFAULT_KPI_SETTINGS, KEY, KpiSettings, measures_of_matches, scoreboard_from_measures
from routepulse.operators.orders import order_flags
from routepulse.runtime import checkpoint_root

_ROUTE = list(schemas.ROUTE_JOIN_KEYS)
_COUNTS = ("_orders", "_delivered", "_on_time", "_first_attempt", "_defective")


def _arrived() -> Column:
    return F.coalesce("arrived", F.lit("0001-01-01").cast("date"))


def _same(keys: Sequence[str], prefix: str) -> Column:
    return reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys))


def _prefixed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(f"{prefix}{c}") for c in rows.columns))


def _order_counts_by_day(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Order counts per four-key route reference as they stood after each day that changed them.

    An order is defective from the day on which both it and its first defect report are there.
    """
    reports = defects.groupBy("order_id").agg(F.min(_arrived()).alias("_reported")).withColumnRenamed("order_id", "_d_order_id")
    flagged = order_flags(orders.withColumn("_day", _arrived())).join(reports, F.col("order_id").eqNullSafe(F.col("_d_order_id")), "left")
    defective_from = F.when(F.col("_reported").isNotNull(), F.greatest("_day", "_reported"))
    counts = flagged.groupBy(*_ROUTE, "_day", defective_from.alias("_defective_from")).agg(
        F.count("*").alias("_orders"),
        F.sum("delivered_flag").alias("_delivered"),
        F.sum("on_time_flag").alias("_on_time"),
        F.sum("first_attempt_flag").alias("_first_attempt"),
    )
    none = F.lit(0).cast("bigint")
    came = F.struct(F.col("_day").alias("day"), *_COUNTS[:4], none.alias("_defective"))
    marked = F.struct(F.col("_defective_from").alias("day"), *(none.alias(c) for c in _COUNTS[:4]), F.col("_orders").alias("_defective"))
    steps = counts.select(*_ROUTE, F.explode(F.array(came, marked)).alias("step")).where("step.day is not null").select(*_ROUTE, "step.*")
    days = Window.partitionBy(*_ROUTE).orderBy("day")
    return (
        steps.groupBy(*_ROUTE, "day")
        .agg(*(F.sum(c).alias(c) for c in _COUNTS))
        .select(*_ROUTE, "day", F.lead("day").over(days).alias("until"), *(F.sum(c).over(days).alias(c) for c in _COUNTS))
    )


def scoreboard_by_day(
    orders: DataFrame,
    routes: DataFrame,
    gps: DataFrame,
    defects: DataFrame,
    settings: KpiSettings = DEFAULT_KPI_SETTINGS,
    chunking: TraceChunking = DEFAULT_CHUNKING,
) -> DataFrame:
    """Every state of every scoreboard row: the scoreboard's columns, the ``day`` after which it stood so, and
    ``next_day``, the next day on which its inputs changed (null: it stands). Neighbouring states may be equal.
    """
    checkpoint_root(orders.sparkSession)
    # Both are summaries per route and day, and both are read twice.
    counts = _order_counts_by_day(orders, defects).checkpoint()
    traces = Window.partitionBy("route_id").orderBy("day")
    actuals = (
        route_actuals_by_day(gps.withColumn("arrived", _arrived()), chunking)
        .withColumnRenamed("arrived", "day")
        .withColumn("until", F.lead("day").over(traces))
        .checkpoint()
    )
    variants = routes.groupBy(*_ROUTE, "route_date", "route_type", "planned_km", _arrived().alias("day")).agg(F.count("*").alias("copies"))

    touched = (
        counts.select(*_ROUTE, "day")
        .union(variants.select(*_ROUTE, "day"))
        .union(counts.select(*_ROUTE).distinct().join(actuals.select("route_id", "day"), "route_id").select(*_ROUTE, "day"))
        .distinct()
        .withColumn("next_day", F.lead("day").over(Window.partitionBy(*_ROUTE).orderBy("day")))
    )

    def standing(prefix: str) -> Column:
        until = F.col(f"{prefix}until")
        return (F.col(f"{prefix}day") <= F.col("day")) & (until.isNull() | (F.col("day") < until))

    held = _prefixed(counts, "_o_")
    planned = _prefixed(variants, "_r_").withColumnRenamed("_r_copies", "_copies")
    driven = _prefixed(actuals, "_a_")
    matched = (
        touched.join(held, _same(_ROUTE, "_o_") & standing("_o_"))
        .join(planned, _same(_ROUTE, "_r_") & (F.col("_r_day") <= F.col("day")), "left")
        .join(driven, (F.col("route_id") == F.col("_a_route_id")) & standing("_a_"), "left")
        .withColumnsRenamed({f"_o_{c}": c for c in _COUNTS})
    )
    days = ("day", "next_day")
    return scoreboard_from_measures(measures_of_matches(matched, settings, days), days)


def scoreboard_changes(states: DataFrame) -> DataFrame:
    """What each day changed on the scoreboard, from its states: one row per day and key that differs.

    ``change`` is insert, update or delete; a deleted key has no values. Applied in the order of
    ``batch_date`` to an empty table, the changes give the scoreboard.
    """
    values = [c for c in schemas.DAILY_ROUTE_KPIS.fieldNames() if c not in KEY]
    days = Window.partitionBy(*KEY).orderBy("day")
    row = F.struct(*values)
    unbroken = F.lag("next_day").over(days) == F.col("day")
    compared = states.select(
        *KEY, "day", "next_day", row.alias("row"),
        F.when(unbroken, F.lag(row).over(days)).alias("before"),
        F.lead("day").over(days).alias("following"),
    )
    stays = F.col("next_day").isNull() | F.col("following").eqNullSafe(F.col("next_day"))
    kind = F.when(F.col("before").isNull(), "insert").when(~F.col("row").eqNullSafe(F.col("before")), "update")
    written = F.when(kind.isNotNull(), F.struct(F.col("day").alias("batch_date"), kind.alias("change"), F.col("row").alias("row")))
    none = F.when(F.lit(False), F.col("row"))
    removed = F.when(~stays, F.struct(F.col("next_day").alias("batch_date"), F.lit("delete").alias("change"), none.alias("row")))
    changes = compared.select(*KEY, F.explode(F.array_compact(F.array(written, removed))).alias("c"))
    return changes.select("c.batch_date", *KEY, "c.change", *(F.col(f"c.row.{v}").alias(v) for v in values))


def route_alert_history(states: DataFrame, thresholds: RouteAlertThresholds = DEFAULT_ROUTE_THRESHOLDS) -> DataFrame:
    """Each unbroken span of days on which a scoreboard row breached a rule.

    ``first_run`` is the first day with the breach, ``cleared_run`` the first without it (null: it holds).
    Severity and details are those of the span's last day. The breaches of a past day are the spans that
    began on it or before and were not cleared by then.
    """
    breach = [*KEY, "kpi_alert"]
    alerts = route_alerts(states, thresholds, keep=[*KEY, "day", "next_day"])
    days = Window.partitionBy(*breach).orderBy("day")
    begins = F.coalesce(F.lag("next_day").over(days) != F.col("day"), F.lit(True))
    return (
        alerts.withColumn("_begins", begins.cast("int"))
        .withColumn("_span", F.sum("_begins").over(days))
        .groupBy(*breach, "_span")
        .agg(F.min("day").alias("first_run"), F.max(F.struct("day", "next_day", "severity", "details")).alias("last"))
        .select(*breach, "first_run", F.col("last.next_day").alias("cleared_run"), "last.severity", "last.details")
    )
