"""Route-day scoreboard: counts and seven delivery KPIs per scoreboard key.

Plan shape. Every measure attached to an order by the joins is constant for
a given route row, so orders are reduced *before* joining: flags are summed
per distinct four-key route reference (partial aggregation on the map side,
so a route with a huge share of the orders never reaches one task whole),
planned routes are reduced to distinct variants with a copy count, and only
these summaries are joined and regrouped by the six scoreboard keys.
Repeated route rows still multiply the counts, as a row-level join would.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse import config, schemas
from routepulse.functions import hours_between, round_half_even, sla_target_hours
from routepulse.operators.orders import order_flags, with_defect_flag
from routepulse.runtime import with_global_position

KEY = list(schemas.SCOREBOARD_KEY)


@dataclass(frozen=True)
class KpiSettings:
    sla_hours: Mapping[str, float] = config.SLA_HOURS_BY_ROUTE_TYPE
    default_sla_hours: float = config.DEFAULT_SLA_HOURS
    min_order_base: int = config.MIN_ORDER_BASE
    min_active_hours: float = config.MIN_ACTIVE_HOURS


DEFAULT_KPI_SETTINGS = KpiSettings()


def _order_summaries(orders: DataFrame, defects: DataFrame | None) -> DataFrame:
    flagged = order_flags(orders.withColumn("defect_flag", F.lit(0)) if defects is None else with_defect_flag(orders, defects))
    return flagged.groupBy(*schemas.ROUTE_JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("delivered_flag").cast("bigint").alias("_delivered"),
        F.sum("on_time_flag").cast("bigint").alias("_on_time"),
        F.sum("first_attempt_flag").cast("bigint").alias("_first_attempt"),
        F.sum("defect_flag").cast("bigint").alias("_defective"),
    )


def _route_variants(routes: DataFrame) -> DataFrame:
    cols = (*schemas.ROUTE_JOIN_KEYS, "route_date", "route_type", "planned_km")
    return routes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], "_copies"
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    """Mean of ``value`` over order rows, skipping nulls; exact when all values agree."""
    present = F.when(value.isNotNull(), weight)
    weighted = F.sum(value * weight) / F.sum(present)
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(weighted)


def route_day_measures(
    orders: DataFrame,
    routes: DataFrame,
    actuals: DataFrame | None,
    defects: DataFrame | None,
    settings: KpiSettings = DEFAULT_KPI_SETTINGS,
) -> DataFrame:
    """Unrounded scoreboard measures per six-column key (nulls kept as keys).

    Without actuals or defects (None) the measures that need them are empty, and no join is made for them.
    """
    summaries = _order_summaries(orders, defects)
    variants = _route_variants(routes)
    cond = None
    for key in schemas.ROUTE_JOIN_KEYS:
        term = summaries[key].eqNullSafe(variants[f"_r_{key}"])
        cond = term if cond is None else cond & term
    with_routes = summaries.join(variants, cond, "left")
    if actuals is None:
        rows = with_routes.select("*", *[F.lit(None).cast(f.dataType).alias(f"_a_{f.name}") for f in schemas.ROUTE_ACTUALS.fields])
    else:
        a = actuals.select(*[F.col(c).alias(f"_a_{c}") for c in actuals.columns])
        rows = with_routes.join(a, with_routes["route_id"] == a["_a_route_id"], "left")
    return measures_of_matches(rows, settings)


def measures_of_matches(rows: DataFrame, settings: KpiSettings = DEFAULT_KPI_SETTINGS, versions: Sequence[str] = ()) -> DataFrame:
    """Measures per scoreboard key from order summaries matched with route variants (``_r_``) and actuals (``_a_``).

    ``versions`` names columns that tell apart several states of the scoreboard; each is computed on its own.
    """
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    weight = F.col("_orders") * copies
    target = sla_target_hours(F.col("_r_route_type"), settings.sla_hours, settings.default_sla_hours)
    active_hours = F.coalesce(F.col("_a_active_seconds"), F.lit(0)) / F.lit(3600.0)
    duration = hours_between("_a_actual_start", "_a_actual_end") - target
    distance = F.col("_a_actual_km") - F.col("_r_planned_km")
    idle = F.try_divide(F.col("_a_idle_seconds").cast("double"), F.col("_a_active_seconds"))
    prepared = rows.select(
        *versions,
        F.col("_r_route_date").alias("route_date"),
        "station_id",
        "region",
        "carrier_id",
        "route_id",
        F.col("_r_route_type").alias("route_type"),
        weight.alias("_w"),
        (F.col("_delivered") * copies).alias("_d"),
        (F.col("_on_time") * copies).alias("_ot"),
        (F.col("_first_attempt") * copies).alias("_fa"),
        (F.col("_defective") * copies).alias("_def"),
        active_hours.alias("_active_hours"),
        duration.alias("_duration"),
        distance.alias("_distance"),
        idle.alias("_idle"),
    )
    grouped = prepared.groupBy(*versions, *KEY).agg(
        F.sum("_w").cast("bigint").alias("orders"),
        F.sum("_d").cast("bigint").alias("delivered"),
        F.sum("_ot").alias("_ot"),
        F.sum("_fa").alias("_fa"),
        F.sum("_def").alias("_def"),
        F.max("_active_hours").alias("_max_active_hours"),
        _weighted_mean(F.col("_duration"), F.col("_w")).alias("duration_vs_sla_hr"),
        _weighted_mean(F.col("_distance"), F.col("_w")).alias("dist_variance_km"),
        _weighted_mean(F.col("_idle"), F.col("_w")).alias("idle_ratio"),
    )
    base_orders = F.greatest(F.lit(settings.min_order_base), F.col("orders")).cast("double")
    base_delivered = F.greatest(F.lit(settings.min_order_base), F.col("delivered")).cast("double")
    return grouped.select(
        *versions,
        *KEY,
        "orders",
        "delivered",
        (F.col("_ot") / base_delivered).alias("otd"),
        (F.col("_def") / base_orders).alias("defect_rate"),
        (F.col("_fa") / base_delivered).alias("first_attempt"),
        (
            F.col("delivered")
            / F.greatest(F.lit(settings.min_active_hours), F.coalesce(F.col("_max_active_hours"), F.lit(0.0)))
        ).alias("stops_per_hour"),
        "duration_vs_sla_hr",
        "dist_variance_km",
        "idle_ratio",
        F.col("_ot").cast("bigint").alias("on_time_orders"),
        F.col("_fa").cast("bigint").alias("first_attempt_orders"),
        F.col("_def").cast("bigint").alias("defective_orders"),
    )


def scoreboard_from_measures(measures: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """Scale ratios to percentages and round half to even: one decimal for
    on-time, first-attempt and idle; two for the rest."""
    return measures.select(
        *versions,
        *KEY,
        "orders",
        "delivered",
        round_half_even(F.col("otd") * 100.0, 1).alias("otd_pct"),
        round_half_even(F.col("defect_rate") * 100.0, 2).alias("defect_rate_pct"),
        round_half_even(F.col("first_attempt") * 100.0, 1).alias("first_attempt_pct"),
        round_half_even("stops_per_hour", 2).alias("stops_per_hour"),
        round_half_even("duration_vs_sla_hr", 2).alias("duration_vs_sla_hr"),
        round_half_even("dist_variance_km", 2).alias("dist_variance_km"),
        round_half_even(F.col("idle_ratio") * 100.0, 1).alias("idle_ratio_pct"),
    )


def daily_route_kpis(
    orders: DataFrame,
    routes: DataFrame,
    actuals: DataFrame,
    defects: DataFrame,
    settings: KpiSettings = DEFAULT_KPI_SETTINGS,
) -> DataFrame:
    """The 15-column route KPI scoreboard."""
    return scoreboard_from_measures(route_day_measures(orders, routes, actuals, defects, settings))


def route_day_counts(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Orders and deliveries per scoreboard key (repeated orders and route rows both count)."""
    return route_day_measures(orders, routes, None, None).select(*KEY, "orders", "delivered")


def scoreboard_order() -> list[Column]:
    """Published scoreboard order: ascending by the six keys, nulls after values."""
    return [F.col(c).asc_nulls_last() for c in KEY]


def ordered_scoreboard(scoreboard: DataFrame) -> DataFrame:
    """The scoreboard with its 1-based position in published order."""
    return with_global_position(scoreboard, scoreboard_order(), "position")


def station_day_rollup(measures: DataFrame, settings: KpiSettings = DEFAULT_KPI_SETTINGS) -> DataFrame:
    """Per station and route date: scoreboard rows, order counts and the on-time,
    defect and first-attempt percentages recomputed from the summed counts
    (not averaged over routes). Unmatched orders form the rows with a null date.
    """
    grouped = measures.groupBy("route_date", "station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("routes"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("on_time_orders").alias("_ot"),
        F.sum("first_attempt_orders").alias("_fa"),
        F.sum("defective_orders").alias("_def"),
    )
    base_orders = F.greatest(F.lit(settings.min_order_base), F.col("orders")).cast("double")
    base_delivered = F.greatest(F.lit(settings.min_order_base), F.col("delivered")).cast("double")
    return grouped.select(
        "route_date",
        "station_id",
        "routes",
        "orders",
        "delivered",
        round_half_even(F.col("_ot") / base_delivered * 100.0, 1).alias("otd_pct"),
        round_half_even(F.col("_def") / base_orders * 100.0, 2).alias("defect_rate_pct"),
        round_half_even(F.col("_fa") / base_delivered * 100.0, 1).alias("first_attempt_pct"),
    )
