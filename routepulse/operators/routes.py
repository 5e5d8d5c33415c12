"""Per-route measures: SLA targets, duration and distance against plan, coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse import config
from routepulse.functions import hours_between, sla_target_hours


def route_sla_targets(
    routes: DataFrame,
    targets: Mapping[str, float] = config.SLA_HOURS_BY_ROUTE_TYPE,
    default: float = config.DEFAULT_SLA_HOURS,
) -> DataFrame:
    """SLA hours for every route row, by exact route type."""
    return routes.select("route_id", "route_type", sla_target_hours("route_type", targets, default).alias("target_hours"))


def _actuals_by_route(actuals: DataFrame) -> DataFrame:
    return actuals.select(*[F.col(c).alias(f"_a_{c}") for c in actuals.columns])


def duration_vs_sla(
    routes: DataFrame,
    actuals: DataFrame,
    targets: Mapping[str, float] = config.SLA_HOURS_BY_ROUTE_TYPE,
    default: float = config.DEFAULT_SLA_HOURS,
) -> DataFrame:
    """Per route row: GPS hours from first to last ping minus the SLA target (null without GPS)."""
    a = _actuals_by_route(actuals)
    joined = routes.join(a, routes["route_id"] == a["_a_route_id"], "left")
    hours = hours_between("_a_actual_start", "_a_actual_end")
    return joined.select(
        "route_id", "route_type", (hours - sla_target_hours("route_type", targets, default)).alias("duration_vs_sla")
    )


def distance_variance(routes: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per route row: driven km minus planned km; null without pings or plan."""
    a = _actuals_by_route(actuals)
    joined = routes.join(a, routes["route_id"] == a["_a_route_id"], "left")
    return joined.select("route_id", "planned_km", (F.col("_a_actual_km") - F.col("planned_km")).alias("dist_var_km"))


def active_hours(routes: DataFrame, actuals: DataFrame) -> DataFrame:
    """Engine-on hours per distinct planned route_id; 0.0 for routes without pings."""
    ids = routes.select("route_id").distinct()
    a = _actuals_by_route(actuals)
    joined = ids.join(a, ids["route_id"] == a["_a_route_id"], "left")
    return joined.select(
        "route_id", (F.coalesce(F.col("_a_active_seconds"), F.lit(0)) / F.lit(3600.0)).alias("active_hours")
    )


def routes_without_gps(routes: DataFrame, gps: DataFrame) -> DataFrame:
    """Distinct planned route ids with no ping at all (untimed or coordinate-less pings count)."""
    ids = routes.select("route_id").distinct()
    pinged = gps.select("route_id").where(F.col("route_id").isNotNull()).distinct()
    return ids.join(pinged, "route_id", "left_anti")
