"""Threshold alerts.

All rules share one shape: each input row yields one output row per rule it
breaches. Rules are evaluated as an array of structs per row, filtered to the
fired ones and exploded with ``inline``: one narrow pass, no shuffle, any
number of rules. Comparisons are strict and a null (or NaN) value never
fires.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse import config
from routepulse.config import ThresholdRule
from routepulse.functions import format_one_decimal, nan_to_null
from routepulse.operators.kpis import KEY
from routepulse.runtime import with_global_position

RULE_POSITION = "rule_position"


@dataclass(frozen=True)
class AlertSpec:
    """A rule as a firing condition plus the output fields it fills."""

    fires: Column
    fields: dict


def emit_alerts(df: DataFrame, keep: Sequence[Column | str], specs: Sequence[AlertSpec]) -> DataFrame:
    """One row per input row and fired spec: ``keep`` columns, the spec's
    fields and ``rule_position`` (0-based index of the spec)."""
    structs = [
        F.struct(
            F.coalesce(spec.fires, F.lit(False)).alias("_fires"),
            F.lit(i).alias(RULE_POSITION),
            *[value.alias(name) for name, value in spec.fields.items()],
        )
        for i, spec in enumerate(specs)
    ]
    fired = F.filter(F.array(*structs), lambda s: s["_fires"])
    return df.select(*keep, F.inline(fired)).drop("_fires")


def _compare(value: Column, rule: ThresholdRule) -> Column:
    threshold = F.lit(float(rule.threshold))
    return value < threshold if rule.comparison == "below" else value > threshold


def threshold_alerts(
    df: DataFrame,
    id_columns: Sequence[str] = config.SUPPLIER_ID_COLUMNS,
    rules: Sequence[ThresholdRule] = config.SUPPLIER_RULES,
    keep_rule_position: bool = False,
) -> DataFrame:
    """Apply threshold ``rules`` to any table.

    Output: the ``id_columns``, then ``kpi`` (the rule's column), ``value``
    (the tested value), ``threshold`` and ``severity``. A rule whose column
    is absent from ``df`` is skipped; with no applicable rule the result is
    empty with the same columns.
    """
    specs = []
    for rule in rules:
        if rule.column not in df.columns:
            continue
        value = nan_to_null(F.col(rule.column).cast("double"))
        specs.append(
            AlertSpec(
                _compare(value, rule),
                {
                    "kpi": F.lit(rule.column),
                    "value": value,
                    "threshold": F.lit(float(rule.threshold)),
                    "severity": F.lit(rule.severity),
                },
            )
        )
    out_cols = [*id_columns, "kpi", "value", "threshold", "severity"]
    if keep_rule_position:
        out_cols.append(RULE_POSITION)
    if not specs:
        empty = df.select(
            *id_columns,
            F.lit(None).cast("string").alias("kpi"),
            F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(None).cast("string").alias("severity"),
            F.lit(None).cast("int").alias(RULE_POSITION),
        ).where(F.lit(False))
        return empty.select(*out_cols)
    return emit_alerts(df, list(id_columns), specs).select(*out_cols)


def supplier_alerts(kpis: DataFrame, rules: Sequence[ThresholdRule] = config.SUPPLIER_RULES) -> DataFrame:
    """Supplier-month alerts on unrounded fractions; supplier and month copied unchanged."""
    return threshold_alerts(kpis, config.SUPPLIER_ID_COLUMNS, rules)


def supplier_rule(column: str) -> ThresholdRule:
    """The default supplier rule on ``column``."""
    for rule in config.SUPPLIER_RULES:
        if rule.column == column:
            return rule
    raise KeyError(column)


@dataclass(frozen=True)
class RouteAlertThresholds:
    on_time_min_pct: float = config.ON_TIME_MIN_PCT
    defect_max_pct: float = config.DEFECT_MAX_PCT
    first_attempt_min_pct: float = config.FIRST_ATTEMPT_MIN_PCT
    idle_ratio_max_pct: float = config.IDLE_RATIO_MAX_PCT
    distance_variance_max_km: float = config.DISTANCE_VARIANCE_MAX_KM


DEFAULT_ROUTE_THRESHOLDS = RouteAlertThresholds()

# Route alert rules in evaluation (and publication) order.
ROUTE_RULE_NAMES = ("on_time", "defect_rate", "first_attempt", "idle_time", "distance")


def _fixed1(value: float) -> str:
    return f"{value:.1f}"


def route_alert_specs(t: RouteAlertThresholds = DEFAULT_ROUTE_THRESHOLDS) -> dict[str, AlertSpec]:
    """The five scoreboard rules, keyed by name, in publication order.

    They test the rounded scoreboard values. ``{v}`` in the texts is the value
    printed with one decimal from its exact binary value.
    """
    otd, defect = F.col("otd_pct"), F.col("defect_rate_pct")
    first, idle, dist = F.col("first_attempt_pct"), F.col("idle_ratio_pct"), F.col("dist_variance_km")
    side = F.when(dist > 0, F.lit("over")).otherwise(F.lit("under"))
    return {
        "on_time": AlertSpec(
            otd < t.on_time_min_pct,
            {
                "kpi_alert": F.lit("On-Time Delivery below target"),
                "details": F.concat(
                    F.lit("OTD was "), format_one_decimal(otd), F.lit(f"% vs target {_fixed1(t.on_time_min_pct)}%")
                ),
                "severity": F.lit("WARN"),
            },
        ),
        "defect_rate": AlertSpec(
            defect > t.defect_max_pct,
            {
                "kpi_alert": F.lit("Defect Rate too high"),
                "details": F.concat(
                    F.lit("Defect Rate was "), format_one_decimal(defect), F.lit(f"% vs target {_fixed1(t.defect_max_pct)}%")
                ),
                "severity": F.lit("CRITICAL"),
            },
        ),
        "first_attempt": AlertSpec(
            first < t.first_attempt_min_pct,
            {
                "kpi_alert": F.lit("First-Attempt Delivery below target"),
                "details": F.concat(
                    F.lit("First attempt success was "),
                    format_one_decimal(first),
                    F.lit(f"% vs target {_fixed1(t.first_attempt_min_pct)}%"),
                ),
                "severity": F.lit("WARN"),
            },
        ),
        "idle_time": AlertSpec(
            idle > t.idle_ratio_max_pct,
            {
                "kpi_alert": F.lit("Idle Time High"),
                "details": F.concat(
                    F.lit("Idle time ratio was "),
                    format_one_decimal(idle),
                    F.lit(f"% vs target {_fixed1(t.idle_ratio_max_pct)}%"),
                ),
                "severity": F.lit("INFO"),
            },
        ),
        "distance": AlertSpec(
            F.abs(dist) > t.distance_variance_max_km,
            {
                "kpi_alert": F.concat(F.lit("Distance "), side, F.lit(" plan")),
                "details": F.concat(
                    F.lit("Actual distance was "),
                    format_one_decimal(F.abs(dist)),
                    F.lit(" km "),
                    side,
                    F.lit(f" plan (threshold {_fixed1(t.distance_variance_max_km)} km)"),
                ),
                "severity": F.lit("INFO"),
            },
        ),
    }


ROUTE_ALERT_COLUMNS = ("date", "station", "route", "kpi_alert", "details", "severity")


def route_alerts(
    scoreboard: DataFrame,
    thresholds: RouteAlertThresholds = DEFAULT_ROUTE_THRESHOLDS,
    only: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Plain-English alerts: one row per scoreboard row and breached rule.

    ``only`` restricts to some rules by name; ``keep`` carries extra
    scoreboard columns (for ordering) next to ``rule_position``, which is the
    rule's place in publication order.
    """
    specs = route_alert_specs(thresholds)
    names = ROUTE_RULE_NAMES if only is None else tuple(only)
    chosen = [specs[n] for n in ROUTE_RULE_NAMES if n in names]
    positions = [i for i, n in enumerate(ROUTE_RULE_NAMES) if n in names]
    ids = [
        F.col("route_date").alias("date"),
        F.col("station_id").alias("station"),
        F.col("route_id").alias("route"),
        *[F.col(c) for c in keep],
    ]
    out = emit_alerts(scoreboard, ids, chosen)
    if keep:
        remap = F.element_at(F.array(*[F.lit(p) for p in positions]), F.col(RULE_POSITION) + 1)
        return out.withColumn(RULE_POSITION, remap).select(*ROUTE_ALERT_COLUMNS, *keep, RULE_POSITION)
    return out.select(*ROUTE_ALERT_COLUMNS)


def ordered_route_alerts(scoreboard: DataFrame, thresholds: RouteAlertThresholds = DEFAULT_ROUTE_THRESHOLDS) -> DataFrame:
    """Route alerts with their 1-based position in published order: scoreboard
    order (its six keys ascending, nulls last), then rule order.

    Scoreboard keys are unique, so the keys plus the rule position are a total
    order and one distributed positioning pass over the alerts suffices.
    """
    alerts = route_alerts(scoreboard, thresholds, keep=KEY)
    order = [F.col(c).asc_nulls_last() for c in KEY] + [F.col(RULE_POSITION)]
    positioned = with_global_position(alerts, order, "position")
    return positioned.select(*ROUTE_ALERT_COLUMNS, "position")


__all__ = [
    "AlertSpec",
    "DEFAULT_ROUTE_THRESHOLDS",
    "KEY",
    "ROUTE_ALERT_COLUMNS",
    "RouteAlertThresholds",
    "emit_alerts",
    "ordered_route_alerts",
    "route_alerts",
    "supplier_alerts",
    "supplier_rule",
    "threshold_alerts",
]
