"""Reviews for planners and managers: promises, late deliveries, open defects and suppliers that keep missing targets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse import config, schemas
from routepulse.config import ThresholdRule
from routepulse.operators.alerts import threshold_alerts
from routepulse.operators.orders import on_time_flag

_MINUTE = 60_000_000

#: What a delivery is known by when looking for causes of lateness, in alphabetical order.
LATENESS_FACTORS = ("carrier_id", "driver_id", "hour", "route_type", "station_id", "weekday")


def promise_shifts(orders: DataFrame, on_time_share: float = 0.95) -> DataFrame:
    """By how many minutes the promises of a station and hour must move for ``on_time_share`` of deliveries to be on time.

    Spellings of a station that differ in case or outer spaces are one station. Negative minutes mean that the
    promise could be earlier. Deliveries are first counted by whole minutes of lateness, so the running total
    that finds the shift covers one row a minute, however many deliveries a station has.
    """
    late = F.timestamp_diff("MICROSECOND", F.col("promised_at"), F.col("delivered_at"))
    minutes = ((late + F.pmod(-late, F.lit(_MINUTE))) / _MINUTE).cast("bigint")
    by_minute = (
        orders.where("promised_at is not null and delivered_at is not null")
        .groupBy(F.upper(F.trim("station_id")).alias("station_id"), F.hour("promised_at").alias("promised_hour"), minutes.alias("minutes"))
        .agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy("station_id", "promised_hour")
    so_far = F.sum("n").over(group.orderBy("minutes"))
    counted = by_minute.withColumn("share", so_far / F.sum("n").over(group))
    return counted.groupBy("station_id", "promised_hour").agg(
        F.sum("n").alias("deliveries"),
        F.coalesce(F.sum(F.when(F.col("minutes") <= 0, F.col("n"))), F.lit(0)).alias("on_time"),
        F.min(F.when(F.col("share") >= on_time_share, F.col("minutes"))).alias("shift_minutes"),
    )


def _named(*factors: str) -> Column:
    """The names and values of one factor or two, as one struct."""
    columns = []
    for place in (1, 2):
        factor = factors[place - 1] if place <= len(factors) else None
        columns += [F.lit(factor).cast("string").alias(f"factor_{place}"), (F.col(factor) if factor else F.lit(None).cast("string")).alias(f"value_{place}")]
    return F.struct(*columns)


def late_delivery_factors(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """How much more often than usual deliveries are late, for each value of each factor and each pair of factors.

    Deliveries pair with planned routes as in ``orders_with_routes``. A delivery without a promise is not on
    time. Both tables are reduced to counts per route reference before they are joined and per combination of
    all factors after it; only then is each row counted for the single factors and the pairs.
    """
    keys = list(schemas.ROUTE_JOIN_KEYS)
    delivered = (
        orders.where("delivered_at is not null")
        .groupBy(*keys, (F.weekday("promised_at") + 1).cast("string").alias("weekday"), F.hour("promised_at").cast("string").alias("hour"))
        .agg(F.count("*").alias("n"), F.sum(1 - on_time_flag()).alias("late"))
    )
    planned = routes.groupBy(*(F.col(k).alias(f"_r_{k}") for k in keys), "driver_id", "route_type").agg(F.count("*").alias("copies"))
    same_route = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    copies = F.coalesce("copies", F.lit(1))
    combined = (
        delivered.join(planned, same_route, "left")
        .groupBy(*LATENESS_FACTORS)
        .agg(F.sum(F.col("n") * copies).alias("n"), F.sum(F.col("late") * copies).alias("late"))
    )
    named = [_named(f) for f in LATENESS_FACTORS] + [_named(*pair) for pair in combinations(LATENESS_FACTORS, 2)]
    usual = combined.select((F.sum("late") / F.sum("n")).alias("share")).scalar()
    return (
        combined.select(F.explode(F.array(*named)).alias("what"), "n", "late")
        .groupBy("what.factor_1", "what.value_1", "what.factor_2", "what.value_2")
        .agg(F.sum("n").alias("deliveries"), F.sum("late").alias("not_on_time"))
        .withColumn("lift", F.try_divide(F.col("not_on_time") / F.col("deliveries"), usual))
    )


def defect_backlog(defects: DataFrame) -> DataFrame:
    """Defect reports opened, resolved and still open, for every type and calendar day.

    Rows equal in all columns are one report; reports without a creation time are left out, and one resolved
    before its creation counts as resolved at once. Types that differ in case or outer spaces are one type.
    Reports are reduced to counts per type and day first, so later steps grow with the calendar alone.
    """
    reports = defects.select(*schemas.DEFECTS.fieldNames()).distinct().where("created_at is not null")
    days = reports.select(
        F.lower(F.trim("defect_type")).alias("defect_type"),
        F.to_date("created_at").alias("opened_on"),
        F.when(F.col("resolved_at").isNotNull(), F.to_date(F.greatest("created_at", "resolved_at"))).alias("resolved_on"),
    )
    counts = days.groupBy("defect_type", "opened_on", "resolved_on").agg(F.count("*").alias("n"))
    ends = counts.agg(F.min("opened_on").alias("first"), F.max(F.greatest("opened_on", "resolved_on")).alias("last"))
    last_day = ends.select("last").scalar()
    calendar = counts.select("defect_type").distinct().select(
        "defect_type", F.explode(F.sequence(ends.select("first").scalar(), last_day)).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("resolved")
    )
    opened = counts.select("defect_type", F.col("opened_on").alias("day"), F.col("n").alias("opened"), F.lit(0).alias("resolved"))
    resolved = counts.where("resolved_on is not null").select("defect_type", F.col("resolved_on").alias("day"), F.lit(0).alias("opened"), F.col("n").alias("resolved"))
    # The reports of a day stay in the backlog until the last of them is resolved.
    until = F.when(F.max(F.col("resolved_on").isNull()), last_day).otherwise(F.date_sub(F.max("resolved_on"), 1))
    waiting = counts.groupBy("defect_type", "opened_on").agg(until.alias("until")).where("until >= opened_on")
    oldest = (
        waiting.select("defect_type", "opened_on", F.explode(F.sequence("opened_on", "until")).alias("day"))
        .groupBy("defect_type", "day")
        .agg(F.min("opened_on").alias("oldest"))
        .select("defect_type", "day", F.lit(0).alias("opened"), F.lit(0).alias("resolved"), "oldest")
    )
    events = calendar.unionByName(opened).unionByName(resolved).unionByName(oldest, allowMissingColumns=True)
    daily = events.groupBy("day", "defect_type").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"), F.min("oldest").alias("oldest"))
    so_far = Window.partitionBy("defect_type").orderBy("day")
    return daily.select(
        "day",
        "defect_type",
        "opened",
        "resolved",
        F.sum(F.col("opened") - F.col("resolved")).over(so_far).alias("open_at_end"),
        F.date_diff("day", "oldest").alias("oldest_open_days"),
    )


def supplier_breach_streaks(kpis: DataFrame, rules: Sequence[ThresholdRule] = config.SUPPLIER_RULES) -> DataFrame:
    """Each longest run of consecutive months in which a supplier missed the same target.

    A month is in breach if any of its rows is; a month without a row or a value ends the run. Supplier names
    that differ in case or outer spaces are one supplier. ``worst_value`` is the value furthest beyond the threshold.
    """
    named = kpis.where("month is not null").withColumns({"supplier": F.lower(F.trim("supplier")), "month": F.trunc("month", "month")})
    above = F.col("kpi").isin([rule.column for rule in rules if rule.comparison == "above"])

    def worst(value: str) -> Column:
        return F.when(above, F.max(value)).otherwise(F.min(value))

    months = threshold_alerts(named, config.SUPPLIER_ID_COLUMNS, rules).groupBy("supplier", "kpi", "severity", "month").agg(worst("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("supplier", "kpi", "severity").orderBy("month"))
    # Months in a row are as far from the first of them as their places are.
    runs = months.withColumn("place", place).withColumn("run", F.add_months("month", -F.col("place")))
    return (
        runs.groupBy("supplier", "kpi", "severity", "run")
        .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"), worst("value").alias("worst_value"))
        .select("supplier", "kpi", "first_month", "last_month", "months", "worst_value", "severity")
    )
