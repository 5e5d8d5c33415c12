"""Order-level flags and the order-to-route joins.

Every order record counts, exact repeats and corrections included. Route
keys match as exact text with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse import schemas

ORDER_ID_COLUMNS = ("order_id", "updated_at")


def delivered_flag() -> Column:
    """1 when the order has a delivery time."""
    return F.col("delivered_at").isNotNull().cast("int")


def on_time_flag() -> Column:
    """1 when delivered at or before the promise; 0 when either time is missing."""
    return F.coalesce((F.col("delivered_at") <= F.col("promised_at")).cast("int"), F.lit(0))


def first_attempt_flag() -> Column:
    """The first-attempt flag with a missing value counted as 0, whatever the delivery state."""
    return F.coalesce(F.col("first_attempt"), F.lit(0)).cast("int")


def defective_orders(defects: DataFrame) -> DataFrame:
    """Distinct order ids with any defect report (exact text; a null id gives one null row).

    ``distinct`` aggregates on the map side first, so many reports on one
    order never reach one task.
    """
    return defects.select("order_id").distinct()


def with_defect_flag(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Add ``defect_flag``: 1 when some defect report names the order (null-safe), else 0.

    Whether the distinct defective ids are broadcast is left to Spark. Rows never multiply because the
    defect side is distinct.
    """
    marks = defective_orders(defects).select(F.col("order_id").alias("_defect_order_id"), F.lit(1).alias("_defect"))
    joined = orders.join(marks, orders["order_id"].eqNullSafe(marks["_defect_order_id"]), "left")
    return joined.select(*orders.columns, F.coalesce(F.col("_defect"), F.lit(0)).alias("defect_flag"))


def order_flags(orders: DataFrame) -> DataFrame:
    """delivered, on-time and first-attempt flags per order record."""
    return orders.select(
        *orders.columns,
        delivered_flag().alias("delivered_flag"),
        on_time_flag().alias("on_time_flag"),
        first_attempt_flag().alias("first_attempt_flag"),
    )


def _route_key_condition(left: DataFrame, right: DataFrame, right_prefix: str = "") -> Column:
    cond = None
    for key in schemas.ROUTE_JOIN_KEYS:
        term = left[key].eqNullSafe(right[f"{right_prefix}{key}"])
        cond = term if cond is None else cond & term
    return cond


def _prefixed_routes(routes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return routes.select(*[F.col(c).alias(f"_r_{c}") for c in columns])


def orders_with_routes(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Each order record paired with every planned route equal on the four route keys.

    Repeated route rows multiply the order; an order matching no route keeps
    one row with null route_date, route_type and planned_km. The join is a
    shuffle join (routes grow with the data); adaptive execution splits a
    hot route's orders across tasks.
    """
    r = _prefixed_routes(routes, (*schemas.ROUTE_JOIN_KEYS, "route_date", "route_type", "planned_km"))
    joined = orders.join(r, _route_key_condition(orders, r, "_r_"), "left")
    return joined.select(
        *schemas.DELIVERY_ORDERS.fieldNames(),
        F.col("_r_route_date").alias("route_date"),
        F.col("_r_route_type").alias("route_type"),
        F.col("_r_planned_km").alias("planned_km"),
    )


def orders_with_actuals(orders: DataFrame, routes: DataFrame, actuals: DataFrame) -> DataFrame:
    """Orders with their planned route fields and the GPS actuals of their route_id."""
    enriched = orders_with_routes(orders, routes)
    a = actuals.select(F.col("route_id").alias("_a_route_id"), *[c for c in actuals.columns if c != "route_id"])
    joined = enriched.join(a, enriched["route_id"] == a["_a_route_id"], "left")
    return joined.select(
        *enriched.columns, "actual_start", "actual_end", "idle_seconds", "active_seconds", "actual_km"
    )


def unmatched_orders(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Order records whose four route keys match no planned route (null-safe)."""
    keys = routes.select(*schemas.ROUTE_JOIN_KEYS).distinct()
    r = _prefixed_routes(keys, schemas.ROUTE_JOIN_KEYS)
    return orders.join(r, _route_key_condition(orders, r, "_r_"), "left_anti").select(
        "order_id", *schemas.ROUTE_JOIN_KEYS, "updated_at"
    )


def routes_without_orders(routes: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct planned routes that no order record matches on the four route keys."""
    keys = orders.select(*schemas.ROUTE_JOIN_KEYS).distinct()
    o = keys.select(*[F.col(c).alias(f"_o_{c}") for c in schemas.ROUTE_JOIN_KEYS])
    cond = None
    for key in schemas.ROUTE_JOIN_KEYS:
        term = routes[key].eqNullSafe(o[f"_o_{key}"])
        cond = term if cond is None else cond & term
    cols = ("route_id", "route_date", "station_id", "region", "carrier_id", "route_type", "planned_km")
    return routes.join(o, cond, "left_anti").select(*cols).distinct()


def current_delivery_orders(orders: DataFrame) -> DataFrame:
    """The latest version of every order with an id, taken whole: a null in it withdraws the older value.

    Rows equal in order id and update time are copies. The result does not depend on the order of rows, on
    copies or on older versions, and is its own result. Copies are reduced on the map side.
    """
    rest = [c for c in schemas.DELIVERY_ORDERS.fieldNames() if c not in ORDER_ID_COLUMNS]
    latest = F.max(F.struct("updated_at", *rest)).alias("version")
    versions = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(latest)
    return versions.select("order_id", "version.*").select(*schemas.DELIVERY_ORDERS.fieldNames())


def orders_without_id(orders: DataFrame) -> DataFrame:
    """Order records that cannot be told apart as orders, unchanged and with repeats."""
    return orders.where(F.col("order_id").isNull())


def carrier_monthly_kpis(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """On-time and defect rates per carrier and month of promise, as fractions, in the form of the supplier KPIs.

    Every order record counts, repeats included; those without a carrier or a promise belong to no month.
    """
    promised = orders.where("carrier_id is not null and promised_at is not null")
    month = F.trunc(F.col("promised_at").cast("date"), "month")
    return (
        with_defect_flag(promised, defects)
        .groupBy(F.col("carrier_id").alias("supplier"), month.alias("month"))
        .agg(
            (F.sum(on_time_flag()) / F.greatest(F.lit(1), F.sum(delivered_flag()))).alias("on_time_rate"),
            (F.sum("defect_flag") / F.count("*")).alias("defect_rate"),
        )
    )
