"""Scalar column expressions.

Everything here compiles to JVM-side Catalyst expressions, so it stays inside
whole-stage code generation; nothing evaluates in Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from routepulse import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN means "missing" for the KPI inputs; map it to SQL NULL so that a NaN
    never passes a comparison (in Spark ``NaN > x`` is true)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = config.EARTH_RADIUS_KM
) -> Column:
    """Great-circle distance in kilometres between two points given in degrees.

    ``a`` is cut at 1 with a ``when``, because ``least`` would turn a missing distance into a full one.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((phi2 - phi1) / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    a = F.when(a > 1.0, 1.0).otherwise(a)
    return 2 * radius_km * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Scale, round half to even, unscale. Matches decimal rounding of the
    binary value as array libraries do it; adding 0.0 turns -0.0 into 0.0."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def format_one_decimal(c: Column | str) -> Column:
    """Fixed one-decimal text, correctly rounded from the exact binary value and
    without thousands separators (22.25 -> '22.2', 79.65 -> '79.7')."""
    return F.call_function("format_number", _col(c), F.lit("0.0"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` with microsecond precision; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros / F.lit(1e6) / F.lit(3600.0)


def sla_target_hours(
    route_type: Column | str,
    targets: Mapping[str, float] = config.SLA_HOURS_BY_ROUTE_TYPE,
    default: float = config.DEFAULT_SLA_HOURS,
) -> Column:
    """SLA duration for a route type by exact-text lookup, with a default for
    unknown or null types."""
    pairs = []
    for name, hours in targets.items():
        pairs += [F.lit(name), F.lit(float(hours))]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(route_type)), F.lit(float(default)))


def parse_flag(c: Column | str) -> Column:
    """A 0/1 flag from loosely typed text: '1', '1.0', 'true' read 1; '0',
    '0.0', 'false' read 0; anything else is null."""
    text = F.lower(F.trim(_col(c).cast("string")))
    number = text.try_cast("double")
    return (
        F.when(text == "true", F.lit(1))
        .when(text == "false", F.lit(0))
        .when(number == 1.0, F.lit(1))
        .when(number == 0.0, F.lit(0))
        .cast("int")
    )
