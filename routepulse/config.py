"""Business constants: SLA targets, alert thresholds and GPS conventions.

Every value here is a parameter default; jobs accept overrides.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import MappingProxyType

# Route-type SLA duration in hours. Lookup is exact text: case and white space
# matter, and any type not listed (including null) gets DEFAULT_SLA_HOURS.
SLA_HOURS_BY_ROUTE_TYPE = MappingProxyType({"Same-Day": 6.5, "Prime": 8.0, "Standard": 9.0})
DEFAULT_SLA_HOURS = 8.0

# Each GPS ping stands for this many seconds of idle or engine-on time,
# whatever the real spacing between pings.
SECONDS_PER_PING = 60

# Mean Earth radius used by the great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# A van is not faster than this; GPS positions may be off by the slack. A longer
# way between two fixes is a fault of the GPS unit.
TOP_VAN_KMH = 150.0
GPS_SLACK_KM = 1.0

# Guards on the denominators of the scoreboard ratios.
MIN_ORDER_BASE = 1
MIN_ACTIVE_HOURS = 0.1

# Route scoreboard alert thresholds. Percentages are compared against the
# rounded scoreboard values; the distance limit is in kilometres.
ON_TIME_MIN_PCT = 95.0
DEFECT_MAX_PCT = 2.0
FIRST_ATTEMPT_MIN_PCT = 95.0
IDLE_RATIO_MAX_PCT = 25.0
DISTANCE_VARIANCE_MAX_KM = 10.0


@dataclass(frozen=True)
class ThresholdRule:
    """One alert rule: ``column`` breaches when strictly ``below``/``above`` ``threshold``."""

    column: str
    comparison: str
    threshold: float
    severity: str

    def __post_init__(self) -> None:
        if self.comparison not in ("below", "above"):
            raise ValueError(f"comparison must be 'below' or 'above', not {self.comparison!r}")


# Monthly supplier scoreboard rules, tested on unrounded fractions, in the
# order they are evaluated.
SUPPLIER_RULES = (
    ThresholdRule("on_time_rate", "below", 0.95, "WARN"),
    ThresholdRule("defect_rate", "above", 0.02, "CRITICAL"),
    ThresholdRule("compliance_rate", "below", 0.95, "WARN"),
    ThresholdRule("avg_savings_rate", "below", 0.03, "INFO"),
)
SUPPLIER_ID_COLUMNS = ("supplier", "month")
