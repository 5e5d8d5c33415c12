"""routepulse: last-mile delivery analytics on Spark.

Turns delivery orders, planned routes, van GPS pings and defect reports into
a daily route KPI scoreboard with plain-English alerts, and applies
threshold rules to monthly supplier KPIs.
"""

__version__ = "0.1.0"
