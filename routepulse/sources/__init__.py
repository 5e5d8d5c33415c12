"""Input readers and report writers."""

from routepulse.sources.tables import (
    read_table,
    scan_defects_optional,
    scan_delivery_orders,
    scan_gps_logs,
    scan_routes,
    scan_supplier_kpis,
    table_path,
)
from routepulse.sources.writers import (
    read_delimited,
    write_delimited,
    write_route_alerts,
    write_route_kpis,
    write_supplier_alerts,
)

__all__ = [
    "read_delimited",
    "read_table",
    "scan_defects_optional",
    "scan_delivery_orders",
    "scan_gps_logs",
    "scan_routes",
    "scan_supplier_kpis",
    "table_path",
    "write_delimited",
    "write_route_alerts",
    "write_route_kpis",
    "write_supplier_alerts",
]
