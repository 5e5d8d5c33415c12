"""DataFrame-to-DataFrame operators: GPS traces, orders, routes, KPIs and alerts."""
