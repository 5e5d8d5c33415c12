"""Small hand-built input tables for tests.

Every row here is made up for the tests; ids, stations and carriers are
invented.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from routepulse import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def route(route_id="R-1", route_date=date(2024, 3, 4), planned_km=50.0, route_type="Prime", station_id="ST-1",
          region="East", carrier_id="C-1", driver_id="D-1", planned_start=None, planned_end=None) -> tuple:
    return (route_id, route_date, driver_id, planned_start, planned_end, planned_km, route_type, station_id, region, carrier_id)


def order(order_id="O-1", route_id="R-1", station_id="ST-1", region="East", carrier_id="C-1",
          promised_at="2024-03-04 16:00:00", delivered_at="2024-03-04 15:00:00", first_attempt=1,
          updated_at="2024-03-04 17:00:00") -> tuple:
    return (order_id, route_id, station_id, region, carrier_id,
            ts(promised_at) if promised_at else None, ts(delivered_at) if delivered_at else None,
            first_attempt, ts(updated_at) if updated_at else None)


def ping(route_id="R-1", at="2024-03-04 10:00:00", lat=42.0, lon=-71.0, seq=1, idle_flag=0, engine_on=1,
         speed_kmh=20.0, received_at="2024-03-04 23:00:00") -> tuple:
    return (route_id, ts(at) if at else None, lat, lon, speed_kmh, idle_flag, engine_on, seq, ts(received_at))


def defect(order_id="O-1", defect_type="NDR", created_at="2024-03-05 09:00:00", resolved_at=None, notes=None) -> tuple:
    return (order_id, defect_type, ts(created_at) if created_at else None, ts(resolved_at) if resolved_at else None, notes)


def routes_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ROUTES)


def orders_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.DELIVERY_ORDERS)


def gps_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.GPS_LOGS)


def defects_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.DEFECTS)
