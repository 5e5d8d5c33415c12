"""Inputs whose files differ, and reports at locations that are in use. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from routepulse import jobs, schemas
from routepulse.plans.incremental import ScoreboardStore
from routepulse.sources import scan_delivery_orders, scan_supplier_kpis
from routepulse.sources.writers import read_delimited, write_supplier_alerts


def test_a_column_added_by_a_later_file_is_read(spark, scratch):
    spark.sql("select 'A' supplier, date'2024-01-01' month, 0.9D on_time_rate").write.parquet(f"{scratch}/kpis.parquet")
    spark.sql("select 'B' supplier, date'2024-02-01' month, 0.8D on_time_rate, 0.7D compliance_rate").write.mode("append").parquet(f"{scratch}/kpis.parquet")
    rows = {r["supplier"]: r["compliance_rate"] for r in scan_supplier_kpis(spark, f"{scratch}/kpis.parquet").collect()}
    assert rows == {"A": None, "B": 0.7}


def test_csv_files_with_different_headers_are_refused(spark, scratch):
    folder = Path(scratch, "kpis.csv")
    folder.mkdir()
    (folder / "a.csv").write_text("supplier,month,on_time_rate,defect_rate\nA,2024-01-01,0.9,0.1\n")
    (folder / "b.csv").write_text("supplier,month,defect_rate,on_time_rate\nB,2024-01-01,0.1,0.9\n")
    with pytest.raises(Exception, match="(?i)header"):
        scan_supplier_kpis(spark, str(folder)).collect()


def test_a_missing_required_column_is_an_error(spark, scratch):
    spark.sql("select 'O-1' order_id").write.parquet(f"{scratch}/orders.parquet")
    with pytest.raises(ValueError, match="delivered_at"):
        scan_delivery_orders(spark, f"{scratch}/orders.parquet")


def test_empty_text_and_null_survive_a_report(spark, scratch):
    row = {"month": dt.date(2024, 1, 1), "kpi": "defect_rate", "value": 0.5, "threshold": 0.02, "severity": "CRITICAL"}
    alerts = spark.createDataFrame([{"supplier": name, **row} for name in ("", None, "A")], schemas.SUPPLIER_ALERTS)
    write_supplier_alerts(alerts, f"{scratch}/alerts")
    assert {r["supplier"] for r in read_delimited(spark, f"{scratch}/alerts", schemas.SUPPLIER_ALERTS).collect()} == {"", None, "A"}


def test_a_plain_report_is_never_hidden(spark, scratch):
    Path(scratch, "alerts.csv").write_text("supplier\nold\n")
    with pytest.raises(FileExistsError):
        write_supplier_alerts(spark.createDataFrame([], schemas.SUPPLIER_ALERTS), scratch)


def test_a_batch_out_of_order_is_refused(spark, scratch):
    store = ScoreboardStore(spark, scratch)
    orders = spark.createDataFrame([], schemas.DELIVERY_ORDERS)
    store.apply_batch(1, delivery_orders=orders)
    with pytest.raises(ValueError, match="batch 0"):
        store.apply_batch(0, delivery_orders=orders)


def test_on_time_rate_reads_orders_and_routes_only(spark, data_root):
    files = jobs.on_time_rate(spark, f"{data_root}/sf0.001").inputFiles()
    assert {name.rsplit("/", 1)[1] for name in files} == {"delivery_orders.parquet", "routes.parquet"}
