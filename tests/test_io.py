"""Readers and report writers: declared schemas, CSV round trips, missing inputs.

Every input written here (orders, routes, suppliers, notes) is made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from builders import gps_df, order, orders_df, ping, route, routes_df

from routepulse import schemas
from routepulse.operators.alerts import supplier_alerts
from routepulse.plans import reports
from routepulse.sources import (
    read_delimited,
    scan_defects_optional,
    scan_delivery_orders,
    scan_gps_logs,
    scan_routes,
    scan_supplier_kpis,
    write_route_alerts,
    write_route_kpis,
    write_supplier_alerts,
)


def _write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_orders_bind_by_name_and_parse_loose_values(spark, scratch):
    path = _write_text(
        os.path.join(scratch, "orders.csv"),
        "extra,first_attempt,order_id,route_id,station_id,region,carrier_id,promised_at,delivered_at,updated_at\n"
        "x,1.0,O-1,R-1,ST-1,East,C-1,2024-03-05 16:00:00,2024-03-05 15:00:00.123456,2024-03-05 17:00:00\n"
        "x,true,O-2,R-1,ST-1,East,C-1,2024-03-05 16:00:00,,2024-03-05 17:00:00\n"
        "x,False,O-3,R-1,ST-1 ,East,C-1,2024-03-05 16:00:00,not a time,2024-03-05 17:00:00\n"
        "x,maybe,O-4,R-1,ST-1,,C-1,,,2024-03-05 17:00:00\n",
    )
    df = scan_delivery_orders(spark, path)
    assert df.schema == schemas.DELIVERY_ORDERS
    rows = {r.order_id: r for r in df.collect()}
    assert [rows[k].first_attempt for k in ("O-1", "O-2", "O-3", "O-4")] == [1, 1, 0, None]
    assert rows["O-1"].delivered_at.microsecond == 123456
    assert rows["O-2"].delivered_at is None and rows["O-3"].delivered_at is None
    assert rows["O-3"].station_id == "ST-1 "
    assert rows["O-4"].region is None and rows["O-4"].promised_at is None


def test_parquet_gps_keeps_incomplete_rows_and_nulls_nan(spark, scratch):
    rows = [ping(route_id=None, lat=float("nan")), ping(at=None, seq=2), ping(lat=None, seq=3)]
    path = os.path.join(scratch, "gps.parquet")
    gps_df(spark, rows).write.parquet(path)
    df = scan_gps_logs(spark, path)
    assert df.schema == schemas.GPS_LOGS
    got = sorted(df.collect(), key=lambda r: r.seq)
    assert len(got) == 3
    assert got[0].lat is None


def test_routes_keep_type_text_and_date_only(spark, scratch):
    path = _write_text(
        os.path.join(scratch, "routes.csv"),
        "route_id,route_date,driver_id,planned_start,planned_end,planned_km,route_type,station_id,region,carrier_id\n"
        "R-1,2024-03-05 00:00:00,D-1,2024-03-05 10:00:00,2024-03-05 18:00:00,NaN, Prime,ST-1,East,C-1\n",
    )
    row = scan_routes(spark, path).collect()[0]
    assert row.route_date == date(2024, 3, 5)
    assert row.route_type == " Prime"
    assert row.planned_km is None


def test_missing_required_input_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_routes(spark, os.path.join(scratch, "absent.parquet"))


def test_missing_defects_give_empty_table(spark, scratch):
    df = scan_defects_optional(spark, os.path.join(scratch, "absent.parquet"))
    assert df.schema == schemas.DEFECTS and df.count() == 0


def test_defect_notes_keep_every_character(spark, scratch):
    # Made-up free text for the test: line breaks, tabs, quotes, CJK and emoji.
    notes = 'left at door,\n"signed" by 山田\t🙂  '
    path = os.path.join(scratch, "defects.csv")
    spark.createDataFrame([("O-1", "NDR", None, None, notes)], schemas.DEFECTS).write.option("header", True).option(
        "escape", '"'
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    got = scan_defects_optional(spark, path, fmt="csv").collect()
    assert [r.notes for r in got] == [notes]


def test_supplier_kpis_absent_rate_columns_read_as_null(spark, scratch):
    path = _write_text(
        os.path.join(scratch, "kpis.csv"),
        "supplier,month,defect_rate\n  Acme Freight S1,2024-01-01,NaN\nACME FREIGHT S1,,0.5\n",
    )
    df = scan_supplier_kpis(spark, path)
    assert df.schema == schemas.SUPPLIER_KPIS
    rows = df.collect()
    assert rows[0].supplier == "  Acme Freight S1" and rows[0].defect_rate is None and rows[0].on_time_rate is None
    assert rows[1].month is None


def test_scoreboard_round_trips_through_csv(spark, scratch):
    from routepulse.operators.gps import route_actuals
    from routepulse.operators.kpis import daily_route_kpis

    board = daily_route_kpis(
        orders_df(spark, [order(), order("O-2", carrier_id='C,"2"'), order("O-3", delivered_at=None)]),
        routes_df(spark, [route(), route(carrier_id='C,"2"', route_type=None)]),
        route_actuals(gps_df(spark, [ping(), ping(at="2024-03-04 12:00:00", lat=42.3, seq=2)])),
        spark.createDataFrame([], schemas.DEFECTS),
    )
    out = os.path.join(scratch, "kpis")
    write_route_kpis(board, out)
    with pytest.raises(FileExistsError):
        write_route_kpis(board, out)  # never appends, never deletes
    back = read_delimited(spark, out, schemas.DAILY_ROUTE_KPIS)
    assert sorted(back.collect()) == sorted(board.collect())
    # Any CSV reader can open the report where it was written.
    assert spark.read.csv(out, header=True, escape='"').count() == board.count()
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.startswith(",".join(schemas.DAILY_ROUTE_KPIS.fieldNames()))
    assert '"C,""2"""' in text
    assert "-0.0" not in text


def test_empty_alert_reports_keep_their_header(spark, scratch):
    empty = spark.createDataFrame([], schemas.ROUTE_ALERTS)
    out = os.path.join(scratch, "alerts")
    write_route_alerts(empty, out)
    lines = [ln for f in sorted(os.listdir(out)) if f.endswith(".csv") for ln in open(os.path.join(out, f))]
    assert lines == ["Date,Station,Route,KPI Alert,Details,Severity\n"]
    assert reports.read_route_alerts(spark, out).count() == 0

    supplier_out = os.path.join(scratch, "supplier")
    write_supplier_alerts(spark.createDataFrame([], schemas.SUPPLIER_ALERTS), supplier_out)
    lines = [ln for f in sorted(os.listdir(supplier_out)) if f.endswith(".csv") for ln in open(os.path.join(supplier_out, f))]
    assert lines == ["supplier,month,kpi,value,threshold,severity\n"]


def test_supplier_alerts_round_trip_exactly(spark, scratch):
    kpis = spark.createDataFrame(
        [("  Padded Supplier S1 ", date(2024, 1, 1), 0.1 + 0.2, 0.0200000001, float("nan"), None),
         ('Quote "Co", S2', None, 0.95, 0.02, 0.949999, -0.01)],
        schemas.SUPPLIER_KPIS,
    )
    alerts = supplier_alerts(kpis)
    out = os.path.join(scratch, "supplier")
    write_supplier_alerts(alerts, out)
    back = reports.read_supplier_alerts(spark, out)
    assert sorted(back.collect(), key=str) == sorted(alerts.collect(), key=str)
    assert {(r.supplier, r.kpi) for r in back.collect()} == {
        ("  Padded Supplier S1 ", "on_time_rate"),
        ("  Padded Supplier S1 ", "defect_rate"),
        ('Quote "Co", S2', "compliance_rate"),
        ('Quote "Co", S2', "avg_savings_rate"),
    }


def test_refresh_fails_before_writing_when_input_missing(spark, scratch):
    inputs = reports.RouteReportInputs(
        orders=os.path.join(scratch, "absent_orders.parquet"),
        routes=os.path.join(scratch, "absent_routes.parquet"),
        gps_logs=os.path.join(scratch, "absent_gps.parquet"),
    )
    with pytest.raises(FileNotFoundError):
        reports.refresh_route_reports(spark, inputs, os.path.join(scratch, "kpis"), os.path.join(scratch, "alerts"))
    assert not os.path.exists(os.path.join(scratch, "kpis"))


def test_supplier_report_skips_absent_columns(spark, scratch):
    path = _write_text(os.path.join(scratch, "kpis.csv"), "supplier,month,defect_rate\nS1,2024-01-01,0.5\n")
    out = os.path.join(scratch, "alerts")
    reports.supplier_alert_report(spark, path, out)
    rows = reports.read_supplier_alerts(spark, out).collect()
    assert [(r.kpi, r.value, r.threshold, r.severity) for r in rows] == [("defect_rate", 0.5, 0.02, "CRITICAL")]
    with pytest.raises(FileNotFoundError):
        reports.supplier_alert_report(spark, os.path.join(scratch, "absent.csv"), os.path.join(scratch, "alerts2"))
    assert not os.path.exists(os.path.join(scratch, "alerts2"))


def test_refresh_touches_nothing_when_an_output_exists(spark, scratch):
    for name, rows in {"orders": orders_df(spark, [order()]), "routes": routes_df(spark, [route()]), "gps": gps_df(spark, [ping()])}.items():
        rows.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    inputs = reports.RouteReportInputs(*(os.path.join(scratch, f"{name}.parquet") for name in ("orders", "routes", "gps")))
    kpis, alerts = os.path.join(scratch, "kpis"), os.path.join(scratch, "alerts")
    _write_text(alerts, "Date,Station\nsomebody's own\n")
    with pytest.raises(FileExistsError):
        reports.refresh_route_reports(spark, inputs, kpis, alerts)
    assert not os.path.exists(kpis) and "own" in open(alerts).read()
    reports.refresh_route_reports(spark, inputs, kpis, os.path.join(scratch, "alerts-2"))
    assert reports.read_route_kpis(spark, kpis).count() == 1
