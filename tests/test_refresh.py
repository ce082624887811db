"""End-to-end CSV tests for the refresh and the supplier report, using hand-computed expected results."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbside.cli import main
from kerbside.plans.suppliers import report_supplier_alerts
from kerbside.sources.storage import checkpoint

# Route A breaches every rule. B has no GPS data. C has no deliveries. D has no orders. E has a null carrier, tied
# and missing ping timestamps, and KPIs exactly equal to two thresholds. F has two plan records.
ROUTES_CSV = """\
route_id,route_date,planned_km,route_type,station_id,region,carrier_id
A,2024-01-01,10.0,Prime,S1,N,C1
B,1/1/2024,50.0,Same-Day,S1,N,C1
C,2024-01-01,20.0,Cargo,S1,N,C1
D,2024-01-01,30.0,Standard,S1,N,C1
E,2024-01-02,1.117,Standard,S2,N,NA
F,2024-01-02,4.0,Same-Day,S2,N,C2
F,2024-01-02 00:00:00,8.0,Same-Day,S2,N,C2
"""
ORDERS_CSV = """\
first_attempt,order_id,route_id,station_id,region,carrier_id,promised_at,delivered_at,remark
1,o1,A,S1,N,C1,2024-01-01 12:00:00,2024-01-01T12:00:00,"on the dot, just"
0,o2,A,S1,N,C1,2024-01-01 12:00:00,2024-01-01 12:00:01,
,o3,A,S1,N,C1,2024-01-01 12:00:00,NULL,
1.0,o4,A,S1,N,C1,,2024-01-01 11:00:00,
True,o5,A,S9,N,C1,2024-01-01 12:00:00,2024-01-01 11:00:00,
1,o6,B,S1,N,C1,2024-01-01 12:00:00,2024-01-01 11:00:00,
1,o7,C,S1,N,C1,2024-01-01 12:00:00,,
1,o8,C,S1,N,C1,2024-01-01 12:00:00,,
1,o9,E,S2,N,,2024-01-02 12:00:00,2024-01-02 11:00:00,
1,o10,F,S2,N,C2,2024-01-02 12:00:00,2024-01-02 11:00:00,
"""
GPS_CSV = """\
route_id,ts,lat,lon,idle_flag,engine_on
A,2024-01-01 18:30:00,0.0,0.2,0,1
A,2024-01-01 10:00:00,0.0,0.0,1,1
A,2024-01-01 12:00:00,,5.0,0,1
A,2024-01-01 14:00:00,0.0,0.1,,
C,2024-01-01 10:00:00,0.0,0.0,1,0
D,2024-01-01 10:00:00,0.0,0.0,0,1
E,,0.0,-0.1,0,1
E,2024-01-02 10:00:00,0.0,0.0,1,1
E,2024-01-02 11:00:00,0.0,-0.01,1,1
E,2024-01-02 12:00:00,0.0,-0.02,0,1
E,2024-01-02 12:00:00,0.0,-0.03,0,1
E,2024-01-02 13:00:00,0.0,-0.04,0,1
E,2024-01-02 14:00:00,0.0,-0.05,0,1
E,1/2/2024 19:00,0.0,-0.06,0,1
F,2024-01-02 10:00:00,NaN,,,1
,2024-01-02 10:00:00,1.0,1.0,0,1
"""
DEFECTS_CSV = "\ufefforder_id,defect_type\r\no3,NDR\r\no3,late\r\no99,damaged\r\n"

EXPECTED_SCOREBOARD = [
    "route_date,station_id,region,carrier_id,route_id,route_type,orders,delivered,otd_pct,defect_rate_pct,"
    "first_attempt_pct,stops_per_hour,duration_vs_sla_hr,dist_variance_km,idle_ratio_pct",
    "2024-01-01,S1,N,C1,A,Prime,4,3,33.3,25.0,66.7,30.0,0.5,12.24,33.3",
    "2024-01-01,S1,N,C1,B,Same-Day,1,1,100.0,0.0,100.0,10.0,,,",
    "2024-01-01,S1,N,C1,C,Cargo,2,0,0.0,0.0,200.0,0.0,-8.0,-20.0,",
    "2024-01-02,S2,N,C2,F,Same-Day,2,2,100.0,0.0,100.0,20.0,-6.5,-6.0,0.0",
    "2024-01-02,S2,N,,E,Standard,1,1,100.0,0.0,100.0,7.5,0.0,10.0,25.0",
    ",S9,N,C1,A,,1,1,100.0,0.0,100.0,10.0,0.5,,33.3",
]
EXPECTED_ALERTS = [
    "Date,Station,Route,KPI Alert,Details,Severity",
    "2024-01-01,S1,A,On-Time Delivery below target,OTD was 33.3% vs target 95.0%,WARN",
    "2024-01-01,S1,A,Defect Rate too high,Defect Rate was 25.0% vs target 2.0%,CRITICAL",
    "2024-01-01,S1,A,First-Attempt Delivery below target,First attempt success was 66.7% vs target 95.0%,WARN",
    "2024-01-01,S1,A,Idle Time High,Idle time ratio was 33.3% vs target 25.0%,INFO",
    "2024-01-01,S1,A,Distance over plan,Actual distance was 12.2 km over plan (threshold 10.0 km),INFO",
    "2024-01-01,S1,C,On-Time Delivery below target,OTD was 0.0% vs target 95.0%,WARN",
    "2024-01-01,S1,C,Distance under plan,Actual distance was 20.0 km under plan (threshold 10.0 km),INFO",
    ",S9,A,Idle Time High,Idle time ratio was 33.3% vs target 25.0%,INFO",
]

SUPPLIER_KPIS_CSV = """\
supplier,month,on_time_rate,defect_rate,compliance_rate,avg_savings_rate
"Past, just",2024-02,0.9499,0.0201,0.9499,0.0299
At limit,2024-01-01,0.95,0.02,0.95,0.03
Unknown,2024-01-01,,NaN,,
"Past, just",2024-01-01,0.5,,,
"""
EXPECTED_SUPPLIER_ALERTS = [
    "supplier,month,kpi,value,threshold,severity",
    '"Past, just",2024-01-01,on_time_rate,0.5,0.95,WARN',
    '"Past, just",2024-02-01,on_time_rate,0.9499,0.95,WARN',
    '"Past, just",2024-02-01,defect_rate,0.0201,0.02,CRITICAL',
    '"Past, just",2024-02-01,compliance_rate,0.9499,0.95,WARN',
    '"Past, just",2024-02-01,avg_savings_rate,0.0299,0.03,INFO',
]


def read_output_lines(output_dir):
    """Return the header followed by the data lines of all part files, in filename order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output_dir).glob("part-*.csv"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def write_text_file(path, text):
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_supplier_alerts_are_written_in_order(spark, tmp_path):
    main(
        [
            "suppliers",
            "--kpis",
            write_text_file(tmp_path / "kpis.csv", SUPPLIER_KPIS_CSV),
            "--out",
            str(tmp_path),
        ]
    )
    assert read_output_lines(tmp_path / "supplier_alerts") == EXPECTED_SUPPLIER_ALERTS


@pytest.mark.parametrize("renamed", ["compliance_rate", "_rate"])
def test_supplier_rules_with_missing_columns_are_skipped(spark, tmp_path, renamed):
    kpis_path = write_text_file(
        tmp_path / "kpis.csv", SUPPLIER_KPIS_CSV.replace(renamed, "other")
    )
    report_supplier_alerts(spark, kpis_path, str(tmp_path / "alerts"))
    assert read_output_lines(tmp_path / "alerts") == [
        line for line in EXPECTED_SUPPLIER_ALERTS if renamed not in line
    ]


def test_missing_supplier_file_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        report_supplier_alerts(
            spark, str(tmp_path / "kpis.csv"), str(tmp_path / "alerts")
        )
    assert not (tmp_path / "alerts").exists()
