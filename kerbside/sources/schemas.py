"""Schemas of the feeds and of the tables they are loaded into."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]

# Sentinel route ID that GPS trackers and orders use for unplanned trips, shared by all stations.
PLACEHOLDER_ROUTE = "R-UNASSIGNED"

TIMESTAMP_TYPE = "timestamp_ntz"


def to_ddl(columns: ColumnTypes) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class FeedSchema:
    """The schema of one CSV feed. Every ``int`` column is a flag."""

    name: str
    columns: ColumnTypes
    optional: tuple[str, ...] = ()
    months: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that a valid file must contain."""
        return [name for name in self.columns if name not in self.optional]


SUPPLIER_RATES = ("on_time_rate", "defect_rate", "compliance_rate", "avg_savings_rate")

ORDERS = FeedSchema(
    "orders",
    {
        "order_id": "string",
        "route_id": "string",
        "station_id": "string",
        "region": "string",
        "carrier_id": "string",
        "promised_at": TIMESTAMP_TYPE,
        "delivered_at": TIMESTAMP_TYPE,
        "first_attempt": "int",
    },
)
ROUTES = FeedSchema(
    "routes",
    {
        "route_id": "string",
        "route_date": "date",
        "driver_id": "string",
        "planned_start": TIMESTAMP_TYPE,
        "planned_end": TIMESTAMP_TYPE,
        "planned_km": "double",
        "route_type": "string",
        "station_id": "string",
        "region": "string",
        "carrier_id": "string",
    },
)
GPS = FeedSchema(
    "gps",
    {
        "route_id": "string",
        "ts": TIMESTAMP_TYPE,
        "lat": "double",
        "lon": "double",
        "speed_kmh": "double",
        "idle_flag": "int",
        "engine_on": "int",
    },
    optional=("speed_kmh",),
)
DEFECTS = FeedSchema(
    "defects",
    {
        "order_id": "string",
        "defect_type": "string",
        "created_at": TIMESTAMP_TYPE,
        "resolved_at": TIMESTAMP_TYPE,
    },
)
SUPPLIERS = FeedSchema(
    "suppliers",
    {"supplier": "string", "month": "date", **dict.fromkeys(SUPPLIER_RATES, "double")},
    optional=SUPPLIER_RATES,
    months=("month",),
)
FEEDS = (ORDERS, ROUTES, GPS, DEFECTS, SUPPLIERS)

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "delivery_orders": {**ORDERS.columns, "received_at": TIMESTAMP_TYPE},
    "routes": {**ROUTES.columns, "received_at": TIMESTAMP_TYPE},
    "gps_logs": {"seq": "bigint", **GPS.columns, "received_at": TIMESTAMP_TYPE},
    "defects": {**DEFECTS.columns, "received_at": TIMESTAMP_TYPE},
    "supplier_kpis": {**SUPPLIERS.columns, "received_at": TIMESTAMP_TYPE},
    "inbox_files": {
        "file_id": "bigint",
        "feed": "string",
        "body": "string",
        "received_at": TIMESTAMP_TYPE,
    },
    "stations": {
        "station_id": "string",
        "region": "string",
        "lat": "double",
        "lon": "double",
        "fence_km": "double",
    },
    "alert_rules": {
        "rule_id": "bigint",
        "route_type": "string",
        "kpi": "string",
        "comparison": "string",
        "threshold": "double",
        "severity": "string",
    },
}
