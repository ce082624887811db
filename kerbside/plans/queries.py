"""Entry points that run a batch job over a folder of historical Parquet tables and return its stored output.

Each run writes to a new path in the shared workspace, unless given a persistent ``store`` to resume from.
CSV jobs read an unmodified export of the tables; incremental jobs receive them as batches in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import DEFAULT_CONFIG, FIVE_MINUTE_FLEET_CONFIG, Config
from kerbside.kpis.scoreboard import build_scoreboard
from kerbside.kpis.settings import STANDARD_SLA_HOURS, KpiSettings
from kerbside.plans.alert_log import AlertLog
from kerbside.plans.archive import PingArchive
from kerbside.plans.fleet import FleetOutputs
from kerbside.plans.history import OrderState, PlanHistory
from kerbside.plans.inbox import SCOREBOARD_FEEDS, InboxTables
from kerbside.plans.stored_scoreboard import (
    PartitionedScoreboard,
    IncrementalScoreboard,
)
from kerbside.plans.suppliers import report_supplier_alerts
from kerbside.sources.arrivals import DEFAULT_BATCHES, split_arrival_batches
from kerbside.sources.inbox import validate_lines
from kerbside.sources.schemas import DEFECTS, GPS, ORDERS, ROUTES, SUPPLIERS, FeedSchema
from kerbside.sources.storage import exists, new_workspace_path, temporary_workspace
from kerbside.sources.tables import Deliveries, read_table

SHORT_SAME_DAY_SLA_CONFIG = Config(
    KpiSettings(sla_hours={**STANDARD_SLA_HOURS, "Same-Day": 6.0})
)
UPDATE_TIMES = (datetime(2025, 3, 24), datetime(2025, 4, 7))
REFRESH_TIMES = (datetime(2025, 3, 25, 6),)


def inbox_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each raw file's status and its accepted and rejected line counts."""
    tables = InboxTables(spark, new_workspace_path(spark, "inbox"))
    tables.add_audit(validate_lines(read_table(spark, tables_dir, "inbox_files")))
    return tables.audit()


def inbox_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rejected lines of the raw files with their rejection reasons, for the sender to fix."""
    tables = InboxTables(spark, new_workspace_path(spark, "inbox"))
    tables.add_quarantine(validate_lines(read_table(spark, tables_dir, "inbox_files")))
    return tables.quarantine()


def ingest_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw order files into a typed table."""
    return _ingest(spark, tables_dir, [ORDERS]).rows(ORDERS)


def ingest_route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw route plan files into a typed table."""
    return _ingest(spark, tables_dir, [ROUTES]).rows(ROUTES)


def ingest_gps_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw GPS files into a typed table that records each row's source file and line number."""
    return _ingest(spark, tables_dir, [GPS]).rows(GPS)


def ingest_defect_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw defect files into a typed table."""
    return _ingest(spark, tables_dir, [DEFECTS]).rows(DEFECTS)


def ingest_supplier_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw supplier KPI files, whose rate columns may differ, into one typed table."""
    return _ingest(spark, tables_dir, [SUPPLIERS]).rows(SUPPLIERS)


def gps_archive_load(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load all pings into the archive and return its daily totals."""
    archive = PingArchive(spark, store or new_workspace_path(spark, "ping-archive"))
    ping_batches = split_arrival_batches(
        read_table(spark, tables_dir, "gps_logs"), batches
    )
    for batch_id, batch in enumerate(
        ping_batches, max(archive.quarantine.batches(), default=-1) + 1
    ):
        archive.load(batch, batch_id)
    return archive.daily_totals()


def order_state_upsert(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert all order records into a table holding each order's latest state."""
    state = OrderState(spark, store or new_workspace_path(spark, "order-state"))
    return _merged(state, read_table(spark, tables_dir, "delivery_orders"), batches)


def route_plan_history(
    spark: SparkSession, tables_dir: str, store: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all route plans into a per-route version history."""
    history = PlanHistory(spark, store or new_workspace_path(spark, "plan-history"))
    return _merged(history, read_table(spark, tables_dir, "routes"), batches)


def scoreboard_incremental_merge(
    spark: SparkSession,
    tables_dir: str,
    config: Config = DEFAULT_CONFIG,
    store: str | None = None,
    update_times: Sequence[datetime] = UPDATE_TIMES,
) -> DataFrame:
    """Update a stored scoreboard at each update time and after the last arrival, recomputing only affected routes."""
    scoreboard = IncrementalScoreboard(
        spark, store or new_workspace_path(spark, "scoreboard"), config.kpis
    )
    scoreboard.catch_up(Deliveries.read(spark, tables_dir), update_times)
    return scoreboard.table.read()


def scoreboard_backfill(
    spark: SparkSession,
    tables_dir: str,
    config: Config = SHORT_SAME_DAY_SLA_CONFIG,
    store: str | None = None,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Backfill a date range of the date-partitioned scoreboard using corrected SLA hours."""
    store = store or new_workspace_path(spark, "scoreboard")
    inputs = Deliveries.read(spark, tables_dir)
    scoreboard = PartitionedScoreboard(spark, store)
    if not exists(spark, f"{store}/_SUCCESS"):
        scoreboard.rebuild(inputs)
    scoreboard.backfill(inputs, first_day, last_day, config.kpis)
    return scoreboard.read()


def alert_log_merge(
    spark: SparkSession,
    tables_dir: str,
    config: Config = DEFAULT_CONFIG,
    store: str | None = None,
    refresh_times: Sequence[datetime] = REFRESH_TIMES,
) -> DataFrame:
    """Log alerts as new, standing or cleared at each refresh time and after the last arrival."""
    alert_log = AlertLog(
        spark, store or new_workspace_path(spark, "alert-log"), config.route_rules
    )
    alert_log.catch_up(Deliveries.read(spark, tables_dir), refresh_times, config.kpis)
    return alert_log.table.read()


def fleet_settings_run(
    spark: SparkSession,
    tables_dir: str,
    config: Config = FIVE_MINUTE_FLEET_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Write actuals, order metrics, scoreboards and alerts from one config, and return a per-route comparison."""
    outputs = FleetOutputs(spark, store or new_workspace_path(spark, "fleet"), config)
    outputs.write(Deliveries.read(spark, tables_dir), UPDATE_TIMES, REFRESH_TIMES)
    return outputs.side_by_side()


def _merged(
    target: OrderState | PlanHistory, source_df: DataFrame, batches: int
) -> DataFrame:
    for batch_id, batch in enumerate(
        split_arrival_batches(source_df, batches), target.table.last_batch() + 1
    ):
        target.merge(batch, batch_id)
    return target.table.read()


def _ingest(
    spark: SparkSession, tables_dir: str, feeds: Sequence[FeedSchema]
) -> InboxTables:
    tables = InboxTables(spark, new_workspace_path(spark, "inbox"))
    tables.load(read_table(spark, tables_dir, "inbox_files"), only=feeds)
    return tables
