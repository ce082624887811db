"""Command-line interface for refreshing reports, loading the inbox, exporting reports and running streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.alerts import queries as alerts
from kerbside.config import DEFAULT_CONFIG, Config
from kerbside.kpis import queries as kpis
from kerbside.kpis.scoreboard import build_scoreboard
from kerbside.models import queries as models
from kerbside.plans import queries as plans
from kerbside.plans.fleet import FleetOutputs
from kerbside.plans.refresh import Feeds, Reports, publish, refresh
from kerbside.plans.station_files import StationFiles
from kerbside.plans.suppliers import report_supplier_alerts
from kerbside.quality import queries as quality
from kerbside.reports import queries as reports
from kerbside.session import build_session
from kerbside.sources.csv_files import MISSING_TOKENS, Dialect, export_feed
from kerbside.sources.storage import get_overwrite_writer
from kerbside.sources.tables import Deliveries
from kerbside.streaming import queries as streaming
from kerbside.streaming.departures import MissedDepartures
from kerbside.streaming.inbox import InboxFolderLoader
from kerbside.streaming.job import StreamJob
from kerbside.streaming.orders import DefectsWithOrders, HourlyOtd
from kerbside.streaming.pings import (
    IdleAlerts,
    LastPositions,
    LiveRouteActuals,
    PingDedup,
    TrackingSessions,
)
from kerbside.streaming.suppliers import LiveSupplierAlerts
from kerbside.tracks import queries as tracks

STREAM_JOBS: dict[str, Callable[[SparkSession, str, Config], StreamJob]] = {
    "route-actuals": lambda spark, folder, config: LiveRouteActuals(
        spark, folder, config.kpis
    ),
    "ping-dedup": lambda spark, folder, config: PingDedup(spark, folder),
    "idle-alerts": lambda spark, folder, config: IdleAlerts(
        spark, folder, config.threshold("idle_ratio_pct") / 100
    ),
    "tracking-sessions": lambda spark, folder, config: TrackingSessions(spark, folder),
    "last-positions": lambda spark, folder, config: LastPositions(spark, folder),
    "hourly-otd": lambda spark, folder, config: HourlyOtd(
        spark, folder, config.threshold("otd_pct")
    ),
    "defects-with-orders": lambda spark, folder, config: DefectsWithOrders(
        spark, folder
    ),
    "missed-departures": lambda spark, folder, config: MissedDepartures(spark, folder),
    "supplier-alerts": lambda spark, folder, config: LiveSupplierAlerts(
        spark, folder, config.supplier_rules
    ),
    "inbox": lambda spark, folder, config: InboxFolderLoader(spark, folder),
}

_DATE_OPTIONS = {
    "cutoff": "a model learns from the days before and scores from this one on",
    "first_day": "start of a forecast or backfill",
    "last_day": "end of a backfill",
}


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (plans, kpis, alerts, quality, reports, tracks, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args, Config.from_file(args.config) if args.config else DEFAULT_CONFIG)


def _refresh(args: argparse.Namespace, config: Config) -> None:
    """Recompute the scoreboard and the alert report from CSV feeds."""
    feeds = Feeds(
        args.orders, args.routes, args.gps, args.defects, _build_dialect(args)
    )
    refresh(
        build_session(),
        feeds,
        Reports.under(args.out),
        config.kpis,
        config.route_rules,
        _announce,
    )


def _suppliers(args: argparse.Namespace, config: Config) -> None:
    """Write the supplier alerts for a monthly KPI file."""
    location = f"{args.out}/supplier_alerts"
    report_supplier_alerts(
        build_session(),
        args.kpis,
        location,
        config.supplier_rules,
        _build_dialect(args),
    )
    _announce(location)


def _inbox(args: argparse.Namespace, config: Config) -> None:
    """Ingest new raw files from an inbox, then refresh the scoreboard and alert report from all ingested data."""
    loader = InboxFolderLoader(build_session(), f"{args.out}/inbox")
    loader.watch(args.folder).awaitTermination()
    scoreboard = build_scoreboard(loader.tables.deliveries(), config.kpis)
    publish(scoreboard, Reports.under(args.out), config.route_rules, _announce)


def _fleet(args: argparse.Namespace, config: Config) -> None:
    """Write a fleet's actuals, order metrics, scoreboards, alert report and alert log using a single config."""
    spark = build_session()
    FleetOutputs(spark, args.out, config).write(Deliveries.read(spark, args.tables))
    _announce(args.out)


def _publish(args: argparse.Namespace, config: Config) -> None:
    """Update each station's weekly CSV files."""
    spark = build_session()
    scoreboard = build_scoreboard(Deliveries.read(spark, args.tables), config.kpis)
    StationFiles(spark, args.out).publish(scoreboard, config.route_rules)
    _announce(args.out)


def _report(args: argparse.Namespace, config: Config) -> None:
    """Compute one report from a directory of Parquet tables."""
    report_fn = available_reports()[args.name]
    report_kwargs = {
        name: getattr(args, name)
        for name in (*_DATE_OPTIONS, "store")
        if getattr(args, name)
    }
    if args.config:
        report_kwargs["config"] = config
    unsupported_args = sorted(
        report_kwargs.keys() - inspect.signature(report_fn).parameters.keys()
    )
    if unsupported_args:
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported_args)}")

    report_df = report_fn(build_session(), args.tables, **report_kwargs)
    location = f"{args.out}/{args.name}"
    if args.format == "csv":
        export_feed(report_df, location)
    else:
        get_overwrite_writer(report_df, location).parquet(location)
    _announce(location)


def _stream(args: argparse.Namespace, config: Config) -> None:
    """Run a streaming job on the files in a landing directory."""
    job = STREAM_JOBS[args.name](build_session(), args.store, config)
    job.wait_for(job.watch(args.landing, args.every, args.max_files))


def _list(args: argparse.Namespace, config: Config) -> None:
    """List the available reports."""
    for name, function in available_reports().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(() if args.exact_text else MISSING_TOKENS, args.time_zone)


def _announce(location: str) -> None:
    print(f"Written: {location}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Last-mile delivery KPIs and alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], configurable: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, config=None)
        if configurable:
            subparser.add_argument(
                "--config",
                help="JSON file with your own SLA hours, ping interval and thresholds",
            )
        return subparser

    def add_csv_options(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--time-zone",
            default="UTC",
            help="zone of the times that name none; default UTC",
        )
        subparser.add_argument(
            "--exact-text",
            action="store_true",
            help="in text columns, NA and null are plain text",
        )
        return subparser

    subparser = add_csv_options(add_command("refresh", _refresh))
    for feed in ("orders", "routes", "gps"):
        subparser.add_argument(
            f"--{feed}", required=True, help="CSV file, folder or glob pattern"
        )
    subparser.add_argument("--defects", help="like the other feeds, but may be absent")
    subparser.add_argument(
        "--out",
        required=True,
        help="folder in which scoreboard/ and alerts/ are replaced",
    )

    subparser = add_csv_options(add_command("suppliers", _suppliers))
    subparser.add_argument(
        "--kpis", required=True, help="CSV file, folder or glob pattern"
    )
    subparser.add_argument(
        "--out", required=True, help="folder in which supplier_alerts/ is replaced"
    )

    subparser = add_command("inbox", _inbox)
    subparser.add_argument(
        "--folder", required=True, help="holds the files as <feed>/<name>"
    )
    subparser.add_argument(
        "--out", required=True, help="folder for inbox/, scoreboard/ and alerts/"
    )

    for subparser in (add_command("fleet", _fleet), add_command("publish", _publish)):
        subparser.add_argument(
            "--tables", required=True, help="holds the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--out",
            required=True,
            help="lasting folder that each run brings up to date",
        )

    subparser = add_command("report", _report)
    subparser.add_argument(
        "name", choices=available_reports(), metavar="name", help="see the list command"
    )
    subparser.add_argument(
        "--tables", required=True, help="holds the tables as <name>.parquet"
    )
    subparser.add_argument(
        "--out", required=True, help="folder in which <name>/ is replaced"
    )
    subparser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    subparser.add_argument(
        "--store",
        help="lasting folder of a stored table to continue, or of a model to score with",
    )
    for name, help_text in _DATE_OPTIONS.items():
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat,
            metavar="DAY",
            help=help_text,
        )

    subparser = add_command("stream", _stream)
    subparser.add_argument("name", choices=STREAM_JOBS)
    subparser.add_argument(
        "--landing",
        required=True,
        help="Parquet files arrive in <table>/, inbox files in <feed>/",
    )
    subparser.add_argument(
        "--store", required=True, help="folder for the job's checkpoint and tables"
    )
    subparser.add_argument(
        "--every",
        help="batch interval, such as '1 minute'; without it, catch up and end",
    )
    subparser.add_argument(
        "--max-files",
        type=int,
        help="most files in one batch; not for jobs with a watermark",
    )

    add_command("list", _list, configurable=False)
    return parser
