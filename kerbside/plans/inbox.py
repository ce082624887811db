"""Ingest raw partner CSV files into typed, quarantine and audit tables, and expose them as scoreboard inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources import inbox
from kerbside.sources.schemas import DEFECTS, FEEDS, GPS, ORDERS, ROUTES, FeedSchema
from kerbside.sources.storage import cached, run_concurrently
from kerbside.sources.stored import AppendOnlyTable
from kerbside.sources.tables import Deliveries

SCOREBOARD_FEEDS = (ORDERS, ROUTES, GPS, DEFECTS)

# Feed names are sender-controlled, so only known names are used as partition directories.
_FEED_FOLDER = "feed_folder"


class InboxTables:
    """The target tables for batch ingestion of raw files, stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._typed = {
            feed.name: AppendOnlyTable(
                spark, f"{folder}/{feed.name}", inbox.get_output_schema(feed)
            )
            for feed in FEEDS
        }
        self._quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            {**inbox.QUARANTINE_COLUMNS, _FEED_FOLDER: "string"},
            [_FEED_FOLDER],
        )
        self._audit = AppendOnlyTable(spark, f"{folder}/audit", inbox.AUDIT_COLUMNS)

    def load(
        self,
        files: DataFrame,
        batch_id: int = 0,
        only: Sequence[FeedSchema] | None = None,
    ) -> None:
        """Validate the files once and write the typed rows, rejected lines and audit records.

        Malformed files and lines do not fail the load. If ``only`` is given, files from other feeds are skipped.
        """
        if only is not None:
            files = files.where(F.col("feed").isin(*(feed.name for feed in only)))
        with cached(inbox.validate_lines(files)) as lines:
            write_jobs = [
                partial(self.add_rows, lines, feed, batch_id) for feed in only or FEEDS
            ]
            write_jobs += [
                partial(self.add_quarantine, lines, batch_id),
                partial(self.add_audit, lines, batch_id),
            ]
            run_concurrently(self._spark, write_jobs)

    def add_rows(
        self, validated_lines: DataFrame, feed: FeedSchema, batch_id: int = 0
    ) -> None:
        """Parse a feed's accepted lines and append them to its typed table."""
        self._typed[feed.name].append(
            inbox.parse_accepted_rows(validated_lines, feed), batch_id
        )

    def add_quarantine(self, validated_lines: DataFrame, batch_id: int = 0) -> None:
        """Append the rejected lines to the quarantine table, partitioned by feed."""
        is_known_feed = F.col("feed").isin(*self._typed)
        folder = F.when(is_known_feed, F.col("feed")).otherwise("unknown")
        self._quarantine.append(
            inbox.get_rejected_lines(validated_lines).withColumn(_FEED_FOLDER, folder),
            batch_id,
        )

    def add_audit(self, validated_lines: DataFrame, batch_id: int = 0) -> None:
        """Append an audit record for each source file in ``validated_lines``."""
        self._audit.append(inbox.build_file_audit(validated_lines), batch_id)

    def rows(self, feed: FeedSchema) -> DataFrame:
        """Read a feed's typed table."""
        return self._typed[feed.name].read()

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their rejection reasons."""
        return self._quarantine.read().drop(_FEED_FOLDER)

    def audit(self) -> DataFrame:
        """Return the status and line counts of each file."""
        return self._audit.read()

    def deliveries(self) -> Deliveries:
        """Return the typed tables as scoreboard inputs. File order breaks ties between ping timestamps."""
        inputs = Deliveries(*map(self.rows, SCOREBOARD_FEEDS))
        return inputs._replace(
            pings=inputs.pings.withColumn("seq", F.struct(*inbox.LINE_KEY))
        )
