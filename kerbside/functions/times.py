"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and Python ``datetime`` literals all convert to time-zone-aware instants
first, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional seconds from ``start`` to ``end``."""
    return _exact_seconds(start, end).cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional minutes from ``start`` to ``end``."""
    return seconds_between(start, end) / 60


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the fractional wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC, since streaming watermarks require time-zone-aware timestamps."""
    return F.timestamp_seconds(_exact_seconds(timestamp_ntz_literal(_EPOCH), timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant back to a wall-clock timestamp; the inverse of :func:`to_instant`."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(
        timedelta(microseconds=1)
    ) * F.unix_micros(instant)
