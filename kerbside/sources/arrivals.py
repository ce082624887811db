"""Split historical data into batches by arrival time, for replay through an incremental or streaming job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.tables import received

Period = tuple[datetime | None, datetime | None]

DEFAULT_BATCHES = 3


def build_periods(boundaries: Sequence[datetime]) -> list[Period]:
    """Return the periods before, between and after the given ascending boundaries."""
    return list(pairwise([None, *boundaries, None]))


def get_arrival_range(tables: Sequence[DataFrame]) -> Period:
    """Return the min and max ``received_at`` across the tables; both are None if the tables are empty."""
    arrival_times = reduce(DataFrame.union, (df.select("received_at") for df in tables))
    return tuple(arrival_times.agg(F.min("received_at"), F.max("received_at")).first())


def split_arrival_periods(
    tables: Sequence[DataFrame], num_batches: int = DEFAULT_BATCHES
) -> list[Period]:
    """Split the tables' full ``received_at`` range into periods of equal length."""
    start, end = get_arrival_range(tables)
    if start is None:
        return build_periods([])
    return build_periods(
        [start + (end - start) * step / num_batches for step in range(1, num_batches)]
    )


def split_arrival_batches(
    df: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into batches in ascending ``received_at`` order."""
    return [
        received(df, *period) for period in split_arrival_periods([df], num_batches)
    ]
