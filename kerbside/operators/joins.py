"""Null-safe equi-joins with skew handling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import total
from kerbside.operators.skew import SkewedGroups, estimated_bytes, deterministic_salt

BROADCAST_BYTES_SETTING = "spark.kerbside.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_LEFT_KEY_JOIN_TYPES = ("inner", "left", "semi", "anti")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The join keys appear once in the result.

    No broadcast hint is added, so Spark decides whether to broadcast based on size.
    """
    if how not in _LEFT_KEY_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LEFT_KEY_JOIN_TYPES}, not {how!r}")
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    facts: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    crowded: SkewedGroups | None = None,
) -> DataFrame:
    """Join like :func:`join_on`, salting the keys that are skewed on the left side.

    Rows of each skewed key are spread across salt buckets, and that key's ``details`` are replicated once
    per bucket. Other keys add no overhead. Skew detection scans the key columns of ``facts`` once;
    pass ``crowded`` if the skewed keys are already known or are cheaper to detect in another table.
    """
    if crowded is None and not _will_be_broadcast(details):
        crowded = SkewedGroups.find(facts, keys)
    if not crowded:
        return join_on(facts, details, keys, how)
    salted_facts, replicated_details = _add_salt(facts, details, crowded, "_salt")
    return join_on(salted_facts, replicated_details, [*keys, "_salt"], how).drop(
        "_salt"
    )


def many_to_many_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    crowded_left: SkewedGroups | None = None,
) -> DataFrame:
    """Left join like :func:`salted_join`, handling keys that are skewed on either or both sides."""
    right_skew = SkewedGroups.find(right, keys)
    if not right_skew:
        return salted_join(left, right, keys, "left", crowded_left)
    salted_right, replicated_left = _add_salt(right, left, right_skew, "_piece")
    matched = salted_join(
        replicated_left, salted_right, [*keys, "_piece"], crowded=crowded_left
    ).drop("_piece")
    unmatched = salted_join(
        left, right.select(*keys).distinct(), keys, "anti", crowded_left
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def lookup_join(
    facts: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_on`, where ``details`` is a lookup table that is cheap to measure and usually small.

    Broadcasts it if its measured size is within the limit, and otherwise falls back to :func:`salted_join`.
    """
    if not _will_be_broadcast(details) and _fits_broadcast_limit(details):
        return join_on(facts, F.broadcast(details), keys, how)
    return salted_join(facts, details, keys, how)


def prepare_join(
    facts: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Choose a join strategy once and return a function joining ``facts`` to narrow tables with one row per key."""
    if _fits_broadcast_limit(facts.select(*keys).distinct()):
        return lambda details: join_on(facts, F.broadcast(details), keys)
    crowded = SkewedGroups.find(facts, keys)
    return lambda details: salted_join(facts, details, keys, crowded=crowded)


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, crowded: SkewedGroups, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row to one salt bucket, and replicate ``other_df`` rows to all buckets of their key."""
    num_buckets = crowded.pieces_of_row()
    return (
        skewed_df.withColumn(
            salt_col,
            F.pmod(deterministic_salt(*skewed_df.columns), num_buckets).cast("int"),
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast threshold, so the other side needs no shuffle."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fits_broadcast_limit(df: DataFrame) -> bool:
    """Check the broadcast limit against JSON size, which counts long strings in full. Spark overestimates derived tables."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(
            total(
                F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
            )
        ).first()[0]
        <= max_bytes
    )
