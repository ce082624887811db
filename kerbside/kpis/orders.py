"""Order outcome flags and their aggregate counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName
from kerbside.functions.numbers import to_flag
from kerbside.operators.joins import salted_join

# Maps each additive count used in the order rates to the flag column that it sums.
FLAG_COUNTS = {
    "delivered": "delivered_flag",
    "on_time": "on_time_flag",
    "first_attempts": "first_attempt_flag",
    "defective": "defect_flag",
}
ORDER_COUNTS = ("orders", *FLAG_COUNTS)


def is_on_time() -> Column:
    """Return whether an order was delivered by the promised time, or null if either timestamp is missing."""
    return F.col("delivered_at") <= F.col("promised_at")


def with_delivery_flags(orders: DataFrame) -> DataFrame:
    """Add the flags that depend only on the order row. ``first_attempt`` is not validated; null becomes 0."""
    return orders.withColumns(
        {
            "delivered_flag": to_flag(F.col("delivered_at").isNotNull()),
            "on_time_flag": to_flag(is_on_time()),
            "first_attempt_flag": F.coalesce("first_attempt", F.lit(0)),
        }
    )


def with_defect_flag(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Add ``defect_flag``, which is 1 if any defect matches the order in a null-safe join on ``order_id``."""
    defective_orders = (
        defects.select("order_id").distinct().withColumn("defect_flag", F.lit(1))
    )
    return salted_join(orders, defective_orders, ["order_id"], "left").fillna(
        {"defect_flag": 0}
    )


def with_order_flags(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Add the delivered, on-time, first-attempt and defect flags to each order row."""
    return with_defect_flag(with_delivery_flags(orders), defects)


def count_outcomes(
    flagged_orders: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Count the order rows in each group and sum whichever flag columns are present."""
    flag_sums = [
        F.sum(column).alias(name)
        for name, column in FLAG_COUNTS.items()
        if column in flagged_orders.columns
    ]
    return flagged_orders.groupBy(*keys).agg(F.count("*").alias("orders"), *flag_sums)
