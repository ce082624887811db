"""Defect reports: mix by carrier, daily backlog, time to resolution and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent, sum_columns
from kerbside.functions.text import normalize_text
from kerbside.functions.times import seconds_between
from kerbside.kpis.orders import with_defect_flag
from kerbside.operators.joins import join_on
from kerbside.sources.storage import checkpoint

DEFECT_TYPES = ("ndr", "late", "damaged", "lost")


def defect_type() -> Column:
    """Normalise ``defect_type`` to one of ``DEFECT_TYPES``, falling back to ``other``."""
    normalised_type = normalize_text("defect_type")
    return F.when(normalised_type.isin(*DEFECT_TYPES), normalised_type).otherwise(
        "other"
    )


def deduplicate_defects(defects: DataFrame) -> DataFrame:
    """Return one row per order, type and creation time, with the latest ``resolved_at`` on or after ``created_at``."""
    valid_resolved_at = F.when(
        F.col("resolved_at") >= F.col("created_at"), F.col("resolved_at")
    )
    return (
        defects.where(F.col("created_at").isNotNull())
        .groupBy("order_id", defect_type().alias("type"), "created_at")
        .agg(F.max(valid_resolved_at).alias("resolved_at"))
    )


def defect_mix(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Count distinct affected orders per carrier and defect type, with the defect rate and share of the carrier's mix."""
    types_by_order = defects.groupBy("order_id").agg(
        F.sort_array(F.collect_set(defect_type())).alias("types")
    )
    carrier_orders = (
        orders.where(F.col("order_id").isNotNull())
        .select("carrier_id", "order_id")
        .distinct()
    )
    # The window partitions stay small: a carrier has at most one row per combination of the five types.
    combination_counts = (
        join_on(carrier_orders, types_by_order, ["order_id"], "left")
        .groupBy("carrier_id", "types")
        .count()
    )
    carrier_window = Window.partitionBy("carrier_id")
    affected_counts = (
        combination_counts.withColumn(
            "carrier_orders", F.sum("count").over(carrier_window)
        )
        .withColumn("type", F.explode("types"))
        .groupBy("carrier_id", "carrier_orders", "type")
        .agg(F.sum("count").alias("affected_orders"))
    )
    return affected_counts.select(
        "carrier_id",
        "type",
        "affected_orders",
        percent("affected_orders", "carrier_orders").alias("rate_pct"),
        percent("affected_orders", F.sum("affected_orders").over(carrier_window)).alias(
            "share_pct"
        ),
    )


def defect_backlog(defects: DataFrame) -> DataFrame:
    """Count defects opened, resolved and still open per type and day, including days with no activity."""
    events = F.array(
        F.struct(
            F.to_date("created_at").alias("day"),
            F.lit(1).alias("opened"),
            F.lit(0).alias("resolved"),
        ),
        F.struct(
            F.to_date("resolved_at").alias("day"),
            F.lit(0).alias("opened"),
            F.lit(1).alias("resolved"),
        ),
    )
    event_counts = checkpoint(
        deduplicate_defects(defects)
        .select("type", F.inline(events))
        .where(F.col("day").isNotNull())
        .groupBy("type", "day")
        .agg(*sum_columns("opened", "resolved"))
    )
    date_spine = (
        event_counts.agg(
            F.collect_set("type").alias("types"),
            F.sequence(F.min("day"), F.max("day")).alias("days"),
        )
        .select(F.explode("types").alias("type"), "days")
        .select("type", F.explode("days").alias("day"))
    )
    all_days = event_counts.unionByName(date_spine, allowMissingColumns=True)
    daily_counts = all_days.groupBy("type", "day").agg(
        *sum_columns("opened", "resolved")
    )
    running_backlog = F.sum(F.col("opened") - F.col("resolved")).over(
        Window.partitionBy("type").orderBy("day")
    )
    return daily_counts.withColumn("open_at_end", running_backlog)


def compute_resolution_curve(defects: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of defects still open, by type and age in whole days.

    Unresolved defects are right-censored at the latest ``received_at`` in the table.
    """
    observed_until = F.coalesce(
        "resolved_at", defects.agg(F.max("received_at")).scalar()
    )
    age_days = F.greatest(
        F.floor(seconds_between("created_at", "observed_until") / (24 * 3600)), F.lit(0)
    )
    counts_by_age = (
        deduplicate_defects(defects)
        .withColumn("observed_until", observed_until)
        .groupBy("type", age_days.cast("int").alias("age_days"))
        .agg(F.count("*").alias("defects"), F.count("resolved_at").alias("resolved"))
    )
    type_window = Window.partitionBy("type")
    survival_probability = F.product(1 - F.col("resolved") / F.col("at_risk")).over(
        type_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("defects").over(type_window.orderBy(F.desc("age_days")))
        )
        .where(F.col("resolved") > 0)
        .select(
            "type",
            "age_days",
            "at_risk",
            "resolved",
            survival_probability.alias("still_open_share"),
        )
    )


def draw_audit_sample(
    orders: DataFrame, defects: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of orders stratified by station and defect flag, with sampling weights.

    Orders are ranked by a hash of their ids, so the sample is deterministic for the same orders and seed. Spark
    keeps only the top ``per_stratum`` rows of each stratum within each partition before the shuffle.
    """
    order_keys = orders.select("station_id", "order_id").dropna()
    population = with_defect_flag(order_keys, defects).distinct()
    stratum_cols = ["station_id", "defect_flag"]
    sampling_window = Window.partitionBy(*stratum_cols).orderBy(
        F.xxhash64(F.lit(seed), "station_id", "order_id"), "order_id"
    )
    sample = population.withColumn("draw", F.row_number().over(sampling_window)).where(
        F.col("draw") <= per_stratum
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_orders")
    )
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(per_stratum))
    return sample.join(stratum_sizes, stratum_cols).select(
        "station_id",
        "order_id",
        "defect_flag",
        "stratum_orders",
        weight.alias("weight"),
    )
