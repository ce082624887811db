"""Exact set similarity join on a Jaccard threshold, without comparing all pairs.

Uses prefix filtering with length and positional filters (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", WWW 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import join_on, many_to_many_left_join, salted_join
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.operators.skew import SkewedGroups
from kerbside.sources.storage import checkpoint, staged

_SETS_PER_BLOCK = 500
# A set is replicated once per prefix element, so the cost of inlining its bitmap is up to quadratic in its size.
_MAX_INLINE_SET_SIZE = 512
_PAIR_COLUMNS = ("small", "large", "small_size", "large_size")


def find_similar_pairs(
    members: DataFrame, keys: Sequence[str], threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return pairs of sets with the same ``keys``, at least ``min_size`` elements and Jaccard >= ``threshold``.

    ``members`` contains the keys, a ``set_id`` and an integer ``element``; duplicates are ignored. The result
    contains the keys, ``set_a`` < ``set_b``, the intersection size ``shared`` and the ``jaccard`` similarity.
    """
    set_keys = [*keys, "set_id"]
    deduplicated = checkpoint(members.select(*set_keys, "element").distinct())
    set_sizes = (
        deduplicated.groupBy(*set_keys)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    frequencies = deduplicated.groupBy(*keys, "element").agg(
        F.count("*").alias("frequency")
    )
    # An element that occurs in only one set cannot produce a pair; it only counts towards that set's size.
    shared_elements = salted_join(
        deduplicated, frequencies.where(F.col("frequency") > 1), [*keys, "element"]
    )
    skewed_sets = SkewedGroups.find(deduplicated, set_keys)
    shared_elements = checkpoint(
        salted_join(shared_elements, set_sizes, set_keys, crowded=skewed_sets)
    )

    frequency_window = SkewAwareWindow.fit(
        shared_elements, set_keys, [-F.col("frequency"), "element"]
    )
    overlaps = _compute_overlaps_inline(
        shared_elements, keys, threshold, frequency_window, skewed_sets
    ).unionByName(
        _compute_overlaps_by_join(shared_elements, keys, threshold, frequency_window)
    )
    return overlaps.where(_is_similar(threshold)).select(
        *keys,
        F.least("small", "large").alias("set_a"),
        F.greatest("small", "large").alias("set_b"),
        "shared",
        (F.col("shared") / _union_size()).alias("jaccard"),
    )


def _compute_overlaps_inline(
    shared_elements: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    window: SkewAwareWindow,
    skewed_sets: SkewedGroups,
) -> DataFrame:
    """Return similar pairs of sets within the inline size limit, with their intersection size ``shared``.

    Each set's bitmap is carried through the candidate join, so rejected pairs are never shuffled.
    """
    set_keys = [*keys, "set_id"]
    members = shared_elements.where(F.col("size") <= _MAX_INLINE_SET_SIZE)
    word_map = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "words"
    )
    bitmaps = (
        _encode_bitmaps(members.repartition(*set_keys), set_keys)
        .groupBy(*set_keys)
        .agg(word_map)
    )
    ranked = salted_join(
        window.running_sum(members, F.lit(1), "left"),
        bitmaps,
        set_keys,
        crowded=skewed_sets,
    )

    def add_shared_bits(acc: Column, entry: Column) -> Column:
        shared_bits = entry["value"].bitwiseAND(
            F.try_element_at("large_words", entry["key"])
        )
        return acc + F.coalesce(F.bit_count(shared_bits), F.lit(0))

    overlap = F.aggregate(
        F.map_entries("small_words"), F.lit(0).cast("long"), add_shared_bits
    )
    # Wrapping the sum in explode stops Spark from duplicating it in the join condition.
    pairs = _generate_candidate_pairs(ranked, keys, threshold, "words").withColumn(
        "shared", F.explode(F.array(overlap))
    )
    within_overlap_bound = F.col("shared") <= F.least("small_left", "large_left")
    return (
        pairs.where(_is_similar(threshold) & within_overlap_bound)
        .select(*keys, *_PAIR_COLUMNS, "shared")
        .distinct()
    )


def _compute_overlaps_by_join(
    shared_elements: DataFrame,
    keys: Sequence[str],
    threshold: Fraction,
    window: SkewAwareWindow,
) -> DataFrame:
    """Return candidate pairs with a set too large to inline, computing ``shared`` by joining on bitmap words."""
    members = shared_elements.where(
        _meets_threshold(
            F.col("size"), F.lit(_MAX_INLINE_SET_SIZE).cast("long"), threshold
        )
    )
    candidates = _generate_candidate_pairs(
        window.running_sum(members, F.lit(1), "left"), keys, threshold
    )
    candidates = candidates.where(F.col("large_size") > _MAX_INLINE_SET_SIZE).select(
        *keys, *_PAIR_COLUMNS
    )
    candidates = staged(candidates.distinct(), "candidates")
    bitmaps = staged(_encode_bitmaps(members, [*keys, "set_id"]), "bit-words")
    small_bitmaps = bitmaps.withColumnsRenamed(
        {"set_id": "small", "bits": "small_bits"}
    )
    large_bitmaps = bitmaps.withColumnsRenamed(
        {"set_id": "large", "bits": "large_bits"}
    )
    # Skew can come from a set with many bitmap words, or with many candidates on either side of the pair.
    with_small_bitmaps = many_to_many_left_join(
        candidates, small_bitmaps, [*keys, "small"]
    )
    skewed_large_sets = SkewedGroups.find(candidates, [*keys, "large"])
    return (
        salted_join(
            with_small_bitmaps,
            large_bitmaps,
            [*keys, "large", "word"],
            crowded=skewed_large_sets,
        )
        .groupBy(*keys, *_PAIR_COLUMNS)
        .agg(
            F.sum(
                F.bit_count(F.col("small_bits").bitwiseAND(F.col("large_bits")))
            ).alias("shared")
        )
    )


def _generate_candidate_pairs(
    ranked: DataFrame, keys: Sequence[str], threshold: Fraction, *extra_cols: str
) -> DataFrame:
    """Generate candidate pairs by prefix filtering, once per element that could be the pair's rarest shared element.

    All other shared elements are more frequent than that one, so both sets need enough elements remaining (``left``).
    A set's most frequent elements, such as a yard that every route starts from, never generate candidates.
    """
    remaining, size = F.col("left"), F.col("size")

    def build_join_side(side: str, in_prefix: Column, block: Column) -> DataFrame:
        side_cols = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("size", "left", *extra_cols)
        )
        join_keys = [*keys, "element", block.alias("block")]
        return ranked.where(in_prefix).select(
            *join_keys, F.col("set_id").alias(side), *side_cols
        )

    # Even prefix elements can occur in many sets, so split each element's sets into blocks for separate tasks.
    num_blocks = F.ceil(F.col("frequency") / _SETS_PER_BLOCK)
    large = build_join_side(
        "large",
        _meets_threshold(remaining, size, threshold),
        F.pmod(F.xxhash64("set_id"), num_blocks),
    )
    small = build_join_side(
        "small",
        _meets_threshold(remaining, 2 * size - remaining, threshold),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)),
    )
    max_overlap = F.least("small_left", "large_left")
    min_union_size = F.col("small_size") + F.col("large_size") - max_overlap
    return (
        join_on(large, small, [*keys, "element", "block"])
        .where(_meets_threshold(max_overlap, min_union_size, threshold))
        .where(F.struct("small_size", "small") < F.struct("large_size", "large"))
    )


def _encode_bitmaps(members: DataFrame, set_keys: Sequence[str]) -> DataFrame:
    """Encode each set as a bitmap with one row per 64-bit word, so adjacent elements are compared in one operation."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("element", F.lit(64)).cast("int")
    )
    return members.groupBy(*set_keys, F.shiftright("element", 6).alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def _union_size() -> Column:
    return F.col("small_size") + F.col("large_size") - F.col("shared")


def _is_similar(threshold: Fraction) -> Column:
    return _meets_threshold(F.col("shared"), _union_size(), threshold)


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator
