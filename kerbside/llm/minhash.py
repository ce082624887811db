"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each text gets a small set of half
keys, each built from a few minhashes, and every pair of half keys forms the key of one table. By default,
190 tables with 8 minhashes per key need only 80 minhashes instead of 1,520. Texts that share a key are
candidate pairs, and a pair counts as a match only after verification against the full shingle sets.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import (
    Words,
    split_batches,
    apply_text_udf,
    mix_hash64,
    struct_array,
    sanitize_text,
)
from kerbside.operators.joins import lookup_join, salted_join
from kerbside.operators.skew import SkewedGroups
from kerbside.sources.storage import checkpoint

_PARITY_WORDS = 16
_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, halves array<long>, parity array<long>"
)


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle. Only A-Z is lowercased before shingling.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        half_keys: Number of half keys per text. Each pair of them forms one table key.
        hashes_per_half: Number of minhashes per half key.
        tile_rows: Approximate number of rows per side of the tiles used to compare large buckets.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 20
    hashes_per_half: int = 4
    tile_rows: int = 1_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.half_keys < 2
            or min(self.shingle_words, self.hashes_per_half) < 1
        ):
            raise ValueError(f"Unusable settings: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity shares no table key (a false negative).

        With the default settings, this is 4e-4 at 0.8, 9e-6 at 0.85 and 2e-8 at 0.9.
        """
        match_prob = similarity**self.hashes_per_half
        n_halves = self.half_keys
        return (1 - match_prob) ** n_halves + n_halves * match_prob * (
            1 - match_prob
        ) ** (n_halves - 1)


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``kept`` for each doc_id.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words never
    match. Rows with the same id are deduplicated, keeping the text with the smallest hash. Texts with a null
    id never match, have a null component and are kept. Other columns are ignored.

    To avoid an all-pairs comparison within each group, identical shingle sets are deduplicated first. Each
    set is then verified against one pivot, which connects clusters of near duplicates in linear time.
    Finally, all candidate pairs that are still in different components are checked.
    """
    texts = documents.select(F.col("doc_id").cast("long"), _text_hash(), "text")
    sketch = apply_text_udf(
        lambda batch: _compute_sketches(batch, settings), _SKETCH_SCHEMA
    ).alias("sketch")
    df = texts.select("doc_id", "version", sketch).select(
        "doc_id", "version", "sketch.*"
    )
    sketches = checkpoint(
        _first_row_per_key(
            df, "version", "doc_id", F.when(F.col("doc_id").isNull(), F.col("version"))
        )
    )

    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sketches = checkpoint(
        _first_row_per_key(sketches.where(is_matchable), "doc_id", "fingerprint")
    )
    members = checkpoint(_bucket_members(unique_sketches))
    candidate_sketches = checkpoint(
        unique_sketches.join(members.select("doc_id").distinct(), "doc_id").drop(
            "fingerprint"
        )
    )
    texts = lookup_join(
        texts,
        candidate_sketches.select("doc_id", "version"),
        ["doc_id", "version"],
        "semi",
    )
    texts = checkpoint(texts.select("doc_id", sanitize_text()).distinct())

    components = connected_components(
        _verify_pairs(_pivot_candidates(members), texts, settings)
    )
    remaining_pairs = checkpoint(
        _remaining_candidates(members, components, candidate_sketches, settings)
    )
    components = connected_components(
        components.union(_verify_pairs(remaining_pairs, texts, settings))
    )

    fingerprint_components = _with_component(
        unique_sketches.select("doc_id", "fingerprint"), components
    ).drop("doc_id")
    df = sketches.select(
        "doc_id",
        "n_shingles",
        F.when(is_matchable, F.col("fingerprint")).alias("fingerprint"),
    )
    component = F.coalesce("component", "doc_id")
    return salted_join(df, fingerprint_components, ["fingerprint"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row, with all input columns, for each document that :func:`find_near_duplicates` keeps."""
    dropped_ids = checkpoint(
        find_near_duplicates(documents, settings).where(~F.col("kept")).select("doc_id")
    )
    df = documents.select(
        F.col("doc_id").cast("long"), _text_hash(), F.struct("*").alias("row")
    )
    df = lookup_join(df, dropped_ids, ["doc_id"], "anti")
    # Only rows with duplicate ids are shuffled for deduplication.
    duplicate_ids = checkpoint(
        df.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.count():
        return df.select("row.*")
    doc_window = Window.partitionBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("version"))
    )
    row_number = F.row_number().over(
        doc_window.orderBy("version", F.xxhash64(F.to_json("row")))
    )
    deduplicated = (
        lookup_join(df, duplicate_ids, ["doc_id"], "semi")
        .withColumn("place", row_number)
        .where(F.col("place") == 1)
    )
    return (
        lookup_join(df, duplicate_ids, ["doc_id"], "anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("version")


def _first_row_per_key(df: DataFrame, order_by: str, *keys: Column | str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*df.columns), order_by).alias("row"))
        .select("row.*")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    words = Words.of(texts)
    return (
        Words(words.codes, pc.ascii_lower(words.distinct))
        .shingles(shingle_words)
        .distinct()[0]
    )


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    """Compute each text's shingle count, 128-bit fingerprint, sorted half keys and 1,024-bit parity sketch."""
    shingle_sets = _shingle_sets(texts, settings.shingle_words)
    hashes32 = shingle_sets.values.astype(np.uint32)
    rng = np.random.RandomState(settings.seed)
    half_keys = np.zeros((len(shingle_sets), settings.half_keys), np.int64)
    for half_idx in range(settings.half_keys):
        key = np.full(len(shingle_sets), half_idx << 32, np.uint64)
        for mask, multiplier in rng.randint(
            2**32, size=(settings.hashes_per_half, 2), dtype=np.uint32
        ):
            key = mix_hash64(
                key
                + RaggedArray(
                    (hashes32 ^ mask) * (multiplier | np.uint32(1)),
                    shingle_sets.offsets,
                ).reduce(np.minimum)
            )
        half_keys[:, half_idx] = key.view(np.int64)

    n_bits = 64 * _PARITY_WORDS
    bit_counts = np.zeros(len(shingle_sets) * n_bits, np.uint8)
    np.add.at(bit_counts, shingle_sets.rows * n_bits + hashes32 % n_bits, np.uint8(1))
    return struct_array(
        n_shingles=shingle_sets.lengths,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        halves=RaggedArray.of(
            np.sort(half_keys).ravel(), np.full(len(shingle_sets), settings.half_keys)
        ).to_lists(),
        parity=RaggedArray.of(
            np.packbits(bit_counts & 1).view(np.int64),
            np.full(len(shingle_sets), _PARITY_WORDS),
        ).to_lists(),
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``pivot`` for every LSH bucket with more than one member.

    A table key can collide only if both of its halves do, so half keys that occur once are filtered out
    before pairing. The pivot is the bucket's most central member: the more frequent a document's half keys
    are, the more central it is among its near duplicates.
    """
    half_keys = sketches.select("doc_id", F.explode("halves").alias("half"))
    shared_halves = half_keys.groupBy("half").count().where(F.col("count") > 1)
    centrality = F.sum("count") * 2**20 + F.pmod(F.xxhash64("doc_id"), F.lit(2**20))
    halves_by_doc = salted_join(half_keys, shared_halves, ["half"]).groupBy("doc_id")
    halves_by_doc = halves_by_doc.agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        centrality.alias("centrality"),
    )
    bucket_keys = (
        checkpoint(halves_by_doc.where(F.size("halves") >= 2))
        .select("*", F.posexplode("halves").alias("place", "first"))
        .select(
            "*",
            F.explode(F.slice("halves", F.col("place") + 2, F.size("halves"))).alias(
                "second"
            ),
        )
        .select(F.xxhash64("first", "second").alias("bucket"), "doc_id", "centrality")
    )
    pivots = bucket_keys.groupBy("bucket").agg(
        F.when(F.count("*") > 1, F.max_by("doc_id", "centrality")).alias("pivot")
    )
    return salted_join(bucket_keys.drop("centrality"), pivots.dropna(), ["bucket"])


def _pivot_candidates(members: DataFrame) -> DataFrame:
    """Pair each document with the pivot it collides with in the most tables."""
    collision_counts = (
        members.where(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id", "pivot")
        .count()
    )
    return checkpoint(
        collision_counts.groupBy("doc_id").agg(
            F.max_by("pivot", "count").alias("other_id")
        )
    )


def _remaining_candidates(
    members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return the distinct pairs that share a bucket, are in different components and pass the sketch filter.

    A differing parity bit implies a shingle that is in only one of the two sets, so the Hamming distance
    between parity sketches is a guaranteed lower bound on the size of the symmetric difference.
    """
    members = _with_component(members.drop("pivot"), components)
    buckets = members.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil(F.sum("count") / settings.tile_rows).alias("columns"),
        F.ceil((F.sum("count") - F.max("count")) / settings.tile_rows).alias("rows"),
    )
    members = checkpoint(
        lookup_join(members, checkpoint(buckets.where(F.col("rows") > 0)), ["bucket"])
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        df = df.join(sketches.drop("version"), "doc_id").withColumn(
            hash_axis, F.pmod(F.xxhash64("doc_id"), F.col(hash_axis))
        )
        return df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    left = assign_tiles(
        members.where(F.col("component") != F.col("largest")), "rows", "columns"
    )
    right = assign_tiles(members.drop("largest"), "columns", "rows")
    join_keys = ["bucket", "rows", "columns"]
    right = right.select(
        *join_keys,
        *(
            F.col(name).alias(f"other_{name}")
            for name in right.columns
            if name not in join_keys
        ),
    )

    is_cross_component = (F.col("other_component") == F.col("largest")) | (
        F.col("component") < F.col("other_component")
    )
    bit_diffs = (
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    size = F.col("n_shingles")
    other_size = F.col("other_n_shingles")
    min_diff_size = F.greatest(
        reduce(operator.add, bit_diffs), F.abs(size - other_size)
    )
    may_match = _is_similar(size + other_size, min_diff_size, settings)
    shared_halves = F.array_intersect("halves", "other_halves")
    is_first_shared_bucket = F.xxhash64(
        F.get(shared_halves, 0), F.get(shared_halves, 1)
    ) == F.col("bucket")
    pairs = left.join(right, join_keys).where(
        F.when(is_cross_component & may_match, is_first_shared_bucket)
    )
    return pairs.select("doc_id", F.col("other_doc_id").alias("other_id"))


def _is_similar(
    total_size: Column, diff_size: Column, settings: MinHashSettings
) -> Column:
    """Test the Jaccard threshold in integer arithmetic, given two sets' total size and symmetric difference size."""
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    return threshold.denominator * (total_size - diff_size) >= threshold.numerator * (
        total_size + diff_size
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs (doc_id, other_id) whose full shingle sets meet the Jaccard threshold."""

    def compare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", "other_text"):
            encoded = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            shingle_sets, pair_indices = _shingle_sets(
                encoded.dictionary, settings.shingle_words
            ), encoded.indices.to_numpy().reshape(2, -1)
            shingles = list(shingle_sets)
            diff_sizes = [
                len(np.setxor1d(shingles[a], shingles[b], assume_unique=True))
                for a, b in pair_indices.T.tolist()
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["other_id"],
                    shingle_sets.lengths[pair_indices].sum(axis=0),
                    np.array(diff_sizes, np.int64),
                ],
                ["doc_id", "other_id", "total", "differing"],
            )

    skewed_groups = [SkewedGroups.find(pairs, [key]) for key in ("doc_id", "other_id")]
    pairs = salted_join(pairs, texts, ["doc_id"], crowded=skewed_groups[0])
    pairs = salted_join(
        pairs,
        texts.toDF("other_id", "other_text"),
        ["other_id"],
        crowded=skewed_groups[1],
    )
    compared = pairs.mapInArrow(
        compare_shingles, "doc_id long, other_id long, total long, differing long"
    )
    return compared.where(
        _is_similar(F.col("total"), F.col("differing"), settings)
    ).select("doc_id", "other_id")
