"""Near-duplicate vector detection using binary quantization with random rotation (RaBitQ; Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to its sign bits. The code is stored with a correction
factor, the inner product of the code and its own vector. The inner product of a code with another rotated
vector, divided by that factor, is an unbiased estimate of their cosine similarity with a known error bound.
Only pairs whose upper bound reaches the threshold are rescored from the full vectors, in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components, find_component_roots
from kerbside.llm.groups import balanced_sample
from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import WorkerSingleton, struct_array
from kerbside.operators.joins import lookup_join, salted_join
from kerbside.sources.storage import checkpoint

_CELL_KEY = ["label", "dimensions", "cell"]
_CODE_WORD_BITS = 64
_MAX_ELEMENTS_PER_BATCH = 2**21
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CosineSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        threshold: The minimum cosine similarity for two vectors to match.
        confidence: The width of the error bound in standard deviations. At 6, a pair exactly at the
            threshold has a false negative rate of one in a billion.
        tile_rows: The approximate number of vectors per cell when partitioning a label, and per side of
            each tile that a task compares.
        max_centres: The maximum number of vectors sampled as cell centroids.
    """

    threshold: float = 0.93
    confidence: float = 6.0
    tile_rows: int = 1_500
    max_centres: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.confidence < 0
            or min(self.tile_rows, self.max_centres) < 1
        ):
            raise ValueError(f"Unusable settings: {self}")


def near_duplicate_vectors(
    embeddings: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Cluster the vectors in ``embeddings`` (vec_id, embedding, label) that share a label and meet the threshold.

    A vector never matches if it is null or zero, contains a null or non-finite value, or has no label or id.
    Vectors of different dimensions are not compared. Rows with the same id, including null, are
    deduplicated by keeping the row with the smallest hash. Other columns are ignored.

    Exact duplicates are collapsed first. Large labels are partitioned into overlapping cells so that no
    matching pair is missed, and large cells are split into tiles. Each tile returns match counts and a
    spanning forest rather than all matching pairs.

    Returns:
        One row per vec_id with ``n_links``, the number of other vectors it matches directly;
        ``component_id``, the smallest id in its connected component; and ``kept``, whether it has that id.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull()
    )
    point = F.when(
        is_valid & F.col("vec_id").isNotNull(), F.struct("label", "embedding")
    )
    df = embeddings.select(F.col("vec_id").cast("long"), point.alias("point"))
    df = checkpoint(
        df.groupBy("vec_id").agg(F.min_by("point", F.xxhash64("point")).alias("point"))
    )
    points = checkpoint(
        df.dropna()
        .groupBy("point")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    matches = checkpoint(
        _find_similar_vectors(points.select("node", "copies", "point.*"), settings)
    )
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    points = points.join(match_counts, "node", "left").join(
        connected_components(matches.select("node", "root")), "node", "left"
    )
    component = F.coalesce("component", "node", "vec_id")
    return salted_join(df, points, ["point"], "left").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


class BinaryQuantizer:
    """Quantizes vectors and estimates cosine similarity and its error, with one random rotation per dimensionality."""

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors into a space padded to a whole number of code words."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            num_bits = math.ceil(dimensions / _CODE_WORD_BITS) * _CODE_WORD_BITS
            q, r = np.linalg.qr(
                np.random.RandomState(self._seed).normal(size=(num_bits, dimensions))
            )
            self._rotations[dimensions] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dimensions]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and correction factor of each unit vector."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(rotated.shape[1])

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between quantized vectors (rows) and unit vectors (columns)."""
        signs = np.unpackbits(codes, axis=1) * 2.0 - 1
        corrected = signs / (factors[:, None] * math.sqrt(signs.shape[1]))
        return (
            corrected.astype(np.float32)
            @ self.rotate(unit_vectors).astype(np.float32).T
        )

    @staticmethod
    def deviation(codes: np.ndarray, factors: np.ndarray, cosine: float) -> np.ndarray:
        """Return the standard deviation of each code's estimate at ``cosine``. It is smaller at higher similarities."""
        return np.sqrt(
            np.maximum(1 / factors**2 - 1, 0)
            * (1 - cosine**2)
            / (8 * codes.shape[1] - 1)
        )


def _find_similar_vectors(points: DataFrame, settings: CosineSettings) -> DataFrame:
    """Return each tile's matched points: ``node``, its match count ``links`` and its spanning tree ``root``."""
    spark = points.sparkSession
    points = points.withColumn("dimensions", F.size("embedding"))
    quantizer = WorkerSingleton(spark, BinaryQuantizer, settings.seed)
    centroids = spark.sparkContext.broadcast(_sample_centroids(points, settings))

    @F.arrow_udf("code binary, factor double, home int, visits array<int>")
    def index_udf(vectors: pa.Array, num_cells: pa.Array) -> pa.Array:
        batch_indices = list(_batch_by_dimension(vectors, settings.max_centres))
        entries = [
            _index_vectors(
                _normalize_vectors(vectors.take(idx)),
                num_cells.to_numpy()[idx],
                quantizer.get(),
                centroids.value,
                settings,
            )
            for idx in batch_indices
        ]
        return pa.concat_arrays(entries).take(np.argsort(np.concatenate(batch_indices)))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("node"), quantizer.get(), settings)

    label_counts = checkpoint(
        points.groupBy("label", "dimensions").count().where(F.col("count") > 1)
    )
    entry = index_udf("embedding", F.ceil(F.col("count") / settings.tile_rows)).alias(
        "entry"
    )
    indexed = lookup_join(points, label_counts, ["label", "dimensions"]).select(
        *points.columns, entry
    )
    tiles = _build_tiles(
        checkpoint(indexed.select(*points.columns, "entry.*")), settings
    )
    return tiles.groupBy(*_CELL_KEY, "low", "high").applyInArrow(
        compare_tile, "node long, links long, root long"
    )


def _sample_centroids(
    points: DataFrame, settings: CosineSettings
) -> dict[int, np.ndarray]:
    """Sample unit vectors to use as centroids, keyed by dimensionality and in random order."""
    sampled_ids = F.broadcast(
        balanced_sample(points, "node", "dimensions", settings.max_centres).select(
            "node"
        )
    )
    sample = (
        points.join(sampled_ids, "node")
        .select(F.xxhash64("node").alias("order"), "embedding")
        .toArrow()
    )
    vectors = sample.sort_by("order")["embedding"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    return {
        length: _normalize_vectors(vectors.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    }


def _batch_by_dimension(vectors: pa.Array, max_centroids: int) -> Iterator[np.ndarray]:
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.array_split(
            indices,
            min(
                len(indices),
                1 + len(indices) * max_centroids // _MAX_ELEMENTS_PER_BATCH,
            ),
        )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _index_vectors(
    unit_vectors: np.ndarray,
    num_cells: np.ndarray,
    quantizer: BinaryQuantizer,
    centroids: Mapping[int, np.ndarray],
    settings: CosineSettings,
) -> pa.Array:
    """Quantize each vector and assign its primary cell (``home``) and replica cells (``visits``).

    The primary cell is that of the nearest of the first ``num_cells`` centroids. If two matching vectors
    have different primary cells, one of them is within half the match distance of the hyperplane bisecting
    those centroids. Each vector is therefore replicated to every cell whose hyperplane is that close.
    """
    dimensions = unit_vectors.shape[1]
    centroids = centroids.get(dimensions, np.eye(1, dimensions))[: num_cells.max()]
    similarities = np.where(
        np.arange(len(centroids)) < num_cells[:, None],
        unit_vectors @ centroids.T,
        -np.inf,
    )
    primary_cell = similarities.argmax(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids[primary_cell] @ centroids.T, 0)
    )
    margin = (
        math.sqrt(2 - 2 * settings.threshold) / 2 * centroid_distances
        + _ROUNDING_TOLERANCE
    )
    is_replica = similarities.max(axis=1, keepdims=True) - similarities <= margin
    is_replica[np.arange(len(unit_vectors)), primary_cell] = False

    codes, factors = quantizer.encode(unit_vectors)
    return struct_array(
        code=RaggedArray.of(
            codes.ravel(), np.full(len(unit_vectors), codes.shape[1])
        ).to_bytes(),
        factor=factors,
        home=primary_cell.astype(np.int32),
        visits=RaggedArray.of(
            np.nonzero(is_replica)[1].astype(np.int32), is_replica.sum(axis=1)
        ).to_lists(),
    )


def _build_tiles(indexed: DataFrame, settings: CosineSettings) -> DataFrame:
    """Hash-partition each cell into primary blocks, then replica blocks, and pair every block with every primary block."""
    df = indexed.withColumn("cell", F.explode(F.array_append("visits", F.col("home"))))
    is_primary = F.col("cell") == F.col("home")
    block_counts = df.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if(is_primary) / settings.tile_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_primary) / settings.tile_rows).alias("visitor_blocks"),
    )
    primary_blocks = F.col("resident_blocks")
    replica_blocks = F.col("visitor_blocks")
    node_hash = F.xxhash64("node", F.lit(1))
    block = F.when(is_primary, F.pmod(node_hash, primary_blocks)).otherwise(
        primary_blocks + F.pmod(node_hash, replica_blocks)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_primary, primary_blocks + replica_blocks).otherwise(
                primary_blocks
            )
            - 1,
        )
    )
    df = lookup_join(df, checkpoint(block_counts.where(primary_blocks > 0)), _CELL_KEY)
    df = df.select(
        *indexed.columns, "cell", block.alias("block"), paired_block.alias("partner")
    )
    return df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _compare_tile(
    tile: pa.Table, quantizer: BinaryQuantizer, settings: CosineSettings
) -> pa.Table:
    """Match the primary vectors in the tile's low block against the vectors in its high block."""
    nodes, copies, block, primary_cell, factors = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "home", "factor")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    codes = RaggedArray.of_bytes(tile["code"].combine_chunks()).values.reshape(
        len(tile), -1
    )[left]

    error_bound = (
        settings.confidence
        * quantizer.deviation(codes, factors[left], settings.threshold)
        + _ROUNDING_TOLERANCE
    )
    estimates = quantizer.estimate(codes, factors[left], unit_vectors[right])
    rows, columns = np.nonzero(estimates >= settings.threshold - error_bound[:, None])
    src, dst = left[rows], right[columns]

    # Two vectors replicated to each other's cells are compared twice, so count the pair only in the lower cell.
    replica_cells = tile["visits"].combine_chunks()
    replica_cells = RaggedArray(
        replica_cells.values.to_numpy(), replica_cells.offsets.to_numpy()
    )
    in_lower_cell = np.zeros(
        (len(tile), max(primary_cell.max(), replica_cells.values.max(initial=0)) + 1),
        bool,
    )
    in_lower_cell[replica_cells.rows, replica_cells.values] = (
        replica_cells.values < cell
    )
    is_canonical_pair = (
        src < dst if low == high else ~in_lower_cell[src, primary_cell[dst]]
    )
    src, dst = src[is_canonical_pair], dst[is_canonical_pair]

    chunks = np.array_split(
        np.arange(len(src)),
        1 + len(src) * unit_vectors.shape[1] // _MAX_ELEMENTS_PER_BATCH,
    )
    cosines = np.concatenate(
        [
            np.einsum("ij,ij->i", unit_vectors[src[chunk]], unit_vectors[dst[chunk]])
            for chunk in chunks
        ]
    )
    src, dst = src[cosines >= settings.threshold], dst[cosines >= settings.threshold]

    match_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[find_component_roots(src, dst, len(tile))]
    return pa.table(
        {"node": nodes, "links": match_counts.astype(np.int64), "root": roots}
    ).filter(match_counts > 0)
