"""Connected components of grid cells, for components of any diameter."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import cell_id
from kerbside.operators.joins import join_on
from kerbside.sources.storage import checkpoint

# Half of the eight neighbours, so that each undirected edge is generated only once.
_FORWARD_NEIGHBOUR_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]
# Makes cell coordinates positive. Alternating bits keep the equator and prime meridian off large tile boundaries.
_GRID_OFFSET = 0xAAAAAAAA


def label_components(
    cells: DataFrame, first_tile_bits: int = 10, bits_per_level: int = 3
) -> DataFrame:
    """Label distinct cells (``cell_y``, ``cell_x``) with ``component``, the minimum cell id in their component.

    Cells are adjacent to their eight neighbours. Edges within each square tile are merged in one task, then
    edges between tiles are merged within progressively larger tiles. Task size is bounded by tile size rather
    than component size, and the number of iterations by grid size rather than component diameter.
    """
    labels = cells.select("cell_y", "cell_x", cell_id().alias("component"))
    edges = checkpoint(_build_edges(labels))
    tile_bits = first_tile_bits
    while not edges.isEmpty():
        tile_a, tile_b = (
            [F.shiftright(f"{axis}{endpoint}", tile_bits) for axis in "yx"]
            for endpoint in "ab"
        )
        is_same_tile = (tile_a[0] == tile_b[0]) & (tile_a[1] == tile_b[1])
        intra_tile_edges = (
            edges.where(is_same_tile).repartition(*tile_a).select("a", "b")
        )
        label_mapping = checkpoint(
            intra_tile_edges.mapInArrow(_union_find, "old long, new long")
        )
        labels = _relabel(labels, "component", label_mapping)
        cross_tile_edges = _relabel(
            _relabel(edges.where(~is_same_tile), "a", label_mapping), "b", label_mapping
        )
        edges = checkpoint(cross_tile_edges.where(F.col("a") != F.col("b")))
        tile_bits += bits_per_level
    return labels


def _build_edges(labels: DataFrame) -> DataFrame:
    """Return edges between adjacent cells: labels ``a`` and ``b``, at ``ya``, ``xa`` and ``yb``, ``xb``."""
    y = F.col("cell_y").cast("long")
    x = F.col("cell_x").cast("long")
    next_y = y + F.col("step")[0]
    next_x = x + F.col("step")[1]
    candidates = labels.withColumn(
        "step", F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS))
    ).select(
        F.col("component").alias("a"),
        cell_id(next_y, next_x).alias("b"),
        *(
            (coord + _GRID_OFFSET).alias(name)
            for name, coord in {"ya": y, "xa": x, "yb": next_y, "xb": next_x}.items()
        ),
    )
    return candidates.join(labels.select(F.col("component").alias("b")), "b", "semi")


def _relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
    joined = join_on(
        df, label_mapping.withColumnRenamed("old", label_col), [label_col], "left"
    )
    return joined.withColumn(label_col, F.coalesce("new", label_col)).drop("new")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges of complete tiles, mapping each non-root label to its component's minimum label."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        path = []
        while label in parents:
            path.append(label)
            label = parents[label]
        parents.update(dict.fromkeys(path, label))
        return label

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((find_root(a), find_root(b)))
            if low != high:
                parents[high] = low
    merged_labels = list(parents)
    if merged_labels:
        yield pa.record_batch(
            {"old": merged_labels, "new": [find_root(label) for label in merged_labels]}
        )
