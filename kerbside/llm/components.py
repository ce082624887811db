"""Connected components of a graph of integer ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import lookup_join
from kerbside.operators.skew import estimate_partitions
from kerbside.sources.storage import checkpoint, staged

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, the smallest id in its connected component.

    The smallest node of each component is omitted from the result.

    Each iteration contracts the edges within a partition into stars, then rewires edge endpoints to their
    smallest neighbors, until only disjoint stars remain. The edge count never grows, the iteration count
    is logarithmic in the component size, and no component has to fit in a single task.
    """
    edges = staged(edges.toDF("node", "component"), "links")
    num_partitions = estimate_partitions(edges)
    while True:
        edges = (
            edges.where(F.col("node") != F.col("component"))
            .distinct()
            .coalesce(num_partitions)
        )
        edges = staged(
            edges.mapInArrow(_contract_to_local_stars, "node long, component long"),
            "links",
        )
        unconverged = checkpoint(_find_unconverged_nodes(edges))
        if not unconverged.count():
            return edges.distinct()
        edges = lookup_join(
            edges, unconverged.toDF("node", "node_to"), ["node"], "left"
        )
        edges = lookup_join(
            edges, unconverged.toDF("component", "component_to"), ["component"], "left"
        )
        edges = edges.select(
            F.when(F.col("node_to") < F.col("component"), F.col("node_to"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.coalesce("component_to", "component").alias("component"),
        )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` via edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_local_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        ids, endpoints = np.unique(
            [col.to_numpy() for col in pa.Table.from_batches(chunk).columns],
            return_inverse=True,
        )
        root_ids = ids[find_component_roots(*endpoints.reshape(2, -1), len(ids))]
        yield pa.record_batch({"node": ids, "component": root_ids}).filter(
            ids != root_ids
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the center nor a leaf of a star, each with its smallest neighbor."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", "component", "component", F.lit(None)).alias(
            "node", "smaller"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("smaller").alias("smallest"),
        (
            (F.max("smaller") > F.min("smaller")) | F.bool_or(F.col("smaller").isNull())
        ).alias("has_others"),
    )
    return nodes.where(F.col("smallest").isNotNull() & F.col("has_others")).drop(
        "has_others"
    )
