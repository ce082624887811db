"""Per-group helpers with bounded output size: stratified samples by label and totals by source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName
from kerbside.llm.texts import sanitize_text
from kerbside.operators.joins import lookup_join
from kerbside.sources.storage import checkpoint

MAX_SOURCES = 100_000


def uniform(*columns: ColumnOrName, seed: int = 0) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def balanced_sample(
    df: DataFrame, key_col: str, label_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct (key, label) pairs, balanced across labels as evenly as their sizes allow.

    Pairs containing a null are excluded. ``label_rows`` holds the label's total number of pairs before sampling.
    """
    pairs = df.select(key_col, label_col).dropna().distinct()
    label_counts = checkpoint(
        pairs.groupBy(label_col).agg(F.count("*").alias("label_rows"))
    )
    expected_rank = uniform(key_col) * F.col("label_rows")
    return (
        lookup_join(pairs, label_counts, [label_col])
        .where(expected_rank <= 2 * limit)
        .orderBy(expected_rank, key_col)
        .limit(limit)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the label, ``label_rows`` and ``text`` for a :func:`balanced_sample` of documents, without duplicate rows."""
    sampled_ids = F.broadcast(balanced_sample(labels, "doc_id", label_col, limit))
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .select(label_col, "label_rows", sanitize_text())
    )
    return checkpoint(
        texts.distinct().coalesce(
            2 * documents.sparkSession.sparkContext.defaultParallelism
        )
    )


def source_totals(df: DataFrame, size_col: str) -> dict[str | None, int]:
    """Return the sum of ``size_col`` for each ``source``, sorted by code point with null last.

    Raises:
        ValueError: If there are more than ``MAX_SOURCES`` sources, which is too many to plan a data mixture for.
    """
    totals = dict(df.groupBy("source").agg(F.sum(size_col)).take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources; group them into coarser ones first"
        )
    return {
        source: totals[source]
        for source in sorted(totals, key=lambda source: (source is None, source))
    }
