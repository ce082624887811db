"""Mix data sources to target weights using Pareto order sampling.

Each source is first replicated in full as many times as fits in its target. The remainder is sampled with
unequal inclusion probabilities ``p``, proportional to document importance and capped at 1. Each document
gets a uniform random value ``u`` and is ranked by the odds ratio ``(u / (1 - u)) / (p / (1 - p))``, so
documents with ``p = 1`` rank first. The sample has a fixed size in words: it is the prefix of the ranking
whose word count is closest to the remainder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.groups import source_totals, uniform
from kerbside.llm.texts import WORD_PATTERN
from kerbside.operators.joins import join_on
from kerbside.sources.storage import checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_COPIES = 3

# Importance is quantised into bins 4% apart, so a source's probabilities can be computed from a small histogram.
_BINS_PER_DOUBLING = 16
_MAX_DOUBLINGS = 20


class Mixture:
    """A weighted mix of sources that assigns a copy count to each of ``documents`` (doc_id, text, source).

    Sizes are word counts, and a null text has size 0. A null source is treated as a regular source. Each
    source's sampled word count is within half a document of its target. The random draw depends only on the
    seed and a row's id and size, so results are deterministic regardless of partitioning, and duplicate rows
    are sampled together.

    Args:
        weights: A mapping from source to weight, where missing sources get 0, or a function that builds one
            from the list of all sources (in code point order, null last).
        share: Size of the mix as a multiple of the total input size.
        max_copies: Maximum number of copies per document, which also caps each source at this multiple of its size.
        importance: Sampling weight, proportional to a document's probability of an extra copy. Defaults to the
            log of its size, which favours longer documents over stubs. Null and 0 are treated as near zero.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_copies: int = MAX_COPIES,
        importance: Column | None = None,
        seed: int = 0,
    ) -> None:
        self._rows = _with_sampling_columns(documents, importance, seed)
        self._measures = checkpoint(self._rows.drop("row"))
        sizes = source_totals(self._measures, "size")
        weights = weights(list(sizes)) if callable(weights) else weights
        targets = source_targets(
            sizes, weights, share * sum(sizes.values()), max_copies
        )
        sources = documents.sparkSession.createDataFrame(
            [
                (name, size, targets[name], *divmod(targets[name], size or 1))
                for name, size in sizes.items()
            ],
            "source string, source_size long, target double, whole_copies double, remainder double",
        )
        sources = checkpoint(_with_scale_factors(sources, self._measures))
        self._sources = checkpoint(
            _with_cutoffs(sources, self._measures, max(sizes.values(), default=0))
        )

    def allocation(self) -> DataFrame:
        """Return the sampling allocation for each input row.

        The columns are doc_id, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled),
        source, ``copies`` and ``probability`` (of one extra copy beyond the source's whole copies).
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        probability = _inclusion_probability().alias("probability")
        df = self._with_copies(self._measures)
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "copies",
            probability,
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: one row per copy with all input columns, shuffled to spread out the copies."""
        copy_index = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
        replicated = (
            self._with_copies(self._rows)
            .where(F.col("copies") > 0)
            .select("row", "draw", copy_index)
        )
        with_shuffle_key = replicated.select(
            "row", F.xxhash64("draw", "copy").alias("place")
        )
        return (
            with_shuffle_key.repartition("place")
            .sortWithinPartitions("place")
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(_sampling_rank() < F.col("cutoff"), F.lit(False))
        copies = F.col("whole_copies").cast("long") + is_sampled.cast("long")
        return _join_on_source(df, self._sources).withColumn("copies", copies)


def source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int = MAX_COPIES,
) -> dict[Source, float]:
    """Allocate ``total`` across sources by weight.

    Each target is capped at ``max_copies`` times the source size, and the excess goes to the other sources.
    """
    if not all(
        0 <= value < math.inf for value in (total, max_copies, *weights.values())
    ):
        raise ValueError(
            "Weights, the size of the mix and the most copies must be finite and not negative"
        )
    weighted_sources = sorted(
        (name for name in sizes if weights.get(name)),
        key=lambda name: sizes[name] / weights[name],
    )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = math.fsum(weights[name] for name in weighted_sources)
    for name in weighted_sources:
        targets[name] = min(
            float(max_copies * sizes[name]),
            total * min(1, weights[name] / remaining_weight),
        )
        total, remaining_weight = total - targets[name], max(
            remaining_weight - weights[name], math.ulp(0)
        )
    return targets


def _with_sampling_columns(
    documents: DataFrame, importance: Column | None, seed: int
) -> DataFrame:
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    raw_importance = F.lit(None) if importance is None else importance
    source = F.col("source").cast("string")
    df = documents.select(
        "doc_id",
        source,
        size,
        raw_importance.cast("double").alias("given"),
        F.struct("*").alias("row"),
    )
    log_importance = F.log2(
        F.log2(F.col("size") + 1)
        if importance is None
        else F.nanvl("given", F.lit(0.0))
    )
    log_importance = F.least(
        F.greatest(log_importance, F.lit(-_MAX_DOUBLINGS)), F.lit(_MAX_DOUBLINGS)
    )
    binned_importance = F.pow(
        2.0, F.rint(log_importance * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
    )
    return df.withColumns(
        {"importance": binned_importance, "draw": uniform("doc_id", "size", seed=seed)}
    ).drop("given")


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join a table with at most one row per source. :func:`source_totals` has checked the source count."""
    return join_on(df, F.broadcast(sources), ["source"], how)


def _inclusion_probability() -> Column:
    return F.least(F.lit(1.0), F.col("level") * F.col("importance"))


def _sampling_rank() -> Column:
    """Return the odds ratio ``q`` as ``q / (1 + q)``, which preserves its order and lies between 0 and 1."""
    draw = F.col("draw")
    probability = _inclusion_probability()
    return (
        draw * (1 - probability) / (draw * (1 - probability) + (1 - draw) * probability)
    )


def _with_scale_factors(sources: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add the scale factor ``level`` at which the expected sample size equals the remainder.

    Inclusion probabilities are ``min(1, level * importance)``. Fixing the top k importance bins at probability 1
    gives a lower bound on the level for any k. The bound is exact for the correct k, so take the maximum.
    """
    histogram = doc_stats.groupBy("source", "importance").agg(
        F.sum("size").alias("words")
    )
    importance_window = Window.partitionBy("source").orderBy("importance")
    capped_words = F.col("source_size") - F.sum("words").over(importance_window)
    scale_factor = F.try_divide(
        F.col("remainder") - capped_words,
        F.sum(F.col("words") * F.col("importance")).over(importance_window),
    )
    candidates = _join_on_source(histogram, sources).withColumn("level", scale_factor)
    return candidates.groupBy(*sources.columns).agg(
        F.greatest(F.max("level"), F.lit(0.0)).alias("level")
    )


def _with_cutoffs(
    sources: DataFrame, doc_stats: DataFrame, max_source_size: int
) -> DataFrame:
    """Add each source's ``cutoff``. Documents that rank below it are sampled.

    To avoid sorting a whole source, word counts are aggregated into rank bands, and only the band where the
    cumulative count reaches the remainder is sorted. The number of bands does not affect the result.
    """
    n_bands = 2 ** min(max_source_size.bit_length() // 2, 18)
    ranked = _join_on_source(doc_stats, sources.where(F.col("remainder") > 0))
    ranked = ranked.select(
        "source", "remainder", "size", _sampling_rank().alias("rank")
    )
    ranked = ranked.withColumn("band", F.floor(F.col("rank") * n_bands))

    def compute_running_remainder(df: DataFrame, *order_cols: str) -> DataFrame:
        word_counts = df.groupBy("source", "remainder", *order_cols).agg(
            F.sum("size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy(*order_cols)
        ) - F.col("words")
        return word_counts.withColumn("remainder", F.col("remainder") - preceding_words)

    is_cutoff_band = (F.col("remainder") > 0) & (F.col("remainder") <= F.col("words"))
    cutoff_bands = (
        compute_running_remainder(ranked, "band").where(is_cutoff_band).drop("words")
    )
    cutoff_band_docs = join_on(
        ranked.drop("remainder"), F.broadcast(cutoff_bands), ["source", "band"]
    )
    overshoots = F.col("words") > 2 * F.col("remainder")
    cutoff = F.min(
        F.when(overshoots, F.col("rank")).otherwise((F.col("band") + 1) / n_bands)
    ).alias("cutoff")
    return _join_on_source(
        sources,
        compute_running_remainder(cutoff_band_docs, "band", "rank")
        .groupBy("source")
        .agg(cutoff),
        "left",
    )
