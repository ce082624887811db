"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models share the same vocabulary, order and smoothing, and differ only in their training data:
a target sample, and the full corpus as background. Subtracting a token's background loss from its target
loss cancels the effect of overall token frequency, leaving a measure of similarity to the target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import WorkerSingleton, split_batches, sanitize_text
from kerbside.llm.vocabularies import broadcast_tokenizer
from kerbside.operators.joins import (
    BROADCAST_BYTES_SETTING,
    DEFAULT_BROADCAST_BYTES,
    salted_join,
)
from kerbside.sources.storage import checkpoint

NgramEncoder = Callable[[pa.Array], RaggedArray]

_MODELS = ("target", "background")
_BYTES_PER_NGRAM = 24


def cross_entropy_difference(
    documents: DataFrame, target: DataFrame, vocabulary_path: str | Path, order: int = 2
) -> DataFrame:
    """Score the full text of ``documents`` (doc_id, text) against ``target`` (text).

    Both models are trained on every token of their input and use Witten-Bell interpolation down to a
    uniform distribution over the vocabulary, so an empty target yields the uniform model. Rows with the
    same id, including null, are aggregated. Null or empty text has zero tokens and null losses. Other
    columns are ignored.

    Returns:
        One row per doc_id with ``n_tokens``, ``target_loss`` and ``background_loss`` (bits per token), and
        ``score`` (target loss minus background loss). Lower scores mean greater similarity to the target.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, vocabulary_path)
    vocabulary_size = len(tokenizer.get().pieces)
    if order < 1 or (vocabulary_size + 1) ** order >= 2**63:
        raise ValueError(
            f"An order of {order} is out of range for {vocabulary_size} tokens"
        )

    def encode(texts: pa.Array) -> RaggedArray:
        return _encode_ngrams(tokenizer.get().encode(texts), vocabulary_size, order)

    texts = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    counts = _counts(target.select(sanitize_text()), encode, "target").union(
        _counts(texts, encode, "background")
    )
    losses = checkpoint(
        _compute_ngram_losses(
            checkpoint(_sum_ngram_counts(counts)), vocabulary_size, order
        )
    )

    broadcast_limit = int(
        documents.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    sum_losses = (
        _sum_losses_by_broadcast
        if losses.count() * _BYTES_PER_NGRAM <= broadcast_limit
        else _sum_losses_by_join
    )
    mean_losses = (
        F.try_divide(F.sum(model), F.sum("n_tokens")).alias(f"{model}_loss")
        for model in _MODELS
    )
    scored = (
        sum_losses(texts, encode, losses)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), *mean_losses)
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _encode_ngrams(
    tokens: RaggedArray, vocabulary_size: int, order: int
) -> RaggedArray:
    """Encode the n-gram ending at each token as an integer in base ``vocabulary_size + 1``.

    The extra digit value is the start-of-text padding token.
    """
    positions = RaggedArray.ranges(0, tokens.lengths).values
    ngrams = tokens.values.astype(np.int64)
    for lag in range(1, order):
        lagged_tokens = np.where(
            positions >= lag, np.roll(tokens.values, lag), vocabulary_size
        )
        ngrams += lagged_tokens * np.int64(vocabulary_size + 1) ** lag
    return RaggedArray(ngrams, tokens.offsets)


def _counts(texts: DataFrame, grams: NgramEncoder, model: str) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*np.unique(grams(batch["text"]).values, return_counts=True)],
                ["gram", "uses"],
            )

    counts = texts.mapInArrow(count_ngrams, "gram long, uses long")
    return counts.select(
        "gram", *((F.col("uses") * int(name == model)).alias(name) for name in _MODELS)
    )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("gram").agg(*(F.sum(model).alias(model) for model in _MODELS))


def _compute_ngram_losses(
    counts: DataFrame, vocabulary_size: int, order: int
) -> DataFrame:
    """Compute each model's loss, in bits, for the last token of every observed n-gram.

    Each context, and each lower-order suffix, has at most one row per vocabulary token. This bounds the
    size of every window partition and the rows per join key, so frequent tokens do not cause skew.
    """
    base, lower_order = vocabulary_size + 1, None
    context_window = Window.partitionBy(F.expr(f"gram div {base}"))
    for n in range(1, order + 1):
        ngrams = (
            counts
            if n == order
            else _sum_ngram_counts(counts.withColumn("gram", F.col("gram") % base**n))
        )
        if lower_order is None:
            ngrams = ngrams.withColumns(
                {f"shorter_{model}": F.lit(1 / vocabulary_size) for model in _MODELS}
            )
        else:
            lower_order = lower_order.toDF(
                "ending", *(f"shorter_{model}" for model in _MODELS)
            )
            ngrams = ngrams.join(
                lower_order, F.col("gram") % base ** (n - 1) == F.col("ending")
            )
        probabilities = []
        for model in _MODELS:
            total = F.sum(model).over(context_window)
            num_distinct = F.count_if(F.col(model) > 0).over(context_window)
            interpolated = F.try_divide(
                F.col(model) + num_distinct * F.col(f"shorter_{model}"),
                total + num_distinct,
            )
            probabilities.append(
                F.coalesce(interpolated, f"shorter_{model}").alias(model)
            )
        lower_order = ngrams.select("gram", *probabilities)
    return lower_order.select(
        "gram", *((-F.log2(model)).alias(model) for model in _MODELS)
    )


def _sum_losses_by_broadcast(
    texts: DataFrame, grams: NgramEncoder, losses: DataFrame
) -> DataFrame:
    """Return each text's token count and total losses, for models small enough to broadcast."""
    spark = texts.sparkSession
    loss_table = losses.toArrow()
    ngram_index = WorkerSingleton(spark, pd.Index, loss_table["gram"].to_numpy())
    broadcast_losses = spark.sparkContext.broadcast(
        {model: loss_table[model].to_numpy() for model in _MODELS}
    )

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams = grams(batch["text"])
            indices = RaggedArray(
                ngram_index.get().get_indexer(ngrams.values), ngrams.offsets
            )
            sums = {
                model: indices.map(broadcast_losses.value[model]).reduce()
                for model in _MODELS
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": indices.lengths, **sums}
            )

    return texts.mapInArrow(
        sum_losses, "doc_id long, n_tokens long, target double, background double"
    )


def _sum_losses_by_join(
    texts: DataFrame, grams: NgramEncoder, losses: DataFrame
) -> DataFrame:
    """Return token counts and total losses per distinct n-gram of each text, for models of any size.

    The join is salted to handle skew from frequent n-grams.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams, counts = grams(batch["text"]).distinct()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(ngrams.rows),
                    "gram": ngrams.values,
                    "n_tokens": counts,
                }
            )

    joined = salted_join(
        checkpoint(
            texts.mapInArrow(count_ngrams, "doc_id long, gram long, n_tokens long")
        ),
        losses,
        ["gram"],
    )
    sums = joined.select(
        "doc_id",
        "n_tokens",
        *((F.col(model) * F.col("n_tokens")).alias(model) for model in _MODELS),
    )
    return sums.union(texts.select("doc_id", F.lit(0), F.lit(0.0), F.lit(0.0)))
