"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence is scored by logistic regression on its cues (word and word-stem features). A leaky noisy-OR
aggregates the sentences: ``score = 1 - (1 - leak) * product(1 - p)``. Labels are document-level only, so
training infers which sentences are toxic, and the model can then report them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName
from kerbside.llm.groups import sample_labelled_texts
from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import (
    Words,
    split_batches,
    apply_text_udf,
    mix_hash64,
    struct_array,
)

THRESHOLD = 0.3

_STEM_LETTERS = range(3, 11)
# A cue must be at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT_RATIO = 3
_MIN_Z_SCORE = 3
# Logit of a sentence with no cues, set low enough that length alone cannot make a document toxic.
_BASE_LOGIT = -12.0
# Cues whose log-likelihood ratio (LLR) exceeds what chance produces among ~100,000 words are not regularized.
# All others get an L1 penalty, so they only keep a weight if they explain documents that no other cue does.
_PROVEN = 10.0
_PENALTY = 0.5
# Near-duplicates share most of their MinHashes, while texts that only quote the same passage rarely share several.
_SHINGLE_WORDS = 3
_MINHASHES = 8
_MINHASHES_SHARED_BY_COPIES = 3
# Multiples of this sum exactly in floating point, so counts do not depend on task completion order.
_SAMPLE_WEIGHT_UNIT = 2.0**-24
_TOLERANCE = 1e-6
_EARLY_STOPPING_PATIENCE = 25

_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_FULL_WIDTH_STOPS = "。！？"

_CUE_COUNTS_SCHEMA = (
    "cue string, toxic double, clean double, toxic_uses double, toxic_texts double"
)
_SCORE_SCHEMA = "score double, offending array<struct<start: long, length: long, score: double, sentence: string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with ``weights`` per cue (``word`` or ``stem*``) and a ``leak``, the toxic rate without cues."""

    weights: Mapping[str, float]
    leak: float

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_documents: int = 30_000
    ) -> ToxicityModel:
        """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

        Null labels and labels with no matching document are ignored, and duplicate rows count once. If either
        class has no examples, the model has no cues and every text is scored as the leak. There is no cap on
        the number of cues: any word or stem associated with toxic documents may get a weight.

        Args:
            max_documents: Maximum number of labelled documents to train on. The sample is class-balanced
                where there are enough examples, and is reweighted to the true class proportions.
        """
        labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
        examples = sample_labelled_texts(documents, labels, "toxic", max_documents)
        examples = examples.withColumn("order", F.xxhash64("text", "toxic"))
        cue_llrs = _select_candidate_cues(examples)
        cues = list(cue_llrs)
        bag = apply_text_udf(
            lambda texts: _build_cue_bags(texts, cues), "array<array<int>>"
        ).alias("bag")
        table = examples.select("toxic", "label_rows", "order", bag).toArrow()
        weights, leak = _maximise_likelihood(
            _TrainingBags.of(table.sort_by("order")), np.array([*cue_llrs.values()])
        )
        return cls(
            {cue: float(weight) for cue, weight in zip(cues, weights) if weight > 0},
            leak,
        )

    def assess(
        self, text: ColumnOrName = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return a struct of the text's ``score`` and the ``offending`` sentences scoring at least ``threshold``.

        ``start`` (zero-based) and ``length`` are in code points. Null or empty text is scored as the leak.
        """
        return apply_text_udf(
            lambda texts: self._assess(texts, threshold), _SCORE_SCHEMA, text
        )

    def _assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences, offsets = _split_sentences(texts)
        weight_sums = (
            _match_cues(sentences, list(self.weights))
            .map(np.array([*self.weights.values()]))
            .reduce()
        )
        hazard = _hazard(weight_sums)
        probability = -np.expm1(-hazard)

        offending = RaggedArray(np.arange(len(sentences)), offsets).where(
            probability >= threshold
        )
        char_spans = RaggedArray.of(probability, pc.utf8_length(sentences).to_numpy())
        spans = struct_array(
            start=char_spans.offsets[offending.values]
            - char_spans.offsets[offsets[offending.rows]],
            length=char_spans.lengths[offending.values],
            score=probability[offending.values],
            sentence=sentences.take(offending.values),
        )
        score = 1 - (1 - self.leak) * np.exp(-RaggedArray(hazard, offsets).reduce())
        return struct_array(
            score=score, offending=pa.ListArray.from_arrays(offending.offsets, spans)
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return doc_id, ``score``, ``predicted`` (1 if score >= ``threshold``) and ``offending`` sentences per row."""
    scored = documents.select("doc_id", model.assess("text", threshold).alias("found"))
    predicted = (F.col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.offending")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Does not trigger a shuffle."""
    return documents.where(model.assess("text", threshold)["score"] < threshold)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences, including their trailing whitespace, and each text's offset into them."""
    data = RaggedArray.of_bytes(texts)
    lag3, lag2, lag1 = (
        np.concatenate([np.zeros(lag, np.uint8), data.values])[:-lag]
        for lag in (3, 2, 1)
    )
    is_sentence_start = (lag1 == ord("\n")) | (
        lag1 == ord(" ")
    ) & _IS_SENTENCE_TERMINATOR[lag2]
    for terminator in map(str.encode, _FULL_WIDTH_STOPS):
        is_sentence_start |= (
            (lag3 == terminator[0]) & (lag2 == terminator[1]) & (lag1 == terminator[2])
        )
    sentences, offsets = data.cut(is_sentence_start)
    return sentences.to_bytes(pa.string()), offsets


def _generate_cue_strings(terms: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (term indices, cue strings) for whole words, then for each stem length."""
    yield np.arange(len(terms)), terms
    lengths = pc.utf8_length(terms).to_numpy()
    for stem_length in _STEM_LETTERS:
        term_ids = np.flatnonzero(lengths >= stem_length)
        yield term_ids, pc.utf8_replace_slice(
            terms.take(term_ids), stem_length, int(lengths.max(initial=0)), "*"
        )


def _match_cues(sentences: pa.Array, cues: Sequence[str]) -> RaggedArray:
    """Return the indices of the cues in each sentence, repeated once per distinct matching term."""
    terms = Words.terms_of(sentences)
    cue_array = pa.array(cues, pa.string())
    cue_ids = np.full((len(terms.distinct), 1 + len(_STEM_LETTERS)), -1, np.int32)
    for cue_type, (term_ids, cue_strings) in enumerate(
        _generate_cue_strings(terms.distinct)
    ):
        cue_ids[term_ids, cue_type] = (
            pc.index_in(cue_strings, cue_array).fill_null(-1).to_numpy()
        )
    term_cues = RaggedArray.of(cue_ids[cue_ids >= 0], (cue_ids >= 0).sum(axis=1))
    matched = terms.codes.where(term_cues.lengths[terms.codes.values] > 0)
    sentence_idx, term_idx = np.divmod(
        np.unique(matched.rows * len(term_cues) + matched.values),
        max(len(term_cues), 1),
    )
    return RaggedArray.of(
        term_idx, np.bincount(sentence_idx, minlength=len(sentences))
    ).flat_map(term_cues)


def _build_cue_bags(texts: pa.Array, cues: Sequence[str]) -> pa.Array:
    """Return the cue indices per sentence for each text, omitting sentences with no cues."""
    sentences, offsets = _split_sentences(texts)
    sentence_cues = _match_cues(sentences, cues)
    matched = RaggedArray(np.arange(len(sentence_cues)), offsets).where(
        sentence_cues.lengths > 0
    )
    return pa.ListArray.from_arrays(
        matched.offsets, sentence_cues.to_lists().take(matched.values)
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature for near-duplicate detection."""
    shingles = Words.of(texts).shingles(_SHINGLE_WORDS)
    minhashes = np.zeros((len(texts), _MINHASHES), np.uint64)
    for i in range(_MINHASHES):
        minhashes[:, i] = shingles.reduce(np.minimum)
        shingles = RaggedArray(mix_hash64(shingles.values), shingles.offsets)
    return RaggedArray.of(
        minhashes.view(np.int64).ravel(), np.full(len(texts), _MINHASHES)
    ).to_lists()


def _compute_sample_weights(minhashes: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Weight documents so that near-duplicates with the same label together count as one document."""
    buckets = (
        2 * np.unique(hashes, return_inverse=True)[1] + is_toxic
        for hashes in minhashes.T
    )
    bucket_sizes = np.sort(
        [np.bincount(bucket_ids)[bucket_ids] for bucket_ids in buckets], axis=0
    )
    return (
        np.ceil(1 / bucket_sizes[-_MINHASHES_SHARED_BY_COPIES] / _SAMPLE_WEIGHT_UNIT)
        * _SAMPLE_WEIGHT_UNIT
    )


def _count_cues(
    batches: Iterator[pa.RecordBatch], sort_keys: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each cue in toxic and clean documents, applying the sample ``weights``. A term counts once per document.

    ``toxic_uses`` is unweighted, so near-duplicates count in full. ``toxic_texts`` also counts stems once per document.
    """
    for batch in split_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        doc_weights = weights[np.searchsorted(sort_keys, batch["order"].to_numpy())]
        terms = Words.terms_of(batch["text"].cast(pa.string()))
        # Sort alphabetically so that a document's terms with the same stem are adjacent.
        sort_order = pc.sort_indices(terms.distinct).to_numpy()
        doc_terms, _ = terms.codes.map(np.argsort(sort_order)).distinct()
        increments = {
            "toxic": doc_weights * is_toxic,
            "clean": doc_weights * ~is_toxic,
            "toxic_uses": is_toxic,
        }
        term_counts = {
            name: _weighted_bincount(doc_terms, values, len(sort_order))
            for name, values in increments.items()
        }
        toxic_terms = doc_terms.where(is_toxic[doc_terms.rows])
        is_doc_start = np.diff(toxic_terms.rows, prepend=-1) != 0
        for term_ids, cue_strings in _generate_cue_strings(
            terms.distinct.take(sort_order)
        ):
            cues, term_to_cue = cue_strings.dictionary_encode(), np.full(
                len(sort_order), -1
            )
            term_to_cue[term_ids] = cues.indices.to_numpy()
            doc_cues = toxic_terms.map(term_to_cue)
            doc_cues = doc_cues.where(
                (doc_cues.values >= 0)
                & (is_doc_start | (np.diff(doc_cues.values, prepend=-1) != 0))
            )
            counts = {
                name: np.bincount(term_to_cue[term_ids], values[term_ids]).astype(float)
                for name, values in term_counts.items()
            }
            counts["toxic_texts"] = _weighted_bincount(
                doc_cues, doc_weights, len(cues.dictionary)
            )
            yield pa.record_batch({"cue": cues.dictionary, **counts})


def _weighted_bincount(
    ids: RaggedArray, row_weights: np.ndarray, size: int
) -> np.ndarray:
    """For each id in ``range(size)``, sum the ``row_weights`` of the rows that contain it."""
    return np.bincount(ids.values, np.repeat(row_weights, ids.lengths), size).astype(
        float
    )


def _select_candidate_cues(examples: DataFrame) -> dict[str, float]:
    """Return the cues associated with toxic documents, each mapped to its log-likelihood ratio.

    A cluster of near-duplicates counts as one document; otherwise its ordinary words would rank as the strongest cues.
    """
    minhashes = apply_text_udf(_compute_minhashes, "array<long>").alias("minhashes")
    stats = examples.select(
        "order", "toxic", F.octet_length("text").alias("bytes"), minhashes
    )
    stats = stats.toArrow().sort_by("order")
    sort_keys, is_toxic, sizes = (
        stats[name].to_numpy() for name in ("order", "toxic", "bytes")
    )
    if len(np.unique(is_toxic[sizes > 0])) < 2:
        return {}
    weights = _compute_sample_weights(
        pc.list_flatten(stats["minhashes"]).to_numpy().reshape(-1, _MINHASHES), is_toxic
    )
    prior = float(np.average(is_toxic, weights=weights * sizes))
    toxic, clean = F.sum("toxic"), F.sum("clean")
    llr = toxic * F.log(toxic / (toxic + clean) / prior)
    llr += clean * F.log(
        F.greatest(clean, F.lit(_SAMPLE_WEIGHT_UNIT)) / (toxic + clean) / (1 - prior)
    )
    is_candidate = (F.sum("toxic_uses") >= 2) & (
        toxic / prior >= _MIN_LIFT_RATIO * clean / (1 - prior)
    )
    # Cap the LLR so that many words sharing a stem in one document count as only one document's worth of evidence.
    capped_llr = F.when(
        is_candidate, F.least(llr, F.sum("toxic_texts") * -math.log(prior))
    ).alias("proof")
    counts = examples.mapInArrow(
        lambda batches: _count_cues(batches, sort_keys, weights), _CUE_COUNTS_SCHEMA
    ).groupBy("cue")
    candidates = counts.agg(
        toxic, clean, F.when(is_candidate, llr).alias("surprise"), capped_llr
    ).dropna()
    # Partition by the shortest stem, since only cues that share it can make each other redundant.
    partitioned = candidates.repartition(F.substring("cue", 1, _STEM_LETTERS.start))
    ranked = partitioned.sortWithinPartitions(
        F.desc("surprise"), F.length("cue").desc(), "cue"
    )
    selected = (
        ranked.mapInArrow(_drop_redundant_cues, "cue string, proof double")
        .toArrow()
        .sort_by("cue")
    )
    return dict(zip(*selected.to_pydict().values()))


def _drop_redundant_cues(ranked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop stems adding no toxic matches to a higher-ranked cue, and cues barely more precise than a selected stem."""
    precisions, covered_counts = {}, {}
    for batch in ranked:
        keep_mask = []
        for cue, toxic, clean, *_ in zip(*batch.to_pydict().values()):
            stems = [f"{cue[:length]}*" for length in range(len(cue), 0, -1)]
            precision = toxic / (toxic + clean)
            baseline = next(
                (precisions[stem] for stem in stems if stem in precisions), 0
            )
            margin = _MIN_Z_SCORE * math.sqrt(
                baseline * (1 - baseline) / (toxic + clean)
            )
            if toxic > covered_counts.get(cue, 0) and precision > baseline + margin:
                precisions[cue] = precision
                covered_counts |= {
                    stem: max(toxic, covered_counts.get(stem, 0)) for stem in stems
                }
            keep_mask.append(cue in precisions)
        yield batch.select(["cue", "proof"]).filter(pa.array(keep_mask, pa.bool_()))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - p)`` per sentence, which is additive under noisy-OR and exactly 0 without cues."""
    return np.logaddexp(0, _BASE_LOGIT + weight_sums) - np.logaddexp(0, _BASE_LOGIT)


class _TrainingBags(NamedTuple):
    """Training data: the cues of each sentence, and the sentence offsets, label and weight of each document."""

    cues: RaggedArray
    offsets: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _TrainingBags:
        documents = table["bag"].combine_chunks()
        sentences = documents.values
        is_toxic = table["toxic"].to_numpy().astype(bool)
        class_weight = table["label_rows"].to_numpy() / np.where(
            is_toxic, is_toxic.sum(), (~is_toxic).sum()
        )
        cues = RaggedArray(sentences.values.to_numpy(), sentences.offsets.to_numpy())
        weight = class_weight / class_weight.min(initial=np.inf)
        return cls(cues, documents.offsets.to_numpy(), is_toxic, weight)

    def loss_and_slope(
        self, params: np.ndarray, penalties: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the penalised negative log-likelihood and gradient at ``params`` (cue weights, leak log hazard)."""
        weights, leak = params[:-1], np.exp(params[-1])
        weight_sums = self.cues.map(weights).reduce()
        hazard = leak + RaggedArray(_hazard(weight_sums), self.offsets).reduce()
        score = -np.expm1(-hazard)
        loss = (
            self.weight @ np.where(self.toxic, -np.log(score), hazard)
            + penalties @ weights
            + leak
        )
        doc_grad = self.weight * (1 - self.toxic / score)
        sentence_grad = np.repeat(doc_grad, np.diff(self.offsets)) / (
            1 + np.exp(-_BASE_LOGIT - weight_sums)
        )
        cue_grad = np.bincount(
            self.cues.values, np.repeat(sentence_grad, self.cues.lengths), len(weights)
        )
        return loss, np.append(cue_grad + penalties, leak * (doc_grad.sum() + 1))


def _maximise_likelihood(
    bags: _TrainingBags, cue_llrs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak with resilient propagation (Rprop) and early stopping."""
    cue_count = len(cue_llrs)
    penalties = _PENALTY * (cue_llrs < _PROVEN)
    lower_bounds = np.append(np.zeros(cue_count), _BASE_LOGIT)
    params = np.append(np.full(cue_count, -_BASE_LOGIT / 2), _BASE_LOGIT / 2)
    step_size = np.full(cue_count + 1, 0.1)
    prev_grad = np.zeros(cue_count + 1)
    best_params = params
    best_loss = np.inf
    stalled_steps = 0
    while stalled_steps < _EARLY_STOPPING_PATIENCE:
        loss, grad = bags.loss_and_slope(params, penalties)
        stalled_steps = (
            0 if loss < best_loss - _TOLERANCE * (1 + loss) else stalled_steps + 1
        )
        if loss < best_loss:
            best_params, best_loss = params, loss
        sign_changed = grad * prev_grad < 0
        step_size = np.minimum(step_size * np.where(sign_changed, 0.5, 1.2), 1.0)
        prev_grad = np.where(sign_changed, 0, grad)
        params = np.clip(
            params - step_size * np.sign(prev_grad), lower_bounds, -2 * _BASE_LOGIT
        )
    return best_params[:-1], float(-np.expm1(-np.exp(best_params[-1])))
