"""Language identification with unigram language models, marginalised over all segmentations.

Each language has its own probability distribution over the subword pieces of one fixed, public vocabulary.
The likelihood of a word is the product of its piece probabilities, summed over all possible segmentations.
The forward algorithm computes this sum without enumerating them. Training runs expectation-maximisation
(EM) on the same lattices and never modifies the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName
from kerbside.llm.groups import sample_labelled_texts
from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import (
    WorkerSingleton,
    Words,
    split_batches,
    apply_text_udf,
    struct_array,
)
from kerbside.llm.vocabularies import broadcast_tokenizer
from kerbside.sources.storage import checkpoint

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is distributed uniformly over the vocabulary.
_SMOOTHING = 0.01
_WORDS_PER_LATTICE = 10_000
_WORD_END = "\n"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A log prior and a row of log probabilities over ``pieces`` for each of ``languages``."""

    pieces: Sequence[bytes]
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary: str | Path,
        max_documents: int = 10_000,
        tolerance: float = 0.005,
    ) -> LanguageModel:
        """Train on ``documents`` (doc_id, text, lang). Rows with nulls are ignored and duplicates count once.

        Args:
            vocabulary: Path to a vocabulary file. It must contain all 256 single bytes so any word can be segmented.
            max_documents: Maximum number of labelled training documents, split evenly across languages.
            tolerance: Training stops when the relative improvement in log likelihood falls below this value.

        Raises:
            ValueError: If there are more than ``MAX_LANGUAGES`` labels. This limits the broadcast model's size.
        """
        spark = documents.sparkSession
        pieces = sorted(
            set(broadcast_tokenizer(spark, vocabulary).get().pieces) - {b""}
        )
        examples = sample_labelled_texts(
            documents, documents, "lang", max_documents
        ).where(F.col("text").rlike(r"\p{L}"))
        doc_counts = dict(
            sorted(examples.select("lang", "label_rows").distinct().collect())
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"More than {MAX_LANGUAGES} languages")
        term_counts = examples.mapInArrow(
            _count_terms, "lang string, term string, count long"
        )
        term_counts = term_counts.groupBy("lang", "term").agg(
            F.sum("count").alias("count")
        )
        term_counts = checkpoint(
            term_counts.coalesce(spark.sparkContext.defaultParallelism)
        )

        trie = WorkerSingleton(spark, PieceTrie, pieces)
        languages = list(doc_counts)
        log_probabilities = np.full((len(languages), len(pieces)), -np.log(len(pieces)))
        prev_log_likelihood = -np.inf
        while True:
            piece_counts, log_likelihood = _compute_expected_counts(
                term_counts, trie, dict(zip(languages, log_probabilities))
            )
            frequencies = np.array(
                [piece_counts[lang] / piece_counts[lang].sum() for lang in languages]
            ).reshape(-1, len(pieces))
            log_probabilities = np.log(
                (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(pieces)
            )
            if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
                priors = np.array(
                    [count / sum(doc_counts.values()) for count in doc_counts.values()]
                )
                return cls(pieces, languages, np.log(priors), log_probabilities)
            prev_log_likelihood = log_likelihood

    def identify(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return a struct of the text's most likely language (``lang_pred``) and its posterior (``score``).

        The posterior also accounts for a uniform background model, so text in an unknown language scores
        near 0. Ties resolve to the first language in code point order. The result is ``und`` with score 0
        if the text is null or has no letters, or if the model has no languages.
        """
        trie = WorkerSingleton(spark, PieceTrie, self.pieces)
        uniform_log_probs = np.full(len(self.pieces), -np.log(len(self.pieces)))
        broadcast_tables = spark.sparkContext.broadcast(
            [*self.log_probabilities, uniform_log_probs]
        )
        log_priors = np.append(self.log_priors, np.log(_SMOOTHING))[:, None]
        labels = np.array([*self.languages, UNDETERMINED], object)

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_joint = log_priors + _log_likelihoods(
                texts, trie.get(), broadcast_tables.value
            )
            best_idx = log_joint[: max(len(labels) - 1, 1)].argmax(axis=0)
            posterior = np.exp(
                log_joint[best_idx, np.arange(len(texts))]
                - np.logaddexp.reduce(log_joint, axis=0)
            )
            is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            ) & (len(labels) > 1)
            lang_pred = pa.array(
                labels[np.where(is_classifiable, best_idx, -1)], pa.string()
            )
            return struct_array(lang_pred=lang_pred, score=posterior * is_classifiable)

        return apply_text_udf(predict_batch, "lang_pred string, score double", text)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, ``lang_pred`` and ``score`` for each row. See :meth:`LanguageModel.identify`."""
    return documents.select(
        "doc_id", model.identify(documents.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. All input columns are preserved.
    """
    prediction = model.identify(documents.sparkSession)
    languages = model.languages if languages is None else languages
    return documents.where(
        prediction["lang_pred"].isin(*languages) & (prediction["score"] >= min_score)
    )


class PieceTrie:
    """A byte trie of vocabulary pieces that supports vectorised traversal. Node 0 is the root."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if sum(len(piece) == 1 for piece in pieces) < 256:
            raise ValueError("The vocabulary must hold every single byte")
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Positions are byte offsets into the concatenated words. Step ``t`` holds the pieces that end at byte ``t``
    of a word, so each step processes all words with a few vectorised operations.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        word_bytes = RaggedArray.of_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), _WORD_END, "")
        )
        self._firsts = word_bytes.offsets[:-1]
        self._lasts = word_bytes.offsets[1:] - 1
        self._positions = len(word_bytes.values)
        self._steps = []
        word = start = node = np.zeros(0, np.int64)
        for step in range(word_bytes.lengths.max(initial=1) - 1):
            active_words = np.flatnonzero(self._firsts + step < self._lasts)
            word = np.append(word, active_words)
            start = np.append(start, self._firsts[active_words] + step)
            node = trie.descend(
                np.append(node, np.zeros_like(active_words)),
                word_bytes.values[self._firsts[word] + step],
            )
            matched = np.flatnonzero(
                (node > 0) & (self._firsts + step < self._lasts)[word]
            )
            word = word[matched]
            start = start[matched]
            node = node[matched]
            terminal = np.flatnonzero(trie.piece_at[node] >= 0)
            self._steps.append(
                (
                    active_words,
                    word[terminal],
                    start[terminal],
                    trie.piece_at[node[terminal]],
                )
            )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over its segmentations."""
        return self._forward(log_probabilities)[self._lasts]

    def expected_uses(
        self, log_probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        forward = self._forward(log_probabilities)
        position_counts = np.zeros(self._positions)
        piece_counts = np.zeros(len(log_probabilities))
        position_counts[self._lasts] = counts
        for step, (_, word, start, piece) in reversed(list(enumerate(self._steps))):
            end = self._firsts[word] + step + 1
            edge_counts = position_counts[end] * np.exp(
                forward[start] + log_probabilities[piece] - forward[end]
            )
            position_counts[start] += edge_counts
            piece_counts += np.bincount(piece, edge_counts, len(piece_counts))
        return piece_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of the word prefix ending at each position.

        Each sum is scaled by the previous one to avoid underflow.
        """
        forward = np.zeros(self._positions)
        prefix_log_probs = np.zeros(len(self._firsts))
        for step, (active_words, word, start, piece) in enumerate(self._steps):
            scaled = np.exp(
                forward[start] + log_probabilities[piece] - prefix_log_probs[word]
            )
            prefix_log_probs[active_words] += np.log(
                np.bincount(word, scaled)[active_words]
            )
            forward[self._firsts[active_words] + step + 1] = prefix_log_probs[
                active_words
            ]
        return forward


def _log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_prob_tables: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a log likelihood matrix with one row per probability table and one column per text."""
    terms = Words.terms_of(texts)
    term_log_likelihoods = np.zeros((len(log_prob_tables), len(terms.distinct)))
    for start in range(0, len(terms.distinct), _WORDS_PER_LATTICE):
        chunk = slice(start, start + _WORDS_PER_LATTICE)
        lattice = Lattice(terms.distinct[chunk], trie)
        term_log_likelihoods[:, chunk] = [
            lattice.log_likelihoods(table) for table in log_prob_tables
        ]
    return np.array([terms.codes.map(row).reduce() for row in term_log_likelihoods])


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (lang.as_py(), batch.filter(pc.equal(batch["lang"], lang)))
        for lang in batch["lang"].unique()
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for lang, rows in _group_by_language(batch):
            terms = Words.terms_of(rows["text"])
            counts = np.bincount(terms.codes.values, minlength=len(terms.distinct))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "term": terms.distinct,
                    "count": counts,
                }
            )


def _compute_expected_counts(
    term_counts: DataFrame,
    trie: WorkerSingleton[PieceTrie],
    log_prob_tables: dict[str, np.ndarray],
) -> tuple[dict[str, np.ndarray], float]:
    """Run one E-step, returning the expected piece counts per language and the total log likelihood."""
    broadcast_tables = term_counts.sparkSession.sparkContext.broadcast(log_prob_tables)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in _group_by_language(batch):
                lattice = Lattice(rows["term"], trie.get())
                table = broadcast_tables.value[lang]
                counts = rows["count"].to_numpy()
                # Store the log likelihood in an extra slot after the piece counts.
                stats = np.append(
                    lattice.expected_uses(table, counts),
                    lattice.log_likelihoods(table) @ counts,
                )
                partial_sums[lang] = partial_sums.get(lang, 0) + stats
        for lang, total in partial_sums.items():
            slots = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(slots)),
                    "slot": slots,
                    "total": total[slots],
                }
            )

    totals = {lang: np.zeros(len(table) + 1) for lang, table in log_prob_tables.items()}
    totals_df = (
        term_counts.mapInArrow(
            aggregate_partition, "lang string, slot long, total double"
        )
        .groupBy("lang", "slot")
        .sum("total")
    )
    for batch in (
        totals_df.toDF("lang", "slot", "total").toArrow().combine_chunks().to_batches()
    ):
        for lang, rows in _group_by_language(batch):
            totals[lang][rows["slot"].to_numpy()] = rows["total"].to_numpy()
    return {lang: total[:-1] for lang, total in totals.items()}, sum(
        total[-1] for total in totals.values()
    )
