"""Quality filters based on tokenizer fertility: text that public tokenizers split unusually is rarely prose.

Symbol runs, all-caps text and random strings have few characters per token. Broken encodings trigger byte
fallback. Spam repeats a few tokens and has low entropy. Typical values vary by language, so each metric is
checked against a band (an accepted range) fitted to the document's language, falling back to its script.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import Words, apply_text_udf, struct_array
from kerbside.llm.vocabularies import (
    ByteLevelBpe,
    SentencePieceTokenizer,
    broadcast_tokenizer,
)
from kerbside.operators.joins import lookup_join
from kerbside.sources.storage import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
# Unicode script names. Letters of any other script, and words without letters, count as OTHER_SCRIPT.
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Armenian",
        "Georgian",
        "Ethiopic",
    ),
    *(
        "Devanagari",
        "Bengali",
        "Tamil",
        "Telugu",
        "Thai",
        "Hangul",
        "Hiragana",
        "Katakana",
        "Han",
    ),
)
OTHER_SCRIPT = "Other"

# Entropy plateaus in long texts, so evenness normalizes it by the entropy of at most this many distinct tokens.
_EVENNESS_TOKENS = 256
_IQR_PER_STDDEV = 1.349
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Rule(NamedTuple):
    """An outlier rule: a metric and whether low values, high values or both are rejected.

    Attributes:
        least_deviation: The minimum standard deviation assumed for long texts, even in a homogeneous corpus.
        noisy_tokens: The token count at which sampling noise equals the variation between long texts.
    """

    measure: str
    rejects_low: bool
    rejects_high: bool
    least_deviation: float
    noisy_tokens: int

    def widening(self, num_tokens: Column) -> Column:
        """Return the ratio of the metric's standard deviation at ``num_tokens`` to that in a long text."""
        return F.sqrt(1 + F.try_divide(F.lit(self.noisy_tokens), num_tokens))


_RULES = (
    _Rule("chars_per_token", True, True, 0.02, 1_000),
    _Rule("fallback_share", False, True, 0.02, 100),
    _Rule("evenness", True, False, 0.03, 100),
)


def apply_fertility_rules(
    documents: DataFrame,
    vocabularies: Mapping[str, str | Path],
    num_stddevs: float = 5.0,
) -> DataFrame:
    """Compute metrics for ``documents``, fit bands to the full corpus, and return the result of :func:`apply_bands`."""
    metrics_df = checkpoint(measure_fertility(documents, vocabularies))
    bands = checkpoint(fit_bands(metrics_df, list(vocabularies), num_stddevs))
    return apply_bands(metrics_df, bands, list(vocabularies))


def measure_fertility(
    documents: DataFrame, vocabularies: Mapping[str, str | Path]
) -> DataFrame:
    """Compute quality metrics over the full text of each row of ``documents`` (doc_id, text and optional lang).

    Null text is treated as empty. Text with no words has zero counts and null ratios. Other columns are ignored.

    Returns:
        doc_id; ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate an
        earlier line; ``n_repeat_words``, words in five-word shingles that occur more than once;
        ``base_failed``, true for too few words or too much repetition; lang; ``script``, the dominant script
        by character count; and, for each vocabulary, ``<name>_tokens``, ``_chars_per_token``,
        ``_fallback_share``, ``_entropy`` (bits per token) and ``_evenness`` (entropy normalized to [0, 1]).
    """
    tokenizers = {
        name: broadcast_tokenizer(documents.sparkSession, path)
        for name, path in vocabularies.items()
    }

    def compute_metrics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        fields = {**_counts(texts, words), "script": _detect_scripts(words)}
        for name, tokenizer in tokenizers.items():
            metrics = _compute_fertility(words, fields["word_chars"], tokenizer.get())
            fields |= {f"{name}_{metric}": values for metric, values in metrics.items()}
        return struct_array(**fields)

    schema = {**dict.fromkeys(_COUNT_COLUMNS, "long"), "script": "string"}
    for name in vocabularies:
        ratios = ("chars_per_token", "fallback_share", "entropy", "evenness")
        schema |= {
            f"{name}_tokens": "long",
            **{f"{name}_{ratio}": "double" for ratio in ratios},
        }
    metrics_col = apply_text_udf(
        compute_metrics, ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    ).alias("found")
    lang = (
        (F.col("lang") if "lang" in documents.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )
    df = documents.select("doc_id", lang, metrics_col).select(
        "doc_id", "lang", "found.*"
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    return df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "lang",
        *list(schema)[len(_COUNT_COLUMNS) :],
    )


def fit_bands(
    metrics_df: DataFrame,
    vocabulary_names: Sequence[str],
    num_stddevs: float = 5.0,
    min_texts: int = 20,
) -> DataFrame:
    """Fit each metric's median (``centre``) and tolerance (``reach``) per language and per script.

    Returns one row per ``band`` (``lang:<lang>`` or ``script:<script>``). Limits are derived from the quartiles
    of all texts that pass the base rules; texts with identical metrics, such as duplicates, count once. A
    language with fewer than ``min_texts`` texts gets no band of its own.
    """
    rules = {
        f"{name}_{rule.measure}": (rule, f"{name}_tokens")
        for name in vocabulary_names
        for rule in _RULES
    }
    token_cols = (f"{name}_tokens" for name in vocabulary_names)
    valid_df = (
        metrics_df.where(~F.col("base_failed"))
        .select("lang", "script", *token_cols, *rules)
        .distinct()
    )
    limits = []
    for metric_col, (rule, token_col) in rules.items():
        # Round to limit the number of distinct values, which bounds the memory used by the exact percentile.
        quartiles = F.percentile(F.round(metric_col, 3), [0.25, 0.5, 0.75])
        observed_stddev = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        long_text_stddev = observed_stddev / rule.widening(
            F.exp(F.median(F.round(F.log(token_col), 1)))
        )
        tolerance = num_stddevs * F.greatest(
            long_text_stddev, F.lit(rule.least_deviation)
        )
        limits.append(
            F.struct(quartiles[1].alias("centre"), tolerance.alias("reach")).alias(
                metric_col
            )
        )
    bands = valid_df.withColumn(
        "band",
        F.explode(F.array_compact(F.array(_band_key("lang"), _band_key("script")))),
    )
    bands = bands.groupBy("band").agg(
        F.count("*").alias("texts"), F.struct(*limits).alias("limits")
    )
    return bands.where(
        F.col("band").startswith("script:") | (F.col("texts") >= min_texts)
    )


def apply_bands(
    metrics_df: DataFrame, bands: DataFrame, vocabulary_names: Sequence[str]
) -> DataFrame:
    """Add the ``kept`` flag, the ``band`` applied to the row, and ``outside``, the list of out-of-range metrics.

    A row is kept if it passes the base rules and every metric is within its band, bounds inclusive. Bands
    are widened for short texts, whose metrics are noisier. If neither the row's language nor its script has
    a band, only the base rules apply.
    """
    df = metrics_df
    for group_col in ("lang", "script"):
        band_lookup = bands.select(
            "band", F.struct("band", "limits").alias(f"of_{group_col}")
        )
        df = lookup_join(
            df.withColumn("band", _band_key(group_col)), band_lookup, ["band"], "left"
        )
    selected_band = F.coalesce("of_lang", "of_script")

    def flag_outlier(name: str, rule: _Rule) -> Column:
        metric_col = f"{name}_{rule.measure}"
        limits = selected_band["limits"][metric_col]
        tolerance = limits["reach"] * rule.widening(F.col(f"{name}_tokens"))
        deviation = F.col(metric_col) - limits["centre"]
        return F.when(
            (deviation < -tolerance) & rule.rejects_low
            | (deviation > tolerance) & rule.rejects_high,
            metric_col,
        )

    outlier_metrics = F.array_compact(
        F.array(
            *(flag_outlier(name, rule) for name in vocabulary_names for rule in _RULES)
        )
    )
    df = df.withColumns({"band": selected_band["band"], "outside": outlier_metrics})
    is_kept = (~F.col("base_failed") & (F.size("outside") == 0)).alias("kept")
    base_cols = ["doc_id", *_COUNT_COLUMNS, "base_failed"]
    return df.select(
        *base_cols,
        is_kept,
        "band",
        "outside",
        *(name for name in metrics_df.columns if name not in base_cols),
    )


def _band_key(group_col: str) -> Column:
    return F.concat(F.lit(f"{group_col}:"), group_col)


def _counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    symbol_counts = (
        RaggedArray.of_bytes(words.distinct)
        .map(np.isin(np.arange(256), list(SYMBOLS.encode())))
        .reduce()
    )

    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    lines = RaggedArray(
        lines.values.dictionary_encode().indices.to_numpy(), lines.offsets.to_numpy()
    ).where(has_word)

    shingles = words.shingles(REPEAT_WINDOW_WORDS)
    is_duplicate = pd.Index(shingles.values + shingles.rows.view(np.uint64)).duplicated(
        keep=False
    )
    duplicate_starts = RaggedArray.ranges(
        words.codes.offsets[:-1], shingles.lengths
    ).values[is_duplicate]
    is_repeated_word = np.zeros(len(words.codes.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated_word[duplicate_starts + offset] = True
    return {
        "n_words": words.codes.lengths,
        "word_chars": words.codes.map(
            pc.utf8_length(words.distinct).to_numpy()
        ).reduce(),
        "n_symbols": words.codes.map(symbol_counts).reduce(),
        "n_dup_lines": lines.lengths - lines.distinct()[0].lengths,
        "n_repeat_words": RaggedArray(is_repeated_word, words.codes.offsets).reduce(),
    }


def _detect_scripts(words: Words) -> pa.Array:
    """Return the dominant script of each text by character count.

    All of a word's characters count toward the first script in ``SCRIPTS`` that matches any of its letters.
    """
    script_ids = np.zeros(len(words.distinct), np.int64)
    for script_id, name in enumerate(SCRIPTS, 1):
        unassigned = np.flatnonzero(script_ids == 0)
        matches = pc.match_substring_regex(
            words.distinct.take(unassigned), rf"\p{{{name}}}"
        )
        script_ids[unassigned[matches.to_numpy(zero_copy_only=False)]] = script_id
    names = pa.array([OTHER_SCRIPT, *SCRIPTS])
    codes = words.codes
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[codes.values]
    char_counts = np.bincount(
        codes.rows * len(names) + script_ids[codes.values],
        word_lengths,
        len(codes) * len(names),
    )
    return names.take(char_counts.reshape(-1, len(names)).argmax(axis=1))


def _compute_fertility(
    words: Words,
    char_counts: np.ndarray,
    tokenizer: ByteLevelBpe | SentencePieceTokenizer,
) -> dict[str, pa.Array]:
    tokens = words.codes.flat_map(tokenizer.encode_words(words.distinct))
    unique_tokens, counts = tokens.distinct()
    total = np.maximum(tokens.lengths, 1)
    probabilities = counts / total[unique_tokens.rows]
    entropy = RaggedArray(
        probabilities * np.log2(1 / probabilities), unique_tokens.offsets
    ).reduce()
    ratios = {
        "chars_per_token": char_counts / total,
        "fallback_share": RaggedArray(
            counts * tokenizer.is_fallback[unique_tokens.values], unique_tokens.offsets
        ).reduce()
        / total,
        "entropy": entropy,
        "evenness": np.minimum(
            entropy / np.log2(np.clip(total, 2, _EVENNESS_TOKENS)), 1
        ),
    }
    is_empty = tokens.lengths == 0
    return {
        "tokens": pa.array(tokens.lengths),
        **{name: pa.array(ratios[name], mask=is_empty) for name in ratios},
    }
