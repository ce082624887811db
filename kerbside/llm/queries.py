"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Vocabularies are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.cross_entropy import cross_entropy_difference
from kerbside.llm.embeddings import near_duplicate_vectors
from kerbside.llm.fertility import apply_fertility_rules
from kerbside.llm.language import LanguageModel, identify_languages
from kerbside.llm.minhash import MinHashSettings, find_near_duplicates
from kerbside.llm.mixing import Mixture, Source
from kerbside.llm.packing import pack_documents
from kerbside.llm.texts import configure_arrow_batch_size
from kerbside.llm.toxicity import ToxicityModel, score_toxicity
from kerbside.llm.vocabularies import vocabulary_path
from kerbside.operators.joins import lookup_join

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, applying :func:`configure_arrow_batch_size` to handle long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labelled documents."""
    train_labels = read_corpus_table(spark, tables_dir, "labels").where(
        ~_is_toxicity_holdout()
    )
    return ToxicityModel.fit(read_corpus_table(spark, tables_dir), train_labels)


def language_model(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train the language identification model on two thirds of the documents."""
    train_documents = read_corpus_table(spark, tables_dir).where(
        ~_is_language_holdout()
    )
    return LanguageModel.fit(
        train_documents, vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )


def repeating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum of each packed piece's token ids, after the document span columns."""
    span_cols = ["doc_id", "start", "length"]
    return pieces.select(
        *span_cols,
        F.crc32("token_ids").alias("ids_crc32"),
        *pieces.drop(*span_cols).columns,
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, tables_dir), toxicity_model(spark, tables_dir)
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def packed_pieces(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, stratified by source, and return the position of each piece."""
    pieces = pack_documents(
        read_corpus_table(spark, tables_dir),
        vocabulary_path(BYTE_VOCABULARY, tokenizer_dir),
    )
    return with_checksums(pieces).drop("token_ids")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture weighted by :func:`repeating_weights`."""
    return Mixture(read_corpus_table(spark, tables_dir), repeating_weights).allocation()


def fertility_verdicts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's quality verdict and metrics for a SentencePiece and a byte-level vocabulary."""
    files = {"piece": PIECE_VOCABULARY, "byte": BYTE_VOCABULARY}
    vocabularies = {
        name: vocabulary_path(file, tokenizer_dir) for name, file in files.items()
    }
    return apply_fertility_rules(read_corpus_table(spark, tables_dir), vocabularies)


def language_predictions(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language, its probability and the holdout flag."""
    scored = identify_languages(
        read_corpus_table(spark, tables_dir),
        language_model(spark, tables_dir, tokenizer_dir),
    )
    return scored.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find clusters of near-duplicate documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        read_corpus_table(spark, tables_dir), MinHashSettings(shingle_words=2)
    )


def target_likeness(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's cross-entropy difference, using documents labelled high quality as the target."""
    documents = read_corpus_table(spark, tables_dir).select("doc_id", "text")
    target_ids = (
        read_corpus_table(spark, tables_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
        .dropna()
    )
    target = lookup_join(documents, target_ids.distinct(), ["doc_id"], "semi")
    return cross_entropy_difference(
        documents, target, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find clusters of same-label vectors connected by a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_corpus_table(spark, tables_dir, "embeddings"))


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, folds=4)


def _is_language_holdout() -> Column:
    return _in_fold(1, folds=3)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
