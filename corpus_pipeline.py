"""Training data pipeline: filter, deduplicate, mix and pack raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of tables used to train the two classifiers. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import queries
from kerbside.llm.language import filter_by_language
from kerbside.llm.minhash import drop_near_duplicates
from kerbside.llm.mixing import Mixture
from kerbside.llm.packing import pack_documents
from kerbside.llm.toxicity import drop_toxic
from kerbside.llm.vocabularies import vocabulary_path
from kerbside.sources.storage import new_workspace_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more. Documents with null or empty text are kept."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability does not exceed 0.5."""
    return filter_by_language(docs, queries.language_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, preserving the total size. A document can appear up to three times."""
    return Mixture(docs, queries.repeating_weights).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents into chunks of 1,024-token sequences that each reflect the source mix."""
    return queries.with_checksums(
        pack_documents(docs, vocabulary_path(queries.BYTE_VOCABULARY))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared workspace."""
    workspace_dir = new_workspace_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace_dir}/{name}")
        docs = spark.read.parquet(f"{workspace_dir}/{name}")
    return docs
