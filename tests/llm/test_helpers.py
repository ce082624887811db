import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.groups import balanced_sample
from kerbside.llm.texts import (
    BATCH_BYTES_SETTING,
    Words,
    split_batches,
    configure_arrow_batch_size,
)
from kerbside.llm.vocabularies import ByteLevelBpe, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, find_connected_components, split_words
from tests.support import settings as session_settings

TEXTS = st.lists(
    st.text(
        st.sampled_from(" \t\n\r\x0b\x1c  \u0085ab's.é你🙂1")
        | st.characters(codec="utf-8")
    )
)


def decode_words(words: Words) -> list[list[str]]:
    return [words.distinct.take(codes).to_pylist() for codes in words.codes]


@pytest.fixture(scope="module")
def bpe(byte_vocabulary):
    return ByteLevelBpe(byte_vocabulary.read_bytes())


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    assert decode_words(Words.of(pa.array(["skipped", *texts], pa.string())[1:])) == [
        split_words(text) for text in texts
    ]


def test_terms_are_lowercased_letter_sequences():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["«Ça», dit-ELLE!!"]
    assert decode_words(Words.terms_of(pa.array(texts))) == [
        regex.findall(r"[\pL\pM]{1,64}", t.lower()) for t in texts
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=TEXTS)
def test_batch_encoding_matches_tokenizer_library(bpe, plain_ids, texts):
    assert [ids.tolist() for ids in bpe.encode(pa.array(texts, pa.string()))] == [
        plain_ids(text) for text in texts
    ]


def test_bpe_encoding_round_trips(bpe):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert [
        b"".join(bpe.pieces[i] for i in ids).decode()
        for ids in bpe.encode(pa.array(texts))
    ] == texts


def test_rejects_non_byte_level_tokenizer_file():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(vocabulary_path("word_bpe_49k.json").read_bytes())


def test_arrow_batches_of_long_texts_need_no_further_splitting(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"texts": [len(batch)], "steps": [len(list(split_batches([batch])))]}
            )

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(0, 100, numPartitions=1).select(
        F.repeat(F.lit("word "), 40_000).alias("text")
    )
    batches = texts_df.mapInArrow(measure_batches, "texts long, steps long").collect()
    assert [tuple(batch) for batch in batches] == [(21, 1)] * 4 + [(16, 1)]


def test_explicit_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_balanced_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    label = F.when(F.col("id") < 10, "rare").when(F.col("id") < 4_000, "common")
    df = spark.range(5_000).withColumn("label", label)
    sample = balanced_sample(df.union(df), "id", "label", 100).collect()
    assert Counter((row.label, row.label_rows) for row in sample) == {
        ("rare", 10): 10,
        ("common", 3_990): 90,
    }


def test_connected_components_of_path_star_and_random_graphs_across_partitions(
    splitting_spark,
):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(500, 800)),
        (900, 900),
        (-5, 901),
        (901, -5),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(160)
    ]
    with session_settings(
        splitting_spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = connected_components(
            splitting_spark.createDataFrame(edges, "a long, b long")
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
