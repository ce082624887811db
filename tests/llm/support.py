"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMNS = (
    "score found row size rank band block place copy copies count version component node kept target taken "
    "gram point cell state next number position part segments sketch importance draw script ids problem"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 345 !?",
    "two  spaces\n\nand a no-break space   here ",
    "naïve café 你好，世界。 🙂🙂 \x00 end",
    "it's <|endoftext|> they'll\r\n",
    "x" * 5_000,
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with the given schema, plus the ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(list(rows), schema).coalesce(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[str | Mapping | None], partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from texts or partial rows. ``doc_id`` defaults to the zero-based row index."""
    partial_rows = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    full_rows = (
        {"doc_id": index, "text": None, "lang": None, "source": None, **row}
        for index, row in enumerate(partial_rows)
    )
    schema = "doc_id long, text string, lang string, source string"
    return make_df(
        spark, (tuple(row.values()) for row in full_rows), schema, partitions
    )


def generate_text(
    seed: object, n_words: int, syllables: str = "th an er on re in ed ha at en es or"
) -> str:
    """Generate random words, with a full stop after every tenth."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (index % 10 == 9) for index, word in enumerate(words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
