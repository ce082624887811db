from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kerbside.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY
from kerbside.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def byte_vocabulary() -> Path:
    return vocabulary_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def piece_vocabulary() -> Path:
    return vocabulary_path(PIECE_VOCABULARY)


@pytest.fixture(scope="session")
def plain_ids(byte_vocabulary: Path):
    """Reference encoder that returns a text's token ids directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(str(byte_vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
