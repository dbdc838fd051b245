"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazecast.llm.queries import WORD_TOKENIZER
from hazecast.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def documents(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)
