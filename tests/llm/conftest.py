"""Shared tokenizer and corpus fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from optledger.llm.jobs import TRAINING_TOKENIZER
from optledger.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """The reference Hugging Face tokenizer, whose output the operators must match."""
    return Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd(spark):
    """`EDGE_CASE_ROWS` in several partitions, with extra columns that collide with the operators' column names."""
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS).repartition(3))


@pytest.fixture(scope="session")
def nothing(spark):
    """An empty corpus."""
    return make_corpus(spark, [])
