"""Corpus fixtures for the operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, Corpus


@pytest.fixture(scope="session")
def sample_corpus(sample_tables):
    return Corpus(sample_tables.folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return Corpus.write(tmp_path_factory.mktemp("odd corpus"), EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return Corpus.write(tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
