"""Shared fixtures for the corpus tables."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Edge-case corpus with nulls, duplicate rows and ids, ties, and empty and very long texts."""
    return write_corpus(tmp_path_factory.mktemp("odd corpus"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Empty corpus tables."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
