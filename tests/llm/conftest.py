"""Fixtures for the corpus operators."""

import pytest

from tests.llm.texts import make_docs


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture
def no_docs(spark):
    return make_docs(spark, [])
