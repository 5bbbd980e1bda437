import duckdb
import pytest


@pytest.fixture(params=["sample_tables", "odd_corpus", "blank_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case, blank and empty corpora."""
    return request.getfixturevalue(request.param)
