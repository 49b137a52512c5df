import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def corpus_dir(supplied):
    return supplied("sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the ID and text of each document in the test corpus."""
    return [row[:2] for row in read_rows(corpus_dir, "documents")]
