import os

import pytest


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the path to a corpus of 1,000 documents with labels, web pages and embeddings."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"
