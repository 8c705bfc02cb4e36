import os

import pytest

from cerebra.session import local_session

# Rows built for the tests: repeated, empty, null and odd texts, a missing id, and columns whose names clash with results.
ODD_DOCS = [
    (0, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
    (2, "", "en", None, None),
    (3, None, None, "b", 3),
    (4, " \t\n\x0b\x0c\r ", "de", "b", 3),
    (5, "Größe zählt – naïve café ▁ \U0001f600 \x00 x", "de", "b", 3),
    (None, "a text without an id", "fr", "c", 0),
    (None, None, None, None, None),
    (6, "word", "en", "a", 4),
    (7, "ab " * 40_000, "en", "a", 4),
    (8, "x" * 200_000, "en", "a", 4),
]
ODD_SCHEMA = "doc_id long, text string, lang string, source string, root long"


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, app="cerebra-llm-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_DOCS, ODD_SCHEMA)


@pytest.fixture(scope="session")
def documents():
    """Path of a folder with the tables at the middle scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
