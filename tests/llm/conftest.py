"""Fixtures for the text operators. All texts in these tests are synthetic."""

import pytest

from shopwright.llm.corpus import read_table
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture
def texts(frame):
    """Return a factory that builds a documents DataFrame from strings, with doc_id starting at 0."""
    return lambda *values: frame("doc_id BIGINT, text STRING", *enumerate(values))


@pytest.fixture
def odd_docs(frame):
    """Return documents with nulls, blank and very long texts, duplicate rows and conflicting extra column names."""
    docs = frame(
        "doc_id BIGINT, text STRING, lang STRING, source STRING", *EDGE_CASE_ROWS
    )
    return docs.selectExpr(
        "*",
        "bigint(length(text)) AS n_chars",
        *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the directory containing 1,000 sample documents and their labels."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_labels(spark, sample):
    return read_table(spark, sample, "labels")
