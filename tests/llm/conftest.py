"""Fixtures for the sample corpus."""

import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the directory containing 1,000 documents and the labels, benchmark, pages and conversations tables."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return a mapping from document id to text."""
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
