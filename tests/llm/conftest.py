"""Small documents for the corpus operators; all texts, addresses and credentials in these tests are made up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


@pytest.fixture
def documents(spark):
    """Makes a table of documents, with columns named like those the operators use, from ``(doc_id, text)`` pairs."""

    def make(pairs):
        return spark.createDataFrame([(i, t, "en", None, 0, "own", 7) for i, t in pairs], COLUMNS)

    return make
