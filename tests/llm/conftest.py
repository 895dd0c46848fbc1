"""Helpers of the corpus tests: small document tables built by each test."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text) or full rows."""

    def make(rows, extra: str = ""):
        full = [r if len(r) > 2 else (r[0], r[1], "en", "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT + extra)

    return make
