"""Shared helpers of the corpus operator tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` pairs."""

    def build(rows, parts=3):
        full = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT).repartition(parts)

    return build
