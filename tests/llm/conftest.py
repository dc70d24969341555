"""Helpers for small document tables."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Build a ``documents`` table from texts (ids count up from 0) or rows."""

    def make(texts, partitions: int = 3):
        rows = [t if isinstance(t, tuple) else (i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS).repartition(partitions)

    return make
