"""Small document tables made up for the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) pairs, with an extra column of a clashing name."""
    def build(rows, extra=()):
        frame = spark.createDataFrame(
            [(i, t, None, "s", len(t or "")) for i, t in rows], DOCUMENTS)
        for name in extra:
            frame = frame.selectExpr("*", f"'x' AS `{name}`")
        return frame
    return build
