"""Small tables that the tests of the text operators build."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A function from (id, text) pairs to a table with further columns, whose
    names clash with those that operators use or return."""

    def build(rows):
        schema = "doc_id long, text string, key string, n_tokens string, score string, line int, _row int"
        return spark.createDataFrame([(i, t, "k", None, "s", 1, 2) for i, t in rows], schema)

    return build
