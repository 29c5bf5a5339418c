"""Small corpora whose extra columns have names that operators might use themselves."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, id long"


@pytest.fixture
def documents(spark):
    """Make documents of texts, numbered from 0."""
    return lambda texts: spark.createDataFrame(
        [(k, t, None, "s", None if t is None else len(t), 0.5, 7) for k, t in enumerate(texts)], SCHEMA
    )
