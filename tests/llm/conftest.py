from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, key string, spans int, kept int"


@pytest.fixture(scope="session")
def table(spark):
    """Make a document table with extra columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in rows], SCHEMA)

    return make


#: Rows that every operator must take: NULL ids and texts, empty and blank texts, repeated rows and ids.
ODD_ROWS = [
    (None, None),
    (None, "a b c"),
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "same words here"),
    (4, "same words here"),
    (5, "one text"),
    (5, "another text"),
    (6, "x" * 5000),
    (7, "été 中文 \U0001f600"),
]


@pytest.fixture
def odd(table):
    return table(ODD_ROWS)
