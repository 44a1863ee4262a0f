"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, sha string, span string, id string, kind int"
LONG = "several plain words about the weather in the hills today. " * 400

ODD_TEXTS = [
    None, "", " \n\t ", "Word", "İstanbul ÀÉ", "\x01 odd \x01", "One line that repeats in many places\nb", LONG, LONG.upper(),
    "A first sentence that many papers share word for word. And a second one that follows it each time.\nown end one",
    "Own start. A first sentence that many papers share word for word. And a second one that follows it each time.",
    "x\none line that repeats in many places ", "One line that repeats in many places", "a@b.co and 10.0.0.1", "a@b.co and 10.0.0.1",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with nulls in other columns, names that clash with inner ones, and a repeated row."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 4 else None, "x", "x", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def ragged_docs(odd_docs):
    """The odd documents with every row twice and a row of nulls."""
    nulls = odd_docs.sparkSession.createDataFrame([(None,) * 8], SCHEMA)
    return odd_docs.unionByName(odd_docs).unionByName(nulls)
