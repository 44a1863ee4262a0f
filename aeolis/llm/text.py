"""Text expressions and helpers shared by the operators on documents."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents that a Python worker takes apart at a time.
SLICE = 500


def slices(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in small pieces, so that what is made of them takes little memory."""
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.iloc[at:at + SLICE]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    Text of ASCII characters only, seen by its byte length, takes the faster
    ``lower``, which does the same there.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
