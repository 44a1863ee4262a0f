"""Matching keys for free-text names.

The per-plant and per-complex feeds spell one complex differently
(``Conj. São João`` against ``CONJ SAO-JOAO``, full-width digits, Roman numeral
characters). Both are reduced to a key: upper-case the text, apply Unicode
compatibility decomposition (NFKD), drop every non-ASCII character, then keep
only ``A-Z`` and ``0-9``, in that order.

Spark has no Unicode normalization expression. Every step above acts on one
character at a time (upper-casing is context free and NFKD only reorders
combining marks, which are non-ASCII and dropped anyway), so the key of a text
is the concatenation of the keys of its characters. The per-character key is
tabulated once from Python's ``unicodedata`` and applied as JVM expressions:
a ``translate`` for characters whose key is one character, a fold over a literal
table (run only when such a character is present) for the few whose key is
longer, and a final regular expression that drops the rest. No Python worker runs.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.functions.columns import as_column

_KEPT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
# Code points of Latin letters, combining marks and general punctuation.
_COMMON = (*range(0x180), *range(0x300, 0x370), *range(0x2000, 0x2070))


def character_key(ch: str) -> str:
    """Key of a single character: upper-case, NFKD, ASCII A-Z and 0-9 only."""
    return "".join(c for c in unicodedata.normalize("NFKD", ch.upper()) if c in _KEPT)


def fold_text(text: str | None) -> str | None:
    """The same fold in plain Python, for checks and small inputs."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text.upper())
    return "".join(c for c in decomposed.encode("ascii", "ignore").decode("ascii") if c in _KEPT)


@functools.cache
def _fold_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(translate-from, translate-to, expansions) over every assigned code point."""
    single_from: list[str] = []
    single_to: list[str] = []
    expansions: list[tuple[str, str]] = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch) == "Cn":
            continue
        key = character_key(ch)
        if key == ch or key == "":
            continue
        if len(key) == 1:
            single_from.append(ch)
            single_to.append(key)
        else:
            expansions.append((ch, key))
    return "".join(single_from), "".join(single_to), tuple(expansions)


def fold_name(name) -> Column:
    """Column expression giving the matching key of ``name``; null stays null.

    Nearly every text takes one ``translate``, which also deletes the common characters that no key has. Only
    where a character beyond ASCII is left over are those replaced whose key has several characters, and
    the rest dropped by a regular expression.
    """
    c = as_column(name)
    single_from, single_to, expansions = _fold_tables()
    # One SQL text: a column object for each character would take seconds to make.
    table = F.expr(f"array({', '.join(f"struct('{ch}' as ch, '{key}' as key)" for ch, key in expansions)})")
    present = F.filter(table, lambda e: F.contains(c, e["ch"]))
    expanded = F.aggregate(present, c, lambda text, e: F.replace(text, e["ch"], e["key"]))
    dropped = "".join(ch for ch in map(chr, _COMMON) if not character_key(ch))
    short = F.translate(c, single_from + dropped, single_to)
    whole = F.regexp_replace(F.translate(expanded, single_from, single_to), "[^A-Z0-9]+", "")
    return F.when(F.octet_length(short) == F.char_length(short), short).otherwise(whole)


def with_name_key(df: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Add ``key_col``, the matching key of ``name_col``.

    The key is worked out row by row where the row is read: rows are not shuffled by
    name, which few names would make uneven, and no job runs before the plan does.
    """
    return df.withColumn(key_col, fold_name(name_col))
