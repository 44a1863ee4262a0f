"""Language identification by cross-parsing.

Each language has a suffix automaton of labelled text. A text is parsed greedily into
phrases, each the longest match with that language's text; the language needing
fewest phrases wins. A phrase costs the logarithm of the training text's length,
which turns the difference in phrases into a probability.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolis.llm.text import SLICE

UNKNOWN = "und"
#: Letters that get symbols of their own; rarer ones are spelled by the hexadecimal digits of their code points.
LETTERS = 62
#: Symbols from 1 on that stand for digits, and what marks a letter spelled by them.
DIGITS, SPELLED = 16, 255
_SHIFTS = np.arange(16, -1, -4, dtype=np.uint32)
#: Symbols parsed in one go. A long text is parsed in blocks, each from the start of a phrase.
BLOCK = 512
#: Pieces that a long text to learn from is taken in.
PIECES = 16


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols``: a row per state, -1 where there is none."""
    moves, link, length, last = np.full((2 * len(symbols) + 2, width), -1, np.int32), [-1], [0], 0
    for c in symbols:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and moves[at, c] < 0:
            moves[at, c] = new
            at = link[at]
        if at != -1:
            to = int(moves[at, c])
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(link)
                link.append(link[to])
                length.append(length[at] + 1)
                moves[copy] = moves[to]
                while at != -1 and moves[at, c] == to:
                    moves[at, c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return moves[:len(link)]


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table; see the module."""

    languages: list[str]
    symbols: np.ndarray   # of each code point: 0 for what is neither letter nor mark, or SPELLED
    steps: np.ndarray     # next state times width, negative if a phrase ends before the symbol
    starts: np.ndarray    # first state of each language times width
    width: int
    phrase_cost: float    # natural logarithm of the training text's length

    @classmethod
    def fit(cls, texts: dict[str, list[str]], letters: int) -> "LanguageModel":
        """From up to ``letters`` symbols of each language's texts, an equal share of each, taken from all over the text."""
        points, counts = np.unique(np.concatenate([_points(" ".join(t)) for t in texts.values()] or [np.zeros(0, np.uint32)]),
                                   return_counts=True)
        is_letter = np.array([unicodedata.category(chr(p))[0] == "L" for p in points], bool)
        common = points[is_letter][np.argsort(-counts[is_letter], kind="stable")][:LETTERS]
        symbols = np.array([SPELLED * (unicodedata.category(chr(p))[0] in "LM") for p in range(sys.maxunicode + 1)], np.uint8)
        width = 1 + DIGITS + len(common)
        symbols[common] = np.arange(1 + DIGITS, width)
        tables, starts, longest, offset = [], [], 2, 0
        for language in sorted(texts):
            share = max(1, letters // max(1, len(texts[language])))
            own = np.concatenate([_spread(_symbols(t, symbols), share) for t in texts[language]])[:letters]
            moves = suffix_automaton(own.tolist(), width)
            longest = max(longest, len(own))
            root = np.where(moves[0] < 0, 0, moves[0])
            to = np.where(moves < 0, -(root[None, :] + offset) - 1, moves + offset)
            tables.append(np.where(to < 0, (to + 1) * width - 1, to * width).astype(np.int32))
            starts.append(offset * width)
            offset += len(moves)
        steps = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        return cls(sorted(texts), symbols, steps, np.array(starts, np.int32), width, float(np.log(longest)))

    def phrases(self, texts: Iterable[str | None]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        coded = [_symbols(t or "", self.symbols) for t in texts]
        blocks = np.array([-(-len(c) // BLOCK) for c in coded], np.int64)
        total = np.zeros((len(self.languages), len(coded)), np.int64)
        if not blocks.sum() or not self.languages:
            return total.T
        sizes = np.concatenate([[min(BLOCK, len(c) - i * BLOCK) for i in range(n)] for c, n in zip(coded, blocks)]).astype(int)
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((len(sizes), BLOCK), np.uint8)
        grid[np.arange(BLOCK)[None, :] < sizes[:, None]] = np.concatenate(coded)
        grid = np.ascontiguousarray(grid[order].T)
        active = np.searchsorted(-sizes[order], -np.arange(BLOCK), side="left")
        for i, start in enumerate(self.starts):
            state, ended = np.full(len(sizes), start, np.int32), np.ones(len(sizes), np.int32)
            for column, n in zip(grid, active):
                step = self.steps[state[:n] + column[:n]]
                new = step < 0
                ended[:n] += new
                state[:n] = np.where(new, -step - 1, step)
            back = np.empty_like(ended)
            back[order] = ended
            total[i] = np.bincount(np.repeat(np.arange(len(coded)), blocks), back, len(coded))
        return total.T

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its probability; ``und`` and 0 without letters or languages."""
        texts = list(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        needed = self.phrases(texts)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)  # Unicode category L
        cost = (needed - needed.min(axis=1, keepdims=True)) * self.phrase_cost
        score = 1 / np.exp(-np.minimum(cost, 700)).sum(axis=1)
        best = needed.argmin(axis=1)
        return ([self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered)],
                np.where(lettered, score, 0.0).tolist())


def _spread(coded: np.ndarray, share: int) -> np.ndarray:
    """``share`` symbols in up to ``PIECES`` equal pieces from all over a text, or the whole of a shorter one."""
    size = -(-share // PIECES)
    if len(coded) <= share:
        return coded
    starts = np.linspace(0, len(coded) - size, -(-share // size)).astype(int)
    return np.concatenate([coded[start:start + size] for start in starts])[:share]


def _symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """The text as symbols: one or five for each letter, and one 0 for all that stands between letters."""
    points = _points(text)
    coded = symbols[points]
    if not len(coded):
        return coded
    gap = coded == 0
    kept = ~(gap & np.concatenate(([True], gap[:-1])))
    coded = coded[kept]
    spelled = coded == SPELLED
    if spelled.any():
        digits = (points[kept][spelled][:, None] >> _SHIFTS) % DIGITS + 1
        each = np.where(spelled, len(_SHIFTS), 1)
        coded = np.repeat(coded, each)
        coded[np.repeat(spelled, each)] = digits.ravel()
    return coded


def _pieces(text: Column, most: int) -> Column:
    """A text of at most ``most`` characters as it is, and ``PIECES`` equal pieces from all over a longer one."""
    room, size = F.char_length(text) - most // PIECES, most // PIECES
    piece = lambda i: F.substring(text, (i * room / (PIECES - 1)).cast("int") + 1, F.lit(size))
    return F.when(F.char_length(text) <= most, text).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), piece), " "))


def fit_languages(docs: DataFrame, docs_per_language: int = 64, letters: int = 1 << 15, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language that ``lang_col`` names from a bounded sample of its documents.

    At most ``docs_per_language`` documents of each language are read, those whose ids
    hash lowest, and ``letters`` symbols of them are kept. Null languages, ids and texts
    teach nothing.
    """
    by_hash = Window.partitionBy("lang").orderBy("hash", "id")
    sample = (docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.xxhash64(id_col).alias("hash"))
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= docs_per_language).select("lang", "id"))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), ["id", "lang"]).where(F.col("text").isNotNull())
            .select("lang", "id", _pieces(F.col("text"), 2 * letters).alias("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.id)):
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel.fit(texts, letters)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), added or replaced.

    The whole text counts. A text that is null or has no letter gives ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(texts.iloc[at:at + SLICE]) for at in range(0, len(texts), SLICE)]
        return pd.DataFrame({"lang_pred": [x for f in found for x in f[0]], "score": [x for f in found for x in f[1]]},
                            index=texts.index)

    rest: list[Column] = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*rest, predict(F.col(text_col).cast("string")).alias("_found"))
    return found.select(*rest, "_found.lang_pred", "_found.score")
