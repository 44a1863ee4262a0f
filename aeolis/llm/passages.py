"""Repeated passages: runs of sentences that an earlier place has already.

From each sentence of a document, a span takes the shortest run of at least
``sentences`` sentences with ``min_words`` words or more; a sentence of twice as many
words makes a span alone. In scripts that put no spaces between words, every few letters
count as a word. Spans are hashed and matched over all documents. The first place of a repeated span, by id and position, stays;
every sentence that another place covers goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.llm.text import slices
from aeolis.sources.storage import stored

#: A sentence with the white space after it: up to a full stop, question or exclamation mark, or a line break.
SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)\s*|\n\s*|\Z)", re.S)
#: The same for all scripts: their own marks need no white space after them, and Thai and Lao end sentences by a space.
ANY_SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+(?=\s)\s*|\n\s*|\Z"
                          r"|(?:[。！？｡؟۔।॥\u1362\u1367\u0f0d\u0f0e\u104b\u17d4\u17d5]|．(?!\d))+[」』）”’》】]*\s*|(?<=[\u0e00-\u0eff])[^\S\n]+(?=[\u0e00-\u0eff]))", re.S)
#: As many letters as a word has on average, in scripts without spaces: Chinese and Japanese; Thai, Lao, Tibetan, Burmese and Khmer.
UNSPACED = re.compile(r"[\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}"
                      r"|[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]{4}")


def sentences_of(text: str | None) -> list[str]:
    """The sentences of ``text``, which joined give the text again."""
    text = text or ""
    return [s for s in (SENTENCE if text.isascii() else ANY_SENTENCE).findall(text) if s]


def spans(parts: list[str], sentences: int, min_words: int) -> Iterable[tuple[bytes, int, int]]:
    """Hash, first sentence and number of sentences of each span."""
    words = [p.strip().encode("utf-8", "surrogatepass").lower().split() for p in parts]
    sizes = [len(w) if p.isascii() else max(len(w), len(w) - 1 + len(UNSPACED.findall(p))) for p, w in zip(parts, words)]
    joined, end, held = [b" ".join(w) for w in words], 0, 0
    enough = lambda n, held: held >= min_words and (n >= sentences or held >= 2 * min_words)
    for start in range(len(parts)):
        if sizes[start] >= 2 * min_words:
            end, held = start + 1, sizes[start]
        while end < len(parts) and not enough(end - start, held):
            held += sizes[end]
            end += 1
        if not enough(end - start, held):
            return
        yield xxhash.xxh3_128_digest(b"\n".join(joined[start:end])), start, end - start
        held -= sizes[start]


def without_repeated_passages(docs: DataFrame, sentences: int = 2, min_words: int = 12, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, and what was cut.

    Adds or replaces ``n_sentences`` (before), ``n_removed`` and ``removed`` (the numbers
    of the sentences that went, from 0). Case and white space do not matter to a match.
    Other columns stay, null text comes back as empty, rows without an id keep their
    text. Of rows that repeat an id each counts on its own, and the same sentences go
    from all of them.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def found(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in slices(batches):
            rows = [(h, doc, at, n) for doc, text in zip(batch["doc"], batch["text"])
                    for h, at, n in spans(sentences_of(text), sentences, min_words)]
            yield pd.DataFrame(rows, columns=["span", "doc", "at", "n"]).astype({"doc": batch["doc"].dtype})

    all_spans = (docs.where(F.col(id_col).isNotNull())
                 .select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
                 .mapInPandas(found, f"span binary, doc {id_type}, at int, n int"))
    # Stored, so that the join below reads plain tables and can split a span found in very many places.
    repeated = stored(all_spans.groupBy("span")
                      .agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("doc", "at")).alias("first"))
                      .where("places > 1").select("span", "first"), "repeated-passages")
    cut = (all_spans.join(repeated, "span").where(F.struct("doc", "at") != F.col("first"))
           .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("at", "n")).alias("_cut")))

    @F.pandas_udf("text string, n_sentences int, n_removed int, removed array<int>")
    def cleaned(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, cuts):
            parts = sentences_of(text)
            gone = set() if places is None else {i for p in places for i in range(p["at"], p["at"] + p["n"])}
            gone = {i for i in gone if i < len(parts)}
            rows.append(("".join(p for i, p in enumerate(parts) if i not in gone), len(parts), len(gone), sorted(gone)))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed", "removed"])

    rest = [c for c in docs.columns if c not in ("n_sentences", "n_removed", "removed", "_doc", "_cut")]
    joined = docs.select(*rest).join(cut, F.col(id_col) == F.col("_doc"), "left").withColumn(
        "_doc", cleaned(F.col(text_col).cast("string"), "_cut"))
    return joined.select(*[F.col("_doc.text").alias(c) if c == text_col else F.col(c) for c in rest],
                         "_doc.n_sentences", "_doc.n_removed", "_doc.removed")
