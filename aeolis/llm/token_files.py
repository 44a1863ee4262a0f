"""Token files: documents as token ids, compressed by a grammar for each block.

A token folder holds two Parquet tables. ``blocks`` has a row for every million ids or
so, in order of document id: the document ids and their numbers of tokens, a Re-Pair
grammar (``first``, ``rules``, and ``lengths``, the ids each rule stands for) and the
``sequence`` it leaves, of ``width`` bytes a symbol, all little-endian. ``starts`` has the number of ids before
each block. With the lengths, any range of ids is decoded without expanding the rest.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeolis.llm.repair import compress, expand, expand_range, expansion_lengths, pack, unpack

#: Characters that are split into words, and words that are kept encoded, at a time.
CHARS, CACHED_WORDS = 1 << 20, 600_000
_MARKS = b".,;:!?"


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    With ``apart``, for tokenizers that drop white space, ignore case, never join a letter
    with white space or punctuation and hand a word of ASCII letters to their model in lower case, each distinct word is
    encoded once and remembered. A text that may
    hold a special token, whose case matters, is encoded as it is.
    """

    def __init__(self, definition: str, apart: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer, self.apart = Tokenizer.from_str(definition), apart
        self.specials = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: Iterable[bytes]) -> None:
        """Remember ``words``; those that end in punctuation by way of what stands before it."""
        parted = {}
        for word in words:
            core = word.rstrip(_MARKS)
            if len(core) < len(word) and core[-1:].isalpha():
                parted[word] = core
        new = set(words).difference(parted).union(parted.values(), {w[len(c):] for w, c in parted.items()})
        new = [(w, w.decode("utf-8", "surrogatepass")) for w in new.difference(self.known)]
        for word, text in new:
            if word.isalpha():  # ASCII letters only
                self.known[word] = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        letters = [x for x in new if x[1].isalpha() and not x[0].isalpha()]
        for at in range(0, len(letters), 200):
            some = letters[at:at + 200]
            ids = self._ids(" ".join(text for _, text in some))
            ends = ((np.flatnonzero(self.is_end[ids]) + 1) * 4).tolist()
            if len(ends) == len(some):
                raw, start = ids.tobytes(), 0
                for (word, _), end in zip(some, ends):
                    self.known[word] = raw[start:end]
                    start = end
        rest = [x for x in new if x[0] not in self.known]
        for at in range(0, len(rest), 1000):
            some = rest[at:at + 1000]
            found = self.tokenizer.encode_batch_fast([text for _, text in some], add_special_tokens=False)
            self.known.update((word, np.array(e.ids, "<u4").tobytes()) for (word, _), e in zip(some, found))
        for word, core in parted.items():
            self.known[word] = self.known[core] + self.known[word[len(core):]]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.apart:
            return [self._ids(t).tobytes() for t in texts]
        whole = {i: self._ids(t).tobytes() for i, t in enumerate(texts) if any(mark in t for mark in self.specials)}
        split = [[] if i in whole else t.encode("utf-8", "surrogatepass").lower().split() for i, t in enumerate(texts)]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS // 2:  # words in use come back from the older half
            self.older, self.known, new = self.known, {}, words
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new -= again
        if new:
            self._learn(new)
        return [whole[i] if i in whole else b"".join(map(self.known.__getitem__, words)) for i, words in enumerate(split)]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, apart: bool) -> Encoder:
    """The same encoder for all tasks of a Python worker, which keeps the words it knows."""
    return Encoder(definition, apart)


def _groups(docs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    size = docs["text"].str.len().cumsum() // CHARS
    for _, group in docs.groupby(size, sort=True):
        yield group


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, words_apart: bool = False,
                      block_tokens: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``folder``, in ascending order of id.

    ``tokenizer`` is the path of a ``tokenizers`` file on the machine that starts the
    job. Each document ends with ``end_id``; a null text counts as empty. Null ids come
    first, rows that repeat an id stand together, and an empty table gives an empty folder's tables.
    ``words_apart`` promises that the tokenizer treats words as ``Encoder`` says, which saves most of the work.
    """
    definition = docs.sparkSession.sparkContext.broadcast(open(tokenizer, encoding="utf-8").read())
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        encoder, part, block = _encoder(definition.value, words_apart), TaskContext.get().partitionId(), 0
        ids, docs_in, held = [], [], 0

        def packed() -> pd.DataFrame:
            first, rules, seq = compress(np.frombuffer(b"".join(ids), "<u4"))
            width, sequence = pack(seq, first + len(rules))
            return pd.DataFrame([{
                "part": part, "block": block, "tokens": held, "docs": list(docs_in), "doc_tokens": [len(x) // 4 for x in ids],
                "first": first, "rules": rules.astype("<u4").tobytes(),
                "lengths": expansion_lengths(first, rules).astype("<u4").tobytes(),
                "width": width, "sequence": sequence}])

        for batch in batches:
            for group in _groups(batch):
                for doc, found in zip(group["doc"].tolist(), encoder.encode(group["text"].tolist())):
                    ids.append(found + end)
                    docs_in.append(None if pd.isna(doc) else doc)
                    held += len(ids[-1]) // 4
                    if held >= block_tokens:
                        yield packed()
                        ids, docs_in, held, block = [], [], 0, block + 1
        if ids:
            yield packed()

    (docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
     .repartitionByRange("doc").sortWithinPartitions("doc")
     .mapInPandas(blocks, f"part int, block int, tokens long, docs array<{id_type}>, doc_tokens array<long>, first long, "
                          "rules binary, lengths binary, width int, sequence binary")
     .write.parquet(f"{folder}/blocks"))

    written = docs.sparkSession.read.parquet(f"{folder}/blocks").select("part", "block", "tokens")
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = written.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", before(Window.orderBy("part")).alias("earlier"))
    (written.withColumn("start", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
     .select("part", "block", "tokens", (F.col("start") + F.col("earlier")).alias("start")).write.parquet(f"{folder}/starts"))


def _grammar(row) -> tuple[int, np.ndarray, np.ndarray]:
    return (int(row.first_symbol), np.frombuffer(row.rules, "<u4").reshape(-1, 2),
            unpack(row.width, row.sequence))


def _open(spark: SparkSession, folder: str) -> DataFrame:
    starts = spark.read.parquet(f"{folder}/starts").drop("tokens")
    return (spark.read.parquet(f"{folder}/blocks").join(starts, ["part", "block"])
            .withColumnRenamed("first", "first_symbol"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a token folder: ``doc_id``, ``start`` (ids before it) and ``ids`` (binary, 32 bits each)."""
    blocks = _open(spark, folder).select("start", "docs", "doc_tokens", "first_symbol", "rules", "width", "sequence")
    id_type = blocks.schema["docs"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = expand(*_grammar(row)).astype("<u4").tobytes()
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame({"doc_id": pd.Series(list(row.docs), dtype=object), "start": row.start + starts,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(starts, ends)]})

    return blocks.mapInPandas(documents, f"doc_id {id_type}, start long, ids binary")


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> list[int]:
    """Ids ``start`` to ``stop`` of the whole collection; only the blocks that hold them are read."""
    rows = (_open(spark, folder).where((F.col("start") < stop) & (F.col("start") + F.col("tokens") > start))
            .orderBy("start").toLocalIterator())
    found: list[int] = []
    for row in rows:
        first, rules, seq = _grammar(row)
        found += expand_range(first, rules, np.frombuffer(row.lengths, "<u4"), seq,
                              max(start - row.start, 0), min(stop - row.start, row.tokens)).tolist()
    return found
