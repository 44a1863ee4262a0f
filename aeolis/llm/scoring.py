"""How likely texts are, by word counts and by a self-attention model, both learned from part of the documents.

Words are counted over all documents. The commonest, a bounded number of which are sent to every task, are looked up where a
text is read; only the others are joined with their counts, and none of those is common enough to load one task.
The same pass stores each text as subword ids. The attention model starts alike in all tasks, each task
trains it on its own share of the texts, and the average of all is the start of the next round.
"""

from __future__ import annotations

import base64
import functools
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.llm import attention
from aeolis.llm.attention import Parameters
from aeolis.llm.vectors import gathered
from aeolis.sources.storage import stored

#: Words that are looked up in every task have at least one in this many of all words, so there are no more of them.
COMMON = 1 << 18
#: Longer words are never sent to every task, nor remembered by it.
LONGEST = 100
#: Distinct words that a task counts or remembers at a time, documents it takes apart, and subwords it lays out.
DISTINCT, DOCUMENTS, SUBWORDS = 300_000, 200, 1 << 18
_PIECES = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


class Subwords:
    """Subword ids of words, from a file of ranks; each word is encoded once while it is remembered."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=_PIECES, mergeable_ranks=table, special_tokens={})
        self.end = array("H", [len(table)]).tobytes()
        self.known: dict[bytes, bytes] = {}

    def _encoded(self, word: bytes) -> bytes:
        return array("H", self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace"))).tobytes()

    def ids(self, words: list[bytes]) -> bytes:
        """16-bit ids of the words, and of the end of the text."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > DISTINCT:
            self.known, new = {}, set(words)
        long = {w: self._encoded(w) for w in new if len(w) > LONGEST}
        self.known.update((w, self._encoded(w)) for w in new if len(w) <= LONGEST)
        if long:
            return b"".join(long.get(w) or self.known[w] for w in words) + self.end
        return b"".join(map(self.known.__getitem__, words)) + self.end


@functools.lru_cache(maxsize=1)
def _subwords(ranks: bytes) -> Subwords:
    """The same encoder for all tasks of a Python worker."""
    return Subwords(ranks)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS):
            yield batch.slice(at, DOCUMENTS)


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Words of every text, parted by ASCII white space, with A-Z lower-cased."""
    return (text.lower().split() for text in texts.cast(pa.binary()).to_pylist())


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8), ``learned`` (its number in the texts to learn from) and ``others`` of ``texts`` (``text``, ``learns``)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def emptied() -> Iterator[pa.RecordBatch]:
            for learns, counter in found.items():
                numbers = pa.array(counter.values(), pa.int64()), pa.array(np.zeros(len(counter), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(counter.keys(), pa.binary()), *numbers[::1 if learns else -1]],
                                                 names=["word", "learned", "others"])
                counter.clear()

        for batch in _documents(batches):
            for words, learns in zip(_words(batch.column(0)), batch.column(1).to_pylist()):
                found[learns].update(words)
            if sum(map(len, found.values())) > DISTINCT:
                yield from emptied()
        yield from emptied()

    return (texts.select("text", "learns").mapInArrow(counted, "word binary, learned long, others long")
            .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("others").alias("others")))


def _encode_texts(texts: DataFrame, counts: DataFrame, ranks: bytes) -> DataFrame:
    """Stored rows: subword ids of each text, what its common words add to its score, and its other words."""
    spark = texts.sparkSession
    number = F.col("learned") + F.col("others")
    every = counts.agg(F.coalesce(F.sum(number), F.lit(0))).first()[0]
    common = counts.where((number * COMMON >= every) & (F.octet_length("word") <= LONGEST)).select("word", "learned").toArrow()
    numbers = common.column("learned").to_numpy()
    words = common.column("word").to_pylist()
    sent = spark.sparkContext.broadcast((dict(zip(words, np.log10(numbers + 0.5).tolist())),
                                         {w for w, n in zip(words, numbers) if not n}, ranks))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, unseen, ranks = sent.value
        subwords = _subwords(ranks)
        for batch in _documents(batches):
            made: list[list] = [[] for _ in range(6)]
            for words in _words(batch.column(batch.num_columns - 1)):
                rare = Counter([w for w in words if w not in common])
                known = len(words) - rare.total() - (sum(map(unseen.__contains__, words)) if unseen else 0)
                for column, value in zip(made, (len(words), known, sum(map(common.get, words, repeat(0.0))),
                                                subwords.ids(words), list(rare), list(rare.values()))):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *[pa.array(x, t) for x, t in zip(made, types)]],
                names=[*batch.schema.names[:-1], "n_words", "n_known", "known", "ids", "rare", "times"])

    id_type = texts.schema["id"].dataType.simpleString()
    return stored(texts.select(F.monotonically_increasing_id().alias("row"), "id", "learns", "text").mapInArrow(
        encoded, f"row long, id {id_type}, learns boolean, n_words long, n_known long, known double, ids binary, "
                 "rare array<binary>, times array<long>"), "encoded-texts")


def _id_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows with the ids of their texts, in the last column, a few at a time."""
    for batch in _documents(batches):
        ids = [np.frombuffer(x, "<u2") for x in batch.column(batch.num_columns - 1).to_pylist()]
        group = np.cumsum([0] + [len(x) for x in ids[:-1]]) // SUBWORDS
        for g in np.unique(group):
            at = np.flatnonzero(group == g)
            yield batch.slice(at[0], len(at)), ids[at[0]:at[-1] + 1]


def train(encoded: DataFrame, vocabulary: int, rounds: int = 2) -> tuple[Parameters, np.ndarray]:
    """The attention model and how frequent every subword is, from the stored texts that are to be learned from.

    Subwords are counted over all these texts, and the model is trained on every block of them once: the blocks are dealt out
    over the rounds. How rows are dealt out to tasks has a small influence on the model.
    """
    texts, model = encoded.where("learns").select("ids"), Parameters.initial()
    counted = gathered(texts, lambda batches: sum(
        (np.bincount(np.concatenate(ids), minlength=vocabulary) for _, ids in _id_groups(batches)), np.zeros(vocabulary, np.int64)),
        np.add)
    counts = np.zeros(vocabulary) if counted is None else counted
    share = ((counts + 0.5) / (counts.sum() + 0.5 * vocabulary)).astype(np.float32)

    for turn in range(rounds):
        def samples(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, ids in _id_groups(batches):
                laid, owner = attention.laid_out(ids)
                blocks = np.flatnonzero(owner >= 0)
                blocks = blocks[(blocks * 2654435761 >> 8) % rounds == turn]
                for at in range(0, len(blocks), 256):
                    yield laid, blocks[at:at + 256]

        def work(batches: Iterator[pa.RecordBatch], model: Parameters = model, samples=samples) -> np.ndarray:
            better, seen = attention.trained(model, share, samples(batches))
            return np.append(better.flat() * float(seen), seen)

        summed = gathered(texts, work, np.add)
        if summed is not None and summed[-1] > 0:
            model = Parameters.from_flat(summed[:-1] / summed[-1])
    return model, share


def score_texts(docs: DataFrame, learns: Column, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each of ``docs`` with the log10 of how likely its text is, by two models.

    ``learns`` says which documents the models learn from; null counts as no. ``ranks_file`` is a file of BPE ranks on the
    machine that starts the job. Columns: the id; ``n_tokens``, the words and one end; ``n_known``, those that the learned texts
    have; ``train_tokens``, all tokens of these; ``base_score``, by their smoothed frequencies; ``score``, by the attention
    model over subwords. A null text counts as empty and has just its end. Rows that repeat an id stand side by side; an empty table gives none.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    encoded = _encode_texts(texts, counts, ranks)

    ends = encoded.where("learns").count()
    words, distinct = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    tokens, distinct = words + ends, distinct + (ends > 0)
    whole = float(np.log10(tokens + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))

    model, share = train(encoded, ranks.count(b"\n") + (not ranks.endswith(b"\n")) + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in _id_groups(batches):
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(attention.scores(model, share, ids))],
                                             names=[*rows.schema.names[:-1], "score"])

    rows = encoded.select("row", "id", "n_words", "n_known", "known", "ids")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    rare = (encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("one"))
            .select("row", F.col("one.rare").alias("word"), F.col("one.times").alias("times"))
            .join(counts.select("word", "learned"), "word", "left")
            .groupBy(F.col("row").alias("_row")).agg(
                F.sum(F.when(F.col("learned") > 0, F.col("times"))).alias("_known"),
                F.sum(F.col("times") * F.log10(F.coalesce("learned", F.lit(0)) + 0.5)).alias("_sum")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return (rows.mapInArrow(scored, f"{schema}, score double").join(rare, F.col("row") == F.col("_row"), "left").select(
        F.col("id").alias(id_col), (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + zero("_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("known") + zero("_sum") + end - (F.col("n_words") + 1) * whole).alias("base_score"), "score"))
