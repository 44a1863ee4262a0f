"""Reversible line de-duplication over a growing collection of documents.

A ``LineIndex`` keeps three stored tables. ``references`` has one row for each line
key and document, and ``counts`` each key's number of documents and the largest id
among them; both are exact. ``filters`` has a cuckoo filter for each shard of the
keys, which holds the keys found in enough documents to be dropped. Adding
documents raises counts and puts the keys that reach the limit in the filters; removing
documents lowers them and takes keys out again, so lines come back once they are
rare. Cleaning asks the filters first: only lines that may be dropped are shuffled to
the counts, which decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.llm.cuckoo import SLOTS, CuckooFilter
from aeolis.llm.text import slices
from aeolis.sources.storage import stored

SPACE = b" \t\n\x0b\x0c\r"
#: The filters never take more than SHARDS * BUCKETS * 8 bytes, here 4 MB, for a million keys.
SHARDS = 64
BUCKETS = 1 << 13
#: Share of a filter's slots that may be taken; a fuller shard goes without a filter.
LOAD = 0.9

_FILTERS = "shard int, filter binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line, without outer white space and with A-Z as a-z; None if too short."""
    line = line.strip(SPACE).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8")[::2]


def _update_filter(buckets: int):
    """Apply a shard's new and withdrawn keys to its filter; no filter means that it is too full."""
    def update(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        shard = int((old if len(old) else changes)["shard"].iloc[0])
        found = CuckooFilter(buckets, old["filter"].iloc[0] if len(old) else None)
        found.delete(_hashes(changes["key"][~changes["repeated"]]))
        whole = found.add(_hashes(changes["key"][changes["repeated"]]))
        return pd.DataFrame({"shard": [shard], "filter": [found.to_bytes() if whole else None]})
    return update


@dataclass(frozen=True)
class LineIndex:
    """Exact reference counts of lines, with a cuckoo filter for each shard; see the module."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int = 3
    min_chars: int = 20
    id_col: str = "doc_id"
    text_col: str = "text"
    shards: int = SHARDS
    buckets: int = BUCKETS

    @classmethod
    def empty(cls, docs: DataFrame, **options) -> "LineIndex":
        """An index without documents, for ids of the type that ``docs`` has."""
        id_type = docs.schema[options.get("id_col", cls.id_col)].dataType.simpleString()
        table = lambda columns: docs.sparkSession.createDataFrame([], columns)
        return cls(table(f"key binary, doc {id_type}"), table(f"key binary, docs long, last {id_type}"),
                   table(_FILTERS), **options)

    def _keys(self, docs: DataFrame) -> DataFrame:
        """Each document's distinct line keys: ``key``, ``doc``."""
        id_type, least = docs.schema[self.id_col].dataType.simpleString(), self.min_chars

        def keys(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
            for batch in slices(batches):
                found = [(k, doc) for doc, text in zip(batch["doc"], batch["text"])
                         for k in {line_key(x, least) for x in _lines(text)} if k]
                yield pd.DataFrame(found, columns=["key", "doc"]).astype({"doc": batch["doc"].dtype})

        return (docs.where(F.col(self.id_col).isNotNull())
                .select(F.col(self.id_col).alias("doc"), F.col(self.text_col).cast("string").alias("text"))
                .mapInPandas(keys, f"key binary, doc {id_type}"))

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")

    def _with_counts(self, references: DataFrame, counts: DataFrame) -> "LineIndex":
        """The index after its counts changed, with the filters brought in line."""
        was = self.counts.where(F.col("docs") >= self.min_docs).select("key", F.lit(True).alias("was"))
        now = counts.where(F.col("docs") >= self.min_docs).select("key", F.lit(True).alias("now"))
        changes = stored(was.join(now, "key", "full").where("was is null or now is null")
                         .select("key", F.col("now").isNotNull().alias("repeated")).withColumn("shard", self._shard()),
                         "line-changes")
        room = int(self.buckets * SLOTS * LOAD)
        held = (now.withColumn("shard", self._shard()).groupBy("shard").count()
                .select("shard", (F.col("count") <= room).alias("fits")))
        known = self.filters.join(held, "shard", "left").where("coalesce(fits, true)").drop("fits")
        # A shard that had no filter, or outgrew it, starts anew from all its keys.
        ready = known.where("filter is not null")
        fresh = (now.withColumn("shard", self._shard()).join(held.where("fits"), "shard")
                 .join(ready.select("shard"), "shard", "left_anti").select("key", F.lit(True).alias("repeated"), "shard"))
        moved = changes.join(ready.select("shard"), "shard", "left_semi").select("key", "repeated", "shard")
        built = (ready.groupBy("shard").cogroup(moved.unionByName(fresh).groupBy("shard"))
                 .applyInPandas(_update_filter(self.buckets), _FILTERS))
        full = held.where("not fits").select("shard", F.lit(None).cast("binary").alias("filter"))
        return replace(self, references=references, counts=counts,
                       filters=stored(built.unionByName(full), "line-filters"))

    def add(self, docs: DataFrame) -> "LineIndex":
        """The index with the lines of ``docs``; a document that it has already gains only new lines."""
        new = self._keys(docs).distinct()
        if not self.references.isEmpty():
            new = new.join(self.references, ["key", "doc"], "left_anti")
        new = stored(new, "line-references")
        added = new.groupBy("key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        counts = (self.counts.unionByName(added).groupBy("key")
                  .agg(F.sum("docs").alias("docs"), F.max("last").alias("last")))
        return self._with_counts(self.references.unionByName(new), stored(counts, "line-counts"))

    def remove(self, ids: DataFrame) -> "LineIndex":
        """The index without the documents whose ids ``ids`` lists; unknown ids change nothing."""
        gone = ids.select(F.col(self.id_col).alias("doc")).distinct()
        left = stored(self.references.join(gone, "doc", "left_anti").select("key", "doc"), "line-references")
        touched = self.references.join(gone, "doc", "left_semi").select("key").distinct()
        recount = (left.join(touched, "key", "left_semi").groupBy("key")
                   .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last")))
        counts = self.counts.join(touched, "key", "left_anti").unionByName(recount)
        return self._with_counts(left, stored(counts, "line-counts"))

    def _possible(self, docs: DataFrame) -> DataFrame:
        """The document lines that the filters can't rule out: ``key``, ``doc``."""
        filters = {r["shard"]: r["filter"] for r in self.filters.toLocalIterator()}
        whole = np.array([s not in filters or filters[s] is not None for s in range(self.shards)])
        empty = CuckooFilter(self.buckets).to_bytes()
        shared = docs.sparkSession.sparkContext.broadcast(
            b"".join(filters.get(s) or empty for s in range(self.shards)))
        buckets, size = self.buckets, len(empty)

        @F.pandas_udf("boolean")
        def possible(keys: pd.Series, shards: pd.Series) -> pd.Series:
            hashes, out = _hashes(keys), np.zeros(len(keys), bool)
            for shard in np.unique(shards):
                mine = (shards == shard).to_numpy()
                out[mine] = (CuckooFilter(buckets, memoryview(shared.value)[shard * size:(shard + 1) * size])
                             .has(hashes[mine]) if whole[shard] else True)
            return pd.Series(out)

        return self._keys(docs).where(possible("key", self._shard()))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that larger documents of the index repeat.

        A line goes if its key has ``min_chars`` characters or more, stands in
        ``min_docs`` documents or more, and this is not the largest of them. The text is
        replaced, null by empty, and ``n_lines`` (before) and ``n_dropped`` are added or
        replaced; other columns stay. Rows without an id keep all lines. Rows that
        share an id count as one document.
        """
        repeated = self.counts.where(F.col("docs") >= self.min_docs)
        drops = (self._possible(docs).join(repeated, "key").where("doc <> last")
                 .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("key").alias("_drops")))
        least = self.min_chars

        @F.pandas_udf("text string, n_lines long, n_dropped long")
        def cleaned(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            rows = []
            for text, gone in zip(texts, drops):
                lines = _lines(text)
                gone = set() if gone is None else {bytes(k) for k in gone}
                kept = [x for x in lines if line_key(x, least) not in gone] if gone else lines
                rows.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)))
            return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

        rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "_doc", "_drops")]
        joined = docs.select(*rest).join(drops, F.col(self.id_col) == F.col("_doc"), "left").withColumn(
            "_doc", cleaned(F.col(self.text_col).cast("string"), "_drops"))
        return joined.select(*[F.col("_doc.text").alias(c) if c == self.text_col else F.col(c) for c in rest],
                             "_doc.n_lines", "_doc.n_dropped")
