"""Documents that hold benchmark items, by MinHash containment search.

An item leaks when a document holds at least ``share`` of the item's distinct
shingles, however long the document is. The items are partitioned by size, in powers
of two, and each keeps its smallest shingle hashes: as many as the largest item of its
partition could miss, plus one. A document that misses all of them misses more than
the share allows, so the search loses no leak. Documents only look up these few
hashes; what they hit is then checked on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.operators.sizing import bounded_broadcast
from aeolis.sources.storage import stored

#: Rows of 16 bytes up to which the items' hashes are sent to every task.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(words: int, join) -> Column:
    """All runs of ``words`` words of the array ``tokens``, each put through ``join``."""
    starts = F.when(F.size("tokens") >= words, F.sequence(F.lit(1), F.size("tokens") - (words - 1))).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: join(*[F.element_at("tokens", i + k) for k in range(words)]))


def contaminated(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and an item it holds: both ids and ``containment``.

    Words are runs of letters and digits, compared in lower case. An item of fewer than
    ``words`` words is one shingle as a whole; items without a word and null texts match nothing. Rows that
    repeat an id count as one document or item of all their shingles' pairs. Rows
    without an id are passed over. Only the named columns are read.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    wanted = stored(
        items.where(F.col(item_id_col).isNotNull())
        .select(F.col(item_id_col).alias("item"), _words(F.col(item_text_col)).alias("tokens"))
        .where(F.size("tokens") > 0)
        .select("item", F.least(F.size("tokens"), F.lit(words)).alias("words"), F.when(F.size("tokens") < words, F.array(
            F.array_join("tokens", " "))).otherwise(F.array_distinct(_shingles(words, lambda *w: F.concat_ws(" ", *w)))).alias("shingles")),
        "benchmark-shingles")
    sizes = [r.words for r in wanted.select("words").distinct().orderBy("words").collect()]  # at most ``words`` of them

    def all_shingles(join) -> Column:
        return F.concat(*[_shingles(size, join) for size in sizes or [words]])


    n = F.size("shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1).cast("int") - 1
    missed = F.floor(largest * (1 - share) + 1e-9).cast("int")
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    sketches = stored(wanted.select("item", F.explode(F.slice(hashes, 1, missed + 1)).alias("hash")), "benchmark-sketches")

    probes = (texts.select("doc", _words(F.col("text")).alias("tokens"))
              .select("doc", F.explode(all_shingles(lambda *w: F.xxhash64(F.concat_ws(" ", *w)))).alias("hash")))
    pairs = stored(probes.join(bounded_broadcast(sketches, sketches.count(), BROADCAST_ROWS), "hash")
                   .select("doc", "item").distinct(), "benchmark-candidates")

    held = (texts.join(pairs, "doc").select("doc", "item", _words(F.col("text")).alias("tokens"))
            .select("doc", "item", all_shingles(lambda *w: F.concat_ws(" ", *w)).alias("held")))
    containment = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (held.join(wanted, "item").select("doc", "item", containment.alias("containment"))
            .where(F.col("containment") >= share - 1e-9)
            .groupBy("doc", "item").agg(F.max("containment").alias("containment"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "containment"))
