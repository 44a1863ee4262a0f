"""Exact de-duplication: a Bloom filter picks the rows that may repeat, and only those shuffle.

The first pass over the fingerprints counts, for every bit of a Bloom filter, how
many rows set it, and keeps the bits set twice or more. A row whose own bits are
not all among them has no equal. The second pass sends such rows straight to the
result; the others are grouped by their full SHA-256. The filter only saves
work: a false hit is grouped alone and comes out as unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.llm.text import ascii_lower
from aeolis.sources.storage import stored

#: 64-bit words of the filter. At most this many rows of 16 bytes are broadcast,
#: whatever the size of the input; one word serves some four rows well.
FILTER_WORDS = 1 << 20


def _with_bits(fingerprints: DataFrame, filter_words: int) -> DataFrame:
    """Add the row's word of the filter and its two bits in that word."""
    h = F.xxhash64("sha256")
    bit = lambda shift: F.shiftright("h", shift).bitwiseAND(F.lit(63)).cast("int")
    return (fingerprints.withColumn("h", h)
            .withColumn("word", F.pmod("h", F.lit(filter_words)))
            .withColumn("bits", F.array(bit(40), bit(50))).drop("h"))


def _mask(bits: Column) -> Column:
    one = lambda i: F.expr("shiftleft(1L, bits[%d])" % i)
    return one(0).bitwiseOR(one(1))


def repeated_bits(fingerprints: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """The Bloom filter of bits set by two rows or more: ``word``, ``filter``."""
    return (_with_bits(fingerprints, filter_words)
            .select("word", F.explode(F.array_distinct("bits")).alias("bit"))
            .groupBy("word", "bit").count().where("count > 1")
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("filter")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_words: int = FILTER_WORDS) -> DataFrame:
    """One row per row of ``docs``, saying which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty. The row with the largest id stays. Of rows that repeat an id too, one
    stays; a null id ranks lowest. Other columns of ``docs`` are not read. An empty
    table gives no rows.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    fingerprints = stored(
        docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha256"))
        .withColumn("row", F.monotonically_increasing_id()), "fingerprints")

    probed = (_with_bits(fingerprints, filter_words)
              .join(F.broadcast(repeated_bits(fingerprints, filter_words)), "word", "left")
              .withColumn("maybe", F.coalesce(F.col("filter").bitwiseAND(_mask(F.col("bits"))) == _mask(F.col("bits")),
                                              F.lit(False)))
              .select("id", "row", "sha256", "maybe"))
    alone = probed.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha256")

    maybe = probed.where("maybe")
    # Stored, so that the join below reads two plain tables and can split a group with very many copies.
    groups = stored(maybe.groupBy("sha256").agg(F.count(F.lit(1)).alias("group_size"),
                                                F.max(F.struct("id", "row")).alias("keeper")).where("group_size > 1"),
                    "equal-texts")
    grouped = maybe.join(groups, "sha256", "left").select(
        "id", F.when(F.col("keeper").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keeper.row"), F.lit(True)).alias("kept"), "sha256")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"))
