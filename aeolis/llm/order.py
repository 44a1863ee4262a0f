"""Ranks and running totals over whole tables, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolis.sources.storage import stored


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` sorted over all partitions and stored, with each row's ``part`` and ``place``.

    ``part`` numbers the partitions in order and ``place`` the rows within one.
    """
    width = 33
    row = F.monotonically_increasing_id()
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", row)
              .withColumn("part", F.shiftright("place", width).cast("int"))
              .withColumn("place", F.col("place").bitwiseAND(F.lit((1 << width) - 1))))
    return stored(placed, "ordered")


def ranked(df: DataFrame, rank: str, within: list[str], *order: str | Column) -> DataFrame:
    """Add ``rank``: the row's number, from 0, among the rows of its group in this order.

    Groups may be of any size: rows are numbered within each sorted partition, and
    only one count for each partition and group is summed up. Null is a group.
    """
    placed = in_order(df, *within, *order)
    counts = placed.groupBy("part", *within).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("from"))
    before = F.coalesce(F.sum("rows").over(
        Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("part").alias("_part"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(within)],
                            (before - F.col("from")).alias("_offset"))
    same = F.col("part") == F.col("_part")
    for i, c in enumerate(within):
        same &= F.col(c).eqNullSafe(F.col(f"_{i}"))
    return (placed.join(offsets, same).withColumn(rank, F.col("place") + F.col("_offset"))
            .select(*df.columns, rank))
