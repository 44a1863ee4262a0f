"""Cleaning a feed: exact repeats, the validity flag, missing numbers, and audits.

Cleaning is three steps in a fixed order: keep one row of every set of rows equal
in all columns (null equal to null), keep rows whose validity flag is 0 (so null
flags go too), then replace missing numbers by 0. Because the flag filter only
reads a grouping column of the de-duplication, Catalyst pushes it below the
aggregate and into the Parquet scan; the result is the same as the written
order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aeolis.functions import percent
from aeolis.sources.feeds import INSTANT, SOURCE_FILE, WIND_FLAG


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column; nulls compare equal.

    Copies are merged within each input task before the one shuffle, so a row
    repeated very often is no load on one task; hashing on all columns spreads
    the rest evenly even when one complex holds a third of the rows.
    """
    return df.dropDuplicates()


def keep_valid_flag(df: DataFrame, flag: str = WIND_FLAG, checked: bool = False) -> DataFrame:
    """Rows whose ``flag`` is exactly 0; a no-op when the column is absent.

    The reading time is looked at on rows that the flag would drop, so an unreadable
    time fails the job there too; no year is below zero, so none of these rows stays.
    With ``checked``, ``check_instants`` has looked at the times already.
    """
    if flag not in df.columns:
        return df
    valid = F.col(flag) == 0
    return df.where(valid | (F.year(INSTANT) < 0) if INSTANT in df.columns and not checked else valid)


def check_instants(df: DataFrame) -> DataFrame:
    """All rows of ``df``; an unreadable reading time fails the job also on rows that a later step drops."""
    return df.where(F.coalesce(F.year(INSTANT) >= 0, F.lit(True)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def fill_numeric_zero(df: DataFrame) -> DataFrame:
    """Missing values in numeric columns become 0; text columns keep their nulls."""
    cols = numeric_columns(df)
    return df.na.fill(0.0, subset=cols) if cols else df


def clean_feed(df: DataFrame, flag: str = WIND_FLAG, checked: bool = False) -> DataFrame:
    """De-duplicate, filter on the validity flag, then zero-fill numbers; ``checked`` as in ``keep_valid_flag``."""
    return fill_numeric_zero(keep_valid_flag(drop_exact_repeats(df), flag, checked))


def cleaning_report(df: DataFrame, feed: str, flag: str = WIND_FLAG) -> DataFrame:
    """One row: rows in, exact repeats removed, invalid rows removed, rows out.

    Invalid rows are counted among the distinct rows, so
    ``rows_in = duplicates + invalid + rows_out``. One shuffle: copies are counted
    within each input task first, so a row repeated very often is no load on one task.
    """
    counted = df.groupBy(*df.columns).count()
    valid = (F.col(flag) == 0) if flag in df.columns else F.lit(True)
    agg = counted.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_in"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("rows_out"),
    )
    return agg.select(
        F.lit(feed).alias("feed"),
        F.col("rows_in"),
        (F.col("rows_in") - F.col("distinct_rows")).alias("duplicates"),
        (F.col("distinct_rows") - F.col("rows_out")).alias("invalid"),
        F.col("rows_out"),
    )


def _null_counts(df: DataFrame, columns: list[str]) -> list:
    return [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)]


def _unpivot_nulls(agg: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(columns))
    return agg.select(*keys, "rows", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, nulls)"))


def null_profile(df: DataFrame, feed: str, exclude=(SOURCE_FILE,)) -> DataFrame:
    """Percent of nulls per column, for columns with at least one null.

    Run it on the feed as loaded (repeats included, NaN already null). The percent
    is rounded half-to-even to two decimals; a column with nulls is listed even
    when that rounds to 0.
    """
    columns = [c for c in df.columns if c not in exclude]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *_null_counts(df, columns))
    long = _unpivot_nulls(agg, [], columns)
    return long.where(F.col("nulls") > 0).select(
        F.lit(feed).alias("feed"), "column_name", percent("nulls", "rows").alias("pct_null"))


def null_profile_by_file(df: DataFrame, feed: str, source: str = SOURCE_FILE) -> DataFrame:
    """``null_profile`` per landed file, so header gaps and bad deliveries stand out."""
    columns = [c for c in df.columns if c != source]
    agg = df.groupBy(source).agg(F.count(F.lit(1)).alias("rows"), *_null_counts(df, columns))
    long = _unpivot_nulls(agg, [source], columns)
    return long.where(F.col("nulls") > 0).select(
        F.lit(feed).alias("feed"), F.col(source).alias("arquivo"), "column_name",
        percent("nulls", "rows").alias("pct_null"))


def cleaning_report_by_file(df: DataFrame, feed: str, flag: str = WIND_FLAG,
                            source: str = SOURCE_FILE) -> DataFrame:
    """Per landed file: rows, repeats of a row seen earlier, and invalid-flag rows.

    Rows are compared on every column but the file name. Files are ordered by
    name, so the first copy of a distinct row (in the earliest file holding it)
    is not a repeat and every other copy is. Only the place of that earliest file is kept of a
    distinct row, as a number: the feed is shuffled once, with its copies merged before.
    """
    columns = [c for c in df.columns if c != source]
    invalid = F.coalesce(F.col(flag) != 0, F.lit(True)) if flag in df.columns else F.lit(False)
    landed = df.groupBy(source).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(invalid).alias("n_invalid"), F.lit(0).alias("_firsts"))
    names = df.agg(F.array_sort(F.collect_set(source)))
    place = F.coalesce(F.array_position(names.scalar(), F.col(source)), F.lit(0))  # rows without a file come first
    earliest = df.withColumn("_place", place).groupBy(*columns).agg(F.min("_place").alias("_place"))
    firsts = earliest.groupBy("_place").agg(F.count(F.lit(1)).alias("_firsts")).select(
        F.get(names.scalar(), (F.col("_place") - 1).cast("int")).alias(source), F.lit(0).alias("n_rows"), F.lit(0).alias("n_invalid"), "_firsts")
    return landed.unionByName(firsts).groupBy(source).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("_firsts").alias("_firsts"), F.sum("n_invalid").alias("n_invalid"),
    ).select(F.lit(feed).alias("feed"), F.col(source).alias("arquivo"),
             "n_rows", (F.col("n_rows") - F.col("_firsts")).alias("n_repeats"), "n_invalid")


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
