"""Choosing monthly files by date range, and finding months that never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.functions import parse_bound
from aeolis.sources.landing import file_listing

FEEDS = ("detail", "complexes")
_FILE_MONTH = r"([0-9]{4}_[0-9]{2})"


def month_starts(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Months whose first day lies in ``[start, end]``, as ``month`` (a date).

    A mid-month start skips that month; a range holding no month start gives no
    rows.
    """
    lo = F.to_date(parse_bound(F.lit(start)))
    hi = F.to_date(parse_bound(F.lit(end)))
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "month"), 1))
    months = F.when(first <= hi, F.sequence(first, hi, F.expr("interval 1 month")))
    return spark.range(1).select(F.explode(months).alias("month"))


def files_in_month_range(spark: SparkSession, folder: str, start: str, end: str) -> list[str]:
    """Paths of the landed files whose ``yyyy_MM`` name part is a month in range."""
    wanted = month_starts(spark, start, end).select(F.date_format("month", "yyyy_MM").alias("_m"))
    listing = file_listing(spark, folder).where(F.col("length") > 0).withColumn(
        "_m", F.regexp_extract("arquivo", _FILE_MONTH, 1))
    rows = listing.join(wanted, "_m", "left_semi").select("path").collect()
    return sorted(r.path for r in rows)


def missing_months(spark: SparkSession, feed_files: DataFrame, start: str, end: str,
                   feeds=FEEDS) -> DataFrame:
    """(feed, ano_mes) for every expected month with no landed file of that feed."""
    expected = month_starts(spark, start, end).select(
        F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"),
        F.date_format("month", "yyyy-MM").alias("ano_mes"))
    landed = feed_files.select("feed", "ano_mes")
    return expected.join(landed, ["feed", "ano_mes"], "left_anti")
