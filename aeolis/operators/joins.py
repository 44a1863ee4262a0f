"""Attaching each plant reading to its complex's reading at the same instant.

The match is on the folded complex name (null matches null) and on exactly
equal reading times. Every plant reading is kept: it appears once per matching
complex row, or once with nulls when none matches. Both sides are shuffled on
(name key, instant); the hot complex spreads over all its instants, so no task
receives a whole complex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.functions import month_label, percent
from aeolis.functions.names import with_name_key
from aeolis.sources.feeds import INSTANT

COMPLEX_COLUMNS = ("val_geracaolimitada", "val_geracaoreferencia", "cod_razaorestricao", "nom_estado")
DETAIL_NAME = "nom_conjuntousina"
COMPLEX_NAME = "nom_usina"
MATCHED = "_matched"


class ColumnClashError(ValueError):
    """A column added by a join already exists on the left side."""


def _keyed_sides(detail: DataFrame, complexes: DataFrame, added):
    clash = [c for c in added if c in detail.columns]
    if clash:
        raise ColumnClashError(f"left side already has column(s): {', '.join(clash)}")
    left = with_name_key(detail, DETAIL_NAME, "_key")
    right = with_name_key(complexes, COMPLEX_NAME, "_rkey").select(
        "_rkey", F.col(INSTANT).alias("_rinstant"), *added)
    cond = left["_key"].eqNullSafe(right["_rkey"]) & (left[INSTANT] == right["_rinstant"])
    return left, right, cond


def attach_complex_readings(detail: DataFrame, complexes: DataFrame, added=COMPLEX_COLUMNS,
                            with_marker: bool = False) -> DataFrame:
    """Left join of plant readings to complex readings, plus the ``ano_mes`` label.

    With ``with_marker`` the result carries ``_matched``: true when the row found
    a complex reading, null when it did not.
    """
    left, right, cond = _keyed_sides(detail, complexes, list(added))
    if with_marker:
        right = right.withColumn(MATCHED, F.lit(True))
    joined = left.join(right, cond, "left")
    keep = [*detail.columns, *added] + ([MATCHED] if with_marker else [])
    return joined.select(*keep, month_label(INSTANT).alias("ano_mes"))


def join_audit(detail: DataFrame, complexes: DataFrame) -> DataFrame:
    """One row: rows before and after the join, fan-out, and unmatched readings.

    Matches per (key, instant) are counted on the complex side first, so the
    audit needs no materialised join output: rows after is the sum over plant
    rows of ``max(1, matches)``, unmatched the plant rows with no match.
    """
    left = with_name_key(detail, DETAIL_NAME, "_key").select("_key", INSTANT)
    matches = (with_name_key(complexes, COMPLEX_NAME, "_rkey")
               .groupBy("_rkey", F.col(INSTANT).alias("_rinstant")).agg(F.count(F.lit(1)).alias("_n")))
    cond = left["_key"].eqNullSafe(matches["_rkey"]) & (left[INSTANT] == matches["_rinstant"])
    per_row = left.join(matches, cond, "left")
    agg = per_row.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(F.coalesce(F.col("_n"), F.lit(1))), F.lit(0)).cast("long").alias("rows_after"),
        F.count_if(F.col("_n").isNull()).alias("unmatched"),
    )
    return agg.select(
        "rows_before", "rows_after",
        (F.col("rows_before") != F.col("rows_after")).alias("fan_out"),
        "unmatched",
        percent("unmatched", "rows_after").alias("pct_unmatched"),
    )


def unmatched_by_complex(joined_with_marker: DataFrame) -> DataFrame:
    """Per complex name and month: joined rows and those with no complex reading."""
    return joined_with_marker.groupBy(DETAIL_NAME, "ano_mes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(MATCHED).isNull()).alias("unmatched"),
    ).withColumn("pct_unmatched", percent("unmatched", "n_rows"))
