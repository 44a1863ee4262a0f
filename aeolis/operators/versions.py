"""Which version of a reading counts when later files restate it, and how much months change after their own file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.functions import extract_code, month_label
from aeolis.operators.cleaning import fill_numeric_zero, keep_valid_flag
from aeolis.sources.feeds import INSTANT, SOURCE_FILE

#: Month in a landed file's name, as in ``detail_2025_10.csv``.
FILE_MONTH = r"([0-9]{4}_[0-9]{2})"

#: Columns that decide, in this order, between differing plant readings of one file.
PLANT_ORDER = ("val_geracaoverificada", "val_geracaoestimada", "val_ventoverificado", "ceg", "nom_conjuntousina",
               "id_subsistema", "id_estado")


def latest_versions(readings: DataFrame, files: DataFrame, keys: list[str], order) -> DataFrame:
    """One whole row for each value of ``keys``: that of the file landed last.

    ``files`` gives the landing time (``chegada``) of each file (``arquivo``); files not listed count as
    earliest, and of files landed together the greater name wins. Of several rows in that file the greatest by
    ``order`` is taken, null lowest, then by the other columns. Versions are compared within each input task
    before the shuffle, so a reading sent very often is no load on one task.
    """
    landed = files.groupBy(F.col(SOURCE_FILE).alias("_file")).agg(F.max("chegada").alias("_landed"))
    rest = [c for c in readings.columns if c not in (*keys, *order, SOURCE_FILE)]
    version = F.struct("_landed", SOURCE_FILE, *order, *rest)
    best = (readings.join(landed, F.col(SOURCE_FILE) == F.col("_file"), "left")
            .groupBy(*keys).agg(F.max(version).alias("_version")))
    return best.select(*[F.col(c) if c in keys else F.col("_version")[c].alias(c) for c in readings.columns])


def latest_plant_readings(detail: DataFrame, files: DataFrame) -> DataFrame:
    """Valid plant readings, one for each core plant code (``code``) and instant, from the file landed last.

    ``detail`` is the per-plant feed as loaded, with ``arquivo``. Missing numbers become 0, as in cleaning; rows
    without a core code go.
    """
    valid = fill_numeric_zero(keep_valid_flag(detail)).select(extract_code("ceg").alias("code"), "*")
    return latest_versions(valid.where(F.col("code").isNotNull()), files, ["code", INSTANT], PLANT_ORDER)


def _file_month(name: str) -> Column:
    """``yyyy-MM`` of a landed file's name; null when it names no month."""
    return F.nullif(F.replace(F.regexp_extract(name, FILE_MONTH, 1), F.lit("_"), F.lit("-")), F.lit(""))


def late_rows_by_month(readings: DataFrame, feed: str) -> DataFrame:
    """For each reading month: all rows, rows from a later month's file, and distinct rows that only such files have.

    Rows are compared on every column but ``arquivo``. A row sent again later is late but no change. A file whose name has no
    month counts as on time.
    """
    late = F.coalesce(_file_month(SOURCE_FILE) > month_label(INSTANT), F.lit(False))
    columns = [c for c in readings.columns if c != SOURCE_FILE]
    distinct = readings.withColumn("_late", late).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_late").alias("_n_late"))
    return (distinct.groupBy(month_label(INSTANT).alias("ano_mes")).agg(
        F.sum("_rows").alias("n_rows"), F.sum("_n_late").alias("n_late"),
        F.count_if(F.col("_n_late") == F.col("_rows")).alias("n_changes"))
        .select(F.lit(feed).alias("feed"), "ano_mes", "n_rows", "n_late", "n_changes"))
