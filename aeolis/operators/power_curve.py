"""Power curves: what a plant generates at each wind speed when the grid lets it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.functions import extract_code
from aeolis.functions.names import with_name_key
from aeolis.operators.quality import wind_out_of_range
from aeolis.sources.feeds import INSTANT, SOURCE_FILE, WIND_FLAG


def wind_bin(wind: str = "val_ventoverificado") -> Column:
    """The multiple of 0.5 m/s nearest to ``wind``; halfway between two it is the higher one.

    Quarters of a metre are exact in a double, so no value falls into a neighbour's bin by rounding.
    """
    return F.floor((F.floor(F.col(wind) * 4) + 1) / 2) * F.lit(0.5)


def usable_readings(detail: DataFrame) -> DataFrame:
    """Distinct readings with a core plant code, valid wind in range and measured generation, as ``code`` and ``vento_ms``.

    Rows equal in all columns but ``arquivo`` count once.
    """
    usable = detail.where((F.col(WIND_FLAG) == 0) & ~wind_out_of_range() & F.col("val_geracaoverificada").isNotNull())
    return (usable.drop(SOURCE_FILE).dropDuplicates()
            .select(extract_code("ceg").alias("code"), wind_bin().alias("vento_ms"), INSTANT, "nom_conjuntousina",
                    "val_geracaoverificada").where(F.col("code").isNotNull()))


def free_half_hours(complexes: DataFrame) -> DataFrame:
    """(``_name``, ``_instant``) of half hours known to be free of curtailment: complex readings exist, none with a reason."""
    return (with_name_key(complexes, "nom_usina", "_name").groupBy("_name", F.col(INSTANT).alias("_instant"))
            .agg(F.count("cod_razaorestricao").alias("_reasons")).where("_reasons = 0").select("_name", "_instant"))


def power_curve_by_plant(detail: DataFrame, complexes: DataFrame) -> DataFrame:
    """Mean measured generation for each plant and wind speed, over half hours known to be free of curtailment.

    Both feeds are taken as loaded, nothing filled up. Readings meet their complex's half hour on name key
    and instant, so a complex with very many rows spreads over all its instants.
    """
    readings = with_name_key(usable_readings(detail), "nom_conjuntousina", "_key")
    free = free_half_hours(complexes)
    return (readings.join(free, (F.col("_key") == F.col("_name")) & (F.col(INSTANT) == F.col("_instant")), "left_semi")
            .groupBy("code", "vento_ms").agg(F.count(F.lit(1)).alias("n_readings"),
                                             F.avg("val_geracaoverificada").alias("geracao_media_mw")))
