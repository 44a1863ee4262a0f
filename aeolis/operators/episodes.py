"""Curtailment episodes: consecutive half hours of one complex and reason, joined into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolis.functions import SLOT_MINUTES, energy_mwh
from aeolis.functions.measures import SLOT_HOURS

_SLOT_SECONDS = SLOT_MINUTES * 60
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def curtailment_episodes(facto_restricao: DataFrame, dim_conjunto: DataFrame, dim_tempo: DataFrame) -> DataFrame:
    """Longest runs of instants, each 30 minutes after the one before, at which a complex is curtailed for one reason.

    Reasons are compared exactly. Rows of one instant count once in the hours, and all in the energy. Rows are
    totalled for each instant first and runs are found within days, so what meets in one task is at most the days of
    one complex, however many readings it has.
    """
    slots = (facto_restricao.where(F.col("cod_razaorestricao").isNotNull())
             .join(dim_tempo.select("id_tempo", "data_hora"), F.col("fk_tempo") == F.col("id_tempo"))
             .groupBy("fk_conjunto", "cod_razaorestricao", "data_hora")
             .agg(F.coalesce(F.sum(energy_mwh("val_geracaolimitada")), F.lit(0.0)).alias("mwh")))
    seconds = F.timestamp_diff("SECOND", F.expr(_EPOCH), F.col("data_hora"))
    # Instants off the half hour run on their own: ``phase`` is how far off.
    series = ["fk_conjunto", "cod_razaorestricao", "phase"]
    numbered = slots.select("*", F.pmod(seconds, F.lit(_SLOT_SECONDS)).alias("phase"),
                            F.floor(seconds / _SLOT_SECONDS).alias("slot"), F.to_date("data_hora").alias("day"))
    place = F.row_number().over(Window.partitionBy(*series, "day").orderBy("slot"))
    within_day = numbered.withColumn("run", F.col("slot") - place).groupBy(*series, "day", "run").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.min("data_hora").alias("inicio"),
        F.max("data_hora").alias("fim"), F.sum("mwh").alias("mwh"))

    order = Window.partitionBy(*series).orderBy("first")
    starts = F.coalesce(F.lag("last").over(order) + 1 != F.col("first"), F.lit(True)).cast("int")
    episodes = (within_day.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(order))
                .groupBy(*series, "episode").agg(
                    F.min("inicio").alias("inicio"), F.max("fim").alias("fim"),
                    (F.sum(F.col("last") - F.col("first") + 1) * F.lit(SLOT_HOURS)).alias("horas"),
                    F.sum("mwh").alias("energia_mwh_perdida")))
    return episodes.join(dim_conjunto.select("id_conjunto", "nom_conjuntousina"), F.col("fk_conjunto") == F.col("id_conjunto")).select(
        "nom_conjuntousina", "cod_razaorestricao", "inicio", "fim", "horas", "energia_mwh_perdida")
