"""Answering a log of report requests in one batch.

Each logged request names a project (as typed), optional inclusive bounds and,
for generation, a grain. Rather than pairing every request with every fact of
its project, facts are first totalled per project (or for all complexes) and
instant, and each request is expanded into the days it touches, clipped to the
span of the data. Requests then meet only the at most 48 instant totals of
each of their days, through an equi-join on (project, day): the work grows
with requests times days covered, never with requests times facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.functions import energy_mwh, parse_bound
from aeolis.functions.measures import SLOT_HOURS


def _request_days(requests: DataFrame, dim_tempo: DataFrame) -> DataFrame:
    first = dim_tempo.select(F.min("data_hora")).scalar()
    last = dim_tempo.select(F.max("data_hora")).scalar()
    lo = F.greatest(F.col("lo"), first)
    hi = F.least(F.col("hi"), last)
    days = F.when(lo <= hi, F.sequence(F.to_date(lo), F.to_date(hi)))
    return requests.select("*", F.explode(days).alias("day"))


def _within(lo: str = "lo", hi: str = "hi"):
    t = F.col("data_hora")
    return (F.col(lo).isNull() | (t >= F.col(lo))) & (F.col(hi).isNull() | (t <= F.col(hi)))


def replay_generation_requests(requests: DataFrame, fato_geracao: DataFrame, dim_spe: DataFrame,
                               dim_tempo: DataFrame) -> DataFrame:
    """Rows of the generation report for every logged ``generation`` request.

    The project is upper-cased (padding kept, so a padded code matches
    nothing); the grain is daily only for exactly ``diario``, else monthly, and
    ``dia`` is null for monthly answers.
    """
    reqs = requests.where(F.col("endpoint") == "generation").select(
        "request_id", F.upper("project_id").alias("projeto"),
        parse_bound("start_date").alias("lo"), parse_bound("end_date").alias("hi"),
        F.coalesce(F.col("agregacao") == "diario", F.lit(False)).alias("daily"))
    per_instant = (fato_geracao
                   .join(dim_spe.select("id_spe", "projeto"), F.col("fk_spe") == F.col("id_spe"))
                   .join(dim_tempo.select("id_tempo", "data_hora", "ano", "mes", "dia"),
                         F.col("fk_tempo") == F.col("id_tempo"))
                   .groupBy("projeto", "data_hora", "ano", "mes", "dia")
                   .agg(F.sum("val_geracaoverificada").alias("_g"))
                   .withColumn("day", F.to_date("data_hora")))
    matched = _request_days(reqs, dim_tempo).join(per_instant, ["projeto", "day"]).where(_within())
    return matched.groupBy(
        "request_id", "ano", "mes", F.when(F.col("daily"), F.col("dia")).alias("dia"),
    ).agg(F.sum("_g").alias("geracao_total_mw"))


def replay_restriction_requests(requests: DataFrame, facto_restricao: DataFrame, dim_spe: DataFrame,
                                dim_tempo: DataFrame) -> DataFrame:
    """Rows of the curtailment summary for every logged ``restrictions_summary`` request.

    A null or empty project means all complexes; otherwise the complexes
    holding the (upper-cased) project's plants, a shared complex counting in
    full.
    """
    everything = F.col("project_id").isNull() | (F.col("project_id") == "")
    reqs = requests.where(F.col("endpoint") == "restrictions_summary").select(
        "request_id", everything.alias("_all"),
        F.when(~everything, F.upper("project_id")).alias("projeto"),
        parse_bound("start_date").alias("lo"), parse_bound("end_date").alias("hi"))
    facts = (facto_restricao.where(F.col("cod_razaorestricao").isNotNull())
             .join(dim_tempo.select("id_tempo", "data_hora"), F.col("fk_tempo") == F.col("id_tempo"))
             .select("fk_conjunto", "data_hora", "cod_razaorestricao",
                     energy_mwh("val_geracaolimitada").alias("_mwh")))

    def totals(rows, keys):
        return (rows.groupBy(*keys, "data_hora", "cod_razaorestricao")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("_mwh").alias("_e"))
                .withColumn("day", F.to_date("data_hora")))

    owners = dim_spe.select(F.col("fk_conjunto").alias("_c"), "projeto").distinct()
    per_project = totals(facts.join(owners, facts["fk_conjunto"] == owners["_c"]), ["projeto"])
    per_all = totals(facts, [])
    days = _request_days(reqs, dim_tempo)
    all_rows = (days.where("_all").drop("projeto").join(per_all, "day").where(_within())
                .select("request_id", "cod_razaorestricao", "_n", "_e"))
    project_rows = (days.where(~F.col("_all")).join(per_project, ["projeto", "day"]).where(_within())
                    .select("request_id", "cod_razaorestricao", "_n", "_e"))
    return all_rows.unionByName(project_rows).groupBy("request_id", "cod_razaorestricao").agg(
        (F.sum("_n") * F.lit(SLOT_HOURS)).alias("horas_restricao"),
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energia_mwh_perdida"))
