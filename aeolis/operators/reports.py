"""Reports over the warehouse: projects, generation and curtailment.

Units: generation totals are sums of half-hourly MW samples (not energy);
curtailed hours count 0.5 per complex reading with a reason, and lost energy is
the curtailed MW times 0.5 h, in MWh.

Time bounds are optional and inclusive. A date without a time means its
midnight, so an end bound of ``2026-03-01`` keeps only that day's 00:00 reading.
Because ``fk_tempo`` orders like time, bounds are also applied to it, which lets
the fact scan skip Parquet row groups before the join to the time dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.functions import SLOT_MINUTES, energy_mwh, parse_bound, raw_percent, time_key
from aeolis.functions.measures import SLOT_HOURS
from aeolis.operators.quality import negative_generation, wind_out_of_range

GRAINS = {"mensal": ("ano", "mes"), "diario": ("ano", "mes", "dia")}


def _bound_literal(value):
    return None if value is None else parse_bound(F.lit(str(value)))


def _time_filtered(fact: DataFrame, dim_tempo: DataFrame, start, end, keep=("ano", "mes", "dia")):
    lo, hi = _bound_literal(start), _bound_literal(end)
    if lo is not None:
        fact = fact.where(F.col("fk_tempo") >= time_key(lo))
    if hi is not None:
        fact = fact.where(F.col("fk_tempo") <= time_key(hi))
    times = dim_tempo.select("id_tempo", "data_hora", *keep)
    out = fact.join(times, fact["fk_tempo"] == times["id_tempo"])
    if lo is not None:
        out = out.where(F.col("data_hora") >= lo)
    if hi is not None:
        out = out.where(F.col("data_hora") <= hi)
    return out


def project_list(dim_spe: DataFrame, dim_conjunto: DataFrame) -> DataFrame:
    """Each project with one non-null state and subsystem of its complexes.

    Ties are broken by the lowest plant id, so the answer does not depend on
    row order.
    """
    joined = dim_spe.join(dim_conjunto, dim_spe["fk_conjunto"] == dim_conjunto["id_conjunto"])

    def first_present(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("id_spe"))).alias(c)

    return joined.groupBy("projeto").agg(first_present("nom_estado"), first_present("id_subsistema")).orderBy("projeto")


def generation(fato_geracao: DataFrame, dim_spe: DataFrame, dim_tempo: DataFrame, project: str,
               start=None, end=None, grain: str = "mensal") -> DataFrame:
    """Sum of one project's measured generation per month (or per day).

    The project argument is upper-cased and compared exactly; an unknown project
    gives no rows. Periods without readings are absent.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    plants = dim_spe.where(F.col("projeto") == F.upper(F.lit(project))).select("id_spe")
    fact = fato_geracao.join(plants, fato_geracao["fk_spe"] == plants["id_spe"], "left_semi")
    keys = GRAINS[grain]
    rows = _time_filtered(fact, dim_tempo, start, end, keys)
    return rows.groupBy(*keys).agg(F.sum("val_geracaoverificada").alias("geracao_total_mw")).orderBy(*keys)


def _restriction_totals(rows: DataFrame, keys) -> DataFrame:
    return (rows.where(F.col("cod_razaorestricao").isNotNull())
            .groupBy(*keys).agg(
                (F.count(F.lit(1)) * F.lit(SLOT_HOURS)).alias("horas_restricao"),
                F.coalesce(F.sum(energy_mwh("val_geracaolimitada")), F.lit(0.0)).alias("energia_mwh_perdida"))
            .orderBy(*keys))


def restriction_summary(facto_restricao: DataFrame, dim_tempo: DataFrame, start=None, end=None,
                        dim_spe: DataFrame | None = None, project: str | None = None) -> DataFrame:
    """Curtailed hours and lost energy per reason, for all complexes or one project's.

    With a project, only facts of complexes holding one of its plants count; a
    complex shared with other projects counts in full. Reasons are compared
    exactly; rows without a reason are left out.
    """
    fact = facto_restricao
    if project:
        if dim_spe is None:
            raise ValueError("a project filter needs the plant dimension")
        complexes = (dim_spe.where(F.col("projeto") == F.upper(F.lit(project)))
                     .select(F.col("fk_conjunto").alias("_c")))
        fact = fact.join(complexes, fact["fk_conjunto"] == complexes["_c"], "left_semi")
    rows = _time_filtered(fact, dim_tempo, start, end, ())
    return _restriction_totals(rows, ["cod_razaorestricao"])


def monthly_generation_all_projects(fato_geracao, dim_spe, dim_tempo) -> DataFrame:
    """Measured generation per project and month, every project at once."""
    rows = (fato_geracao.join(dim_spe.select("id_spe", "projeto"), F.col("fk_spe") == F.col("id_spe"))
            .join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo")))
    return rows.groupBy("projeto", "ano", "mes").agg(F.sum("val_geracaoverificada").alias("geracao_total_mw"))


def daily_generation_by_plant(fato_geracao, dim_spe, dim_tempo) -> DataFrame:
    """Per plant and day: readings, measured and estimated generation."""
    rows = (fato_geracao.join(dim_spe.select("id_spe", "ceg"), F.col("fk_spe") == F.col("id_spe"))
            .join(dim_tempo.select("id_tempo", "ano", "mes", "dia"), F.col("fk_tempo") == F.col("id_tempo")))
    return rows.groupBy("ceg", "ano", "mes", "dia").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum("val_geracaoverificada").alias("geracao_mw"),
        F.sum("val_geracaoestimada").alias("estimada_mw"))


def estimated_vs_measured_by_project(fato_geracao, dim_spe, dim_tempo) -> DataFrame:
    """Per project and month: estimated and measured sums and their gap."""
    rows = (fato_geracao.join(dim_spe.select("id_spe", "projeto"), F.col("fk_spe") == F.col("id_spe"))
            .join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo")))
    agg = rows.groupBy("projeto", "ano", "mes").agg(
        F.sum("val_geracaoestimada").alias("estimada_mw"),
        F.sum("val_geracaoverificada").alias("geracao_mw"))
    return agg.withColumn("gap_mw", F.col("estimada_mw") - F.col("geracao_mw"))


def generation_by_subsystem_month(fato_geracao, dim_spe, dim_conjunto, dim_tempo) -> DataFrame:
    """Per grid subsystem (of the plant's complex) and month: generation and readings."""
    plants = (dim_spe.join(dim_conjunto.select("id_conjunto", "id_subsistema"),
                           dim_spe["fk_conjunto"] == dim_conjunto["id_conjunto"], "left")
              .select("id_spe", "id_subsistema"))
    rows = (fato_geracao.join(plants, F.col("fk_spe") == F.col("id_spe"))
            .join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo")))
    return rows.groupBy("id_subsistema", "ano", "mes").agg(
        F.sum("val_geracaoverificada").alias("geracao_total_mw"),
        F.count(F.lit(1)).alias("n_readings"))


def restriction_by_complex_month(facto_restricao, dim_conjunto, dim_tempo) -> DataFrame:
    """Curtailed hours and lost energy per complex, month and reason."""
    rows = (facto_restricao
            .join(dim_conjunto.select("id_conjunto", "nom_conjuntousina"),
                  F.col("fk_conjunto") == F.col("id_conjunto"))
            .join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo")))
    return _restriction_totals(rows, ["nom_conjuntousina", "ano", "mes", "cod_razaorestricao"])


def lost_energy_by_project_month(facto_restricao, dim_spe, dim_tempo) -> DataFrame:
    """Curtailed hours and lost energy per project, month and reason.

    Facts are first totalled per complex, month and reason, then attributed to
    every project holding a plant in that complex, so a shared complex counts in
    full for each of its projects and the big fact is never multiplied.
    """
    per_complex = (facto_restricao.where(F.col("cod_razaorestricao").isNotNull())
                   .join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo"))
                   .groupBy("fk_conjunto", "ano", "mes", "cod_razaorestricao").agg(
                       F.count(F.lit(1)).alias("_n"),
                       F.sum(energy_mwh("val_geracaolimitada")).alias("_e")))
    owners = dim_spe.select(F.col("fk_conjunto").alias("_c"), "projeto").distinct()
    rows = per_complex.join(owners, per_complex["fk_conjunto"] == owners["_c"])
    return rows.groupBy("projeto", "ano", "mes", "cod_razaorestricao").agg(
        (F.sum("_n") * F.lit(SLOT_HOURS)).alias("horas_restricao"),
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energia_mwh_perdida"))


def restriction_by_project(facto_restricao, dim_spe) -> DataFrame:
    """``restriction_summary`` of every project at once: curtailed hours and lost energy per project and reason."""
    per_complex = (facto_restricao.where(F.col("cod_razaorestricao").isNotNull())
                   .groupBy("fk_conjunto", "cod_razaorestricao").agg(
                       F.count(F.lit(1)).alias("_n"), F.sum(energy_mwh("val_geracaolimitada")).alias("_e")))
    return per_complex.join(_owners(dim_spe), F.col("fk_conjunto") == F.col("_c")).groupBy("projeto", "cod_razaorestricao").agg(
        (F.sum("_n") * F.lit(SLOT_HOURS)).alias("horas_restricao"),
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energia_mwh_perdida"))


def _owners(dim_spe: DataFrame) -> DataFrame:
    """Each complex (``_c``) with every project that holds one of its plants."""
    return dim_spe.select(F.col("fk_conjunto").alias("_c"), "projeto").distinct()


def curtailment_share_by_project_month(facto_restricao, dim_spe, dim_tempo) -> DataFrame:
    """Lost energy as a percent of reference generation per project and month, the hardest hit first.

    All rows of a project's complexes add to the reference, only those with a reason to the loss; a shared complex
    counts in full for each of its projects. The percent is unrounded, and null where the reference is 0.
    """
    lost = F.when(F.col("cod_razaorestricao").isNotNull(), energy_mwh("val_geracaolimitada"))
    per_complex = (facto_restricao.join(dim_tempo.select("id_tempo", "ano", "mes"), F.col("fk_tempo") == F.col("id_tempo"))
                   .groupBy("fk_conjunto", "ano", "mes").agg(
                       F.sum(lost).alias("_lost"), F.sum(energy_mwh("val_geracaoreferencia")).alias("_reference")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (per_complex.join(_owners(dim_spe), F.col("fk_conjunto") == F.col("_c")).groupBy("projeto", "ano", "mes").agg(
        total("_lost").alias("energia_mwh_perdida"), total("_reference").alias("energia_mwh_referencia"))
        .withColumn("pct_perdida", raw_percent("energia_mwh_perdida", "energia_mwh_referencia"))
        .orderBy(F.col("pct_perdida").desc_nulls_last(), "projeto", "ano", "mes"))


def wind_violations_by_plant(fato_geracao, dim_spe) -> DataFrame:
    """Per plant with readings: readings, negative generation and out-of-range wind."""
    rows = fato_geracao.join(dim_spe.select("id_spe", "ceg"), F.col("fk_spe") == F.col("id_spe"))
    return rows.groupBy("ceg").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(negative_generation()).alias("negative_generation"),
        F.count_if(wind_out_of_range()).alias("wind_out_of_range"))


def shared_complexes(dim_spe, dim_conjunto) -> DataFrame:
    """Complexes whose plants belong to two or more projects."""
    rows = dim_spe.join(dim_conjunto, dim_spe["fk_conjunto"] == dim_conjunto["id_conjunto"])
    return (rows.groupBy("nom_conjuntousina").agg(
        F.count_distinct("projeto").alias("n_projects"), F.count(F.lit(1)).alias("n_plants"))
        .where(F.col("n_projects") >= 2))


def plant_day_gaps(fato_geracao, dim_spe, dim_tempo, slots_per_day: int = 24 * 60 // SLOT_MINUTES) -> DataFrame:
    """Per plant and day with readings: instants present and half-hour slots missing."""
    rows = (fato_geracao.select("fk_spe", "fk_tempo").distinct()
            .join(dim_spe.select("id_spe", "ceg"), F.col("fk_spe") == F.col("id_spe"))
            .join(dim_tempo.select("id_tempo", "ano", "mes", "dia"), F.col("fk_tempo") == F.col("id_tempo")))
    agg = rows.groupBy("ceg", "ano", "mes", "dia").agg(F.count(F.lit(1)).alias("slots_present"))
    return agg.withColumn("slots_missing", F.lit(slots_per_day).cast("long") - F.col("slots_present"))


def readings_per_project(scoped_detail: DataFrame) -> DataFrame:
    """Scoped readings per project, most frequent first."""
    return (scoped_detail.groupBy("projeto").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("n_rows"), F.asc("projeto")))


def mapping_sample(scoped_detail: DataFrame, n: int = 15) -> DataFrame:
    """First ``n`` distinct (complex, plant, project) rows in ascending order, nulls last."""
    cols = ["nom_conjuntousina", "ceg", "projeto"]
    return (scoped_detail.select(*cols).distinct()
            .orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n))
