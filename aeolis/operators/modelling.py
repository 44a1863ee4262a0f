"""Snowflake warehouse from the analytic dataset.

Three dimensions (time, complex, plant; plant points to complex) and two facts
(generation per plant reading, curtailment per complex reading). Surrogate ids
number dimension rows 1..n in natural-key order: rows are sorted over all
partitions, numbered within each, and moved up by the rows of the partitions before.
Facts find their keys through joins to the (small) dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeolis.functions import date_parts, time_key
from aeolis.operators.scoping import RepeatedKeyError
from aeolis.sources.feeds import INSTANT
from aeolis.sources.storage import stored

COMPLEX_NAME = "nom_conjuntousina"
CODE = "ceg"
PROJECT = "projeto"

TABLES = ("dim_tempo", "dim_conjunto", "dim_spe", "fato_geracao_spe", "facto_restricao_conjunto")


def surrogate_key(dim: DataFrame, name: str, order) -> DataFrame:
    """Number the rows of a dimension 1..n without gaps, by ``order`` (nulls last).

    Only one count for each partition is gathered in a task. The sorted rows are stored, so
    that a lost executor cannot change which partition a row was counted in.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    row = F.monotonically_increasing_id()
    placed = stored(dim.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_row", row).withColumn("_part", F.shiftright("_row", 33)), "numbered")
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return placed.join(offsets, "_part").select(*dim.columns, (F.col("_row") + F.col("_offset")).alias(name))


def dim_time(analytic: DataFrame) -> DataFrame:
    """One row per observed instant: the instant, its minute key and its parts."""
    instants = analytic.select(F.col(INSTANT).alias("data_hora")).distinct()
    return instants.select("data_hora", time_key("data_hora").alias("id_tempo"), *date_parts("data_hora"))


def dim_complex(analytic: DataFrame) -> DataFrame:
    """One row per raw complex name with its smallest non-null state and subsystem."""
    attrs = [F.min(c).alias(c) for c in ("nom_estado", "id_subsistema") if c in analytic.columns]
    grouped = analytic.groupBy(COMPLEX_NAME).agg(*attrs)
    return surrogate_key(grouped, "id_conjunto", [COMPLEX_NAME])


def plant_dimension_conflicts(analytic: DataFrame) -> DataFrame:
    """Plant codes seen under two complex names or two projects."""
    return (analytic.select(CODE, PROJECT, COMPLEX_NAME).distinct()
            .groupBy(CODE).agg(F.count(F.lit(1)).alias("n_versions"),
                               F.count_distinct(PROJECT).alias("n_projects"))
            .where(F.col("n_versions") > 1))


def check_plant_dimension(analytic: DataFrame) -> None:
    """Fail, naming the first code, when a plant has two complex names or two projects."""
    conflicts = plant_dimension_conflicts(analytic).select(CODE)
    n, first = conflicts.agg(F.count(F.lit(1)), F.min(CODE)).first()
    if n:
        raise RepeatedKeyError(
            f"{n} plant codes under two complex names or projects, the first {first}; "
            "plant_dimension_conflicts lists them all")


def dim_plant(analytic: DataFrame, dim_conjunto: DataFrame, check: bool = True) -> DataFrame:
    """Distinct (ceg, projeto) with a dense id and the id of the plant's complex."""
    if check:
        check_plant_dimension(analytic)
    plants = analytic.select(CODE, PROJECT, COMPLEX_NAME).distinct()
    keyed = surrogate_key(plants, "id_spe", [CODE, PROJECT])
    complexes = dim_conjunto.select(F.col(COMPLEX_NAME).alias("_name"), "id_conjunto")
    joined = keyed.join(complexes, keyed[COMPLEX_NAME].eqNullSafe(complexes["_name"]), "left")
    return joined.select(CODE, PROJECT, "id_spe", F.col("id_conjunto").alias("fk_conjunto"))


def fact_generation(analytic: DataFrame, dim_spe: DataFrame) -> DataFrame:
    """One row per analytic reading: time and plant keys and three measures."""
    plants = dim_spe.select(F.col(CODE).alias("_ceg"), "id_spe")
    joined = analytic.join(plants, analytic[CODE].eqNullSafe(plants["_ceg"]), "left")
    return joined.select(
        time_key(INSTANT).alias("fk_tempo"), F.col("id_spe").alias("fk_spe"),
        "val_ventoverificado", "val_geracaoestimada", "val_geracaoverificada")


def fact_restriction(analytic: DataFrame, dim_conjunto: DataFrame) -> DataFrame:
    """Distinct complex readings, collapsed back from the plant rows that carry them."""
    complexes = dim_conjunto.select(F.col(COMPLEX_NAME).alias("_name"), "id_conjunto")
    joined = analytic.join(complexes, analytic[COMPLEX_NAME].eqNullSafe(complexes["_name"]), "left")
    return joined.select(
        time_key(INSTANT).alias("fk_tempo"), F.col("id_conjunto").alias("fk_conjunto"),
        "val_geracaolimitada", "val_geracaoreferencia", "cod_razaorestricao").distinct()


def build_warehouse(analytic: DataFrame, check: bool = True) -> dict[str, DataFrame]:
    """The five warehouse tables as DataFrames (not yet stored)."""
    dim_tempo = dim_time(analytic)
    dim_conjunto = dim_complex(analytic)
    dim_spe = dim_plant(analytic, dim_conjunto, check=check)
    return {
        "dim_tempo": dim_tempo,
        "dim_conjunto": dim_conjunto,
        "dim_spe": dim_spe,
        "fato_geracao_spe": fact_generation(analytic, dim_spe),
        "facto_restricao_conjunto": fact_restriction(analytic, dim_conjunto),
    }
