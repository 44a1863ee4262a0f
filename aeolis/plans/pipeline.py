"""The batch pipeline as stages over stored tables, every path an argument.

    landed CSV (or feed tables) -> cleaned -> scoped -> analytic (partitioned)
                                -> warehouse (3 dimensions, 2 facts) -> checks

Each stage reads what the previous one stored and replaces its own output
whole, so a rerun, including one after a stop at any point, yields the same
tables without duplicates. Storing each layer also cuts the lineage: a lost
executor only recomputes work since the last stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.operators import cleaning, joins, modelling, quality, scoping
from aeolis.sources import tables
from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS
from aeolis.sources.landing import consolidate

PARTITION_COLUMNS = ("projeto", "ano_mes")


@dataclass(frozen=True)
class Layout:
    """Where each stored layer lives under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def detail_clean(self) -> str:
        return self.path("processed", "detail_clean")

    @property
    def complexes_clean(self) -> str:
        return self.path("processed", "complexes_clean")

    @property
    def detail_scoped(self) -> str:
        return self.path("processed", "detail_scoped")

    @property
    def complexes_scoped(self) -> str:
        return self.path("processed", "complexes_scoped")

    @property
    def analytic(self) -> str:
        return self.path("processed", "analytic")

    def warehouse(self, table: str) -> str:
        return self.path("warehouse", table)


def consolidate_feeds(spark: SparkSession, detail_dir: str, complexes_dir: str):
    """Both landed feeds as typed tables, reading times parsed."""
    return (consolidate(spark, detail_dir, DETAIL_FIELDS),
            consolidate(spark, complexes_dir, COMPLEX_FIELDS))


def clean_stage(detail: DataFrame, complexes: DataFrame, layout: Layout) -> None:
    """Store the cleaned feeds."""
    tables.write_table(cleaning.clean_feed(detail), layout.detail_clean)
    tables.write_table(cleaning.clean_feed(complexes), layout.complexes_clean)


def scoped_readings(detail: DataFrame, registry: DataFrame) -> DataFrame:
    """The per-plant feed as loaded, narrowed to the registry's plants and cleaned.

    The same rows as scoping the cleaned feed, but only readings of these plants are compared to find repeats.
    """
    return cleaning.clean_feed(scoping.scope_detail(cleaning.check_instants(detail), registry), checked=True)


def scope_loaded_stage(spark: SparkSession, detail: DataFrame, complexes: DataFrame, registry: DataFrame,
                       layout: Layout) -> None:
    """Store what ``clean_stage`` and ``scope_stage`` would, without the cleaned feeds of all plants."""
    tables.write_table(scoped_readings(detail, registry), layout.detail_scoped)
    scoped = spark.read.parquet(layout.detail_scoped)
    mine = scoping.scope_complexes(cleaning.check_instants(complexes), scoped)
    tables.write_table(cleaning.clean_feed(mine, checked=True), layout.complexes_scoped)


def scope_stage(spark: SparkSession, registry: DataFrame, layout: Layout) -> None:
    """Store the feeds narrowed to the registry's plants and their complexes."""
    detail = spark.read.parquet(layout.detail_clean)
    tables.write_table(scoping.scope_detail(detail, registry), layout.detail_scoped)
    scoped = spark.read.parquet(layout.detail_scoped)
    complexes = spark.read.parquet(layout.complexes_clean)
    tables.write_table(scoping.scope_complexes(complexes, scoped), layout.complexes_scoped)


def _joined(spark: SparkSession, layout: Layout) -> DataFrame:
    return joins.attach_complex_readings(spark.read.parquet(layout.detail_scoped),
                                         spark.read.parquet(layout.complexes_scoped))


def analytic_stage(spark: SparkSession, layout: Layout) -> None:
    """Store the joined analytic dataset, partitioned by project and month."""
    tables.write_partitioned(_joined(spark, layout), layout.analytic, PARTITION_COLUMNS)


def read_analytic(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored analytic dataset; without any partition it has no rows, but all its columns."""
    return tables.read_partitioned(spark, layout.analytic, PARTITION_COLUMNS, _joined(spark, layout).schema)


def warehouse_stage(spark: SparkSession, layout: Layout) -> None:
    """Store the five warehouse tables, dimensions first, facts from stored dimensions.

    Facts and dimensions are always rebuilt together, since ids are dense and
    shift when members are added.
    """
    analytic = read_analytic(spark, layout)
    modelling.check_plant_dimension(analytic)
    tables.write_table(modelling.dim_time(analytic), layout.warehouse("dim_tempo"))
    tables.write_table(modelling.dim_complex(analytic), layout.warehouse("dim_conjunto"))
    dim_conjunto = spark.read.parquet(layout.warehouse("dim_conjunto"))
    tables.write_table(modelling.dim_plant(analytic, dim_conjunto, check=False), layout.warehouse("dim_spe"))
    dim_spe = spark.read.parquet(layout.warehouse("dim_spe"))
    tables.write_table(modelling.fact_generation(analytic, dim_spe), layout.warehouse("fato_geracao_spe"))
    tables.write_table(modelling.fact_restriction(analytic, dim_conjunto),
                       layout.warehouse("facto_restricao_conjunto"))


def read_warehouse(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(layout.warehouse(t)) for t in modelling.TABLES}


def validate_stage(spark: SparkSession, layout: Layout, threshold: float = quality.COMPLETENESS_THRESHOLD,
                   fresh_year: int = 2026, fresh_month: int = 3) -> DataFrame:
    """All data-quality checks on the stored warehouse, one row each."""
    return quality.validate(spark, read_warehouse(spark, layout), threshold, fresh_year, fresh_month)


def run_pipeline(spark: SparkSession, detail_dir: str, complexes_dir: str, registry: DataFrame,
                 layout: Layout, threshold: float = quality.COMPLETENESS_THRESHOLD) -> DataFrame:
    """Landed CSV files to a validated warehouse; returns the check rows."""
    detail, complexes = consolidate_feeds(spark, detail_dir, complexes_dir)
    clean_stage(detail, complexes, layout)
    scope_stage(spark, registry, layout)
    analytic_stage(spark, layout)
    warehouse_stage(spark, layout)
    return validate_stage(spark, layout, threshold)


def table_sizes(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row counts of the scoped, analytic and warehouse tables."""
    frames = {
        "detail_scoped": spark.read.parquet(layout.detail_scoped),
        "complexes_scoped": spark.read.parquet(layout.complexes_scoped),
        "analytic": read_analytic(spark, layout),
        **read_warehouse(spark, layout),
    }
    return row_counts(frames)


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, n_rows) row per named DataFrame."""
    return cleaning.union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in frames.items()])
