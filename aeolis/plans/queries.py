"""Named jobs over a folder of feed tables.

Every function takes ``(spark, base_dir)``: ``base_dir`` holds the feed tables
``plant_readings``, ``complex_readings``, ``plant_registry``, ``feed_files`` and
``api_requests`` as Parquet. Jobs on the warehouse share one stored pipeline per
folder (see ``aeolis.plans.workspace``); jobs on the raw feeds read the tables
directly. Keyword arguments carry each job's parameters with example defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.functions import extract_code, file_month_label, fold_name, parse_instant
from aeolis.operators import cleaning, episodes, joins, name_search, power_curve, replay, reports, scoping, versions
from aeolis.plans import pipeline, publishing
from aeolis.plans.workspace import Workspace
from aeolis.sources import feeds, months, tables
from aeolis.sources.feeds import INSTANT, SOURCE_FILE
from aeolis.sources.storage import scratch_folder

DETAIL_COLUMNS = [n for n, _ in feeds.DETAIL_FIELDS]
COMPLEX_COLUMNS = [n for n, _ in feeds.COMPLEX_FIELDS]
SCOPED_COLUMNS = [*DETAIL_COLUMNS, "projeto"]
ANALYTIC_COLUMNS = [*SCOPED_COLUMNS, *joins.COMPLEX_COLUMNS, "ano_mes"]


def _ws(spark: SparkSession, base_dir: str) -> Workspace:
    return Workspace.for_tables(spark, base_dir)


def _wh(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return _ws(spark, base_dir).warehouse()


# ---------------------------------------------------------------- raw feeds
def parse_instants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct reading-time text of both feeds with its parsed instant."""
    texts = (feeds.load_raw(spark, base_dir, "plant_readings").select(INSTANT)
             .unionByName(feeds.load_raw(spark, base_dir, "complex_readings").select(INSTANT))
             .distinct())
    return texts.select(F.col(INSTANT).cast("string").alias(INSTANT), parse_instant(INSTANT).alias("instant"))


def feed_time_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest reading time of each raw feed."""
    def bounds(df, feed):
        return df.agg(F.lit(feed).alias("feed"), F.min(INSTANT).alias("first_instant"),
                      F.max(INSTANT).alias("last_instant"))
    return cleaning.union_all([bounds(feeds.load_detail(spark, base_dir), "detail"),
                               bounds(feeds.load_complexes(spark, base_dir), "complexes")])


def extract_plant_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw plant code with its core code and row count."""
    raw = feeds.load_raw(spark, base_dir, "plant_readings")
    return (raw.where(F.col("ceg").isNotNull()).groupBy("ceg").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("ceg", extract_code("ceg").alias("code"), "n_rows"))


def fold_complex_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct complex name of both feeds with its matching key."""
    detail = feeds.load_raw(spark, base_dir, "plant_readings").select(
        F.lit("detail").alias("feed"), F.col("nom_conjuntousina").alias("name"))
    complexes = feeds.load_raw(spark, base_dir, "complex_readings").select(
        F.lit("complexes").alias("feed"), F.col("nom_usina").alias("name"))
    names = detail.unionByName(complexes).where(F.col("name").isNotNull()).distinct()
    return names.withColumn("name_key", fold_name("name"))


def match_complex_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complex name keys of both feeds, their spellings, and whether both feeds have them."""
    return scoping.match_complex_names(feeds.load_raw(spark, base_dir, "plant_readings"),
                                       feeds.load_raw(spark, base_dir, "complex_readings"))


def late_rows_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and landed file, rows whose reading month is not the file's month."""
    def late(df, feed):
        file_month = F.regexp_extract(SOURCE_FILE, versions.FILE_MONTH, 1)
        return df.groupBy(SOURCE_FILE).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(file_month_label(INSTANT) != file_month, F.lit(True))).alias("n_late"),
        ).select(F.lit(feed).alias("feed"), SOURCE_FILE, "n_rows", "n_late")
    return cleaning.union_all([late(feeds.load_detail(spark, base_dir, keep_source=True), "detail"),
                               late(feeds.load_complexes(spark, base_dir, keep_source=True), "complexes")])


def late_rows_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and reading month, rows that arrived in a later month's file and how many of them are real changes."""
    return cleaning.union_all([
        versions.late_rows_by_month(feeds.load_detail(spark, base_dir, keep_source=True), "detail"),
        versions.late_rows_by_month(feeds.load_complexes(spark, base_dir, keep_source=True), "complexes")])


def latest_plant_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid plant readings, only the version from the file landed last, so that restated ones count once."""
    latest = versions.latest_plant_readings(feeds.load_detail(spark, base_dir, keep_source=True),
                                            feeds.load_raw(spark, base_dir, "feed_files"))
    return latest.select("code", INSTANT, *[c for c in DETAIL_COLUMNS if c != INSTANT], SOURCE_FILE)


def power_curve_by_plant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean generation of every plant at each wind speed, over half hours known to be free of curtailment."""
    return power_curve.power_curve_by_plant(feeds.load_detail(spark, base_dir, keep_source=True),
                                            feeds.load_complexes(spark, base_dir))


def suggest_complex_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most similar name of the per-complex feed for complexes that only the per-plant feed names."""
    return name_search.suggest_complex_matches(feeds.load_raw(spark, base_dir, "plant_readings"),
                                               feeds.load_raw(spark, base_dir, "complex_readings"))


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, repeats, invalid-wind rows and rows out of each feed's cleaning."""
    return _ws(spark, base_dir).cleaning_reports()


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of nulls per column of each raw feed, for columns that have any."""
    return cleaning.union_all([
        cleaning.null_profile(feeds.load_detail(spark, base_dir), "detail"),
        cleaning.null_profile(feeds.load_complexes(spark, base_dir), "complexes")])


def null_profile_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of nulls per column in each landed file."""
    return cleaning.union_all([
        cleaning.null_profile_by_file(feeds.load_detail(spark, base_dir, keep_source=True), "detail"),
        cleaning.null_profile_by_file(feeds.load_complexes(spark, base_dir, keep_source=True), "complexes")])


def cleaning_report_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, repeats of earlier rows, invalid-wind rows."""
    return cleaning.union_all([
        cleaning.cleaning_report_by_file(feeds.load_detail(spark, base_dir, keep_source=True), "detail"),
        cleaning.cleaning_report_by_file(feeds.load_complexes(spark, base_dir, keep_source=True), "complexes")])


def registry_code_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry codes listed more than once."""
    return scoping.repeated_registry_codes(feeds.load_registry(spark, base_dir))


def missing_months(spark: SparkSession, base_dir: str, start: str = "2025-09-01",
                   end: str = "2026-04-30") -> DataFrame:
    """Expected months in a range with no landed file, per feed."""
    return months.missing_months(spark, feeds.load_raw(spark, base_dir, "feed_files"), start, end)


# ---------------------------------------------------------------- pipeline layers
def clean_detail_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored, cleaned per-plant feed."""
    return _ws(spark, base_dir).cleaned()[0].select(*DETAIL_COLUMNS)


def clean_complex_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored, cleaned per-complex feed."""
    return _ws(spark, base_dir).cleaned()[1].select(*COMPLEX_COLUMNS)


def scope_detail_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored per-plant feed narrowed to the registry, with projects."""
    return _ws(spark, base_dir).scoped()[0].select(*SCOPED_COLUMNS)


def scope_complex_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored per-complex rows of the scoped plants' complexes."""
    return _ws(spark, base_dir).scoped()[1].select(*COMPLEX_COLUMNS)


def build_analytic_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored analytic dataset, read back with its partition columns."""
    return _ws(spark, base_dir).analytic().select(*ANALYTIC_COLUMNS)


def build_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the five warehouse tables and report their row counts."""
    return pipeline.row_counts(_wh(spark, base_dir))


def warehouse_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the scoped, analytic and warehouse tables."""
    return _ws(spark, base_dir).table_sizes()


def join_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after the plant-to-complex join, fan-out and unmatched readings."""
    detail, complexes = _ws(spark, base_dir).scoped()
    return joins.join_audit(detail, complexes)


def unmatched_readings_by_complex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complex and month, joined readings that found no complex reading."""
    detail, complexes = _ws(spark, base_dir).scoped()
    return joins.unmatched_by_complex(joins.attach_complex_readings(detail, complexes, with_marker=True))


def read_analytic_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (project, month) partition of the stored analytic dataset."""
    return tables.partition_counts(_ws(spark, base_dir).analytic())


def rerun_partitioned_write(spark: SparkSession, base_dir: str, drop_project: str = "NBT") -> DataFrame:
    """Write the analytic dataset twice, the second time without one project; read it back."""
    analytic = _ws(spark, base_dir).analytic().select(*ANALYTIC_COLUMNS)
    target = scratch_folder(spark, "rerun")
    tables.write_partitioned(analytic, target)
    tables.write_partitioned(analytic.where(F.col("projeto") != drop_project), target)
    return tables.partition_counts(tables.read_partitioned(spark, target))


def readings_per_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoped readings per project, most frequent first."""
    return reports.readings_per_project(_ws(spark, base_dir).scoped()[0])


def mapping_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """First fifteen distinct (complex, plant, project) rows of the scoped feed."""
    return reports.mapping_sample(_ws(spark, base_dir).scoped()[0])


def plant_complex_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plants whose readings name two or more complexes."""
    return scoping.plant_complex_conflicts(_ws(spark, base_dir).scoped()[0])


def conflicting_plant_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plant and instant pairs reported with different values after cleaning."""
    detail = _ws(spark, base_dir).cleaned()[0]
    return (detail.groupBy("ceg", INSTANT).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("val_geracaoverificada").alias("gen_min"),
        F.max("val_geracaoverificada").alias("gen_max"))
        .where(F.col("n_versions") >= 2))


def registry_plants_without_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry plants with no reading in the cleaned per-plant feed."""
    ws = _ws(spark, base_dir)
    return scoping.registry_without_readings(ws.registry(), ws.cleaned()[0])


# ---------------------------------------------------------------- warehouse
def dim_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir)["dim_tempo"]


def dim_complex(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir)["dim_conjunto"]


def dim_plant(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir)["dim_spe"]


def fact_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir)["fato_geracao_spe"]


def fact_restriction(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir)["facto_restricao_conjunto"]


def project_list(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.project_list(wh["dim_spe"], wh["dim_conjunto"])


def generation_monthly(spark: SparkSession, base_dir: str, project: str = "vsr",
                       start: str | None = "2025-11-15", end: str | None = "2026-03-01") -> DataFrame:
    """One project's measured generation per month within inclusive bounds."""
    wh = _wh(spark, base_dir)
    return reports.generation(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"], project, start, end,
                              "mensal")


def generation_daily(spark: SparkSession, base_dir: str, project: str = "NBT", start: str | None = None,
                     end: str | None = "2026-01-31 23:30:00") -> DataFrame:
    """One project's measured generation per day within inclusive bounds."""
    wh = _wh(spark, base_dir)
    return reports.generation(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"], project, start, end,
                              "diario")


def restriction_summary(spark: SparkSession, base_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Curtailed hours and lost energy per reason over all complexes."""
    wh = _wh(spark, base_dir)
    return reports.restriction_summary(wh["facto_restricao_conjunto"], wh["dim_tempo"], start, end)


def restriction_by_project(spark: SparkSession, base_dir: str, project: str = "VSR",
                           start: str | None = "2025-10-15", end: str | None = "2026-02-28") -> DataFrame:
    """Curtailed hours and lost energy per reason for one project's complexes."""
    wh = _wh(spark, base_dir)
    return reports.restriction_summary(wh["facto_restricao_conjunto"], wh["dim_tempo"], start, end,
                                       dim_spe=wh["dim_spe"], project=project)


def curtailment_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive curtailed half hours joined into episodes per complex and reason."""
    wh = _wh(spark, base_dir)
    return episodes.curtailment_episodes(wh["facto_restricao_conjunto"], wh["dim_conjunto"], wh["dim_tempo"])


def curtailment_share_by_project_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost energy as a percent of reference generation per project and month, the hardest hit first."""
    wh = _wh(spark, base_dir)
    return reports.curtailment_share_by_project_month(wh["facto_restricao_conjunto"], wh["dim_spe"], wh["dim_tempo"])


def publish_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every project's reports as stored JSON documents, and read their lines back."""
    folder = scratch_folder(spark, "published")
    publishing.publish_reports(_wh(spark, base_dir), folder)
    return publishing.read_published(spark, folder)


def monthly_generation_all_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.monthly_generation_all_projects(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"])


def daily_generation_by_plant(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.daily_generation_by_plant(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"])


def estimated_vs_measured_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.estimated_vs_measured_by_project(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"])


def generation_by_subsystem_month(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.generation_by_subsystem_month(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_conjunto"],
                                                 wh["dim_tempo"])


def restriction_by_complex_month(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.restriction_by_complex_month(wh["facto_restricao_conjunto"], wh["dim_conjunto"],
                                                wh["dim_tempo"])


def lost_energy_by_project_month(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.lost_energy_by_project_month(wh["facto_restricao_conjunto"], wh["dim_spe"], wh["dim_tempo"])


def wind_violations_by_plant(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.wind_violations_by_plant(wh["fato_geracao_spe"], wh["dim_spe"])


def shared_complexes(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.shared_complexes(wh["dim_spe"], wh["dim_conjunto"])


def plant_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return reports.plant_day_gaps(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"])


def replay_generation_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged generation request answered in one batch."""
    wh = _wh(spark, base_dir)
    return replay.replay_generation_requests(feeds.load_raw(spark, base_dir, "api_requests"),
                                             wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"])


def replay_restriction_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged curtailment-summary request answered in one batch."""
    wh = _wh(spark, base_dir)
    return replay.replay_restriction_requests(feeds.load_raw(spark, base_dir, "api_requests"),
                                              wh["facto_restricao_conjunto"], wh["dim_spe"], wh["dim_tempo"])


def monthly_generation_from_tables(spark: SparkSession, base_dir: str, project: str = "vsr") -> DataFrame:
    """One project's monthly generation straight from the feed tables.

    The same answer as ``generation_monthly`` without bounds, computed without
    any stored pipeline layer: useful as a one-shot job and as a cross-check of the
    stored pipeline.
    """
    complexes = cleaning.clean_feed(feeds.load_complexes(spark, base_dir))
    scoped = (pipeline.scoped_readings(feeds.load_detail(spark, base_dir), feeds.load_registry(spark, base_dir))
              .where(F.col("projeto") == F.upper(F.lit(project))))
    mine = joins.attach_complex_readings(scoped, complexes)
    return (mine.groupBy(F.year(INSTANT).alias("ano"), F.month(INSTANT).alias("mes"))
            .agg(F.sum("val_geracaoverificada").alias("geracao_total_mw")))

