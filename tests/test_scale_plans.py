"""Numbering over many partitions, and joins that leave the feeds where they are."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from aeolis.functions.names import with_name_key
from aeolis.operators import cleaning, joins, modelling, scoping
from aeolis.plans import pipeline, queries
from aeolis.plans.workspace import Workspace
from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS, REGISTRY_FIELDS, SCAN_BYTES, load_detail, read_table, struct_of
from aeolis.sources.storage import storage_root
from tests.fixtures import COMPLEXES, DETAIL, REGISTRY, complexes_df, detail_df, registry_df
from tests.helpers import assert_same_rows


def test_surrogate_keys_are_dense_and_in_order(spark):
    names = spark.range(5000).select(F.when(F.col("id") > 0, F.format_string("n%05d", "id")).alias("name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = modelling.surrogate_key(names, "key", ["name"])
        rows = sorted(numbered.collect(), key=lambda r: r.key)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.key for r in rows] == list(range(1, 5001))
    assert [r.name for r in rows] == [f"n{i:05d}" for i in range(1, 5000)] + [None]
    assert modelling.surrogate_key(names.limit(0), "key", ["name"]).collect() == []


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_feeds_are_not_shuffled_by_name(spark):
    scoped = scoping.scope_detail(detail_df(spark), registry_df(spark))
    complexes = complexes_df(spark)
    assert _exchanges(scoping.scope_complexes(complexes, scoped)) == []
    assert _exchanges(with_name_key(complexes, "nom_usina", "key")) == []


def _merged_before_shuffles(df) -> bool:
    """Whether the rows of every shuffle come from an aggregate, so that copies are merged first."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [next(x for x in lines[i + 1:] if "Project" not in x) for i, line in enumerate(lines) if "Exchange" in line]
    return len(below) > 0 and all("Aggregate" in x for x in below)


def test_file_report_counts_copies_before_ordering_files(spark):
    row = detail_df(spark).limit(1).withColumn("arquivo", F.lit("b"))
    feed = row.unionByName(row).unionByName(row.withColumn("arquivo", F.lit("a"))).unionByName(row.withColumn("arquivo", F.lit("a")))
    report = cleaning.cleaning_report_by_file(feed, "detail")
    assert_same_rows(report.collect(), [("detail", "a", 2, 1, 0), ("detail", "b", 2, 2, 0)])
    assert _merged_before_shuffles(cleaning.cleaning_report_by_file(detail_df(spark).withColumn("arquivo", F.lit("a")), "detail"))


def test_file_report_shuffles_the_feed_once(spark):
    report = cleaning.cleaning_report_by_file(detail_df(spark).withColumn("arquivo", F.lit("a")), "detail")
    assert len([keys for keys in _exchanges(report) if "din_instante" in keys]) == 1


def test_file_report_counts_rows_without_a_file_first(spark):
    row = detail_df(spark).limit(1)
    feed = row.withColumn("arquivo", F.lit("a")).unionByName(row.withColumn("arquivo", F.lit(None).cast("string")))
    assert_same_rows(cleaning.cleaning_report_by_file(feed, "detail").collect(), [("detail", None, 1, 0, 0), ("detail", "a", 1, 1, 0)])


def test_code_of_feed_scans_is_short_enough_to_compile(spark, scratch, capsys):
    detail_df(spark).withColumn("din_instante", F.lit("2026-03-01 00:00:00")).write.parquet(f"{scratch}/plant_readings.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else code is made only while a query runs
    try:
        pipeline.scoped_readings(load_detail(spark, scratch), registry_df(spark)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_cleaning_merges_copies_before_the_shuffle(spark):
    assert _merged_before_shuffles(cleaning.clean_feed(detail_df(spark)))
    assert _merged_before_shuffles(cleaning.clean_feed(complexes_df(spark)))
    report = cleaning.cleaning_report(detail_df(spark), "detail")
    assert _exchanges(report) and _merged_before_shuffles(report)


def test_building_the_join_starts_no_job(spark):
    detail, complexes = detail_df(spark), complexes_df(spark)
    spark.sparkContext.setJobGroup("plan-only", "build a plan")
    try:
        joins.attach_complex_readings(detail, complexes)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_second_report_writes_no_table(spark, small_dir):
    queries.restriction_summary(spark, small_dir).collect()
    stored_tables = os.path.join(storage_root(spark), "aeolis")
    before = set(os.listdir(stored_tables))
    queries.restriction_summary(spark, small_dir).collect()
    assert set(os.listdir(stored_tables)) == before


def test_unmatched_readings_by_complex(spark):
    detail = detail_df(spark).where("nom_conjuntousina <> 'Conj. São João'")
    complexes = complexes_df(spark).where("nom_usina <> 'CONJ. OUTRO'")
    joined = joins.attach_complex_readings(detail, complexes, with_marker=True)
    assert_same_rows(joins.unmatched_by_complex(joined).collect(), [
        ("Conj. Açu II", "2026-02", 1, 0, 0.0), ("Conj. Açu II", "2026-03", 2, 0, 0.0), ("Conj. Outro", "2026-03", 2, 2, 100.0)])


def test_names_match_across_feeds(spark):
    found = scoping.match_complex_names(detail_df(spark), complexes_df(spark).where("nom_usina <> 'CONJ. OUTRO'"))
    assert_same_rows(found.collect(), [
        ("CONJSAOJOAO", 1, 1, True), ("CONJACUII", 1, 1, True), ("CONJOUTRO", 1, 0, False)])


def test_plants_under_two_complexes_are_listed(spark):
    moved = detail_df(spark).withColumn("nom_conjuntousina", F.when(
        ~((F.col("ceg") == "EOL.RN.000003-3.01") & (F.col("val_ventoverificado") == 40)), F.col("nom_conjuntousina")))
    assert_same_rows(scoping.plant_complex_conflicts(moved).collect(), [("EOL.RN.000003-3.01", 2)])


def test_registry_plants_without_readings(spark):
    silent = scoping.registry_without_readings(registry_df(spark), detail_df(spark))
    assert [r.ceg for r in silent.collect()] == ["000004-4"]


def test_tasks_read_a_bounded_part_of_a_feed(spark, scratch):
    setting = "spark.sql.files.maxPartitionBytes"
    spark.range(10).write.parquet(f"{scratch}/feed")
    spark.conf.unset(setting)
    try:
        read_table(spark, f"{scratch}/feed")
        assert spark.conf.get(setting) == f"{SCAN_BYTES}b"
        spark.conf.set(setting, "1000000b")  # a size that the session names stays
        read_table(spark, f"{scratch}/feed")
        assert spark.conf.get(setting) == "1000000b"
    finally:
        spark.conf.unset(setting)


def test_names_are_folded_once_for_each_spelling(spark):
    scoped = scoping.scope_detail(detail_df(spark), registry_df(spark))
    plan = scoping.scoped_name_keys(scoped)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[nom_conjuntousina#\d+\]", plan)


def test_only_readings_of_registry_plants_are_compared_for_repeats(spark):
    scoped = pipeline.scoped_readings(detail_df(spark), registry_df(spark))
    cleaned_first = scoping.scope_detail(cleaning.clean_feed(detail_df(spark)), registry_df(spark))
    assert_same_rows(scoped.collect(), cleaned_first.collect())
    plan = scoped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")  # an upper line reads the lower ones


def test_scoped_feeds_are_stored_without_the_cleaned_feeds_of_all_plants(spark, scratch):
    tables = {"plant_readings": (DETAIL, DETAIL_FIELDS), "complex_readings": (COMPLEXES, COMPLEX_FIELDS), "plant_registry": (REGISTRY, REGISTRY_FIELDS)}
    for name, (rows, fields) in tables.items():
        spark.createDataFrame(rows, struct_of(fields)).write.parquet(f"{scratch}/{name}.parquet")
    ws = Workspace(spark, f"{scratch}", f"{scratch}/stored")
    assert [df.count() for df in ws.scoped()] == [7, 6]
    assert not os.path.exists(ws.layout.detail_clean)
    assert [df.count() for df in ws.cleaned()] == [9, 7]


def test_an_unreadable_time_of_another_plant_fails_scoping(spark):
    other = ("S", "RS", "Conj. Outro", "EOL.RS.999999-9.01", "not a time", 5.0, 0.0, 1.0, 1.0)  # made up for the test
    with pytest.raises(Exception, match="unreadable reading time"):
        pipeline.scoped_readings(detail_df(spark, [*DETAIL, other]), registry_df(spark)).collect()
