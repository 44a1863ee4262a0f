"""Readings that stream in: repeats in later files, restarts, and no reading held in memory."""

from __future__ import annotations

from aeolis.operators.cleaning import clean_feed
from aeolis.sources.feeds import DETAIL_FIELDS, struct_of
from aeolis.streaming import continuous
from tests.fixtures import DETAIL, detail_df, registry_df
from tests.helpers import assert_same_rows

SCHEMA = struct_of(DETAIL_FIELDS)
# Made up: the first reading again, with its measured generation missing in one file and 0 in the other.
MISSING, ZERO = ((*DETAIL[0][:8], value) for value in (None, 0.0))


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_later_repeats_are_dropped_without_state(spark, scratch):
    source, target, checkpoint = (f"{scratch}/{p}" for p in ("source", "table", "checkpoint"))
    files = [DETAIL[:6] + [ZERO], DETAIL + [MISSING, ZERO], DETAIL[:2]]
    for rows in files:
        _land(spark, rows, source)
        continuous.clean_detail_stream(spark, source, SCHEMA, target, checkpoint)
    expected = clean_feed(detail_df(spark, sum(files, [])))
    assert_same_rows(continuous.read_cleaned(spark, target).collect(), expected.collect())
    state = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(checkpoint)
    assert state.where("path like '%/state/%'").isEmpty()


def test_a_batch_taken_again_adds_only_what_is_left_out(spark, scratch):
    readings = detail_df(spark)
    continuous.add_new_readings(readings.where("id_estado = 'BA'"), f"{scratch}/table")
    for _ in range(2):
        continuous.add_new_readings(readings, f"{scratch}/table")
    assert_same_rows(spark.read.parquet(f"{scratch}/table").collect(), readings.distinct().collect())


def test_monthly_totals_follow_arriving_files(spark, scratch):
    source, target, checkpoint = (f"{scratch}/{p}" for p in ("source", "table", "checkpoint"))
    totals = []
    for rows in (DETAIL[:3], DETAIL):
        _land(spark, rows, source)
        continuous.monthly_generation_stream(spark, source, SCHEMA, registry_df(spark), target, checkpoint)
        totals.append(sorted(map(tuple, spark.read.parquet(target).collect())))
    assert totals == [[("AAA", 2026, 2, 30.0)], [("AAA", 2026, 2, 30.0), ("AAA", 2026, 3, 4.0), ("BBB", 2026, 2, 30.0), ("BBB", 2026, 3, 7.0)]]
