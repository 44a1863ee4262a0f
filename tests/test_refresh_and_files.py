"""Late files, replaced tables, quoted text and empty results."""

from __future__ import annotations

import gzip
import os
import shutil
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aeolis.operators.cleaning import clean_feed
from aeolis.plans import pipeline, queries
from aeolis.plans.pipeline import Layout
from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS, as_readings, load_complexes, load_detail
from aeolis.streaming.ingest import ingest_landed_files, read_ingested

HEADER = ";".join(name for name, _ in COMPLEX_FIELDS)


def _line(name: str, text: str = "x") -> str:
    values = {"nom_usina": name, "din_instante": "2025-10-01 00:00:00", "dsc_restricao": text}
    return ";".join(values.get(field, "") for field, _ in COMPLEX_FIELDS)


def _land(folder: str, name: str, *lines: str, days_ago: int = 0) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([HEADER, *lines]) + "\n")
    then = time.time() - days_ago * 86400
    os.utime(path, (then, then))


def test_late_files_are_taken_once(spark, scratch):
    landing, target, state = (os.path.join(scratch, x) for x in ("landing", "target", "state"))
    os.makedirs(landing)
    _land(landing, "complexes_2025_11.csv", _line("NEW"))
    ingest_landed_files(spark, landing, target, state, COMPLEX_FIELDS)
    _land(landing, "complexes_2025_10.csv", _line("LATE"), days_ago=20)
    for _ in range(2):
        ingest_landed_files(spark, landing, target, state, COMPLEX_FIELDS)
        assert sorted(r.nom_usina for r in read_ingested(spark, target, COMPLEX_FIELDS).collect()) == ["LATE", "NEW"]


def test_replaced_tables_are_read_anew(spark, small_dir, scratch):
    base = os.path.join(scratch, "tables")
    os.makedirs(base)
    for name in os.listdir(small_dir):  # contents only: the data folder may be read-only
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(base, name))
    before = queries.clean_detail_feed(spark, base)
    rows = before.count()
    spark.read.parquet(f"{small_dir}/plant_readings.parquet").where("arquivo = 'detail_2025_10.csv'").write.parquet(f"{base}/fewer")
    part = next(f for f in os.listdir(f"{base}/fewer") if f.endswith(".parquet"))
    shutil.copyfile(f"{base}/fewer/{part}", f"{base}/plant_readings.parquet")
    assert 0 < queries.clean_detail_feed(spark, base).count() < rows == before.count()


def test_unreadable_time_fails_even_on_a_flagged_row(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/plant_readings.parquet").limit(1)
    bad = raw.withColumn("din_instante", F.lit("soon")).withColumn("flg_dadoventoinvalido", F.lit(1.0))
    with pytest.raises(PySparkException):
        clean_feed(as_readings(bad, DETAIL_FIELDS)).collect()


def test_registry_without_readings_gives_an_empty_warehouse(spark, small_dir, scratch):
    layout = Layout(os.path.join(scratch, "lake"))
    registry = spark.createDataFrame([("ABC", "x", "999999-9")], "projeto string, spe string, ceg string")
    pipeline.clean_stage(load_detail(spark, small_dir), load_complexes(spark, small_dir), layout)
    pipeline.scope_stage(spark, registry, layout)
    pipeline.analytic_stage(spark, layout)
    pipeline.warehouse_stage(spark, layout)
    assert [t.count() for t in pipeline.read_warehouse(spark, layout).values()] == [0] * 5


def test_reports_come_in_order(spark, small_dir):
    projects = [r.projeto for r in queries.project_list(spark, small_dir).collect()]
    assert projects == sorted(projects) and len(projects) > 1
