"""The whole pipeline on a feed small enough to check by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeolis.operators import cleaning, joins, replay, reports, scoping
from aeolis.plans.pipeline import Layout, analytic_stage, clean_stage, read_analytic, read_warehouse, \
    scope_stage, warehouse_stage
from tests.fixtures import complexes_df, detail_df, registry_df
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    layout = Layout(str(tmp_path_factory.mktemp("golden")))
    clean_stage(detail_df(spark), complexes_df(spark), layout)
    scope_stage(spark, registry_df(spark), layout)
    analytic_stage(spark, layout)
    warehouse_stage(spark, layout)
    return layout, read_warehouse(spark, layout)


def test_cleaning_report(spark):
    rows = cleaning.union_all([cleaning.cleaning_report(detail_df(spark), "detail"),
                               cleaning.cleaning_report(complexes_df(spark), "complexes")]).collect()
    assert_same_rows(rows, [("detail", 12, 1, 2, 9), ("complexes", 7, 0, 0, 7)])


def test_null_profile(spark):
    rows = cleaning.union_all([cleaning.null_profile(detail_df(spark), "detail"),
                               cleaning.null_profile(complexes_df(spark), "complexes")]).collect()
    assert_same_rows(rows, [
        ("detail", "val_ventoverificado", 8.33), ("detail", "flg_dadoventoinvalido", 8.33),
        ("detail", "val_geracaoverificada", 8.33), ("complexes", "val_geracaolimitada", 42.86),
        ("complexes", "cod_razaorestricao", 28.57), ("complexes", "dsc_restricao", 85.71)])


def test_scope_and_join_audit(spark, built):
    layout, _ = built
    detail = spark.read.parquet(layout.detail_scoped)
    complexes = spark.read.parquet(layout.complexes_scoped)
    assert detail.count() == 7
    assert complexes.count() == 6
    assert joins.join_audit(detail, complexes).collect()[0] == (7, 7, False, 0, 0.0)


def test_partitions(spark, built):
    layout, _ = built
    counts = read_analytic(spark, layout).groupBy("projeto", "ano_mes").count().collect()
    assert_same_rows(counts, [("AAA", "2026-02", 2), ("AAA", "2026-03", 2),
                              ("BBB", "2026-02", 1), ("BBB", "2026-03", 2)])


def test_warehouse_sizes_and_keys(built):
    _, wh = built
    sizes = {t: df.count() for t, df in wh.items()}
    assert sizes == {"dim_tempo": 3, "dim_conjunto": 2, "dim_spe": 3, "fato_geracao_spe": 7,
                     "facto_restricao_conjunto": 6}
    fato = wh["fato_geracao_spe"]
    assert fato.join(wh["dim_tempo"], F.col("fk_tempo") == F.col("id_tempo"), "left_anti").count() == 0
    assert fato.join(wh["dim_spe"], F.col("fk_spe") == F.col("id_spe"), "left_anti").count() == 0
    ids = sorted(r.id_conjunto for r in wh["dim_conjunto"].collect())
    assert ids == [1, 2]


def test_reports(built):
    _, wh = built
    fato, facto = wh["fato_geracao_spe"], wh["facto_restricao_conjunto"]
    dim_spe, dim_tempo = wh["dim_spe"], wh["dim_tempo"]
    assert_same_rows(reports.project_list(dim_spe, wh["dim_conjunto"]).collect(),
                     [("AAA", "BAHIA", "NE"), ("BBB", "RIO GRANDE DO NORTE", "NE")])
    assert_same_rows(reports.generation(fato, dim_spe, dim_tempo, "aaa").collect(),
                     [(2026, 2, 30.0), (2026, 3, 4.0)])
    assert_same_rows(reports.generation(fato, dim_spe, dim_tempo, "aaa", end="2026-03-01").collect(),
                     [(2026, 2, 30.0), (2026, 3, 5.0)])
    assert_same_rows(reports.generation(fato, dim_spe, dim_tempo, "BBB", grain="diario").collect(),
                     [(2026, 2, 28, 30.0), (2026, 3, 1, 7.0)])
    assert reports.generation(fato, dim_spe, dim_tempo, "ZZZ").count() == 0
    assert_same_rows(reports.restriction_summary(facto, dim_tempo).collect(),
                     [("CNF", 0.5, 5.0), ("ENE", 1.0, 5.0), ("REL", 0.5, 0.0)])
    assert_same_rows(reports.restriction_summary(facto, dim_tempo, dim_spe=dim_spe, project="AAA").collect(),
                     [("CNF", 0.5, 5.0), ("ENE", 0.5, 2.0)])
    with pytest.raises(ValueError):
        reports.generation(fato, dim_spe, dim_tempo, "AAA", grain="weekly")


def test_daily_totals_add_up_to_monthly(built):
    _, wh = built
    args = (wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"], "AAA")
    daily = reports.generation(*args, grain="diario").groupBy("ano", "mes").agg(F.sum("geracao_total_mw"))
    assert_same_rows(daily.collect(), reports.generation(*args).collect())


def test_replayed_requests_match_single_reports(spark, built):
    _, wh = built
    fato, facto, dim_spe, dim_tempo = (wh["fato_geracao_spe"], wh["facto_restricao_conjunto"],
                                       wh["dim_spe"], wh["dim_tempo"])
    # A made-up request log, including a padded code, an unknown code and reversed bounds.
    requests = spark.createDataFrame([
        (1, "generation", "aaa", None, None, "mensal"),
        (2, "generation", "BBB", "2026-03-01", None, "diario"),
        (3, "generation", " AAA", None, None, None),
        (4, "generation", "AAA", "2026-03-02", "2026-03-01", None),
        (5, "restrictions_summary", None, None, None, None),
        (6, "restrictions_summary", "aaa", None, "2026-03-01", None),
        (7, "restrictions_summary", "", "2026-03-01 00:00:00", None, None),
        (8, "projects", None, None, None, None),
    ], "request_id long, endpoint string, project_id string, start_date string, end_date string, "
       "agregacao string")
    gen = replay.replay_generation_requests(requests, fato, dim_spe, dim_tempo).collect()
    assert_same_rows(gen, [(1, 2026, 2, None, 30.0), (1, 2026, 3, None, 4.0), (2, 2026, 3, 1, 7.0)])
    rest = replay.replay_restriction_requests(requests, facto, dim_spe, dim_tempo).collect()
    assert_same_rows(rest, [(5, "CNF", 0.5, 5.0), (5, "ENE", 1.0, 5.0), (5, "REL", 0.5, 0.0),
                            (6, "ENE", 0.5, 2.0), (7, "CNF", 0.5, 5.0), (7, "REL", 0.5, 0.0)])


def test_scope_fails_on_repeated_registry_code(spark):
    registry = registry_df(spark, [("AAA", "A01", "000001-1"), ("BBB", "B09", "000001-1")])
    with pytest.raises(scoping.RepeatedKeyError, match="000001-1"):
        scoping.scope_detail(detail_df(spark), registry)
