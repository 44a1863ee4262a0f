"""Semantics that differ from the obvious Spark code without raising an error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeolis.operators import cleaning, joins, modelling, reports, scoping
from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS, as_readings, struct_of
from aeolis.sources.tables import partition_counts, read_partitioned, write_partitioned
from tests.fixtures import COMPLEXES, DETAIL, complexes_df, detail_df, registry_df
from tests.helpers import assert_same_rows


def _analytic(spark, detail_rows=DETAIL, complex_rows=COMPLEXES, registry=None):
    detail = cleaning.clean_feed(detail_df(spark, detail_rows))
    complexes = cleaning.clean_feed(complexes_df(spark, complex_rows))
    scoped = scoping.scope_detail(detail, registry or registry_df(spark))
    return joins.attach_complex_readings(scoped, scoping.scope_complexes(complexes, scoped))


def test_null_and_zero_both_survive_cleaning(spark):
    # Made-up plant rows equal but for null against 0.0 in one measure.
    rows = [DETAIL[0], DETAIL[0][:8] + (None,), DETAIL[0][:8] + (0.0,)]
    cleaned = cleaning.clean_feed(detail_df(spark, rows)).collect()
    assert sorted(r.val_geracaoverificada for r in cleaned) == [0.0, 0.0, 10.0]


def test_flag_filter_absent_column_is_no_op(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert cleaning.keep_valid_flag(df).count() == 2


def test_nan_is_missing(spark):
    raw = spark.createDataFrame([DETAIL[0][:8] + (float("nan"),)], struct_of(DETAIL_FIELDS))
    row = cleaning.clean_feed(as_readings(raw, DETAIL_FIELDS)).collect()[0]
    assert row.val_geracaoverificada == 0.0


def test_null_names_match_each_other(spark):
    detail = detail_df(spark, [(None, None, None, "EOL.XX.000001-1.01", "2026-03-01 00:00:00", 5.0, 0.0, 1.0, 1.0)])
    complexes = complexes_df(spark, [(None, "NOWHERE", "2026-03-01 00:00:00", 2.0, 3.0, "ENE", None)])
    scoped = scoping.scope_detail(detail, registry_df(spark))
    joined = joins.attach_complex_readings(scoped, complexes).collect()
    assert [(r.nom_estado, r.val_geracaolimitada) for r in joined] == [("NOWHERE", 2.0)]


def test_fan_out_is_kept_and_reported(spark):
    extra = ("CONJ SAO JOAO", "BAHIA", "2026-02-28 23:30:00", 1.0, 1.0, "CNF", None)
    analytic = _analytic(spark, complex_rows=COMPLEXES + [extra])
    assert analytic.count() == 9
    detail = scoping.scope_detail(cleaning.clean_feed(detail_df(spark)), registry_df(spark))
    complexes = cleaning.clean_feed(complexes_df(spark, COMPLEXES + [extra]))
    audit = joins.join_audit(detail, complexes).collect()[0]
    assert (audit.rows_before, audit.rows_after, audit.fan_out) == (7, 9, True)


def test_partly_matched_complex_keeps_one_row_with_state(spark):
    complex_rows = [r for r in COMPLEXES if r[2] != "2026-03-01 00:30:00" or r[0] != "CONJ. SAO JOAO"]
    dim = modelling.dim_complex(_analytic(spark, complex_rows=complex_rows)).collect()
    states = {r.nom_conjuntousina: r.nom_estado for r in dim}
    assert states == {"Conj. São João": "BAHIA", "Conj. Açu II": "RIO GRANDE DO NORTE"}


def test_plant_under_two_names_fails(spark):
    renamed = ("NE", "BA", "Conj. Sao Joao", "EOL.BA.000001-1.01", "2026-03-01 01:00:00", 5.0, 0.0, 1.0, 1.0)
    with pytest.raises(scoping.RepeatedKeyError, match="EOL.BA.000001-1.01"):
        modelling.dim_plant(_analytic(spark, detail_rows=DETAIL + [renamed]), spark.createDataFrame(
            [("x", "y", "z", 1)], "nom_conjuntousina string, nom_estado string, id_subsistema string, "
                                  "id_conjunto long"))


def test_shared_complex_counts_in_full_for_each_project(spark):
    registry = registry_df(spark, [("AAA", "A01", "000001-1"), ("DDD", "D02", "000002-2"),
                                   ("BBB", "B01", "000003-3")])
    wh = modelling.build_warehouse(_analytic(spark, registry=registry))
    for project in ("AAA", "DDD"):
        got = reports.restriction_summary(wh["facto_restricao_conjunto"], wh["dim_tempo"],
                                          dim_spe=wh["dim_spe"], project=project).collect()
        assert_same_rows(got, [("CNF", 0.5, 5.0), ("ENE", 0.5, 2.0)])
    shared = reports.shared_complexes(wh["dim_spe"], wh["dim_conjunto"]).collect()
    assert_same_rows(shared, [("Conj. São João", 2, 2)])
    lost = reports.lost_energy_by_project_month(wh["facto_restricao_conjunto"], wh["dim_spe"],
                                                wh["dim_tempo"]).where(F.col("projeto") == "DDD").collect()
    assert_same_rows(lost, [("DDD", 2026, 2, "ENE", 0.5, 2.0), ("DDD", 2026, 3, "CNF", 0.5, 5.0)])


def test_rerun_partitioned_write_leaves_no_stale_partition(spark, scratch):
    analytic = _analytic(spark)
    target = f"{scratch}/analytic"
    write_partitioned(analytic, target)
    write_partitioned(analytic.where(F.col("projeto") != "BBB"), target)
    back = read_partitioned(spark, target)
    assert_same_rows(partition_counts(back).collect(), [("AAA", "2026-02", 2), ("AAA", "2026-03", 2)])
    assert dict(back.dtypes)["ano_mes"] == "string"
    import os
    assert not os.path.exists(f"{target}/projeto=BBB")


def test_report_units(spark):
    fact = spark.createDataFrame([(202603010000, 1, 3.0, 10.0, "ENE"), (202603010030, 1, None, 10.0, "ENE")],
                                 "fk_tempo long, fk_conjunto long, val_geracaolimitada double, "
                                 "val_geracaoreferencia double, cod_razaorestricao string")
    dim = spark.createDataFrame([(202603010000, dt.datetime(2026, 3, 1, 0, 0)),
                                 (202603010030, dt.datetime(2026, 3, 1, 0, 30))],
                                "id_tempo long, data_hora timestamp_ntz")
    assert reports.restriction_summary(fact, dim).collect() == [("ENE", 1.0, 1.5)]
