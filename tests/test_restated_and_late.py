"""Episodes, power curves, name search and published reports, on rows made up for the tests and against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
from collections import defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from aeolis.functions import fold_text
from aeolis.operators import episodes, power_curve, reports, versions
from aeolis.operators.name_search import nearest_names, suggest_complex_matches
from aeolis.plans import publishing, queries
from aeolis.sources import feeds
from tests.fixtures import complexes_df, detail_df
from tests.helpers import assert_same_rows

HALF_HOUR = dt.timedelta(minutes=30)


def test_latest_file_wins_whatever_month_it_covers(spark):
    row = lambda gen, file, ceg="EOL.BA.000001-1.01", note=None: (
        "NE", "BA", "Conj. A", ceg, "2026-01-31 23:30:00", 5.0, 0.0, 1.0, gen, note, file)
    schema = feeds.struct_of(feeds.DETAIL_FIELDS, [("note", feeds.StringType()), ("arquivo", feeds.StringType())])
    files = spark.createDataFrame([("jan", dt.datetime(2026, 3, 5)), ("feb", dt.datetime(2026, 3, 1)), ("mar", dt.datetime(2026, 3, 5))],
                                  "arquivo string, chegada timestamp")

    def latest(*rows):
        loaded = feeds.as_readings(spark.createDataFrame(list(rows), schema), feeds.DETAIL_FIELDS, keep_source=True)
        return [(r.code, r.ceg, r.val_geracaoverificada, r.note, r.arquivo) for r in versions.latest_plant_readings(loaded, files).collect()]

    assert latest(row(9.0, "feb"), row(1.0, "jan", note="late"), row(8.0, "unlisted")) == [
        ("000001-1", "EOL.BA.000001-1.01", 1.0, "late", "jan")]
    assert latest(row(1.0, "mar"), row(9.0, "jan"))[0][2:] == (1.0, None, "mar")
    assert latest(row(None, "jan"), row(-1.0, "jan", "eol.ba.000001-1.02"))[0][1:3] == ("EOL.BA.000001-1.01", 0.0)
    assert latest(row(1.0, "jan", "-"), row(1.0, "jan", None)) == []


def _episodes(rows):
    """Runs of half hours by walking through each series in order."""
    series = defaultdict(lambda: defaultdict(float))
    for name, reason, at, mw in rows:
        if reason is not None:
            series[name, reason][at] += (mw or 0) * 0.5
    found = []
    for (name, reason), slots in series.items():
        for at in sorted(slots):
            if at - HALF_HOUR in slots:
                continue
            end, energy = at, slots[at]
            while end + HALF_HOUR in slots:
                end += HALF_HOUR
                energy += slots[end]
            found.append((name, reason, at, end, ((end - at) / HALF_HOUR + 1) / 2, energy))
    return found


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    rng, start = random.Random(6), dt.datetime(2025, 12, 30, 20)
    rows = [(rng.choice("AB"), rng.choice(["ENE", "ENE ", None]), start + rng.randrange(200) * HALF_HOUR
             + dt.timedelta(minutes=15) * (rng.random() < 0.1), rng.choice([None, 1.0, 2.5])) for _ in range(500)]
    rows += [("C", "REL", start + i * HALF_HOUR, 2.0) for i in range(300)]
    times = sorted({r[2] for r in rows})
    dim_tempo = spark.createDataFrame(list(enumerate(times)), "id_tempo long, data_hora timestamp_ntz")
    names = {n: i for i, n in enumerate("ABC")}
    dim = spark.createDataFrame([(i, n) for n, i in names.items()], "id_conjunto long, nom_conjuntousina string")
    fact = spark.createDataFrame([(times.index(t), names[n], mw, reason) for n, reason, t, mw in rows],
                                 "fk_tempo long, fk_conjunto long, val_geracaolimitada double, cod_razaorestricao string")
    found = episodes.curtailment_episodes(fact, dim, dim_tempo).collect()
    assert_same_rows(found, _episodes(rows))
    assert ("C", 150.0) in [(r.nom_conjuntousina, r.horas) for r in found]
    assert episodes.curtailment_episodes(fact.limit(0), dim, dim_tempo).collect() == []


def test_episodes_lose_as_much_as_the_summary(spark, small_dir):
    found = queries.curtailment_episodes(spark, small_dir).groupBy("cod_razaorestricao").agg(F.sum("horas"), F.sum("energia_mwh_perdida"))
    summary = {r[0]: r[2] for r in queries.restriction_summary(spark, small_dir).collect()}
    assert {r[0]: pytest.approx(r[2]) for r in found.collect()} == summary


def test_wind_bins_take_their_lower_end(spark):
    winds = [0.0, 0.24999999999999997, 0.25, 0.7499999999999999, 0.75, 39.75, 40.0]
    df = spark.createDataFrame([(w,) for w in winds], "val_ventoverificado double")
    assert [r[0] for r in df.select(power_curve.wind_bin()).collect()] == [0.0, 0.0, 0.5, 0.5, 1.0, 40.0, 40.0]


def test_power_curve_equals_plain_counting(spark, small_dir):
    detail = feeds.load_detail(spark, small_dir, keep_source=True)
    complexes = feeds.load_complexes(spark, small_dir)
    reasons = defaultdict(set)
    for r in complexes.select("nom_usina", "din_instante", "cod_razaorestricao").collect():
        reasons[fold_text(r[0]), r[1]].add(r[2])
    curve = defaultdict(list)
    for r in {tuple(r): r for r in detail.drop("arquivo").collect()}.values():
        code = next(iter(re.findall("[0-9]{6}-[0-9]", r.ceg or "")), None)
        if (code and r.flg_dadoventoinvalido == 0 and r.val_ventoverificado is not None and 0 <= r.val_ventoverificado <= 40
                and r.val_geracaoverificada is not None and reasons.get((fold_text(r.nom_conjuntousina), r.din_instante)) == {None}):
            curve[code, (r.val_ventoverificado + 0.25) // 0.5 * 0.5].append(r.val_geracaoverificada)
    expected = [(*key, len(v), sum(v) / len(v)) for key, v in curve.items()]
    assert len(expected) > 10
    assert_same_rows(power_curve.power_curve_by_plant(detail, complexes).collect(), expected, digits=9)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_full_comparison(spark):
    rng = random.Random(8)
    made = lambda n, size: ["CONJ" * (rng.random() < 0.7) + "".join(rng.choice("ABCDE1") for _ in range(rng.randrange(size))) for _ in range(n)]
    others = sorted({*made(60, 14), "Z", "AAAAAAAAAAAAAAAAAAAA"})
    edited = [o[:i] + rng.choice(["", "X", "A1"]) + o[i + 1:] for o in others for i in [rng.randrange(len(o) + 1)]]
    names = sorted({*made(60, 14), *edited, "", "Q", "QQQQ", "AAAAAAAAAAAAAAAAAAAAB" * 3} - set(others))
    expected = []
    for name in names:
        distances = {o: _distance(name, o) for o in others}
        expected += [(name, o, d) for o, d in distances.items() if d == min(distances.values())]
    table = lambda values: spark.createDataFrame([(v,) for v in values], "name string")
    assert_same_rows(nearest_names(table(names), table(others)).collect(), expected)
    assert nearest_names(table(names), table([])).collect() == []


def test_suggestions_leave_matched_names_out(spark):
    complexes = complexes_df(spark).withColumn("nom_usina", F.replace("nom_usina", F.lit("OUTRO"), F.lit("OUTROS")))
    assert_same_rows(suggest_complex_matches(detail_df(spark), complexes).collect(), [("CONJOUTRO", "CONJOUTROS", 1, 2)])


def test_published_documents_hold_the_reports_in_order(spark, small_dir, scratch):
    wh = queries._wh(spark, small_dir)
    publishing.publish_reports(wh, scratch)
    gone = wh["dim_spe"].agg(F.min("projeto")).first()[0]
    left = {**wh, "dim_spe": wh["dim_spe"].where(F.col("projeto") != gone)}
    assert os.path.isdir(f"{scratch}/by_project/report=generation/projeto={gone}")
    publishing.publish_reports(left, scratch)  # a rerun replaces what was there
    lines = publishing.read_published(spark, scratch).orderBy("report", "projeto", "line_no").collect()
    projects = [r.projeto for r in left["dim_spe"].select("projeto").distinct().orderBy("projeto").collect()]
    assert [r.projeto for r in lines if r.report == "projects"] == projects and gone not in projects
    for project in projects:
        of = lambda report: [r for r in lines if (r.report, r.projeto) == (report, project)]
        args = wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"], project
        assert [(r.ano, r.mes, pytest.approx(r.geracao_total_mw)) for r in of("generation")] == [
            tuple(r) for r in reports.generation(*args).collect()]
        single = reports.restriction_summary(wh["facto_restricao_conjunto"], wh["dim_tempo"], dim_spe=wh["dim_spe"], project=project)
        assert [(r.cod_razaorestricao, r.horas_restricao, pytest.approx(r.energia_mwh_perdida)) for r in of("restrictions")] == [
            tuple(r) for r in single.collect()]
        stored = [json.loads(open(f, encoding="utf-8").read()) for f in glob(f"{scratch}/by_project/report=generation/projeto={project}/part-*")]
        assert [[line["mes"] for line in document] for document in stored] == [[r.mes for r in of("generation")]]


def test_curtailment_share_counts_all_rows_in_the_reference(spark):
    fact = spark.createDataFrame([(1, 1, 4.0, 10.0, "ENE"), (1, 1, 3.0, 10.0, None), (1, 2, None, 0.0, "REL")],
                                 "fk_tempo long, fk_conjunto long, val_geracaolimitada double, val_geracaoreferencia double, "
                                 "cod_razaorestricao string")
    plants = spark.createDataFrame([("AAA", 1), ("AAA", 1), ("BBB", 1), ("CCC", 2)], "projeto string, fk_conjunto long")
    times = spark.createDataFrame([(1, 2026, 1)], "id_tempo long, ano int, mes int")
    assert [tuple(r) for r in reports.curtailment_share_by_project_month(fact, plants, times).collect()] == [
        ("AAA", 2026, 1, 2.0, 10.0, 20.0), ("BBB", 2026, 1, 2.0, 10.0, 20.0), ("CCC", 2026, 1, 0.0, 0.0, None)]
