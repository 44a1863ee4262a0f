"""Batch replay of logged requests equals answering each request on its own."""

from __future__ import annotations

from aeolis.operators import reports
from aeolis.plans import queries as q
from aeolis.plans.workspace import Workspace
from aeolis.sources import feeds


def _by_request(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r.request_id, set()).add(key(r))
    return out


def test_replay_matches_single_reports(spark, small_dir):
    wh = Workspace.for_tables(spark, small_dir).warehouse()
    requests = feeds.load_raw(spark, small_dir, "api_requests").collect()
    gen = _by_request(q.replay_generation_requests(spark, small_dir).collect(),
                      lambda r: (r.ano, r.mes, r.dia, round(r.geracao_total_mw, 6)))
    rest = _by_request(q.replay_restriction_requests(spark, small_dir).collect(),
                       lambda r: (r.cod_razaorestricao, r.horas_restricao, round(r.energia_mwh_perdida, 6)))
    for r in requests:
        if r.endpoint == "generation":
            grain = "diario" if r.agregacao == "diario" else "mensal"
            expected = set()
            if r.project_id is not None:
                expected = {(x.ano, x.mes, x.dia if grain == "diario" else None, round(x.geracao_total_mw, 6))
                            for x in reports.generation(wh["fato_geracao_spe"], wh["dim_spe"], wh["dim_tempo"],
                                                        r.project_id, r.start_date, r.end_date, grain).collect()}
            assert gen.get(r.request_id, set()) == expected, r
        elif r.endpoint == "restrictions_summary":
            expected = {(x.cod_razaorestricao, x.horas_restricao, round(x.energia_mwh_perdida, 6))
                        for x in reports.restriction_summary(
                            wh["facto_restricao_conjunto"], wh["dim_tempo"], r.start_date, r.end_date,
                            dim_spe=wh["dim_spe"], project=r.project_id or None).collect()}
            assert rest.get(r.request_id, set()) == expected, r


def test_single_plan_matches_stored_pipeline(spark, small_dir):
    stored = [r for r in q.monthly_generation_all_projects(spark, small_dir).collect() if r.projeto == "VSR"]
    direct = q.monthly_generation_from_tables(spark, small_dir, project="vsr").collect()
    assert {(r.ano, r.mes, round(r.geracao_total_mw, 6)) for r in stored} == {
        (r.ano, r.mes, round(r.geracao_total_mw, 6)) for r in direct}
    assert len(direct) == len(stored) > 0
