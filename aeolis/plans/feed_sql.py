"""Plain SQL statements of the raw-feed jobs in ``aeolis.plans.queries``.

Each constant states in standard SQL (DuckDB dialect) what one job returns,
over the feed tables registered as views under their own names. The test suite
runs them with DuckDB and compares the answers with the Spark jobs. Jobs that
depend on the Unicode name fold have no statement here: DuckDB offers no NFKD
normalization, so those are checked against Python's ``unicodedata`` instead.
"""

# Reading-time text to timestamp: ISO with seconds ('T' or space), ISO to the
# minute, or 'A/B/YYYY HH:MM' read day first unless B is above 12.
_PARSE = """CASE
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
    THEN strptime({t}, '%Y-%m-%d %H:%M')
  WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
    THEN CASE WHEN CAST(split_part({t}, '/', 2) AS INTEGER) <= 12
              THEN strptime({t}, '%d/%m/%Y %H:%M') ELSE strptime({t}, '%m/%d/%Y %H:%M') END
END"""


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


DETAIL_LOADED = f"""SELECT id_subsistema, id_estado, nom_conjuntousina, ceg,
  {_PARSE.format(t='din_instante')} AS din_instante,
  {_nan('val_ventoverificado')}, {_nan('flg_dadoventoinvalido')},
  {_nan('val_geracaoestimada')}, {_nan('val_geracaoverificada')}, arquivo
FROM plant_readings"""

COMPLEXES_LOADED = f"""SELECT nom_usina, nom_estado,
  {_PARSE.format(t='din_instante')} AS din_instante,
  {_nan('val_geracaolimitada')}, {_nan('val_geracaoreferencia')},
  cod_razaorestricao, dsc_restricao, arquivo
FROM complex_readings"""

_DETAIL_COLS = ("id_subsistema, id_estado, nom_conjuntousina, ceg, din_instante, val_ventoverificado, "
                "flg_dadoventoinvalido, val_geracaoestimada, val_geracaoverificada")
_COMPLEX_COLS = ("nom_usina, nom_estado, din_instante, val_geracaolimitada, val_geracaoreferencia, "
                 "cod_razaorestricao, dsc_restricao")

CLEANED_DETAIL_SQL = f"""WITH loaded AS ({DETAIL_LOADED}),
distinct_rows AS (SELECT DISTINCT {_DETAIL_COLS} FROM loaded)
SELECT id_subsistema, id_estado, nom_conjuntousina, ceg, din_instante,
  coalesce(val_ventoverificado, 0.0) AS val_ventoverificado,
  coalesce(flg_dadoventoinvalido, 0.0) AS flg_dadoventoinvalido,
  coalesce(val_geracaoestimada, 0.0) AS val_geracaoestimada,
  coalesce(val_geracaoverificada, 0.0) AS val_geracaoverificada
FROM distinct_rows WHERE flg_dadoventoinvalido = 0"""

CLEANED_COMPLEXES_SQL = f"""WITH loaded AS ({COMPLEXES_LOADED}),
distinct_rows AS (SELECT DISTINCT {_COMPLEX_COLS} FROM loaded)
SELECT nom_usina, nom_estado, din_instante,
  coalesce(val_geracaolimitada, 0.0) AS val_geracaolimitada,
  coalesce(val_geracaoreferencia, 0.0) AS val_geracaoreferencia,
  cod_razaorestricao, dsc_restricao
FROM distinct_rows"""

SCOPED_DETAIL_SQL = f"""WITH cleaned AS ({CLEANED_DETAIL_SQL})
SELECT c.*, r.projeto FROM cleaned c
JOIN plant_registry r ON regexp_extract(c.ceg, '[0-9]{{6}}-[0-9]') = r.ceg"""

READINGS_PER_PROJECT_SQL = f"""WITH scoped AS ({SCOPED_DETAIL_SQL})
SELECT projeto, count(*) AS n_rows FROM scoped GROUP BY projeto ORDER BY n_rows DESC, projeto"""

REPEATED_REGISTRY_CODES_SQL = """SELECT ceg, count(*) AS n_rows FROM plant_registry
GROUP BY ceg HAVING count(*) > 1"""

PLANT_CODES_SQL = """SELECT ceg, nullif(regexp_extract(ceg, '[0-9]{6}-[0-9]'), '') AS code, count(*) AS n_rows
FROM plant_readings WHERE ceg IS NOT NULL GROUP BY ceg"""

PARSED_INSTANTS_SQL = f"""WITH texts AS (
  SELECT din_instante FROM plant_readings UNION SELECT din_instante FROM complex_readings)
SELECT din_instante, {_PARSE.format(t='din_instante')} AS instant FROM texts"""

FEED_TIME_BOUNDS_SQL = f"""SELECT 'detail' AS feed, min(din_instante) AS first_instant,
  max(din_instante) AS last_instant FROM ({DETAIL_LOADED})
UNION ALL
SELECT 'complexes', min(din_instante), max(din_instante) FROM ({COMPLEXES_LOADED})"""

LATE_ROWS_BY_FILE_SQL = f"""SELECT 'detail' AS feed, arquivo, count(*) AS n_rows,
  count(*) FILTER (WHERE strftime(din_instante, '%Y_%m') <> regexp_extract(arquivo, '[0-9]{{4}}_[0-9]{{2}}'))
    AS n_late
FROM ({DETAIL_LOADED}) GROUP BY arquivo
UNION ALL
SELECT 'complexes', arquivo, count(*),
  count(*) FILTER (WHERE strftime(din_instante, '%Y_%m') <> regexp_extract(arquivo, '[0-9]{{4}}_[0-9]{{2}}'))
FROM ({COMPLEXES_LOADED}) GROUP BY arquivo"""

CLEANING_REPORT_SQL = f"""WITH d AS (SELECT {_DETAIL_COLS} FROM ({DETAIL_LOADED})),
dd AS (SELECT DISTINCT * FROM d),
c AS (SELECT {_COMPLEX_COLS} FROM ({COMPLEXES_LOADED})),
cd AS (SELECT DISTINCT * FROM c)
SELECT 'detail' AS feed, (SELECT count(*) FROM d) AS rows_in,
  (SELECT count(*) FROM d) - (SELECT count(*) FROM dd) AS duplicates,
  (SELECT count(*) FROM dd WHERE flg_dadoventoinvalido IS DISTINCT FROM 0) AS invalid,
  (SELECT count(*) FROM dd WHERE flg_dadoventoinvalido = 0) AS rows_out
UNION ALL
SELECT 'complexes', (SELECT count(*) FROM c), (SELECT count(*) FROM c) - (SELECT count(*) FROM cd),
  0, (SELECT count(*) FROM cd)"""


def _null_rows(feed: str, source: str, columns: list[str], by_file: bool) -> str:
    key = "arquivo, " if by_file else ""
    group = " GROUP BY arquivo" if by_file else ""
    parts = [
        f"SELECT '{feed}' AS feed, {key}'{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) AS n FROM ({source}){group}"
        for c in columns]
    return "\nUNION ALL\n".join(parts)


_DETAIL_LIST = [c.strip() for c in _DETAIL_COLS.split(",")]
_COMPLEX_LIST = [c.strip() for c in _COMPLEX_COLS.split(",")]

NULL_PROFILE_SQL = f"""SELECT feed, column_name, round_even(100.0 * nulls / n, 2) AS pct_null FROM (
{_null_rows('detail', DETAIL_LOADED, _DETAIL_LIST, False)}
UNION ALL
{_null_rows('complexes', COMPLEXES_LOADED, _COMPLEX_LIST, False)}
) WHERE nulls > 0"""

NULL_PROFILE_BY_FILE_SQL = f"""SELECT feed, arquivo, column_name, round_even(100.0 * nulls / n, 2) AS pct_null FROM (
{_null_rows('detail', DETAIL_LOADED, _DETAIL_LIST, True)}
UNION ALL
{_null_rows('complexes', COMPLEXES_LOADED, _COMPLEX_LIST, True)}
) WHERE nulls > 0"""

CLEANING_REPORT_BY_FILE_SQL = f"""WITH d AS (
  SELECT arquivo, flg_dadoventoinvalido,
    row_number() OVER (PARTITION BY {_DETAIL_COLS} ORDER BY arquivo) AS copy_no
  FROM ({DETAIL_LOADED})),
c AS (
  SELECT arquivo, row_number() OVER (PARTITION BY {_COMPLEX_COLS} ORDER BY arquivo) AS copy_no
  FROM ({COMPLEXES_LOADED}))
SELECT 'detail' AS feed, arquivo, count(*) AS n_rows, count(*) FILTER (WHERE copy_no > 1) AS n_repeats,
  count(*) FILTER (WHERE flg_dadoventoinvalido IS DISTINCT FROM 0) AS n_invalid
FROM d GROUP BY arquivo
UNION ALL
SELECT 'complexes', arquivo, count(*), count(*) FILTER (WHERE copy_no > 1), 0 FROM c GROUP BY arquivo"""

CONFLICTING_PLANT_READINGS_SQL = f"""WITH cleaned AS ({CLEANED_DETAIL_SQL})
SELECT ceg, din_instante, count(*) AS n_versions, min(val_geracaoverificada) AS gen_min,
  max(val_geracaoverificada) AS gen_max
FROM cleaned GROUP BY ceg, din_instante HAVING count(*) >= 2"""

REGISTRY_WITHOUT_READINGS_SQL = f"""WITH cleaned AS ({CLEANED_DETAIL_SQL})
SELECT projeto, spe, ceg FROM plant_registry r
WHERE NOT EXISTS (SELECT 1 FROM cleaned c WHERE regexp_extract(c.ceg, '[0-9]{{6}}-[0-9]') = r.ceg)"""

MISSING_MONTHS_SQL = """WITH months AS (
  SELECT strftime(m, '%Y-%m') AS ano_mes
  FROM generate_series(DATE '2025-09-01', DATE '2026-04-30', INTERVAL 1 MONTH) AS g(m)),
feeds AS (SELECT unnest(['detail', 'complexes']) AS feed)
SELECT f.feed, m.ano_mes FROM feeds f, months m
WHERE NOT EXISTS (SELECT 1 FROM feed_files x WHERE x.feed = f.feed AND x.ano_mes = m.ano_mes)"""

LOADED_DETAIL_SQL = f"SELECT {_DETAIL_COLS} FROM ({DETAIL_LOADED})"

LOADED_COMPLEXES_SQL = f"SELECT {_COMPLEX_COLS} FROM ({COMPLEXES_LOADED})"

LATEST_PLANT_READINGS_SQL = f"""WITH files AS (SELECT arquivo, max(chegada) AS chegada FROM feed_files GROUP BY arquivo),
valid AS (
  SELECT nullif(regexp_extract(ceg, '[0-9]{{6}}-[0-9]'), '') AS code, din_instante, id_subsistema, id_estado, nom_conjuntousina,
    ceg, coalesce(val_ventoverificado, 0) AS wind, flg_dadoventoinvalido, coalesce(val_geracaoestimada, 0) AS estimated,
    coalesce(val_geracaoverificada, 0) AS measured, arquivo, chegada
  FROM ({DETAIL_LOADED}) LEFT JOIN files USING (arquivo) WHERE flg_dadoventoinvalido = 0)
SELECT * EXCLUDE (chegada) FROM valid WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, din_instante ORDER BY chegada DESC NULLS LAST, arquivo DESC, measured DESC,
  estimated DESC, wind DESC, ceg DESC NULLS LAST, nom_conjuntousina DESC NULLS LAST, id_subsistema DESC NULLS LAST,
  id_estado DESC NULLS LAST) = 1"""


def _late_by_month(feed: str, source: str, columns: str) -> str:
    late = ("coalesce(nullif(replace(regexp_extract(arquivo, '[0-9]{4}_[0-9]{2}'), '_', '-'), '')"
            " > strftime(din_instante, '%Y-%m'), false)")
    return f"""SELECT '{feed}' AS feed, strftime(din_instante, '%Y-%m') AS ano_mes, sum(n)::BIGINT AS n_rows,
  sum(n_late)::BIGINT AS n_late, count(*) FILTER (WHERE n_late = n) AS n_changes
FROM (SELECT {columns}, count(*) AS n, count(*) FILTER (WHERE {late}) AS n_late FROM ({source}) GROUP BY ALL)
GROUP BY ALL"""


LATE_ROWS_BY_MONTH_SQL = "\nUNION ALL\n".join([
    _late_by_month("detail", DETAIL_LOADED, _DETAIL_COLS), _late_by_month("complexes", COMPLEXES_LOADED, _COMPLEX_COLS)])
