"""Raw-feed jobs against their SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from aeolis.plans import feed_sql
from aeolis.operators.scoping import RepeatedKeyError
from aeolis.plans import queries as q
from tests.helpers import assert_same_rows

TABLES = ("plant_readings", "complex_readings", "plant_registry", "feed_files", "api_requests")

CASES = {
    "registry_code_uniqueness": (q.registry_code_uniqueness, feed_sql.REPEATED_REGISTRY_CODES_SQL),
    "extract_plant_codes": (q.extract_plant_codes, feed_sql.PLANT_CODES_SQL),
    "parse_instants": (q.parse_instants, feed_sql.PARSED_INSTANTS_SQL),
    "feed_time_bounds": (q.feed_time_bounds, feed_sql.FEED_TIME_BOUNDS_SQL),
    "late_rows_by_file": (q.late_rows_by_file, feed_sql.LATE_ROWS_BY_FILE_SQL),
    "cleaning_report": (q.cleaning_report, feed_sql.CLEANING_REPORT_SQL),
    "null_profile": (q.null_profile, feed_sql.NULL_PROFILE_SQL),
    "null_profile_by_file": (q.null_profile_by_file, feed_sql.NULL_PROFILE_BY_FILE_SQL),
    "cleaning_report_by_file": (q.cleaning_report_by_file, feed_sql.CLEANING_REPORT_BY_FILE_SQL),
    "clean_detail_feed": (q.clean_detail_feed, feed_sql.CLEANED_DETAIL_SQL),
    "clean_complex_feed": (q.clean_complex_feed, feed_sql.CLEANED_COMPLEXES_SQL),
    "scope_detail_feed": (q.scope_detail_feed, feed_sql.SCOPED_DETAIL_SQL),
    "readings_per_project": (q.readings_per_project, feed_sql.READINGS_PER_PROJECT_SQL),
    "conflicting_plant_readings": (q.conflicting_plant_readings, feed_sql.CONFLICTING_PLANT_READINGS_SQL),
    "registry_plants_without_readings": (q.registry_plants_without_readings,
                                         feed_sql.REGISTRY_WITHOUT_READINGS_SQL),
    "latest_plant_readings": (q.latest_plant_readings, feed_sql.LATEST_PLANT_READINGS_SQL),
    "late_rows_by_month": (q.late_rows_by_month, feed_sql.LATE_ROWS_BY_MONTH_SQL),
    "missing_months": (q.missing_months, feed_sql.MISSING_MONTHS_SQL),
}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


NEEDS_UNIQUE_REGISTRY = {"scope_detail_feed", "readings_per_project"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    repeated = duckdb_rows(folder, feed_sql.REPEATED_REGISTRY_CODES_SQL)
    if name in NEEDS_UNIQUE_REGISTRY and repeated:
        with pytest.raises(RepeatedKeyError, match=str(sorted(r[0] for r in repeated)[0])):
            job(spark, folder).collect()
        return
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))
