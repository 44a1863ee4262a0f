"""Listings with rows written out in order: projects, plants, months, headers and table sizes."""

from __future__ import annotations

import os

from aeolis.operators import reports
from aeolis.operators.cleaning import clean_feed
from aeolis.operators.scoping import scope_detail
from aeolis.plans.pipeline import row_counts
from aeolis.sources.months import files_in_month_range
from tests.fixtures import detail_df, registry_df


def test_projects_by_readings_and_first_plants(spark):
    scoped = scope_detail(clean_feed(detail_df(spark)), registry_df(spark))
    assert [tuple(r) for r in reports.readings_per_project(scoped).collect()] == [("AAA", 4), ("BBB", 3)]
    assert [tuple(r) for r in reports.mapping_sample(scoped, 2).collect()] == [
        ("Conj. Açu II", "EOL.RN.000003-3.01", "BBB"), ("Conj. São João", "EOL.BA.000001-1.01", "AAA")]


def test_table_sizes(spark):
    frames = {"readings": detail_df(spark), "none": registry_df(spark).limit(0)}
    assert sorted(map(tuple, row_counts(frames).collect())) == [("none", 0), ("readings", 12)]


def _land(folder: str, **files: str) -> None:
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as out:
            out.write(text)


def test_months_whose_start_lies_in_the_range(spark, scratch):
    _land(scratch, **{f"detail_{m}": "a;b\n1;2\n" for m in ("2025_10", "2025_11", "2025_12", "2026_01")})
    chosen = lambda start, end: [os.path.basename(p) for p in files_in_month_range(spark, scratch, start, end)]
    assert chosen("2025-10-15", "2026-01-01") == ["detail_2025_11.csv", "detail_2025_12.csv", "detail_2026_01.csv"]
    assert chosen("2025-10-01", "2025-10-01") == ["detail_2025_10.csv"] and chosen("2025-10-02", "2025-10-31") == []
