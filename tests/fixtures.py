"""A hand-checkable feed: three plants in two complexes, two months.

Every name, code, state and reason below is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS, REGISTRY_FIELDS, as_readings, conform, struct_of

REGISTRY = [
    ("AAA", "A01", "000001-1"),
    ("AAA", "A02", "000002-2"),
    ("BBB", "B01", "000003-3"),
    ("CCC", "C01", "000004-4"),
]

N = None
DETAIL = [
    ("NE", "BA", "Conj. São João", "EOL.BA.000001-1.01", "2026-02-28 23:30:00", 8.0, 0.0, 12.0, 10.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000001-1.01", "2026-02-28 23:30:00", 8.0, 0.0, 12.0, 10.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000002-2.01", "2026-02-28 23:30:00", 9.0, 0.0, 22.0, 20.0),
    ("NE", "RN", "Conj. Açu II", "EOL.RN.000003-3.01", "2026-02-28 23:30:00", 40.0, 0.0, 30.0, 30.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000001-1.01", "2026-03-01 00:00:00", N, 0.0, 6.0, 5.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000002-2.01", "2026-03-01 00:00:00", 7.0, 1.0, 9.0, 8.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000001-1.01", "2026-03-01 00:30:00", 41.0, 0.0, 3.0, -1.0),
    ("NE", "BA", "Conj. São João", "EOL.BA.000002-2.01", "2026-03-01 00:30:00", 6.0, N, 4.0, 4.0),
    ("NE", "RN", "Conj. Açu II", "EOL.RN.000003-3.01", "2026-03-01 00:00:00", 5.0, 0.0, 7.0, 7.0),
    ("NE", "RN", "Conj. Açu II", "EOL.RN.000003-3.01", "2026-03-01 00:30:00", 5.0, 0.0, 2.0, N),
    ("S", "RS", "Conj. Outro", "EOL.RS.999999-9.01", "2026-03-01 00:00:00", 5.0, 0.0, 1.0, 1.0),
    ("S", "RS", "Conj. Outro", "-", "2026-03-01 00:30:00", 5.0, 0.0, 1.0, 1.0),
]

COMPLEXES = [
    ("CONJ. SAO JOAO", "BAHIA", "2026-02-28 23:30:00", 4.0, 34.0, "ENE", "made-up note"),
    ("CONJ ACU-II", "RIO GRANDE DO NORTE", "2026-02-28 23:30:00", 6.0, 30.0, "ENE", N),
    ("CONJ. SAO JOAO", "BAHIA", "2026-03-01 00:00:00", N, 15.0, N, N),
    ("CONJ. SAO JOAO", "BAHIA", "2026-03-01 00:30:00", 10.0, 7.0, "CNF", N),
    ("CONJ ACU-II", "RIO GRANDE DO NORTE", "2026-03-01 00:00:00", N, 7.0, "REL", N),
    ("CONJ ACU-II", "RIO GRANDE DO NORTE", "2026-03-01 00:30:00", N, 2.0, N, N),
    ("CONJ. OUTRO", "RIO GRANDE DO SUL", "2026-03-01 00:00:00", 1.0, 1.0, "ENE", N),
]


def detail_df(spark: SparkSession, rows=DETAIL) -> DataFrame:
    return as_readings(spark.createDataFrame(rows, struct_of(DETAIL_FIELDS)), DETAIL_FIELDS)


def complexes_df(spark: SparkSession, rows=COMPLEXES) -> DataFrame:
    return as_readings(spark.createDataFrame(rows, struct_of(COMPLEX_FIELDS)), COMPLEX_FIELDS)


def registry_df(spark: SparkSession, rows=REGISTRY) -> DataFrame:
    return conform(spark.createDataFrame(rows, struct_of(REGISTRY_FIELDS)), REGISTRY_FIELDS)
