"""Column expressions: name keys, plant codes, reading times."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from aeolis.functions import extract_code, fold_name, fold_text, parse_bound, parse_instant, time_key


def _one_column(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("s")).collect()]


def test_fold_name_cases(spark):
    # Made-up complex names covering accents, ordinals, ligatures and Roman numerals.
    names = ["Conj. São João", "Nº 1", "Straße", "Øst", "Fase Ⅱ", "½", "---", None, "ＡＢＣ１２", "ﬁeld",
             "CONJUNTO VENTOS DO ACUCENA １"]
    expected = ["CONJSAOJOAO", "N1", "STRASSE", "ST", "FASEII", "12", "", None, "ABC12", "FIELD",
                "CONJUNTOVENTOSDOACUCENA1"]
    assert _one_column(spark, names, fold_name) == expected


def test_fold_name_agrees_with_unicodedata_on_every_bmp_character(spark):
    chars = [chr(cp) for cp in range(0x20, 0x10000)
             if not (0xD800 <= cp <= 0xDFFF) and unicodedata.category(chr(cp)) != "Cn"]
    texts = ["".join(chars[i:i + 64]) for i in range(0, len(chars), 64)]
    got = _one_column(spark, texts, fold_name)
    assert got == [fold_text(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20))
def test_fold_name_property(spark, texts):
    assert _one_column(spark, texts, fold_name) == [fold_text(t) for t in texts]


def test_extract_code(spark):
    values = ["-", "X.1234567-89", "EOL.BA.000001-1.01", "eol.ba.000001-1.01", None, "12345-6"]
    assert _one_column(spark, values, extract_code) == [None, "234567-8", "000001-1", "000001-1", None, None]


def test_parse_instant_forms(spark):
    values = ["2025-10-01T00:30:00", "2025-10-01 00:30:00", "2025-10-01 00:30", "01/10/2025 00:30",
              "13/10/2025 00:30", "12/31/2025 23:30"]
    assert _one_column(spark, values, parse_instant) == [
        dt.datetime(2025, 10, 1, 0, 30), dt.datetime(2025, 10, 1, 0, 30), dt.datetime(2025, 10, 1, 0, 30),
        dt.datetime(2025, 10, 1, 0, 30), dt.datetime(2025, 10, 13, 0, 30), dt.datetime(2025, 12, 31, 23, 30)]


@pytest.mark.parametrize("junk", ["junk", "2025-13-01 00:00:00", "31/31/2025 00:30", "2025-10-01T00:30"])
def test_parse_instant_fails_on_unreadable_text(spark, junk):
    with pytest.raises(Exception, match="unreadable reading time|DATETIME|Invalid"):
        _one_column(spark, [junk], parse_instant)


def test_parse_instant_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _one_column(spark, ["2018-11-04 00:30:00"], parse_instant)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2018, 11, 4, 0, 30)]


def test_bounds_and_time_key(spark):
    got = _one_column(spark, ["2026-03-01", "2026-03-01 23:30:00", None], parse_bound)
    assert got == [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 23, 30), None]
    keys = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, 59),)], "t timestamp_ntz").select(
        time_key("t")).collect()
    assert keys[0][0] == 202603012330
    df = spark.createDataFrame([("2026-03-01 23:30:00",)], "s string").select(time_key(parse_instant("s")))
    assert isinstance(df.schema.fields[0].dataType, LongType)
