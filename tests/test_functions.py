"""Column helpers: dates, names, keys and exact arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paddock.functions import dates, exact, keys, names


def _one(spark, column, rows, schema="x string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


def test_request_dates(spark):
    rows = [(None,), ("",), ("15042026",), ("2026",), ("20260415",), ("1042026",), ("31022026",), ("None",),
            ("null",), (" 15042026",), ("15-04-2026",)]
    parsed = _one(spark, dates.parse_ddmmyyyy(F.col("x")), rows)
    assert parsed == [None, None, dt.date(2026, 4, 15)] + [None] * 8
    valid = _one(spark, dates.is_valid_ddmmyyyy(F.col("x")), rows)
    assert valid == [False, False, True] + [False] * 8


def test_paris_day_crosses_midnight(spark):
    got = _one(spark, dates.race_day(dates.start_instant(F.col("x"))), [(1776292200000,), (1776254400000,), (None,)],
               "x long")
    assert got == [dt.date(2026, 4, 16), dt.date(2026, 4, 15), None]


def test_parent_names(spark):
    rows = [("Étoile  du - Nord (FR)",), ("ŒIL DE BŒUF",), ("straße",), ("A  B",), ("  ",), (None,),
            ("(GB)",), ("éclair - corliscor (ity) ",), ("Ægir -Dé",)]
    got = _one(spark, names.normalize_parent_name(F.col("x")), rows)
    assert got == ["ETOILE DU-NORD", "OEIL DE BOEUF", "STRASSE", "A B", "UNKNOWN", "UNKNOWN", "UNKNOWN",
                   "ECLAIR-CORLISCOR", "AEGIR-DE"]
    again = _one(spark, names.normalize_parent_name(F.col("x")), [(g,) for g in got])
    assert again == got


def test_file_name_fields(spark):
    paths = [("/a/resync_r2/20240601_participant_r1_c3.json",), ("/a/20240601_PARTICIPANT_R12_C4.json",),
             ("/a/20240601_course.json",), ("/a/2024060_course.json",), ("/a/20240231_course.json",),
             ("/a/r2d/20240601_participant_x.json",)]
    df = spark.createDataFrame(paths, "p string")
    meeting, race = keys.runner_file_numbers(F.col("p"))
    got = [tuple(r) for r in df.select(keys.file_date(F.col("p")), keys.file_kind(F.col("p")), meeting, race).collect()]
    assert got == [(dt.date(2024, 6, 1), "participant", 1, 3), (dt.date(2024, 6, 1), "participant", 12, 4),
                   (dt.date(2024, 6, 1), "course", None, None), (None, None, None, None),
                   (None, "course", None, None), (dt.date(2024, 6, 1), "participant", None, None)]


def test_keys_skip_nulls(spark):
    df = spark.createDataFrame([(dt.date(2026, 4, 15), 1, 2, 3), (None, 1, None, None)], "d date, m int, r int, n int")
    race = keys.race_key(F.col("d"), F.col("m"), F.col("r"))
    got = [tuple(r) for r in df.select(race, keys.runner_key(race, F.col("n"))).collect()]
    assert got == [("2026-04-15_R1C2", "2026-04-15_R1C2_P3"), ("_R1C", "_R1C_P")]


def test_exact_rates(spark):
    df = spark.createDataFrame([(23, 160), (2, 3), (1, 0), (None, 5), (1, 8)], "k int, n int")
    got = [tuple(r) for r in df.select(exact.percent_2(F.col("k"), F.col("n")), exact.rate_20(F.col("k"), F.col("n")),
                                         exact.mean_1(F.col("k"), F.col("n"))).collect()]
    assert got[0] == (Decimal("14.38"), Decimal("0.14375000000000000000"), Decimal("0.1"))
    assert got[1][1] == Decimal("0.66666666666666666667") and got[1][2] == Decimal("0.7")
    assert got[2] == (None, None, None)
    assert got[3][1] is None
    assert got[4][2] == Decimal("0.1")


def test_case_never_matters_in_parent_names(spark):
    letters = [chr(c) for c in [*range(0x41, 0x250), *range(0x1E00, 0x1F00)] if chr(c).isalpha()]
    pairs = [(a, b) for a in letters for b in {a.upper(), a.lower()}]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", names.normalize_parent_name(F.col("a")).alias("x"), names.normalize_parent_name(F.col("b")).alias("y"))
    assert [tuple(r) for r in rows.where("x != y").collect()] == []
    assert spark.range(1).select(names.normalize_parent_name(F.lit("Groẞ"))).first()[0] == "GROSS"
