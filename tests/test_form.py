"""Driver form, horse history and odds moves on small made-up runs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paddock.operators import insights

RUNS = ("runner_id string, race_race_id string, horse_id string, driver string, race_race_date date, race_start_time timestamp, "
        "race_discipline string, statut string, ordreArrivee int, is_winner boolean, is_top_3 boolean, "
        "odds_reference decimal(5,1), odds_live decimal(5,1)")


def run(runner, race, horse, driver, day, place=None, status=None, odds=(None, None)):
    date = day and dt.date(2024, 1, 1) + dt.timedelta(days=day - 1)
    start = date and dt.datetime.combine(date, dt.time(12))
    return (runner, race, horse, driver, date, start, "PLAT", status, place, place == 1, place in (1, 2, 3),
            *(None if x is None else Decimal(x) for x in odds))


def test_driver_form(spark):
    rows = [run("a", "r1", "h", "D", 1, 1), run("b", "r1", "i", "D", 1, 4), run("c", "r2", "h", "D", 31, 1),
            run("d", "r3", "h", "D", 32, 2), run("e", None, "h", "D", 20, 1), run("f", "r1", "h", None, 1, 1)]
    found = {r["race_date"].toordinal() - dt.date(2023, 12, 31).toordinal(): tuple(r)[2:]
             for r in insights.driver_form(spark.createDataFrame(rows, RUNS)).collect()}
    assert found == {1: (0, 0, None), 31: (2, 1, 0.5), 32: (1, 1, 1.0)}


def test_runner_history(spark):
    rows = [run("a", "r1", "h", "D", 1, 5), run("b", "r2", "h", "D", 3, None, "NON_PARTANT"), run("c", "r3", "h", "D", 6, 2),
            run("d", "r4", "h", "D", 6, 1), run("e", "r5", "h", "D", 9), run("f", "r1", "", "D", 1, 1),
            run("g", "r2", "", "D", 3, 1), run("h", "r6", "h", "D", None, 1), run("i", "r2", None, "D", 3, 1)]
    found = {r["runner_id"]: tuple(r)[4:] for r in insights.runner_history_features(spark.createDataFrame(rows, RUNS)).collect()}
    none = (None, None, None)
    assert found == {"a": none, "b": (2, 5, "a"), "c": (5, 5, "a"), "d": (5, 5, "a"), "e": (3, 1, "d"), "f": none, "g": none,
                     "h": none, "i": none}


def test_odds_drift(spark):
    rows = [run("a", "r1", "h", "D", 1, 1, odds=("4.0", "2.0")), run("b", "r1", "i", "D", 1, 4, odds=("4.0", "6.0")),
            run("c", "r2", "h", "D", 2, odds=("2.0", "3.0")), run("d", "r1", "j", "D", 1, 2, odds=("0.0", "3.0"))]
    found = {r["runner_id"]: r for r in insights.odds_drift(spark.createDataFrame(rows, RUNS)).collect()}
    assert {i: r["drift"] for i, r in found.items()} == {"a": -0.5, "b": 0.5, "c": 0.5}
    for r in found.values():
        assert (r["discipline_runs"], r["size_corr"]) == (2, None) and r["drift_corr"] == pytest.approx(-1)
