"""Win probabilities and betting returns against brute force."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from paddock import catalog
from paddock.operators.ranker import DEFAULT_CUTOFF

SCORED = ("model_run string, runner_id string, race_id string, horse_id string, race_date date, score double, is_winner boolean, "
          "has_winner boolean")


def rising_curve(rows):
    """Value per score: the highest, over all ranges that begin at or below it, of the lowest mean up to or beyond it."""
    steps = collections.defaultdict(lambda: [0, 0])
    for score, won in rows:
        steps[score][0] += won
        steps[score][1] += 1
    scores = sorted(steps)
    value = dict.fromkeys(scores, 0.0)
    for a in range(len(scores)):
        wins = n = 0
        means = []
        for score in scores[a:]:
            wins, n = wins + steps[score][0], n + steps[score][1]
            means.append(wins / n)
        lowest = 1.0
        for score, mean in zip(reversed(scores[a:]), reversed(means)):
            lowest = min(lowest, mean)
            value[score] = max(value[score], lowest)
    return value


def expected(rows):
    out = {}
    for model in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == model]
        curve = rising_curve([(round(r[5], 6), r[6]) for r in mine if r[7] and r[4] and r[4] < DEFAULT_CUTOFF])
        for r in mine:
            if r[4] and r[4] >= DEFAULT_CUTOFF:
                below = [s for s in curve if s <= round(r[5], 6)]
                out[model, r[1]] = curve[max(below) if below else min(curve)] if curve else None
    return out


def test_calibration_of_the_feed(spark, data_dir):
    rows = catalog._scored_outcomes(catalog._layers(spark, f"{data_dir}/sf0.01")).select(*[c.split()[0] for c in SCORED.split(", ")]).collect()
    found = catalog.prediction_calibration(spark, f"{data_dir}/sf0.01").collect()
    assert {(r["model_run"], r["runner_id"]): r["win_probability"] for r in found} == pytest.approx(expected([tuple(r) for r in rows]))


def test_returns_of_the_feed(spark, data_dir):
    rows = catalog._scored_outcomes(catalog._layers(spark, f"{data_dir}/sf0.01")).collect()
    races = collections.defaultdict(list)
    for r in rows:
        races[r["model_run"], r["race_id"]].append(r)
    months = collections.defaultdict(lambda: [0, 0, Decimal(0)])
    for (model, _), field in races.items():
        first = min(field, key=lambda r: (-r["score"], r["horse_id"]))
        if first["odds_live"] is not None and first["has_winner"]:
            total = months[model, first["race_date"].replace(day=1)]
            total[0] += 1
            total[1] += first["is_winner"]
            total[2] += first["odds_live"] if first["is_winner"] else 0
    found = catalog.prediction_returns(spark, f"{data_dir}/sf0.01").collect()
    assert {tuple(r)[:2]: (list(r)[2:5], r["return_rate"]) for r in found} == {
        key: (total, pytest.approx(float(total[2]) / total[0])) for key, total in months.items()}
