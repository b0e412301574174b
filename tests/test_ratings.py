"""Horse ratings against a plain-Python solver, and on small made-up races."""

from __future__ import annotations

import collections
import math

import pytest

from paddock.operators import ratings
from paddock.plans.layers import FeedLayers

RUNS = "race_id string, horse_id string, ordreArrivee int"


def solved(rows):
    """Strength, wins and losses per horse: one rating at a time is put in balance until none moves."""
    races = collections.defaultdict(list)
    for race, horse, place in rows:
        if race is not None and horse and place is not None and place >= 1:
            races[race].append((horse, place))
    opponents, won, lost = collections.defaultdict(list), collections.Counter(), collections.Counter()
    for field in races.values():
        for horse, place in field:
            for other, behind in field:
                if horse != other and place != behind:
                    opponents[horse].append(other)
                    (won if place < behind else lost)[horse] += 1
    rating = dict.fromkeys(opponents, 0.0)
    moved = 1.0
    while moved > 1e-7:
        moved = 0.0
        for horse, others in opponents.items():
            for _ in range(3):
                chances = [1 / (1 + math.exp(rating[o] - rating[horse])) for o in others]
                step = (won[horse] - sum(chances) - rating[horse]) / (1 + sum(c * (1 - c) for c in chances))
                rating[horse] += step
                moved = max(moved, abs(step))
    return {h: (math.exp(r), won[h], lost[h]) for h, r in rating.items()}


def check(found, rows):
    expected = solved(rows)
    got = {r["horse_id"]: r for r in found.collect()}
    assert set(got) == set(expected)
    for horse, (strength, won, lost) in expected.items():
        assert got[horse]["strength"] == pytest.approx(strength, rel=1e-3)
        assert (got[horse]["nb_won"], got[horse]["nb_lost"]) == (won, lost)


def test_feed_ratings(spark, data_dir):
    fact = FeedLayers(spark, f"{data_dir}/sf0.01", reuse=True).fact_runs
    check(ratings.horse_ratings(fact), [tuple(r) for r in fact.select("race_id", "horse_id", "ordreArrivee").collect()])


@pytest.mark.parametrize("search", [60, 2])
def test_made_up_races(spark, monkeypatch, search):
    monkeypatch.setattr(ratings, "LONGEST_SEARCH", search)
    rows = [("r1", "a", 1), ("r1", "b", 2), ("r1", "c", 2), ("r1", "d", None), ("r2", "a", 1), ("r2", "b", 1), ("r2", "a", 3),
            ("r3", "e", 1), ("r3", "f", 0), (None, "e", 1), (None, "f", 2), ("r4", "", 1), ("r4", None, 2), ("r4", "g", 3),
            ("r5", "x", 1), ("r5", "y", 2)]
    found = ratings.horse_ratings(spark.createDataFrame(rows, RUNS))
    check(found, rows)
    assert {r["horse_id"] for r in found.where("strength > 1").collect()} == {"a", "b", "x"}


def test_no_comparisons(spark):
    assert ratings.horse_ratings(spark.createDataFrame([("r", "a", 1)], RUNS)).count() == 0
    assert ratings.horse_ratings(spark.createDataFrame([], RUNS)).count() == 0
