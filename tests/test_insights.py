"""Horse, racecourse and favourite statistics against plain-Python counts over the same rows."""

from __future__ import annotations

import collections

import pytest

from paddock.operators import insights
from paddock.plans.layers import FeedLayers


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return FeedLayers(spark, f"{data_dir}/sf0.01")


def test_horse_stats(layers):
    rows = [r for r in layers.runs_with_race.collect() if r["race_race_id"] is not None and r["horse_id"] is not None]
    by_horse = collections.defaultdict(list)
    for r in rows:
        by_horse[r["horse_id"]].append(r)
    got = {r["horse_id"]: r for r in insights.horse_stats(layers.runs_with_race).collect()}
    assert set(got) == set(by_horse)
    for horse, runs in by_horse.items():
        g = got[horse]
        assert g["nb_participations"] == len(runs)
        assert g["nb_victoires"] == sum(r["is_winner"] for r in runs)
        assert g["nb_top_3"] == sum(r["is_top_3"] for r in runs)
        assert g["nb_drivers"] == len({r["driver"] for r in runs if r["driver"] is not None})
        assert g["derniere_course"] == max(r["race_race_date"] for r in runs)


def test_racecourse_and_favourites(layers):
    races = layers.clean_races_full.collect()
    got = {r["racecourse"]: r for r in insights.racecourse_stats(layers.clean_races_full, layers.runs_with_race).collect()}
    by_course = collections.defaultdict(list)
    for r in races:
        by_course[r["reunion_hippodrome_code"]].append(r)
    for course, rs in by_course.items():
        assert got[course]["nb_courses"] == len(rs)
        assert got[course]["nb_reunions"] == len({(r["date_str"], r["reunion_numOfficiel"]) for r in rs
                                                  if r["reunion_numOfficiel"] is not None})
    fav = insights.favourite_performance(layers.runs_with_race).collect()
    runs = [r for r in layers.runs_with_race.collect() if r["race_race_id"] is not None]
    assert sum(r["nb_participations"] for r in fav) == len(runs)
    assert sum(r["nb_favoris"] for r in fav) == sum(bool(r["is_favourite"]) for r in runs)
