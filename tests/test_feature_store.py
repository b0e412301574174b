"""The feature store against plain Python over the runners and runs it is built from."""

from __future__ import annotations

import collections

import pytest

from paddock import catalog
from paddock.operators import history
from paddock.plans.layers import FeedLayers
from paddock.sources import files


def test_histories(spark, data_dir):
    layers = FeedLayers(spark, f"{data_dir}/sf0.01", reuse=True)
    known = {r["runner_id"]: r for r in history.known_before_start(layers.table(files.RUNNER_FILES), layers.clean_races).collect()}
    runs = [r for r in layers.runs_with_race.collect() if r["race_race_date"] is not None]
    horses, drivers = collections.defaultdict(list), collections.defaultdict(list)
    for r in runs:
        drivers[r["driver"]].append((r["race_race_date"], r["is_winner"]))
        if r["horse_id"] and r["statut"] != "NON_PARTANT":
            horses[r["horse_id"]].append((r["race_race_date"], r["race_start_time"], r["runner_id"], r["ordreArrivee"]))
    found = {r["runner_id"]: r for r in catalog.build_feature_store(spark, f"{data_dir}/sf0.01").collect()}
    assert set(found) == {i for i, r in known.items() if r["horse_id"] is not None}
    assert any(r["days_since_last_run"] for r in found.values()) and any(r["driver_runs_30d"] for r in found.values())
    for runner, row in found.items():
        day, driver = row["race_date"], known[runner]["driver"]
        last = max((run for run in horses[row["horse_id"]] if run[0] < day), key=lambda run: run[:3], default=None)
        assert (row["days_since_last_run"], row["last_finish"]) == ((day - last[0]).days if last else None, last and last[3])
        form = [won for date, won in drivers[driver] if 1 <= (day - date).days <= 30]
        expected = (None, None) if driver is None else (len(form), pytest.approx(sum(form) / len(form)) if form else None)
        assert (row["driver_runs_30d"], row["driver_win_rate_30d"]) == expected
        assert (row["age"], row["career_starts"], row["shoeing"]) == tuple(known[runner][c] for c in ("age", "nombreCourses", "deferre"))
