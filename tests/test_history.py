"""Runners before their race and their versions, against plain Python over every delivery."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from paddock.operators import history
from paddock.plans.layers import FeedLayers
from paddock.sources import files
from tests.conftest import at, write_file_table
from tests.test_pipeline_vs_python import _file_fields, _key


def good_deliveries(folder):
    """Every good delivery with a complete file name: (race key, delivered_at, path, id, runner elements)."""
    for row in pq.read_table(f"{folder}/runner_files.parquet").to_pylist():
        day, meeting, race = _file_fields(row["path"])
        try:
            document = json.loads(row["content"].decode())
        except ValueError:
            continue
        if isinstance(document, dict) and None not in (day, meeting, race):
            yield (_key(day, meeting, race), row["delivered_at"], row["path"], row["delivery_id"],
                   [p for p in document.get("participants") or []])


def odds(runner, name):
    value = (runner.get(name) or {}).get("rapport")
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.1"), ROUND_HALF_UP)


def number(runner):
    return None if runner.get("numPartant") is None else int(runner["numPartant"])


def python_versions(folder):
    by_time = {}
    for race, when, path, delivery, runners in good_deliveries(folder):
        by_time[race, when] = max(by_time.get((race, when), ("", 0, None)), (path, delivery, runners), key=lambda x: x[:2])
    series = collections.defaultdict(list)
    for (race, when), (_, _, runners) in sorted(by_time.items(), key=lambda x: x[0]):
        states = {number(r): (r.get("statut"), odds(r, "dernierRapportReference"), odds(r, "dernierRapportDirect"))
                  for r in runners if number(r) is not None}
        for n, state in states.items():
            known = series[f"{race}_P{n}"]
            if known and known[-1][1] == state:
                known[-1][2] += 1
            else:
                known.append([when, state, 1])
    return {(runner, when): (known[i + 1][0] if i + 1 < len(known) else None, *state, n)
            for runner, known in series.items() for i, (when, state, n) in enumerate(known)}


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_versions(spark, folder):
    found = history.runner_versions(FeedLayers(spark, folder).table(files.RUNNER_FILES)).collect()
    got = {(r["runner_id"], r["valid_from"]): (r["valid_to"], r["statut"], r["odds_reference"], r["odds_live"], r["nb_deliveries"])
           for r in found}
    assert len(got) == len(found) and got == python_versions(folder)


def test_runners_before_the_start(spark, folder):
    layers = FeedLayers(spark, folder, reuse=True)
    starts = {r["race_id"]: r["start_time"] for r in layers.clean_races.collect() if r["start_time"] is not None}
    final = {r["runner_id"]: r for r in layers.clean_runners.collect()}
    last = {}
    for race, when, path, delivery, runners in good_deliveries(folder):
        if race in starts and when < starts[race]:
            last[race] = max(last.get(race, (dt.datetime.min, "", 0, None)), (when, path, delivery, runners), key=lambda x: x[:3])
    expected = {}
    for race, (when, _, _, runners) in last.items():
        for r in runners:
            runner = f"{race}_P" + ("" if number(r) is None else str(number(r)))
            end = final.get(runner)
            expected[runner] = (race, starts[race], when, number(r), r.get("driver"), odds(r, "dernierRapportDirect"),
                                end and end["ordreArrivee"], end and end["odds_live"])
    found = history.pre_race_runners(layers.table(files.RUNNER_FILES), layers.clean_races, layers.clean_runners).collect()
    assert {r["runner_id"]: (r["race_id"], r["start_time"], r["known_at"], r["numPartant"], r["driver"], r["odds_live"],
                             r["final_position"], r["final_odds"]) for r in found} == expected


def programme(start_ms):
    return {"programme": {"reunions": [{"numOfficiel": 1, "courses": [{"numReunion": 1, "numOrdre": 1, "heureDepart": start_ms}]}]}}


def runner(odds_live, place=None, n=1):
    return {"numPartant": n, "nom": "A", "dernierRapportDirect": {"rapport": odds_live}, "ordreArrivee": place}


def test_later_deliveries_change_only_the_result(spark, tmp_folder):
    # A made-up race at noon, with one file before it, one just at the start and one after it.
    path, start = "/f/20240601_participant_r1_c1.json", 1717243200000
    early = [(path, at("2024-06-01", 8), {"participants": [runner(3.0)]})]
    late = [(path, at("2024-06-01", 12), {"participants": [runner(4.0)]}), (path, at("2024-06-01", 15), {"participants": [runner(5.0, 1)]})]
    rows = []
    for deliveries in (early, early + late):
        write_file_table(tmp_folder, "programme_files", [("/f/20240601_course.json", at("2024-06-01"), programme(start))])
        write_file_table(tmp_folder, "runner_files", deliveries)
        layers = FeedLayers(spark, tmp_folder)
        rows.append(history.pre_race_runners(layers.table(files.RUNNER_FILES), layers.clean_races, layers.clean_runners).first().asDict())
    results = [(row.pop("final_position"), row.pop("final_odds")) for row in rows]
    assert rows[0] == rows[1] and rows[0]["odds_live"] == 3
    assert results == [(None, 3), (1, 5)]
    write_file_table(tmp_folder, "runner_files", [(path, at("2024-06-01", 8), {"participants": [runner(3.0), runner(2.0)]})])
    layers = FeedLayers(spark, tmp_folder)
    with pytest.raises(Exception, match="runner listed twice"):
        history.pre_race_runners(layers.table(files.RUNNER_FILES), layers.clean_races, layers.clean_runners).collect()
