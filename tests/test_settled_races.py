"""Races settled by a stream, against plain Python over the same deliveries, with a stop in between."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from paddock.streaming import results
from tests.conftest import at, write_file_table
from tests.test_history import good_deliveries, number


def python_results(folder):
    races = {}
    for race, when, path, delivery, runners in sorted(good_deliveries(folder), key=lambda x: x[1]):
        if when >= dt.datetime.fromisoformat(race[:10]) + dt.timedelta(days=2):
            continue
        first, best = races.setdefault(race, (when, None))
        placed = sorted((int(r["ordreArrivee"]), number(r)) for r in runners
                        if number(r) is not None and int(r.get("ordreArrivee") or 0) >= 1)
        if placed and (best is None or (when == best[0] and (path, delivery) > best[1])):
            races[race] = (first, (when, (path, delivery), [n for _, n in placed]))
    return {race: (first, best and best[0], best and best[2]) for race, (first, best) in races.items()}


def settle(spark, source, work):
    results.start_settling(spark, source, f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=1).awaitTermination()
    found = results.settled_races(spark, f"{work}/out").collect()
    assert len({r["race_id"] for r in found}) == len(found)
    return {r["race_id"]: tuple(r)[1:] for r in found}


def test_settled_races_with_a_restart(spark, data_dir, tmp_folder):
    deliveries = pq.read_table(f"{data_dir}/sf0.01/runner_files.parquet").sort_by("delivered_at")
    os.mkdir(f"{tmp_folder}/in")
    times = sorted(deliveries["delivered_at"].to_pylist())
    # Each third lands after the stream has stopped.
    for i in range(3):
        low, high = times[i * len(times) // 3], times[(i + 1) * len(times) // 3] if i < 2 else dt.datetime.max
        part = deliveries.filter(pc.and_(pc.greater_equal(deliveries["delivered_at"], low), pc.less(deliveries["delivered_at"], high)))
        pq.write_table(part, f"{tmp_folder}/in/{i}.parquet")
        found = settle(spark, f"{tmp_folder}/in", tmp_folder)
    assert found == python_results(f"{data_dir}/sf0.01")
    # Only races of the last days may still be held.
    held = spark.read.format("statestore").option("stateVarName", "race").load(f"{tmp_folder}/checkpoint").select("key.race_id").collect()
    assert all(dt.datetime.fromisoformat(r[0][:10]) + dt.timedelta(days=2, hours=1) > times[-1] for r in held)


def test_a_result_after_the_deadline_is_none(spark, tmp_folder):
    # Made-up deliveries: race 1 gets its result in time, race 2 too late, and a later day lets the time run out.
    os.mkdir(f"{tmp_folder}/in")
    runners = {"participants": [{"numPartant": 1, "ordreArrivee": 2}, {"numPartant": "2", "ordreArrivee": 1}, {"ordreArrivee": 3}]}
    files = [("/f/20240601_participant_r1_c1.json", at("2024-06-01"), {}), ("/f/20240601_participant_r1_c2.json", at("2024-06-01"), {}),
             ("/f/20240601_participant_r1_c1.json", at("2024-06-02", 23), runners), ("/f/20240601_participant_r1_c2.json", at("2024-06-03", 0), runners),
             ("/f/20240610_participant_r1_c1.json", at("2024-06-10"), {})]
    for i, delivery in enumerate(files):
        write_file_table(f"{tmp_folder}/in", str(i), [delivery])
        found = settle(spark, f"{tmp_folder}/in", tmp_folder)
    assert found == {"2024-06-01_R1C1": (at("2024-06-01"), at("2024-06-02", 23), [2, 1]), "2024-06-01_R1C2": (at("2024-06-01"), None, None),
                     "2024-06-10_R1C1": (at("2024-06-10"), None, None)}
