"""The clean runner table, the fact and the driver statistics against a plain-Python build."""

from __future__ import annotations

import collections
import os
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from paddock.plans.layers import FeedLayers
from tests.test_documents import _python_raw

FOLDERS = ["sf0.01", "sf0.001", "odd", "sf0.1"]


def _int(v):
    return None if v is None else int(str(v))


def _file_fields(path):
    name = path.rsplit("/", 1)[-1].lower()
    m = re.match(r"^([0-9]{8})_", name)
    day = None
    if m:
        try:
            day = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
        except ValueError:
            day = None
    n = re.match(r"^[0-9]{8}_participant_r([0-9]+)_c([0-9]+)\.json$", name)
    return day, (int(n.group(1)) if n else None), (int(n.group(2)) if n else None)


def _key(day, meeting, race):
    return "".join(x for x in [day.isoformat() if day else None, "_R", None if meeting is None else str(meeting),
                               "C", None if race is None else str(race)] if x is not None)


def _python_build(folder):
    runners_raw = _python_raw(pq.read_table(f"{folder}/runner_files.parquet"))
    programmes_raw = _python_raw(pq.read_table(f"{folder}/programme_files.parquet"))
    races = {}
    for path, raw in programmes_raw.items():
        day, _, _ = _file_fields(path)
        pos = 0
        for meeting in (raw["json"].get("programme") or {}).get("reunions") or []:
            for race in (meeting or {}).get("courses") or []:
                rid = _key(day, _int(race.get("numReunion")), _int(race.get("numOrdre")))
                start = race.get("heureDepart")
                rdate = None if start is None else dt.datetime.fromtimestamp(int(start) / 1000, ZoneInfo("Europe/Paris")).date()
                rank = (raw["updated_at"], path, pos)
                if rid not in races or rank > races[rid]["rank"]:
                    races[rid] = {"rank": rank, "race_date": rdate, "discipline": race.get("discipline")}
                pos += 1
    runners = {}
    for path, raw in runners_raw.items():
        day, meeting, race = _file_fields(path)
        for pos, el in enumerate(raw["json"].get("participants") or []):
            num = _int(el.get("numPartant"))
            rid = _key(day, meeting, race)
            runner_id = rid + "_P" + ("" if num is None else str(num))
            rank = (raw["updated_at"], path, pos)
            if runner_id not in runners or rank > runners[runner_id]["rank"]:
                place = _int(el.get("ordreArrivee"))
                runners[runner_id] = {"rank": rank, "race_id": rid, "driver": el.get("driver"),
                                      "is_winner": place == 1, "is_top_3": place is not None and place <= 3,
                                      "ingested_at": raw["ingested_at"], "numPartant": num}
    return races, runners


def _pct(k, n):
    return (Decimal(k) * 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("scale", FOLDERS)
def test_layers_match_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    races, runners = _python_build(folder)
    layers = FeedLayers(spark, folder)
    got = {r["runner_id"]: r for r in layers.clean_runners.collect()}
    assert set(got) == set(runners)
    for runner_id, e in runners.items():
        g = got[runner_id]
        assert (g["race_id"], g["driver"], g["is_winner"], g["is_top_3"], g["ingested_at"], g["numPartant"]) == \
            (e["race_id"], e["driver"], e["is_winner"], e["is_top_3"], e["ingested_at"], e["numPartant"]), runner_id
    assert {r["race_id"] for r in layers.clean_races.collect()} == set(races)

    fact = {r["runner_id"]: (r["race_id"], r["race_date"]) for r in layers.fact_runs.collect()}
    for runner_id, e in runners.items():
        race = races.get(e["race_id"])
        assert fact[runner_id] == ((e["race_id"], race["race_date"]) if race else (None, None))

    groups = collections.defaultdict(list)
    for e in runners.values():
        race = races.get(e["race_id"])
        if race and e["driver"] is not None:
            groups[e["driver"]].append((e, race))
    stats = {r["driver"]: r for r in layers.driver_stats.collect()}
    assert set(stats) == set(groups)
    for driver, rows in groups.items():
        s = stats[driver]
        n = len(rows)
        wins = sum(e["is_winner"] for e, _ in rows)
        top3 = sum(e["is_top_3"] for e, _ in rows)
        days = {r["race_date"] for _, r in rows}
        counts = collections.Counter(r["discipline"] for _, r in rows if r["discipline"] is not None)
        main = min(counts, key=lambda d: (-counts[d], d)) if counts else None
        assert (s["nb_participations"], s["nb_victoires"], s["nb_top_3"], s["nb_jours_course"]) == (n, wins, top3, len(days))
        assert (s["taux_victoire_pct"], s["taux_top3_pct"]) == (_pct(wins, n), _pct(top3, n))
        assert s["discipline_principale"] == main
        assert (s["premiere_course"], s["derniere_course"]) == (min(days), max(days))
