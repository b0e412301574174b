"""Staged and derived tables cell by cell against plain-Python versions of their rules."""

from __future__ import annotations

import collections
import os
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from paddock import schemas
from paddock.plans.layers import FeedLayers
from tests.test_pipeline_vs_python import _file_fields, _key
from tests.test_documents import _python_raw

import pyarrow.parquet as pq

TRUE_TEXT = {"true", "t", "yes", "y", "1"}
FALSE_TEXT = {"false", "f", "no", "n", "0"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _cast(v, kind):
    """The staged value of one JSON value: read as text, then cast."""
    text = _text(v)
    if text is None or kind == "string":
        return text
    if kind in ("int", "bigint"):
        return int(text.strip())
    if kind == "boolean":
        low = text.strip().lower()
        return True if low in TRUE_TEXT else False if low in FALSE_TEXT else pytest.fail(f"bad boolean {v!r}")
    if kind.startswith("decimal"):
        return Decimal(text.strip()).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    raise AssertionError(kind)


def _get(obj, path):
    for part in path[2:].split("."):
        if not isinstance(obj, dict):
            return None
        obj = obj.get(part)
    return obj


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def layers(spark, folder):
    return FeedLayers(spark, folder)


def test_staged_runner_cells(layers, folder):
    raw = _python_raw(pq.read_table(f"{folder}/runner_files.parquet"))
    expected = {}
    for path, r in raw.items():
        for pos, el in enumerate(r["json"].get("participants") or []):
            expected[(path, pos)] = {c: _cast(_get(el, p), t) for c, p, t in schemas.RUNNER_FIELDS}
    got = {(r["source_file"], r["position_in_file"]): r for r in layers.staged_runners.collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        for column, value in e.items():
            assert got[key][column] == value, (key, column)


def test_staged_race_cells(layers, folder):
    raw = _python_raw(pq.read_table(f"{folder}/programme_files.parquet"))
    expected = {}
    for path, r in raw.items():
        races = [(m, c) for m in (r["json"].get("programme") or {}).get("reunions") or []
                 for c in (m or {}).get("courses") or []]
        for pos, (meeting, race) in enumerate(races):
            row = {c: _cast(_get(meeting, p), t) for c, p, t in schemas.MEETING_FIELDS}
            row.update({c: _cast(_get(race, p), t) for c, p, t in schemas.RACE_FIELDS})
            day, _, _ = _file_fields(path)
            row["race_id"] = _key(day, row["numReunion"], row["numOrdre"])
            expected[(path, pos)] = row
    got = {(r["source_file"], r["position_in_file"]): r for r in layers.staged_races.collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        for column, value in e.items():
            assert got[key][column] == value, (key, column)


ACCENTS = str.maketrans("ÀÁÂÃÄÅĀĂĄÇĆĈĊČĎĐÈÉÊËĒĔĖĘĚĜĞĠĢĤĦÌÍÎÏĨĪĬĮİĴĶĹĻĽĿŁÑŃŅŇÒÓÔÕÖØŌŎŐŔŖŘŚŜŞŠŢŤŦÙÚÛÜŨŪŬŮŰŲŴÝŶŸŹŻŽ",
                        "AAAAAAAAACCCCCDDEEEEEEEEEGGGGHHIIIIIIIIIJKLLLLLNNNNOOOOOOOOORRRSSSSTTTUUUUUUUUUUWYYYZZZ")


def _normal(name):
    if name is None:
        return "UNKNOWN"
    out = name.upper().translate(ACCENTS)
    for a, b in (("Œ", "OE"), ("Æ", "AE"), ("ß", "SS"), ("Þ", "TH")):
        out = out.replace(a, b)
    space = r"[ \t\n\x0b\f\r   ]"
    out = re.sub(space + r"*\([^)]*\)", "", out)
    out = re.sub(space + r"*-" + space + "*", "-", out)
    out = re.sub(space + "+", " ", out).strip(" ")
    return out or "UNKNOWN"


def test_names_horse_ids_and_dimension(layers):
    staged = layers.staged_runners.collect()
    got = {(r["source_file"], r["runner_id"]): r for r in
           layers.clean_runners_full.select("source_file", "runner_id", "sire_normalized", "dam_normalized",
                                            "horse_id").collect()}
    for r in staged:
        key = (r["source_file"], r["runner_id"])
        if key not in got:
            continue
        g = got[key]
        assert (g["sire_normalized"], g["dam_normalized"]) == (_normal(r["nomPere"]), _normal(r["nomMere"]))
        trimmed = (r["nom"] or "").strip(" ")
        expected_id = r["idCheval"] if r["idCheval"] is not None else (
            f"{trimmed}-{_normal(r['nomMere'])}-{_normal(r['nomPere'])}" if trimmed else None)
        assert g["horse_id"] == expected_id
    runners = layers.clean_runners.collect()
    best = {}
    for r in runners:
        if r["horse_id"] is None:
            continue
        rank = (r["ingested_at"], r["file_date"], r["runner_id"])
        if r["horse_id"] not in best or rank > best[r["horse_id"]][0]:
            best[r["horse_id"]] = (rank, r)
    dim = {r["horse_id"]: r for r in layers.dim_horse.collect()}
    assert set(dim) == set(best)
    for horse, (_, r) in best.items():
        assert (dim[horse]["nom"], dim[horse]["source_file"], dim[horse]["sire_normalized"]) == \
            (r["nom"], r["source_file"], r["sire_normalized"])


def _pct(k, n):
    return (Decimal(k) * 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_trainer_and_profile_stats(layers):
    rows = layers.fact_with_race.collect()
    trainers = collections.defaultdict(list)
    profiles = collections.defaultdict(list)
    for r in rows:
        if r["entraineur"] is not None:
            trainers[r["entraineur"]].append(r)
        profiles[(r["conditions"], r["discipline"], r["distance"])].append(r)
    got = {r["entraineur"]: r for r in layers.trainer_stats.collect()}
    assert set(got) == set(trainers)
    for name, rs in trainers.items():
        g = got[name]
        n = len(rs)
        assert g["nb_chevaux_distincts"] == len({r["horse_id"] for r in rs if r["horse_id"] is not None})
        assert g["taux_top3_pct"] == _pct(sum(r["is_top_3"] for r in rs), n)
        assert g["nb_jours_course"] == len({r["race_date"] for r in rs if r["race_date"] is not None})
    got = {(r["conditions_course"], r["discipline"], r["distance"]): r for r in layers.race_profile_stats.collect()}
    assert set(got) == set(profiles)
    for key, rs in profiles.items():
        g = got[key]
        declared = [r["nombreDeclaresPartants"] for r in rs if r["nombreDeclaresPartants"] is not None]
        mean = (Decimal(sum(declared)) / len(declared)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP) if declared else None
        assert (g["nb_courses"], g["nb_jours_course"], g["nb_participations"]) == \
            (len({r["race_id"] for r in rs}), len({r["date_str"] for r in rs}), len(rs))
        assert g["moy_partants_par_course"] == mean
        assert g["premiere_course"] == min(r["race_date"] for r in rs)


def test_paris_race_days(layers):
    for r in layers.clean_races.collect():
        if r["start_time"] is None:
            assert r["race_date"] is None
            continue
        utc = r["start_time"].replace(tzinfo=dt.timezone.utc)
        from zoneinfo import ZoneInfo
        assert r["race_date"] == utc.astimezone(ZoneInfo("Europe/Paris")).date()
