"""The worked example: one programme, five runner files, every layer checked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from paddock.operators import audits, marts
from paddock.plans.layers import FeedLayers
from tests.conftest import at, write_file_table

PROGRAMME = {"cached": True, "programme": {"reunions": [
    {"numOfficiel": 1, "courses": [
        {"numReunion": 1, "numOrdre": 1, "heureDepart": 1776254400000, "discipline": "ATTELE", "distance": 2700,
         "conditions": "A", "nombreDeclaresPartants": 3},
        {"numReunion": 1, "numOrdre": 2, "heureDepart": 1776292200000, "discipline": "PLAT", "distance": 1600,
         "conditions": "B", "nombreDeclaresPartants": 1},
        {"numReunion": 1, "numOrdre": 3, "heureDepart": 1776258000000, "discipline": "ATTELE", "distance": 2700,
         "conditions": "A", "nombreDeclaresPartants": 1}]},
    {"numOfficiel": 2, "courses": []}]}}

RUNNERS = {
    "20260415_participant_r1_c1.json": {"participants": [
        {"numPartant": 1, "idCheval": "H1", "nom": "ALPHA", "driver": "D1", "entraineur": "T1", "nombreCourses": 3,
         "nombreVictoires": 2, "ordreArrivee": 1, "dernierRapportDirect": {"rapport": 12.35}},
        {"numPartant": 2, "nom": " Bravo ", "nomMere": "Étoile  du - Nord (FR)", "driver": "D2", "entraineur": "T1",
         "nombreCourses": 0, "nombreVictoires": 0, "ordreArrivee": 2},
        {"numPartant": 3, "idCheval": "H3", "nom": "CHARLIE", "statut": "NON_PARTANT", "entraineur": "T2",
         "nombreCourses": 5}]},
    "20260415_participant_r1_c2.json": {"participants": [
        {"numPartant": 1, "idCheval": "H4", "nom": "DELTA", "driver": "D1", "entraineur": "T1",
         "nombreCourses": "12", "ordreArrivee": 4}]},
    "20260415_participant_r1_c3.json": {"participants": [
        {"numPartant": 1, "idCheval": "H5", "nom": "ECHO", "driver": "D2", "entraineur": "T2", "nombreCourses": 1,
         "ordreArrivee": 1}]},
    "20260415_participant_r1_c9.json": {"participants": [
        {"numPartant": 1, "idCheval": "H6", "nom": "FOX", "driver": "D1", "entraineur": "T1", "nombreCourses": 1,
         "ordreArrivee": 1}]},
}


@pytest.fixture(scope="module")
def layers(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="paddock-example-")
    write_file_table(folder, "programme_files", [("/feed/course/20260415_course.json", at("2026-04-15"), PROGRAMME)])
    write_file_table(folder, "runner_files", [(f"/feed/participant/{name}", at("2026-04-15", 1, i), doc)
                                              for i, (name, doc) in enumerate(RUNNERS.items())])
    return FeedLayers(spark, folder)


def test_races_and_paris_dates(layers):
    races = {r["race_id"]: r for r in layers.clean_races.collect()}
    assert sorted(races) == ["2026-04-15_R1C1", "2026-04-15_R1C2", "2026-04-15_R1C3"]
    assert races["2026-04-15_R1C2"]["race_date"] == dt.date(2026, 4, 16)
    assert races["2026-04-15_R1C2"]["start_time"] == dt.datetime(2026, 4, 15, 22, 30)


def test_runner_derivations(layers):
    runners = {r["runner_id"]: r for r in layers.clean_runners.collect()}
    assert len(runners) == 6
    alpha = runners["2026-04-15_R1C1_P1"]
    assert alpha["odds_live"] == Decimal("12.4")
    assert alpha["win_rate"] == Decimal("0.66666666666666666667")
    bravo = runners["2026-04-15_R1C1_P2"]
    assert bravo["horse_id"] == "Bravo-ETOILE DU-NORD-UNKNOWN"
    assert bravo["win_rate"] is None
    assert runners["2026-04-15_R1C2_P1"]["nombreCourses"] == 12
    charlie = runners["2026-04-15_R1C1_P3"]
    assert (charlie["is_winner"], charlie["is_top_3"]) == (False, False)


def test_orphan_kept_in_fact_and_reported(layers):
    fact = {r["runner_id"]: r for r in layers.fact_runs.collect()}
    fox = fact["2026-04-15_R1C9_P1"]
    assert fox["race_id"] is None and fox["race_date"] is None
    orphans = marts.orphan_runners(layers.fact_runs, layers.clean_runners).collect()
    assert [(o["runner_id"], o["expected_race_id"]) for o in orphans] == [("2026-04-15_R1C9_P1", "2026-04-15_R1C9")]
    assert "2026-04-15_R1C9_P1" not in {r["runner_id"] for r in layers.fact_with_race.collect()}


def test_driver_and_trainer_stats(layers):
    drivers = {r["driver"]: r for r in layers.driver_stats.collect()}
    d1, d2 = drivers["D1"], drivers["D2"]
    assert (d1["nb_participations"], d1["nb_jours_course"], d1["nb_victoires"], d1["nb_top_3"]) == (2, 2, 1, 1)
    assert (d1["taux_victoire_pct"], d1["taux_top3_pct"]) == (Decimal("50.00"), Decimal("50.00"))
    assert (d1["premiere_course"], d1["derniere_course"]) == (dt.date(2026, 4, 15), dt.date(2026, 4, 16))
    assert d1["discipline_principale"] == "ATTELE"
    assert (d2["nb_participations"], d2["nb_victoires"], d2["nb_top_3"], d2["taux_top3_pct"]) == (2, 1, 2, Decimal("100.00"))
    trainers = {r["entraineur"]: r for r in layers.trainer_stats.collect()}
    t1 = trainers["T1"]
    assert (t1["nb_participations"], t1["nb_chevaux_distincts"], t1["nb_jours_course"]) == (3, 3, 2)
    assert (t1["taux_victoire_pct"], t1["taux_top3_pct"]) == (Decimal("33.33"), Decimal("66.67"))
    assert (trainers["T2"]["nb_participations"], trainers["T2"]["nb_chevaux_distincts"]) == (2, 2)


def test_race_profile_stats(layers):
    rows = {(r["conditions_course"], r["discipline"], r["distance"]): r for r in layers.race_profile_stats.collect()}
    a = rows[("A", "ATTELE", 2700)]
    assert (a["nb_courses"], a["nb_jours_course"], a["nb_participations"]) == (2, 1, 4)
    assert a["moy_partants_par_course"] == Decimal("2.5")
    assert (a["max_partants"], a["min_partants"]) == (3, 1)
    b = rows[("B", "PLAT", 1600)]
    assert (b["nb_courses"], b["moy_partants_par_course"], b["premiere_course"]) == (1, Decimal("1.0"), dt.date(2026, 4, 16))


def test_manifest_lists_every_race(layers):
    manifest = sorted((r["meeting"], r["race"], r["runner_file"]) for r in audits.race_manifest(layers.raw_programmes).collect())
    assert manifest == [(1, 1, "20260415_participant_r1_c1.json"), (1, 2, "20260415_participant_r1_c2.json"),
                        (1, 3, "20260415_participant_r1_c3.json")]
