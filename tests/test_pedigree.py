"""Sire lines, similar parent names and coded form against plain Python, and on small made-up horses."""

from __future__ import annotations

import collections
import re

import pytest

from paddock.operators import insights, pedigree
from paddock.plans.layers import FeedLayers
from tests.test_tables_vs_python import _normal, _pct

HORSES = "horse_id string, nom string, sexe string, sire_normalized string"


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return FeedLayers(spark, f"{data_dir}/sf0.1", reuse=True)


def python_lines(horses, runs):
    bearers = collections.defaultdict(list)
    for _, name, sex, sire in horses:
        if sex != "FEMELLES":
            bearers[_normal(name)].append(sire)
    out = collections.defaultdict(lambda: [0, 0, 0])
    for horse, _, _, sire in horses:
        line = []
        while sire is not None and sire != "UNKNOWN" and sire not in line:
            line.append(sire)
            total = out[sire, len(line)]
            for i, n in enumerate((1, len(runs[horse]), sum(runs[horse]))):
                total[i] += n
            sire = bearers[sire][0] if len(bearers[sire]) == 1 else None
    return {key: (*total, _pct(total[2], total[1]) if total[1] else None) for key, total in out.items()}


def compare_lines(horses, fact):
    runs = collections.defaultdict(list)
    for r in fact.collect():
        runs[r["horse_id"]].append(r["is_winner"])
    rows = [tuple(r) for r in horses.select("horse_id", "nom", "sexe", "sire_normalized").collect() if r["horse_id"]]
    found = {(r["sire"], r["generation"]): tuple(r)[2:] for r in pedigree.sire_lines(horses, fact).collect()}
    assert found == python_lines(rows, runs)
    return found


def test_sire_lines(layers):
    found = compare_lines(layers.dim_horse, layers.fact_runs)
    assert max(generation for _, generation in found) > 1


def test_lines_that_lead_back_to_themselves(spark):
    horses = [("1", "A", "MALES", "B"), ("2", "B", None, "C"), ("3", "C", "HONGRES", "A"), ("4", "D", "FEMELLES", "A"), ("5", "E", "MALES", "E"),
              ("6", "F", "MALES", "UNKNOWN"), ("7", "G", "MALES", "F"), ("8", "H", "MALES", "I"), ("9", "I", "MALES", "A"),
              ("10", "i ", "MALES", "B"), ("", "A", "MALES", "B"), ("11", None, None, "D")]
    fact = spark.createDataFrame([(h, i % 2 == 0) for i in range(5) for h, *_ in horses], "horse_id string, is_winner boolean")
    found = compare_lines(spark.createDataFrame(horses, HORSES), fact)
    assert found["A", 3][0] == 2 and ("UNKNOWN", 1) not in found


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_close_parent_names(layers):
    names = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in layers.clean_runners.select("sire_normalized", "dam_normalized", "horse_id").collect():
        for role, name in (("sire", r[0]), ("dam", r[1])):
            if name != "UNKNOWN":
                names[role][name] |= {r["horse_id"]} - {None, ""}
    expected = {(role, a, b, len(horses[a]), len(horses[b])) for role, horses in names.items()
                for a in horses for b in horses if a < b and abs(len(a) - len(b)) < 2 and one_apart(a, b)}
    found = pedigree.parent_name_matches(layers.clean_runners).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_every_kind_of_change(spark):
    names = ["A", "B", "AB", "BA", "AAB", "AABB", "A-B", "𝒜B", "𝒜", "É", "ÉA", "AAAA", "AAA", "LONG NAME ONE", "LONG NAME ON", "LONG NAMES ONE"]
    found = pedigree.close_names(spark.createDataFrame([("dam", n) for n in names], "role string, name string")).collect()
    expected = {("dam", a, b) for a in names for b in names if a < b and one_apart(a, b)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_recent_form(spark, layers):
    # Made-up codes: every kind of run, other characters between them, and a long one.
    rows = [("a", "5p3p6p"), ("b", "1a Da (23) 3a"), ("c", None), ("d", ""), ("e", "12p Tpp ÉaAé٣p"), ("f", "0h" * 3000)]
    rows += [(r["runner_id"], r["musique"]) for r in layers.clean_runners.select("runner_id", "musique").collect()]
    expected = {(runner, i + 1, int(code[0]) if code[0].isdigit() else None, code[0] == "D", code[1])
                for runner, form in rows for i, code in enumerate(re.findall("[0-9A-Z][a-z]", form or ""))}
    found = insights.recent_form(spark.createDataFrame(rows, "runner_id string, musique string")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
