"""Repaired conversations against brute force; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from paddock.llm import transcripts

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def brute_force(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and text of the best repair of (role, text) rows: every sequence of edits with up to two inserts is tried."""
    best = None
    seen, faults = set(), []
    for role, text in rows:
        words = re.sub(r"[ \t-\r]", "", text)
        faults.append("gone" if not words or (role, text) in seen else "cut" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    for inserts in range(3):
        for places in itertools.combinations(range(len(rows) + inserts), inserts):
            choices = ["I" if i in places else "KRD" for i in range(len(rows) + inserts)]
            for letters in itertools.product(*choices):
                options, cost, i = [[]], 0, 0
                for letter in letters:
                    cost += COSTS[letter]
                    if letter == "I":
                        options = [o + [(r, "")] for o in options for r in ("user", "assistant")]
                        continue
                    role, text = rows[i]
                    if letter != "D":
                        cost += 5 * (faults[i] == "cut") + 1000 * (faults[i] == "gone")
                        options = [o + [(r, text)] for o in options for r in ([role] if letter == "K" else ["user", "assistant"])]
                    i += 1
                for option in options:
                    if cost < 1000 and re.fullmatch("(s?(ua)+)?", "".join((role + "?")[0] for role, _ in option)):
                        found = (cost, "".join(letters), "\n".join(f"{r}:{t}" for r, t in option))
                        best = min(best or found, found)
    return best


def made_up(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["a.", "b!", "c?", "d", " \n", "a. "]))
            for _ in range(rng.randint(0, 5))]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(c, t, role, text, "extra") for c in range(60) for t, (role, text) in enumerate(made_up(c))]
    # Rows with nulls, a gap in the numbers and one conversation without an id.
    rows += [(100, None, None, "x.", ""), (100, 3, "user", None, ""), (100, 7, "assistant", "y.", ""), (None, 1, "user", "z.", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5)
    report, turns_left = transcripts.repair_conversations(turns)
    hashes = {r["conv_id"]: r["sha256"] for r in transcripts.transcript_hashes(turns_left).collect()}
    return {r["conv_id"]: r for r in report.collect()}, hashes


def test_repairs_are_the_cheapest_and_first(repaired):
    report, hashes = repaired
    for c in range(60):
        rows = made_up(c)
        if not rows:
            assert c not in report
            continue
        cost, audit, text = brute_force(rows)
        assert (report[c]["cost"], report[c]["audit"]) == (cost, audit), rows
        if text:
            assert hashes[c] == hashlib.sha256(text.encode()).hexdigest()
        else:
            assert c not in hashes


def test_counts_nulls_and_gaps(repaired):
    report, hashes = repaired
    row = report[100]
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (3, 1, 0, 0, 1)
    assert (row["cost"], row["audit"]) == (3, "RDK")
    assert hashes[100] == hashlib.sha256(b"user:x.\nassistant:y.").hexdigest()
    assert (report[None]["cost"], report[None]["audit"]) == (2, "D")


def test_long_conversations_and_empty_tables(spark):
    signs = "s" + "ua" * 20_000 + "u"
    assert transcripts.cheapest_edits(signs) == (2, "K" * 40_001 + "D")
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    report, turns_left = transcripts.repair_conversations(empty)
    assert report.count() == 0 and transcripts.transcript_hashes(turns_left).count() == 0
