"""Vector codes against plain k-means over made-up vectors, with ties, repeated vectors and unusable rows."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest

from paddock.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, place int"


def plain_kmeans(rows, parts, entries, rounds, scale):
    kept = {i: [math.floor(x * scale) for x in v] for i, v, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(kept)[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assigned():
        return {i: [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)]
                for i, v in cut.items()}

    for _ in range(rounds):
        codes = assigned()
        for p in range(parts):
            members = collections.defaultdict(list)
            for i, code in codes.items():
                members[code[p]].append(cut[i][p])
            for e, points in members.items():
                books[p][e] = tuple(sum(x) // len(points) for x in zip(*points))
    codes = assigned()
    errors = {i: sum(distance(v[p], books[p][codes[i][p]]) for p in range(parts)) for i, v in cut.items()}
    return {i: "".join(f"{e:02x}" for e in code) for i, code in codes.items()}, errors, np.array(books)


@pytest.mark.parametrize("spread, leaf, block", [(1.0, 4, 150), (0.01, 8, 4096)])
def test_codes_equal_plain_kmeans(spark, monkeypatch, spread, leaf, block):
    monkeypatch.setattr(vector_codes, "LEAF_POINTS", leaf)
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", block)
    rng = random.Random(3)
    # A small spread leaves few different whole numbers, so distances tie and entries coincide.
    rows = [(i, [rng.gauss(rng.choice([-3, 0, 3]) * spread, spread) for _ in range(8)], rng.choice([None, 1, 2]), "x", 1)
            for i in rng.sample(range(1000), 600)]
    rows += [(2000 + i, rows[0][1], 7, "x", 1) for i in range(100)]
    rows += [(-1, None, 1, "x", 1), (-2, [None] * 8, 1, "x", 1), (-3, [float("nan")] * 8, 1, "x", 1), (-4, [float("-inf")] * 8, 1, "x", 1)]
    codes, errors, books = plain_kmeans(rows, 4, 10, 2, 16)
    found, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(2), parts=4, entries=10, scale=16)
    by_label = collections.Counter()
    for i, _, label, *_ in rows:
        by_label[label] += errors.get(i, 0)
    labels = {i: label for i, _, label, *_ in rows}
    assert (codebooks == books).all()
    assert {r["vec_id"]: tuple(r)[1:] for r in found.collect()} == {i: (codes[i], errors[i], by_label[labels[i]]) for i in codes}


def test_balls_own_what_they_should():
    points = np.random.default_rng(1).normal(size=(3000, 2)).round(2) * 100
    points = points.astype(np.int64)
    order, balls = vector_codes.hierarchy(points)
    entries = np.array([[-100, 0], [100, 0], [100, 0], [0, 5000]])
    owner, nearest = vector_codes.nearest_entries(points[order], balls, entries)
    assert sorted(order) == list(range(3000)) and (owner >= 0).mean() > 0.5
    assert (nearest == ((points[order][:, None] - entries) ** 2).sum(2).argmin(1)).all()


def test_empty_table(spark):
    found, codebooks = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and codebooks.size == 0
