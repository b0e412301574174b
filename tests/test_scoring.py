"""Tree-ensemble scoring against a plain-Python tree walk, and ranking rules."""

from __future__ import annotations

import datetime as dt

import math

import pytest
from pyspark.sql import functions as F

from paddock.operators import ranker as learnt
from paddock.operators import scoring
from paddock.plans.layers import FeedLayers


def _walk(ranker, values):
    """Score one row by walking every tree in Python."""
    by_name = {f.name: f for f in ranker.features}
    total = 0.0
    for tree_id in sorted(ranker.trees):
        tree = ranker.trees[tree_id]
        node = tree[0]
        while node.feature is not None:
            feature = by_name.get(node.feature)
            x = values.get(f"f_{feature.position}") if feature else None
            if node.left_levels is not None:
                if x is not None and x in node.left_levels:
                    left = True
                elif x is not None and x in feature.levels:
                    left = False
                else:
                    left = bool(node.missing_left)
            elif x is None or (isinstance(x, float) and math.isnan(x)):
                left = bool(node.missing_left)
            else:
                left = x <= node.threshold
            node = tree[node.left if left else node.right]
        total += node.leaf
    return total


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return FeedLayers(spark, f"{data_dir}/sf0.01")


def test_compiled_scores_equal_tree_walk(layers):
    features = layers.feature_table
    for model in layers.model_runs():
        ranker = layers.ranker(model)
        aligned = {(r["race_id"], r["horse_id"]): r.asDict() for r in scoring.align_features(features, ranker).collect()}
        for method in ("arrow", "expression"):
            scored = scoring.score_runners(features, ranker, method).collect()
            assert len(scored) == len(aligned) > 0
            for r in scored:
                assert r["score"] == pytest.approx(_walk(ranker, aligned[(r["race_id"], r["horse_id"])]), abs=1e-12)


def test_alignment_types_and_missing_feature(layers):
    ranker = layers.ranker("rk-2024-05-b")
    aligned = scoring.align_features(layers.feature_table, ranker)
    names = [f.name for f in ranker.features]
    missing = f"f_{names.index('days_since_last_run')}"
    assert aligned.where(F.col(missing).isNotNull()).count() == 0
    fav = f"f_{names.index('is_favourite')}"
    assert {r[0] for r in aligned.select(fav).distinct().collect()} <= {0.0, 1.0, None}
    assert dict(aligned.dtypes)[f"f_{names.index('discipline')}"] == "string"


def test_rank_order_nan_and_ties(spark):
    rows = [("R1", "h2", 1, 0.5), ("R1", "h1", 2, 0.5), ("R1", "h3", 3, float("nan")), ("R1", "h4", 4, None),
            ("R1", "h0", 5, 0.9), ("R2", "h9", 1, -1.0)]
    scored = spark.createDataFrame(rows, "race_id string, horse_id string, numPartant int, score double") \
        .withColumn("model_run", F.lit("m"))
    ranked = {(r["race_id"], r["horse_id"]): (r["rank_in_race"], r["pred_score"])
              for r in scoring.rank_predictions(scored).collect()}
    assert [ranked[("R1", h)][0] for h in ["h0", "h1", "h2", "h3", "h4"]] == [1, 2, 3, 4, 5]
    assert ranked[("R1", "h3")][1] is None
    assert ranked[("R2", "h9")][0] == 1


def test_large_model_equals_tree_walk(spark):
    features = [scoring.Feature(0, "age", False), scoring.Feature(1, "discipline", True, ["PLAT", "TROT"])]
    trees = {}
    for t in range(3300):
        inner = {i: scoring.Node("age", float((i * 7 + t) % 12), None, i % 2 == 0, 2 * i + 1, 2 * i + 2, None) if i % 3
                 else scoring.Node("discipline", None, ["PLAT", "OTHER"], t % 2 == 0, 2 * i + 1, 2 * i + 2, None)
                 for i in range(31)}
        trees[t] = inner | {i: scoring.Node(None, None, None, None, None, None, (i * t % 97) / 64) for i in range(31, 63)}
    model = scoring.Ranker("large", features, trees)
    assert model.size > 200_000
    values = [(3, "PLAT"), (7, "TROT"), (None, "OTHER"), (11, None), (5, "UNKNOWN")]
    rows = spark.createDataFrame([("r", str(i), i, *v) for i, v in enumerate(values)],
                                 "race_id string, horse_id string, numPartant int, age int, discipline string")
    for r in scoring.score_runners(rows, model).collect():
        age, discipline = values[r["numPartant"]]
        assert r["score"] == pytest.approx(_walk(model, {"f_0": age, "f_1": discipline}))


def test_learnt_ranker_beats_chance_and_keeps_up_with_the_odds(spark, data_dir):
    labelled = FeedLayers(spark, f"{data_dir}/sf0.1", reuse=True).labelled_features.checkpoint()
    found = learnt.top1_quality(learnt.train_and_score(labelled), labelled).first()
    assert found["races"] > 0
    assert found["model_top1"] >= 1.5 * found["random_top1"] and found["model_top1"] >= found["odds_top1"] - 0.03


REQUESTED = ("request_id long, requested_at timestamp, race_id string, horse_id string, numPartant int, score double, "
             "prediction_date date, model_run string")


def test_later_predictions_replace_earlier_ones(spark):
    day, rows = dt.date(2024, 6, 1), []
    for request, hour, horse, score in [(1, 1, "H1", 0.5), (1, 1, "H2", 0.25), (2, 5, "H1", -0.000005), (3, 5, "H1", 1.0)]:
        rows.append((request, dt.datetime(2024, 6, 1, hour), "2024-06-01_R1C1", horse, 1, score, day, f"m{request}"))
    got = {r["horse_id"]: r for r in scoring.latest_predictions(spark.createDataFrame(rows[:3], REQUESTED)).collect()}
    assert (str(got["H1"]["pred_score"]), got["H1"]["model_run"]) == ("-0.00001", "m2")
    assert (got["H1"]["ingested_at"].hour, got["H1"]["updated_at"].hour) == (1, 5)
    assert (str(got["H2"]["pred_score"]), got["H2"]["updated_at"].hour) == ("0.25000", 1)
    # Two requests at one time: the larger id is the later.
    tied = scoring.latest_predictions(spark.createDataFrame(rows, REQUESTED)).where("horse_id = 'H1'").first()
    assert tied["model_run"] == "m3"


def test_failures_of_each_predict_request(spark):
    when, day = dt.datetime(2024, 6, 1), dt.date(2024, 6, 1)
    log = spark.createDataFrame(
        [(1, when, "predict", "01062024", "m"), (2, when, "predict", "01062024", "m"), (3, when, "predict", "none", "m"),
         (4, when, "refresh", "01062024", None), (5, when, "predict", "01062024", "m")],
        "request_id long, requested_at timestamp, job string, date_input string, model_run string")
    rows = [(1, when, "R", "H1", 1, 99999.999999, day, "m"), (1, when, "R", "H1", 2, None, day, "m"),
            (1, when, "R", "é" * 100, 3, 1.0, day, "m"), (1, when, "R", "x" * 101, 4, 1.0, day, "m"),
            (1, when, None, "H5", 5, 1.0, day, "m"), (2, when, "R", "H1", 1, 99999.99999, day, "m")]
    checks = scoring.prediction_failures(log, spark.createDataFrame(rows, REQUESTED)).collect()
    assert {r["request_id"] for r in checks} == {1, 2, 5} and len(checks) == 30
    assert {(r["request_id"], r["check"], r["column_name"]): r["failures"] for r in checks if not r["passed"]} == {
        (1, "not_null", "race_id"): 1, (1, "max_length", "horse_id"): 1, (1, "range", "pred_score"): 1,
        (1, "primary_key", "race_id,horse_id"): 1}
