"""Trained rankers: their stored trees score like the model itself, and only better ones are released."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import scoring, tree_ranker
from paddock.plans import jobs, releases
from paddock.plans.warehouse import Warehouse
from paddock.session import scratch_path


@pytest.fixture(scope="module")
def made_up_runners(spark):
    """Made-up races: the horse with bar shoes wins, else the one with the lowest odds; some values are missing."""
    rng, rows, outcomes = random.Random(5), [], []
    for race in range(120):
        day = dt.date(2024, 6 if race < 80 else 7, 1 + race % 28)
        odds = rng.sample(range(2, 40), 6)
        shoes = [rng.choice(["flat", None, "light"]) for _ in odds]
        if race % 3 == 0:
            shoes[rng.randrange(6)] = "bar"
        winner = shoes.index("bar") if "bar" in shoes else odds.index(min(odds))
        for i in range(6):
            row = dict.fromkeys(schemas.FEATURE_STORE.fieldNames()) | {
                "runner_id": f"{race}-{i}", "race_date": day, "race_id": f"{day:%Y%m%d}_R1C{race}", "horse_id": f"H{i}", "numPartant": i,
                "odds_reference": float(odds[i]), "age": rng.choice([None, 3, 4]), "shoeing": shoes[i], "discipline": "PLAT"}
            rows.append(tuple(row[c] for c in schemas.FEATURE_STORE.fieldNames()))
            outcomes.append((f"{race}-{i}", row["race_id"], i == winner))
    return (spark.createDataFrame(rows, schemas.FEATURE_STORE),
            spark.createDataFrame(outcomes, "runner_id string, race_id string, is_winner boolean"))


def test_release(spark, made_up_runners):
    features, outcomes = made_up_runners
    warehouse = Warehouse(spark, scratch_path(spark, "release-test"))
    # A made-up model in use: it prefers high odds.
    listed = spark.createDataFrame([("old", 0, "odds_reference", False, None)], schemas.MODEL_FEATURES)
    nodes = spark.createDataFrame([("old", 0, 0, "odds_reference", 20.0, None, True, 1, 2, None), ("old", 0, 1, *[None] * 6, 0.0),
                                   ("old", 0, 2, *[None] * 6, 1.0)], schemas.RANKER_NODES)
    new = releases.release_ranker(warehouse, features, outcomes, (listed, nodes), dt.date(2024, 7, 1))
    model_run = new.first()["model_run"]
    hits = {r["model_run"]: (r["races"], r["hits"]) for r in warehouse.read("ranker_hits", schemas.RANKER_HITS).collect()}
    assert hits.keys() == {"old", model_run} and hits["old"][0] == hits[model_run][0] == 40
    assert hits[model_run][1] >= 36 > hits["old"][1]
    assert new.groupBy("tree_id", "node_id").count().where("count > 1").isEmpty()

    # The same races cannot make a model that is better than the one just released.
    again = releases.release_ranker(warehouse, features, outcomes, (listed, nodes), dt.date(2024, 7, 1))
    assert again.isEmpty() and scoring.model_runs(warehouse.read("ranker_nodes", schemas.RANKER_NODES)) == [model_run]
    no_past = releases.release_ranker(warehouse, features, outcomes, (listed, nodes), dt.date(2020, 1, 1))
    assert no_past.isEmpty()


def test_stored_trees_score_like_the_model(spark, made_up_runners):
    features, outcomes = made_up_runners
    rows = features.join(outcomes.select("runner_id", "is_winner"), "runner_id")
    model = tree_ranker.train(rows.where("race_date < '2024-07-01'"))
    ranker = scoring.load_ranker(*tree_ranker.as_tables(spark, model, "new"), "new")
    # One more row, with a category that training never saw.
    asked = rows.unionByName(rows.limit(1).withColumns({"shoeing": F.lit("new kind"), "runner_id": F.lit("x")}))
    expected = {r[0]: r[1] for r in model.transform(tree_ranker.with_inputs(asked)).select(
        "runner_id", vector_to_array("rawPrediction")[1]).collect()}
    found = {r["runner_id"]: r["score"] for r in scoring.score_runners(asked, ranker, keep=("runner_id",)).collect()}
    assert found == pytest.approx(expected)


def test_released_models_score_the_feature_store(spark, made_up_runners, small_feed):
    features, _ = made_up_runners
    # The feed's own models; the one asked for is in the warehouse alone.
    listed = spark.createDataFrame([("supplied", 0, "age", False, None)], schemas.MODEL_FEATURES)
    listed.write.mode("overwrite").parquet(f"{small_feed}/model_features.parquet")
    warehouse, day = Warehouse(spark, scratch_path(spark, "released-test")), dt.date(2024, 7, 10)
    warehouse.overwrite("feature_store", features)
    warehouse.replace_partitions("model_features", spark.createDataFrame([("new", 0, "odds_reference", False, None)], schemas.MODEL_FEATURES))
    warehouse.replace_partitions("ranker_nodes", spark.createDataFrame(
        [("new", 0, 0, "odds_reference", 20.0, None, True, 1, 2, None), ("new", 0, 1, *[None] * 6, 2.5), ("new", 0, 2, *[None] * 6, 1.0)],
        schemas.RANKER_NODES))
    found = jobs.predict_day(spark, small_feed, warehouse, day, "new", dt.datetime(2024, 7, 10, 6)).collect()
    odds = {(r["race_id"], r["horse_id"]): r["odds_reference"] for r in features.where(F.col("race_date") == F.lit(day)).collect()}
    assert {(r["race_id"], r["horse_id"]): float(r["pred_score"]) for r in found} == {k: 2.5 if v <= 20 else 1.0 for k, v in odds.items()}
    assert odds and jobs.predict_day(spark, small_feed, warehouse, day, "unknown", dt.datetime(2024, 7, 10, 6)).isEmpty()
