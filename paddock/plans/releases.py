"""Releasing rankers: train on past races, test against the models in use, store the new one only if it wins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import feature_store, history, scoring, tree_ranker
from paddock.plans.layers import FeedLayers
from paddock.plans.warehouse import Warehouse
from paddock.session import materialize
from paddock.sources import files


def store_features(layers: FeedLayers, warehouse: Warehouse) -> DataFrame:
    """Write the feature store by race day, so that scoring reads one day alone; the stored table."""
    known = materialize(history.known_before_start(layers.table(files.RUNNER_FILES), layers.clean_races).select(*feature_store.KNOWN))
    warehouse.overwrite("feature_store", feature_store.feature_store(known, layers.clean_races, layers.runs_with_race))
    return warehouse.read("feature_store", schemas.FEATURE_STORE)


def known_models(warehouse: Warehouse, supplied: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``model_features`` and ``ranker_nodes`` of the supplied models and of those released in this warehouse."""
    stored = (warehouse.read("model_features", schemas.MODEL_FEATURES), warehouse.read("ranker_nodes", schemas.RANKER_NODES))
    return tuple(old.select(*new.columns).unionByName(new) for old, new in zip(supplied, stored))


def release_ranker(warehouse: Warehouse, features: DataFrame, outcomes: DataFrame, supplied: tuple[DataFrame, DataFrame],
                   cutoff: dt.date) -> DataFrame:
    """Train on races before ``cutoff``, test on the later ones; the new model's nodes, or no rows if it is not released.

    ``outcomes`` are fact rows.  The model must win more test races with its first
    choice than every known one.  The hits of all models are stored as
    ``ranker_hits`` either way; the winner's nodes and features go where daily
    predictions look them up.  Without past winners or test races nothing is trained.
    """
    spark = warehouse.spark
    won = F.coalesce(F.col("is_winner"), F.lit(False))
    rows = materialize(features.join(outcomes.select("runner_id", "is_winner"), "runner_id", "left").withColumn("is_winner", won))
    past = rows.where(F.col("race_date") < F.lit(cutoff))
    races_won = outcomes.where("is_winner").select("race_id").distinct()
    test = rows.where(F.col("race_date") >= F.lit(cutoff)).join(races_won, "race_id", "left_semi")
    nothing = spark.createDataFrame([], schemas.RANKER_NODES)
    if past.where("is_winner").isEmpty() or test.isEmpty():
        return nothing
    listed, nodes = known_models(warehouse, supplied)
    known = [r[0] for r in nodes.select("model_run").distinct().orderBy("model_run").collect()]
    number = len(known) + 1
    while f"trees-{cutoff:%Y%m%d}-{number}" in known:
        number += 1
    model_run = f"trees-{cutoff:%Y%m%d}-{number}"
    new_features, new_nodes = tree_ranker.as_tables(spark, tree_ranker.train(past), model_run)
    rankers = [scoring.load_ranker(new_features, new_nodes, model_run), *[scoring.load_ranker(listed, nodes, m) for m in known]]
    counted = tree_ranker.hits(test, rankers).withColumn("trained", F.lit(model_run)).collect()
    warehouse.replace_partitions("ranker_hits", spark.createDataFrame(counted, schemas.RANKER_HITS))
    reached = {r["model_run"]: r["hits"] for r in counted}
    if any(reached[model_run] <= reached[m] for m in known):
        return nothing
    warehouse.replace_partitions("model_features", new_features)
    warehouse.replace_partitions("ranker_nodes", new_nodes)
    return warehouse.read_partitions("ranker_nodes", [model_run], schemas.RANKER_NODES)
