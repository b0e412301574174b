"""Stored-table jobs: keyed merges, replays, reruns, full rebuilds and refusals."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import quality, scoring
from paddock.plans import jobs
from paddock.plans.layers import FeedLayers
from paddock.plans.warehouse import Warehouse, merge_by_key, merge_into
from tests.conftest import at

D1, D2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="paddock-wh-"))


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_replay_brings_results_and_keeps_missing_runner(spark, small_feed):
    wh = _warehouse(spark)
    jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-01", 2), run_id=1)
    before = _rows(jobs.day_fact(wh, D1), "runner_id")
    assert len(before) == 5 and all(r["ordreArrivee"] is None for r in before.values())
    jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-02", 1), run_id=2)
    after = _rows(jobs.day_fact(wh, D1), "runner_id")
    assert set(after) == set(before)
    assert after["2024-06-01_R1C1_P1"]["ordreArrivee"] == 2 and after["2024-06-01_R1C1_P2"]["is_winner"]
    assert after["2024-06-01_R1C1_P3"] == before["2024-06-01_R1C1_P3"]
    raw = _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file")
    assert {r["import_count"] for r in raw.values()} == {2}


def test_rerun_is_idempotent_and_replay_touches_only_raw_counters(spark, small_feed):
    wh = _warehouse(spark)
    jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-02", 1), run_id=7)
    snapshot = {t: _rows(wh.read(t, s), k) for t, s, k in [
        ("raw_runner", schemas.RAW_STORED, "source_file"), ("clean_runners", schemas.CLEAN_RUNNERS, "runner_id"),
        ("fact_runs", schemas.FACT_RUNS, "runner_id")]}
    jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-02", 1), run_id=7)
    assert _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file") == snapshot["raw_runner"]
    jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-02", 3), run_id=8)
    raw = _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file")
    for path, row in raw.items():
        old = snapshot["raw_runner"][path]
        changed = {k for k in row if row[k] != old[k]}
        assert changed == {"updated_at", "import_count", "run_id"}
        assert row["import_count"] == old["import_count"] + 1
    assert _rows(wh.read("clean_runners", schemas.CLEAN_RUNNERS), "runner_id") == snapshot["clean_runners"]
    assert _rows(wh.read("fact_runs", schemas.FACT_RUNS), "runner_id") == snapshot["fact_runs"]


def test_day_by_day_equals_full_rebuild(spark, small_feed):
    daily, full = _warehouse(spark), _warehouse(spark)
    for run_id, day in enumerate([D1, D2], start=1):
        jobs.refresh_day(spark, small_feed, daily, day, at("2024-06-03"), run_id=run_id)
    jobs.full_rebuild(spark, small_feed, full)
    cols = [c for c in schemas.FACT_RUNS.fieldNames()]
    left = _rows(daily.read("fact_runs", schemas.FACT_RUNS).select(*cols), "runner_id")
    right = _rows(full.read("fact_runs", schemas.FACT_RUNS).select(*cols), "runner_id")
    assert left == right and len(left) == 6
    for name in ("driver_stats", "trainer_stats", "race_profile_stats", "dim_race", "dim_horse"):
        assert sorted(map(tuple, daily.read(name).collect())) == sorted(map(tuple, full.read(name).collect())), name


def test_refused_batch_writes_nothing(spark):
    wh = _warehouse(spark)
    batch = spark.createDataFrame([], schemas.CLEAN_RUNNERS).withColumn("extra", F.lit(1))
    with pytest.raises(quality.SchemaChangeError):
        quality.require_same_columns(schemas.CLEAN_RUNNERS, batch)
    refused = quality.reject_schema_change(spark, schemas.CLEAN_RUNNERS, batch.drop("nom")).first()
    assert (refused["accepted"], refused["missing_columns"], refused["extra_columns"]) == (False, ["nom"], ["extra"])
    assert not wh.exists("clean_runners")


def test_merge_by_key_keeps_absent_rows(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(map(tuple, merge_by_key(old, batch, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    empty = spark.createDataFrame([], "k int, v string")
    assert sorted(map(tuple, merge_by_key(empty, batch, ["k"]).collect())) == [(2, "B"), (3, "C")]


def test_backfill_appends_only_new_content(spark, small_feed):
    wh = _warehouse(spark)
    jobs.history_backfill(spark, small_feed, wh)
    first = _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file")
    jobs.history_backfill(spark, small_feed, wh, run_id=1)
    assert _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file") == first
    assert len(first) == 3


def test_runs_store_their_reports(spark, small_feed):
    wh = _warehouse(spark)
    for _ in range(2):
        jobs.refresh_day(spark, small_feed, wh, D1, at("2024-06-01", 2), run_id=5)
    jobs.history_backfill(spark, small_feed, wh, run_id=6)
    loads = {tuple(r)[:-1] + (r["failed_files"],) for r in wh.read("load_reports", schemas.LOAD_REPORTS).collect()}
    assert loads == {("refresh-5", "refresh", 5, "programme_files", 1, 1, 0), ("refresh-5", "refresh", 5, "runner_files", 2, 2, 0),
                     ("backfill-6", "backfill", 6, "programme_files", 2, 2, 0), ("backfill-6", "backfill", 6, "runner_files", 3, 3, 0)}
    checks = wh.read("check_results", schemas.CHECK_RESULTS)
    assert checks.where("run = 'refresh-5'").select("layer").distinct().count() == 3
    assert checks.count() == checks.select("run", "layer", "table_name", "check", "column_name").distinct().count()


def test_a_stopped_run_stores_what_failed(spark):
    wh = _warehouse(spark)
    with pytest.raises(quality.QualityError), jobs.recorded_run(wh, "refresh", 1) as result:
        result.checks.append(("raw", "raw_runner", "unique", "id", 2, False))
        raise quality.QualityError("repeated id")
    assert [tuple(r)[3:] for r in wh.read("check_results", schemas.CHECK_RESULTS).collect()] == [("raw", "raw_runner", "unique", "id", 2, False)]


def test_predictions_are_refused_before_they_are_stored(spark, small_feed, monkeypatch):
    models = [("m", 0, "numPartant", False, None)]
    nodes = [("m", 0, 0, None, None, None, None, None, None, 0.5)]
    spark.createDataFrame(models, "model_run string, position int, feature_name string, is_categorical boolean, levels array<string>"
                          ).write.mode("overwrite").parquet(f"{small_feed}/model_features.parquet")
    spark.createDataFrame(nodes, "model_run string, tree_id int, node_id int, feature_name string, threshold double, left_levels array<string>, "
                          "missing_left boolean, left_child int, right_child int, leaf_value double"
                          ).write.mode("overwrite").parquet(f"{small_feed}/ranker_nodes.parquet")
    wh = _warehouse(spark)
    for unknown in ("other", None):
        assert jobs.predict_day(spark, small_feed, wh, D1, unknown, at("2024-06-01", 4)).count() == 0
    monkeypatch.setitem(scoring.PREDICTION_LENGTHS, "horse_id", 1)
    with pytest.raises(quality.QualityError, match="max_length"):
        jobs.predict_day(spark, small_feed, wh, D1, "m", at("2024-06-01", 4))
    assert not wh.exists("predictions")
    monkeypatch.undo()
    assert jobs.predict_day(spark, small_feed, wh, D1, "m", at("2024-06-01", 4)).count() == wh.read("predictions").count() == 4


def test_failing_check_publishes_nothing(spark):
    wh = _warehouse(spark)
    rows = spark.createDataFrame([("R1", None), ("R1", "x")], "race_id string, source_file string")

    def refuse(staged):
        if staged.groupBy("race_id").count().where("count > 1").count():
            raise quality.QualityError("repeated key")

    with pytest.raises(quality.QualityError):
        wh.overwrite("dim_race", rows, check=refuse)
    assert not wh.exists("dim_race")
    with pytest.raises(quality.QualityError):
        wh.replace_partitions("clean_runners", rows.withColumn("file_date", F.lit(D1)), check=refuse)
    assert not wh.exists("clean_runners")


def test_landing_and_appending_again_change_nothing(spark, small_feed):
    for load in (jobs.land_all_deliveries, jobs.append_new_files):
        wh = _warehouse(spark)
        load(spark, small_feed, wh)
        first = _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file")
        load(spark, small_feed, wh)
        assert _rows(wh.read("raw_runner", schemas.RAW_STORED), "source_file") == first and len(first) == 3


def test_runner_batch_rewrites_only_its_day(spark, small_feed):
    wh = _warehouse(spark)
    wh.overwrite("clean_runners", FeedLayers(spark, small_feed, as_of=at("2024-06-01", 2)).clean_runners)
    batch = FeedLayers(spark, small_feed, as_of=at("2024-06-02", 1), file_dates=[D1]).clean_runners
    for _ in range(2):
        assert jobs.merge_runner_batch(wh, batch) == [D1]
        rows = _rows(wh.read("clean_runners", schemas.CLEAN_RUNNERS), "runner_id")
        assert {key: row["ordreArrivee"] for key, row in rows.items()} == {
            "2024-06-01_R1C1_P1": 2, "2024-06-01_R1C1_P2": 1, "2024-06-01_R1C1_P3": None,
            "2024-06-01_R1C2_P1": 1, "2024-06-01_R1C2_P2": 2}
    with pytest.raises(quality.SchemaChangeError):
        jobs.merge_runner_batch(wh, batch.drop("nom"))


def test_moved_race_keeps_one_prediction(spark):
    wh = _warehouse(spark)
    for day, score in ((D1, 1), (D2, 2)):
        row = [("2024-06-01_R1C1", "H1", 1, Decimal(score), day, "m", at("2024-06-01"), at("2024-06-01"), D1)]
        merge_into(wh, "predictions", spark.createDataFrame(row, schemas.PREDICTIONS_STORED), ["race_id", "horse_id"],
                   schemas.PREDICTIONS_STORED)
    assert [r["prediction_date"] for r in wh.read("predictions", schemas.PREDICTIONS_STORED).collect()] == [D2]
