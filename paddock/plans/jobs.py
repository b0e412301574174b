"""Batch jobs: daily refresh, late-results replay, full rebuild, history backfill, predictions.

Each job takes its run date and run time as arguments and works on a
``Warehouse``.  Layers are checked before the next one is built; a failing
check raises ``QualityError`` and nothing later is written.  Jobs are
repeatable: rerunning a run (same run id) after a stop leaves the same
tables, and replaying a day only advances raw ``updated_at`` and
``import_count``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import keys
from paddock.operators import cleaning, marts, quality, scoring, staging
from paddock.plans.layers import FeedLayers
from paddock.plans.warehouse import Warehouse, merge_into, touched_values
from paddock.session import configure, materialize
from paddock.sources import documents, files

CLEAN_CONTRACTS = {"clean_races": (schemas.CLEAN_RACES, "race_id"),
                   "clean_runners": (schemas.CLEAN_RUNNERS, "runner_id")}


@dataclass
class RunResult:
    """What a job leaves behind: its load report and the checks of every layer it built."""
    load_report: list = field(default_factory=list)
    checks: list = field(default_factory=list)
    touched: list = field(default_factory=list)


@contextmanager
def recorded_run(warehouse: Warehouse, job: str, run_id: int) -> Iterator[RunResult]:
    """A run whose load report and check results are stored when it ends, also when a check stops it.

    They go to the tables ``load_reports`` and ``check_results``; the same run
    replaces its own rows.
    """
    result, run = RunResult(), (f"{job}-{run_id}", job, run_id)
    try:
        yield result
    finally:
        spark = warehouse.spark
        loads = [(*run, *[int(r[c]) if c != "table_name" else r[c] for c in schemas.LOAD_REPORTS.fieldNames()[3:]])
                 for r in result.load_report]
        warehouse.replace_partitions("load_reports", spark.createDataFrame(loads, schemas.LOAD_REPORTS))
        checks = [(*run, *row) for row in result.checks]
        warehouse.replace_partitions("check_results", spark.createDataFrame(checks, schemas.CHECK_RESULTS))


# Checks that are reported but do not stop a run: runner files routinely arrive
# before their programme, so orphan runners are expected until it lands.
REPORTED_ONLY = {"relationships"}


def _check(spark: SparkSession, result: RunResult, layer: str, tables: dict, contracts=None) -> None:
    not_null = {**quality.NOT_NULL, **quality.RAW_NOT_NULL}
    rows = quality.run_layer(spark, layer, tables, contracts, not_null)
    result.checks += rows
    failed = [r for r in rows if not r[5] and r[2] not in REPORTED_ONLY]
    if failed:
        raise quality.QualityError(f"layer {layer} failed {len(failed)} checks: {failed[:5]}")


def _contract_gate(spark: SparkSession, result: RunResult, name: str):
    """A check for staged clean tables: exact columns and types, no NULL or repeated keys.

    Runs before the table is published, so a failing table is never written.
    """
    contract, key = CLEAN_CONTRACTS[name]

    def check(staged: DataFrame) -> None:
        rows = quality.contract_checks(spark, name, staged, contract, key).collect()
        failed = [r for r in rows if r["failures"]]
        result.checks += [("clean", r["table_name"], r["check"], r["column_name"], int(r["failures"]),
                           not r["failures"]) for r in rows]
        if failed:
            raise quality.QualityError(f"{name} breaks its contract: {[tuple(r) for r in failed]}")
    return check


def _as_landed(raw: DataFrame) -> DataFrame:
    """A stored raw table in the shape staging reads: the stored version's delivery time lands it."""
    return raw.select("id", "source_file", "file_hash", "json_data", "ingested_at",
                      F.col("delivered_at").alias("updated_at"))


# ---------------------------------------------------------------- raw layer

def upsert_raw_day(warehouse: Warehouse, files_df: DataFrame, table: str, day: dt.date, run_time,
                   run_id: int) -> dict:
    """Land one day's visible files into a raw table keyed by path.

    New paths get a stable id (hash of the path) and their first good
    delivery time; known paths get the new payload, ``updated_at`` = run
    time and one more import.  A rerun of the same run changes nothing.
    Returns the load counts.
    """
    spark = warehouse.spark
    # Every delivery of the day's files is parsed once; the stored fold feeds the counts and the merge.
    parsed = documents.parse_deliveries(files.day_deliveries(files_df, day, run_time))
    latest = materialize(parsed.groupBy("path").agg(
        F.max_by(F.struct("ok", "payload", "delivered_at"), F.struct("delivered_at", "delivery_id")).alias("last"),
        F.min(F.when(F.col("ok"), F.col("delivered_at"))).alias("first_good_at")))
    counts = latest.agg(F.count(F.lit(1)).alias("seen"), F.count_if("last.ok").alias("ok")).first()
    report = {"table_name": table, "files_seen": counts["seen"], "rows_attempted": counts["ok"],
              "failed_files": counts["seen"] - counts["ok"]}
    good = latest.where("last.ok").select(F.col("path").alias("source_file"), "last.delivered_at", "last.payload",
                                          "first_good_at")
    name = schemas.RAW_TABLES[table]
    old = warehouse.read_partitions(name, [day], schemas.RAW_STORED)
    joined = good.alias("b").join(old.alias("o"), "source_file", "left")
    rerun = F.col("o.run_id") == F.lit(run_id)
    batch = joined.select(
        F.xxhash64("source_file").alias("id"), "source_file",
        F.sha2("b.payload", 256).alias("file_hash"),
        F.col("b.payload").alias("json_data"),
        F.least("o.ingested_at", "b.first_good_at").alias("ingested_at"),
        F.lit(run_time).cast("timestamp").alias("updated_at"),
        F.when(F.coalesce(rerun, F.lit(False)), F.col("o.import_count"))
         .otherwise(F.coalesce(F.col("o.import_count"), F.lit(0)) + 1).cast("int").alias("import_count"),
        F.col("b.delivered_at").alias("delivered_at"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        keys.file_date(F.col("source_file")).alias("file_date"),
    )
    merge_into(warehouse, name, batch, ["source_file"], schemas.RAW_STORED)
    return report


# ---------------------------------------------------------------- clean and mart layers

def _clean_batch(warehouse: Warehouse, day: dt.date) -> tuple[DataFrame, DataFrame]:
    programmes = _as_landed(warehouse.read_partitions("raw_programme", [day], schemas.RAW_STORED))
    runners = _as_landed(warehouse.read_partitions("raw_runner", [day], schemas.RAW_STORED))
    races = cleaning.clean_races(staging.staged_races(programmes))
    runner_rows = cleaning.clean_runners(staging.staged_runners(runners))
    return races, runner_rows


def rebuild_marts(warehouse: Warehouse, result: RunResult) -> None:
    """Rebuild the dimensions and the statistics whole from the stored clean tables and fact."""
    spark = warehouse.spark
    clean_races = warehouse.read("clean_races", schemas.CLEAN_RACES)
    clean_runners = warehouse.read("clean_runners", schemas.CLEAN_RUNNERS)
    fact = warehouse.read("fact_runs", schemas.FACT_RUNS)
    dim_race = marts.dim_race(clean_races)
    dim_horse = marts.dim_horse(clean_runners)
    warehouse.overwrite("dim_race", dim_race)
    warehouse.overwrite("dim_horse", dim_horse)
    dim_race, dim_horse = warehouse.read("dim_race"), warehouse.read("dim_horse")
    with_race = marts.fact_with_race(fact, dim_race)
    stats = {"driver_stats": marts.driver_stats(with_race), "trainer_stats": marts.trainer_stats(with_race),
             "race_profile_stats": marts.race_profile_stats(with_race)}
    for name, df in stats.items():
        warehouse.overwrite(name, df)
    tables = {"dim_race": dim_race, "dim_horse": dim_horse, "fact_runs": fact}
    tables.update({name: warehouse.read(name) for name in stats})
    _check(spark, result, "mart", tables)


def refresh_day(spark: SparkSession, folder: str, warehouse: Warehouse, day: dt.date, run_time,
                run_id: int) -> RunResult:
    """One day end to end: land, check, clean and merge, check, fact merge, marts, check.

    Used for the daily refresh and for the late-results replay of the day
    before: keyed merges make both repeatable, and a runner missing from a
    rewritten file keeps its earlier row.  The load report and all check results
    are stored (see ``recorded_run``).
    """
    configure(spark)
    if day is None:
        raise ValueError("a valid run date is required")
    with recorded_run(warehouse, "refresh", run_id) as result:
        _refresh_day(spark, folder, warehouse, day, run_time, run_id, result)
    return result


def _refresh_day(spark: SparkSession, folder: str, warehouse: Warehouse, day: dt.date, run_time, run_id: int,
                 result: RunResult) -> None:
    for table in files.FILE_TABLES:
        result.load_report.append(upsert_raw_day(warehouse, files.read_files(spark, folder, table), table, day,
                                                 run_time, run_id))
    raw_tables = {name: warehouse.read_partitions(name, [day], schemas.RAW_STORED)
                  for name in schemas.RAW_TABLES.values()}
    _check(spark, result, "raw", raw_tables)

    races, runner_rows = _clean_batch(warehouse, day)
    quality.require_same_columns(schemas.CLEAN_RACES, races)
    quality.require_same_columns(schemas.CLEAN_RUNNERS, runner_rows)
    merge_into(warehouse, "clean_races", races, ["race_id"], schemas.CLEAN_RACES,
               _contract_gate(spark, result, "clean_races"))
    merge_into(warehouse, "clean_runners", runner_rows, ["runner_id"], schemas.CLEAN_RUNNERS,
               _contract_gate(spark, result, "clean_runners"))
    day_text = day.strftime("%Y%m%d")
    clean_day = {"clean_races": warehouse.read_partitions("clean_races", [day_text], schemas.CLEAN_RACES),
                 "clean_runners": warehouse.read_partitions("clean_runners", [day], schemas.CLEAN_RUNNERS)}
    _check(spark, result, "clean", clean_day)

    fact_batch = marts.fact_runs(clean_day["clean_runners"], clean_day["clean_races"])
    result.touched = merge_into(warehouse, "fact_runs", fact_batch, ["runner_id"], schemas.FACT_RUNS)
    rebuild_marts(warehouse, result)


def day_fact(warehouse: Warehouse, day: dt.date) -> DataFrame:
    """The stored fact rows of one file date."""
    return warehouse.read_partitions("fact_runs", [day], schemas.FACT_RUNS)


# ---------------------------------------------------------------- full rebuild and backfill

def rebuild_from_raw(warehouse: Warehouse, result: RunResult) -> None:
    """Rebuild clean tables, fact, dimensions and statistics whole from the stored raw tables."""
    spark = warehouse.spark
    programmes = _as_landed(warehouse.read("raw_programme", schemas.RAW_STORED))
    runners = _as_landed(warehouse.read("raw_runner", schemas.RAW_STORED))
    races = cleaning.clean_races(staging.staged_races(programmes))
    runner_rows = cleaning.clean_runners(staging.staged_runners(runners))
    warehouse.overwrite("clean_races", races, _contract_gate(spark, result, "clean_races"))
    warehouse.overwrite("clean_runners", runner_rows, _contract_gate(spark, result, "clean_runners"))
    clean = {"clean_races": warehouse.read("clean_races", schemas.CLEAN_RACES),
             "clean_runners": warehouse.read("clean_runners", schemas.CLEAN_RUNNERS)}
    _check(spark, result, "clean", clean)
    warehouse.overwrite("fact_runs", marts.fact_runs(clean["clean_runners"], clean["clean_races"]))
    rebuild_marts(warehouse, result)


def land_all_deliveries(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """Fold every delivery into the stored raw tables; landing the same deliveries again changes nothing."""
    configure(spark)
    for table, name in schemas.RAW_TABLES.items():
        rows = documents.raw_rows(files.read_files(spark, folder, table))
        stored = rows.select(*[c for c in schemas.RAW.fieldNames()], F.col("updated_at").alias("delivered_at"),
                             F.lit(0).cast("bigint").alias("run_id"),
                             keys.file_date(F.col("source_file")).alias("file_date"))
        warehouse.overwrite(name, stored)


def merge_runner_batch(warehouse: Warehouse, batch: DataFrame) -> list:
    """Merge clean runner rows into the stored table by key; returns the file dates rewritten.

    A batch with other columns than the table is refused before anything is written.
    """
    quality.require_same_columns(schemas.CLEAN_RUNNERS, batch)
    return merge_into(warehouse, "clean_runners", batch, ["runner_id"], schemas.CLEAN_RUNNERS,
                      _contract_gate(warehouse.spark, RunResult(), "clean_runners"))


def full_rebuild(spark: SparkSession, folder: str, warehouse: Warehouse, run_id: int = 0) -> RunResult:
    """Fold every delivery into the raw tables, then rebuild every derived table whole; check results are stored."""
    with recorded_run(warehouse, "rebuild", run_id) as result:
        land_all_deliveries(spark, folder, warehouse)
        _check(spark, result, "raw", {n: warehouse.read(n, schemas.RAW_STORED) for n in schemas.RAW_TABLES.values()})
        rebuild_from_raw(warehouse, result)
    return result


def hashed_files(files_df: DataFrame) -> DataFrame:
    """Every visible file with the hash of its bytes, whether it is good, and its document as text."""
    return documents.parse_deliveries(files.visible_files(files_df)).select(
        "path", "delivered_at", "ok", F.sha2(F.col("content"), 256).alias("file_hash"),
        F.to_json("doc").alias("json_data"))


def insert_new_rows(hashed: DataFrame, existing: DataFrame) -> DataFrame:
    """Raw rows for good files (see ``hashed_files``) whose content and path are both new.

    Files with equal bytes form one group and only the path first in byte
    order is kept; contents or paths already in ``existing`` are skipped.
    """
    first = hashed.where("ok").groupBy("file_hash").agg(F.min_by(F.struct("path", "delivered_at", "json_data"), "path").alias("f"))
    rows = first.select(F.col("f.path").alias("source_file"), "file_hash", "f.json_data",
                        F.col("f.delivered_at").alias("ingested_at"), F.col("f.delivered_at").alias("updated_at"),
                        F.lit(1).alias("import_count"))
    known_hashes = existing.select("file_hash").distinct()
    known_paths = existing.select("source_file").distinct()
    return rows.join(known_hashes, "file_hash", "left_anti").join(known_paths, "source_file", "left_anti")


def append_new_files(spark: SparkSession, folder: str, warehouse: Warehouse, run_id: int = 0) -> list:
    """Append the history's new content to the stored raw tables; returns the load report of each.

    Rows already stored are never touched, and a second run appends nothing.
    """
    configure(spark)
    report = []
    for table, name in schemas.RAW_TABLES.items():
        hashed = materialize(hashed_files(files.read_files(spark, folder, table)))
        new_rows = insert_new_rows(hashed, warehouse.read(name, schemas.RAW_STORED))
        seen = hashed.agg(F.count(F.lit(1)).alias("seen"), F.count_if("ok").alias("ok")).first()
        report.append({"table_name": table, "files_seen": seen["seen"], "rows_attempted": seen["ok"],
                       "failed_files": seen["seen"] - seen["ok"]})
        stored = new_rows.select(F.xxhash64("source_file").alias("id"), "source_file", "file_hash", "json_data",
                                 "ingested_at", "updated_at", F.col("import_count").cast("int"),
                                 F.col("updated_at").alias("delivered_at"), F.lit(run_id).cast("bigint").alias("run_id"),
                                 keys.file_date(F.col("source_file")).alias("file_date"))
        warehouse.append(name, stored)
    return report


def history_backfill(spark: SparkSession, folder: str, warehouse: Warehouse, run_id: int = 0) -> RunResult:
    """Append only new content from the whole history, then rebuild every table from raw; reports are stored."""
    with recorded_run(warehouse, "backfill", run_id) as result:
        result.load_report += append_new_files(spark, folder, warehouse, run_id)
        _check(spark, result, "raw", {n: warehouse.read(n, schemas.RAW_STORED) for n in schemas.RAW_TABLES.values()})
        rebuild_from_raw(warehouse, result)
    return result


# ---------------------------------------------------------------- predictions

def predict_day(spark: SparkSession, folder: str, warehouse: Warehouse, day, model_run: str, run_time) -> DataFrame:
    """Score one race day with a model, rank per race and upsert into the prediction table.

    Returns the ranked rows with the stored (rounded) score.  A day without rows
    and an unknown model return nothing and write nothing.  Rows that break a rule
    of the prediction table (see ``scoring.rule_failures``) stop the run before it
    writes.  Models released in this warehouse score its feature store.
    """
    if day is None:
        raise ValueError("a valid prediction date is required")
    layers = FeedLayers(spark, folder)
    if model_run in layers.model_runs():
        features, ranker = layers.on_race_day(day).feature_table, layers.ranker(model_run)
    else:
        released = warehouse.read("model_features", schemas.MODEL_FEATURES)
        if model_run not in scoring.model_runs(released):
            return spark.createDataFrame([], scoring.PREDICTION_SCHEMA)
        ranker = scoring.load_ranker(released, warehouse.read("ranker_nodes", schemas.RANKER_NODES), model_run)
        features = warehouse.read_partitions("feature_store", [day], schemas.FEATURE_STORE)
    ranked = scoring.rank_predictions(scoring.score_runners(scoring.feature_slice(features, day), ranker))
    out = ranked.withColumn("pred_score", scoring.stored_score(F.col("pred_score")))
    work = warehouse.path(f"predict_runs/{model_run}/{day}/{int(dt.datetime.now().timestamp() * 1e6)}")
    out.write.mode("overwrite").parquet(work)
    stored_run = spark.read.parquet(work)
    if stored_run.isEmpty():
        return stored_run
    run = spark.range(1).withColumnRenamed("id", "request_id")
    requested = stored_run.select(F.lit(0).cast("bigint").alias("request_id"), F.lit(run_time).cast("timestamp").alias("requested_at"),
                                  "race_id", "horse_id", F.col("pred_score").alias("score"),
                                  F.lit(day).cast("date").alias("prediction_date"), "model_run")
    broken = scoring.rule_failures(run, requested).where("not passed").collect()
    if broken:
        raise quality.QualityError(f"predictions break the table's rules: {[tuple(r)[1:4] for r in broken]}")
    batch = stored_run.select("race_id", "horse_id", "numPartant", "pred_score",
                              F.lit(day).cast("date").alias("prediction_date"), "model_run",
                              F.lit(run_time).cast("timestamp").alias("ingested_at"),
                              F.lit(run_time).cast("timestamp").alias("updated_at"),
                              keys.race_key_date(F.col("race_id")).alias("file_date"))
    # Partitions follow the race key, so a race moved to another day still replaces its earlier rows.
    old = warehouse.read_partitions("predictions", touched_values(batch, "file_date"), schemas.PREDICTIONS_STORED)
    kept_ingest = batch.alias("b").join(old.select("race_id", "horse_id", F.col("ingested_at").alias("first_at")),
                                        ["race_id", "horse_id"], "left")
    batch = kept_ingest.select("race_id", "horse_id", "numPartant", "pred_score", "prediction_date", "model_run",
                               F.coalesce("first_at", "ingested_at").alias("ingested_at"), "updated_at", "file_date")
    merge_into(warehouse, "predictions", batch, ["race_id", "horse_id"], schemas.PREDICTIONS_STORED)
    return stored_run.select(*scoring.PREDICTION_COLUMNS)


def store_predictions(warehouse: Warehouse, table: DataFrame) -> DataFrame:
    """Write a whole prediction table (see ``scoring.latest_predictions``) and return what is stored."""
    warehouse.overwrite("predictions", table.withColumn("file_date", keys.race_key_date(F.col("race_id"))))
    return warehouse.read("predictions", schemas.PREDICTIONS_STORED).select(*schemas.PREDICTIONS.fieldNames())
