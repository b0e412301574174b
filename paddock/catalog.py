"""Named queries over a feed folder: one function of (spark, folder) per published table.

Each function reads the feed's Parquet tables from ``folder`` and returns a
lazy DataFrame with the published columns.  Queries that take a parameter
(a day, a time, a model) pick a documented value from the data itself; the
underlying operators in ``paddock.operators`` / ``paddock.sources`` take the
parameter explicitly.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import keys
from paddock.operators import (audits, calibration, cleaning, history, insights, marts, pedigree, quality, ranker, ratings, scoring,
                               staging)
from paddock.plans import jobs, releases, standings
from paddock.plans.layers import FeedLayers
from paddock.plans.warehouse import Warehouse
from paddock.session import materialize, scratch_path
from paddock.sources import documents, files, profile, requests
from paddock.streaming import feed, results


def _layers(spark: SparkSession, folder: str, reuse: bool = False, facts_only: bool = False) -> FeedLayers:
    """The layer chain over a folder; ``reuse`` stores the clean layer once for queries reading it often.

    With ``facts_only`` it has no more columns than the fact needs.
    """
    return FeedLayers(spark, folder, reuse=reuse, facts_only=facts_only)


def _file_tables(layers: FeedLayers) -> dict[str, DataFrame]:
    return {name: layers.table(name) for name in files.FILE_TABLES}


def _latest_file_date(files_df: DataFrame):
    return files_df.select(F.max(keys.file_date(F.col("path")))).first()[0]


def _last_request_day(layers: FeedLayers):
    """The calendar day of the latest run request: the 'today' of the request log."""
    return layers.table(requests.RUN_REQUESTS).select(F.to_date(F.max("requested_at"))).first()[0]


# ------------------------------------------------------------------ sources

def scan_day_files(spark: SparkSession, folder: str) -> DataFrame:
    """Runner files of the latest file date, as a loader sees them with no time limit."""
    layers = _layers(spark, folder)
    runner_files = layers.table(files.RUNNER_FILES)
    return files.scan_day_files(runner_files, _latest_file_date(runner_files))


def scan_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every runner file as a full-history loader lists it (latest version per path)."""
    return files.scan_all_files(_layers(spark, folder).table(files.RUNNER_FILES))


def file_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Date, kind, meeting and race of every delivery of both file tables."""
    layers = _layers(spark, folder)
    return files.file_metadata(layers.table(files.PROGRAMME_FILES)).unionByName(
        files.file_metadata(layers.table(files.RUNNER_FILES)))


def _both(layers: FeedLayers, fn) -> DataFrame:
    return fn(layers.table(files.PROGRAMME_FILES)).unionByName(fn(layers.table(files.RUNNER_FILES)))


def parse_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of both tables: good or rejected with a reason, and its payload."""
    return _both(_layers(spark, folder), documents.parse_documents)


def canonical_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every good document of both tables, blind to volatile keys, key order and layout."""
    return _both(_layers(spark, folder), documents.canonical_fingerprint)


def content_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of the stored bytes of every delivery of both tables."""
    return _both(_layers(spark, folder), files.content_fingerprint)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files seen, loaded and failed per table for the latest programme day."""
    layers = _layers(spark, folder)
    day = _latest_file_date(layers.table(files.PROGRAMME_FILES))
    return documents.load_report({name: files.scan_day_files(df, day) for name, df in _file_tables(layers).items()})


def race_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every race announced by a landed programme and its runner file name."""
    return audits.race_manifest(_layers(spark, folder).raw_programmes)


def missing_runner_files(spark: SparkSession, folder: str) -> DataFrame:
    """Announced races whose runner file never arrived."""
    layers = _layers(spark, folder)
    return audits.missing_runner_files(audits.race_manifest(layers.raw_programmes), layers.table(files.RUNNER_FILES))


def missing_programme_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a good programme between the first and last programme file dates."""
    layers = _layers(spark, folder)
    bounds = layers.table(files.PROGRAMME_FILES).select(
        F.min(keys.file_date(F.col("path"))), F.max(keys.file_date(F.col("path")))).first()
    return audits.missing_programme_days(spark, layers.table(files.PROGRAMME_FILES), bounds[0], bounds[1])


def delivery_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per path of both tables: deliveries, good ones, distinct contents and real payload changes."""
    return audits.delivery_churn(_file_tables(_layers(spark, folder)))


def resolve_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Request days, falling back to the day of the latest request."""
    layers = _layers(spark, folder)
    return requests.resolve_dates(layers.table(requests.RUN_REQUESTS), _last_request_day(layers))


def validate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request's date text is a real ddMMyyyy date."""
    return requests.validate_dates(_layers(spark, folder).table(requests.RUN_REQUESTS))


def backfill_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill days up to the day of the latest request."""
    layers = _layers(spark, folder)
    return requests.backfill_calendar(layers.table(requests.RUN_REQUESTS), _last_request_day(layers))


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery in the raw tables of a new deployment; the stored rows of both (paths never overlap)."""
    warehouse = _new_warehouse(spark, "raw-upsert")
    jobs.land_all_deliveries(spark, folder, warehouse)
    return _stored_raw(warehouse, schemas.RAW.fieldNames())


def _stored_raw(warehouse: Warehouse, columns: list[str]) -> DataFrame:
    programmes, runners = (warehouse.read(name, schemas.RAW_STORED).select(*columns)
                           for name in schemas.RAW_TABLES.values())
    return programmes.unionByName(runners)


# ------------------------------------------------------------------ staging and cleaning

def flatten_programme(spark: SparkSession, folder: str) -> DataFrame:
    """One row per race of every landed programme, with its meeting, as JSON text."""
    return staging.flatten_programme(_layers(spark, folder).raw_programmes)


def flatten_runners(spark: SparkSession, folder: str) -> DataFrame:
    """One row per runner element of every landed runner file, as JSON text."""
    return staging.flatten_runners(_layers(spark, folder).raw_runners)


def stage_races(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, schema-on-read race table."""
    return staging.stage_races(_layers(spark, folder).raw_programmes)


def stage_runners(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, schema-on-read runner table."""
    return staging.stage_runners(_layers(spark, folder).raw_runners)


def natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Race and runner keys of every staged race and runner."""
    layers = _layers(spark, folder)
    return staging.natural_keys(layers.staged_races, layers.staged_runners)


def race_local_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged race's UTC start instant and Paris race day."""
    return cleaning.race_local_date(_layers(spark, folder).staged_races)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged runner's normalised sire and dam names."""
    return cleaning.normalize_names(_layers(spark, folder).staged_runners)


def horse_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged runner's horse id."""
    return cleaning.horse_identity(_layers(spark, folder).staged_runners)


def career_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged runner's exact career win and place rates."""
    return cleaning.career_rates(_layers(spark, folder).staged_runners)


def outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged runner's winner and top-3 flags."""
    return cleaning.outcome_flags(_layers(spark, folder).staged_runners)


def clean_races(spark: SparkSession, folder: str) -> DataFrame:
    """The clean race table built from every landed programme."""
    return _layers(spark, folder).clean_races


def clean_runners(spark: SparkSession, folder: str) -> DataFrame:
    """The clean runner table built from every landed runner file."""
    return _layers(spark, folder).clean_runners


def run_date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clean runners of the latest file date; only that day's files are parsed."""
    layers = _layers(spark, folder)
    day = layers.table(files.RUNNER_FILES).select(F.max(keys.file_date(F.col("path")))).first()[0]
    return cleaning.run_date_filter(FeedLayers(spark, folder, file_dates=[day]).clean_runners, day)


# ------------------------------------------------------------------ marts

def dim_race(spark: SparkSession, folder: str) -> DataFrame:
    """The race dimension: every clean race."""
    return _layers(spark, folder).dim_race


def dim_horse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per horse from its most recently ingested runner row."""
    return _layers(spark, folder).dim_horse


def fact_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The race-runner fact over every landed file, orphans kept."""
    return _layers(spark, folder).fact_runs


def fact_with_race(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their race columns, orphans dropped: the statistics input."""
    return _layers(spark, folder).fact_with_race


def orphan_runners(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a race, with the race key their file name implies."""
    layers = _layers(spark, folder)
    return marts.orphan_runners(layers.fact_runs, layers.clean_runners)


def driver_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-driver statistics over runners with a race."""
    return _layers(spark, folder).driver_stats


def trainer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-trainer statistics over runners with a race, with distinct horses."""
    return _layers(spark, folder).trainer_stats


def race_profile_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per conditions text, discipline and distance."""
    return _layers(spark, folder).race_profile_stats


def result_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each race's published arrival order against its runners' finish positions."""
    layers = _layers(spark, folder)
    return audits.result_consistency(layers.clean_races, layers.clean_runners)


# ------------------------------------------------------------------ quality

def _built_tables(layers: FeedLayers) -> dict[str, DataFrame]:
    return {"clean_races": layers.clean_races, "clean_runners": layers.clean_runners,
            "dim_race": layers.dim_race, "dim_horse": layers.dim_horse, "fact_runs": layers.fact_runs,
            "driver_stats": layers.driver_stats, "trainer_stats": layers.trainer_stats,
            "race_profile_stats": layers.race_profile_stats}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the declared not-null columns of every built table."""
    return quality.check_not_null(_built_tables(_layers(spark, folder, reuse=True)))


def check_staged_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declared checks of the staged race and runner tables over every landed file."""
    layers = _layers(spark, folder)
    return quality.check_staged_tables(layers.staged_races, layers.staged_runners)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of the declared unique columns, raw ids included."""
    layers = _layers(spark, folder, reuse=True)
    tables = _built_tables(layers)
    tables.update({"raw_programme": layers.raw_programmes, "raw_runner": layers.raw_runners})
    return quality.check_unique(tables)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Child keys without a parent, per declared relationship."""
    return quality.check_relationships(_built_tables(_layers(spark, folder, reuse=True)))


def enforce_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Column contract and primary-key checks of the clean race and runner tables."""
    layers = _layers(spark, folder, reuse=True)
    return quality.enforce_contract(spark, {
        "clean_races": (layers.clean_races, schemas.CLEAN_RACES, "race_id"),
        "clean_runners": (layers.clean_runners, schemas.CLEAN_RUNNERS, "runner_id")})


def reject_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the latest file date's clean runners may be merged into the stored table of all earlier ones.

    An accepted batch is merged; a refused one writes nothing.
    """
    day = _latest_file_date(_layers(spark, folder).table(files.RUNNER_FILES))
    warehouse = _new_warehouse(spark, "schema-change")
    clean = _layers(spark, folder).clean_runners
    warehouse.overwrite("clean_runners", clean.where(F.col("file_date") < F.lit(day)))
    batch = FeedLayers(spark, folder, file_dates=[day]).clean_runners
    stored = warehouse.read("clean_runners", schemas.CLEAN_RUNNERS)
    decision = quality.reject_schema_change(spark, stored.schema, batch)
    if decision.first()["accepted"]:
        jobs.merge_runner_batch(warehouse, batch)
    return decision


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, clean and mart checks in order; a failing layer stops the later ones."""
    layers = _layers(spark, folder, reuse=True)
    contracts = {"clean_races": (schemas.CLEAN_RACES, "race_id"), "clean_runners": (schemas.CLEAN_RUNNERS, "runner_id")}
    return quality.quality_report(spark, [
        ("raw", lambda: {"raw_programme": layers.raw_programmes, "raw_runner": layers.raw_runners}, None),
        ("clean", lambda: {"clean_races": layers.clean_races, "clean_runners": layers.clean_runners}, contracts),
        ("mart", lambda: {k: v for k, v in _built_tables(layers).items() if k not in ("clean_races", "clean_runners")}, None),
    ])


# ------------------------------------------------------------------ scoring

def _default_model(layers: FeedLayers) -> str:
    """The first model of the feature list, by name."""
    return layers.model_runs()[0]


def _on_latest_race_day(spark: SparkSession, folder: str) -> tuple[FeedLayers, dt.date | None]:
    """The latest day with a race that has a runner file, and the layers over that day's files.

    Programmes and file names tell the day; only its runner files are parsed.
    """
    layers = _layers(spark, folder)
    named = history.named_deliveries(layers.table(files.RUNNER_FILES)).select(F.col("file_race_id").alias("race_id"))
    day = layers.clean_races.join(named, "race_id", "left_semi").select(F.max("race_date")).first()[0]
    return layers.on_race_day(day), day


def _latest_features(spark: SparkSession, folder: str) -> tuple[FeedLayers, DataFrame]:
    layers, day = _on_latest_race_day(spark, folder)
    return layers, scoring.feature_slice(layers.feature_table, day)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One pre-race feature row per runner with a race and a horse id."""
    return _layers(spark, folder).feature_table


def feature_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the latest race day."""
    return _latest_features(spark, folder)[1]


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    """The latest race day's feature rows aligned to the first model's feature list."""
    layers, day_rows = _latest_features(spark, folder)
    return scoring.align_features(day_rows, layers.ranker(_default_model(layers)))


def score_runners(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row scored with the first model."""
    layers = _layers(spark, folder)
    return scoring.score_runners(layers.feature_table, layers.ranker(_default_model(layers))).drop("numPartant")


def rank_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest race day's runners ranked per race by the first model."""
    layers, day_rows = _latest_features(spark, folder)
    return scoring.rank_predictions(scoring.score_runners(day_rows, layers.ranker(_default_model(layers))))


def prediction_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every model's ranking quality per race day against the published results."""
    layers = _layers(spark, folder, reuse=True)
    scored = None
    for model in layers.model_runs():
        part = scoring.score_runners(layers.feature_table, layers.ranker(model))
        scored = part if scored is None else scored.unionByName(part)
    return scoring.prediction_hit_rate(scoring.rank_predictions(scored), layers.fact_runs)


# Columns that outcomes of scored rows are read from.
OUTCOME = ("runner_id", "race_date", "odds_live", "is_winner", "has_winner")


def _scored_outcomes(layers: FeedLayers) -> DataFrame:
    """Every feature row scored with every model, next to its result."""
    runs = calibration.with_race_winner(layers.runs_with_race)
    rows = materialize(scoring.feature_table_from_runs(runs, keep=tuple(c for c in OUTCOME if c != "race_date")))
    return reduce(DataFrame.unionByName, [scoring.score_runners(rows, layers.ranker(m), keep=OUTCOME) for m in layers.model_runs()])


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's scores from 2024-07-01 on as win probabilities learned from the races before."""
    return calibration.calibrated(_scored_outcomes(_layers(spark, folder)))


def prediction_returns(spark: SparkSession, folder: str) -> DataFrame:
    """What backing each model's first choice in every race would have returned, month by month."""
    return calibration.first_choice_returns(scoring.rank_predictions(_scored_outcomes(_layers(spark, folder)), keep=OUTCOME))


# ------------------------------------------------------------------ jobs

def _new_warehouse(spark: SparkSession, purpose: str):
    return Warehouse(spark, scratch_path(spark, purpose))


# A run begins by fetching its day's files, which takes up to an hour.
FETCH_TIME = dt.timedelta(hours=1)
ONE_DAY = dt.timedelta(days=1)


def _latest_request(layers: FeedLayers, job: str, sees_files_after: dt.timedelta | None = None, before=None):
    """The latest request of a job with a valid date, None without one.

    ``sees_files_after``: only requests whose run, that long after the request,
    sees runner files of its day.  ``before``: only requests made before then.
    """
    valid = requests.requests_of(layers.table(requests.RUN_REQUESTS), job).where(F.col("day").isNotNull())
    if before is not None:
        valid = valid.where(F.col("requested_at") < F.lit(before))
    if sees_files_after is not None:
        delivered = layers.table(files.RUNNER_FILES).select(keys.file_date(F.col("path")).alias("file_day"), "delivered_at")
        valid = valid.join(delivered, (valid["day"] == delivered["file_day"])
                           & (delivered["delivered_at"] <= valid["requested_at"] + sees_files_after), "left_semi")
    return (valid.orderBy(F.desc("requested_at"), F.desc("request_id"))
            .select("request_id", "requested_at", "day", "model_run").first())


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest valid refresh request on a new deployment; that day's fact rows after the run."""
    request = _latest_request(_layers(spark, folder), "refresh")
    if request is None:
        return spark.createDataFrame([], schemas.FACT_RUNS)
    warehouse = _new_warehouse(spark, "daily-refresh")
    jobs.refresh_day(spark, folder, warehouse, request["day"], request["requested_at"] + FETCH_TIME, request["request_id"])
    return jobs.day_fact(warehouse, request["day"])


def late_results_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a day, then replay it 23 hours later with its results; the day's fact rows after the replay.

    The day is that of the latest results request that sees runner files of it,
    else of the latest such refresh request, replayed a day after it.
    """
    layers = _layers(spark, folder)
    request = _latest_request(layers, "results", FETCH_TIME)
    wait = FETCH_TIME
    if request is None:
        request, wait = _latest_request(layers, "refresh", FETCH_TIME), ONE_DAY
    if request is None:
        return spark.createDataFrame([], schemas.FACT_RUNS)
    warehouse = _new_warehouse(spark, "late-results")
    replayed_at = request["requested_at"] + wait
    # The earlier run has an id that no request has.
    for run_time, run_id in ((replayed_at - ONE_DAY + FETCH_TIME, -1), (replayed_at, request["request_id"])):
        jobs.refresh_day(spark, folder, warehouse, request["day"], run_time, run_id)
    return jobs.day_fact(warehouse, request["day"])


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every table from all deliveries on a new deployment; the resulting fact."""
    warehouse = _new_warehouse(spark, "full-rebuild")
    jobs.full_rebuild(spark, folder, warehouse)
    return warehouse.read("fact_runs", schemas.FACT_RUNS)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill both raw tables from the whole history on a new deployment, then rebuild."""
    warehouse = _new_warehouse(spark, "history-backfill")
    jobs.history_backfill(spark, folder, warehouse)
    parts = [warehouse.read(name, schemas.RAW_STORED).select(F.lit(table).alias("table_name"), "source_file",
                                                             "file_hash", "ingested_at")
             for table, name in schemas.RAW_TABLES.items()]
    return parts[0].unionByName(parts[1])


def raw_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Append the whole history to the raw tables of a new deployment; the stored rows of both."""
    warehouse = _new_warehouse(spark, "raw-insert-new")
    jobs.append_new_files(spark, folder, warehouse)
    return _stored_raw(warehouse, ["source_file", "file_hash", "json_data", "ingested_at", "updated_at", "import_count"])


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest results day's runners, as visible at the results run, into the stored runner
    table as it stood at the last refresh run before it."""
    layers = _layers(spark, folder)
    replay = _latest_request(layers, "results", dt.timedelta(0)) or _latest_request(layers, "results")
    if replay is None:
        return spark.createDataFrame([], schemas.CLEAN_RUNNERS)
    warehouse = _new_warehouse(spark, "incremental-refresh")
    earlier = _latest_request(layers, "refresh", before=replay["requested_at"])
    if earlier is not None:
        warehouse.overwrite("clean_runners", FeedLayers(spark, folder, as_of=earlier["requested_at"]).clean_runners)
    batch = FeedLayers(spark, folder, as_of=replay["requested_at"], file_dates=[replay["day"]]).clean_runners
    jobs.merge_runner_batch(warehouse, batch)
    return warehouse.read("clean_runners", schemas.CLEAN_RUNNERS)


def daily_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest valid predict request on a new deployment; the stored ranked rows."""
    request = _latest_request(_layers(spark, folder), "predict")
    if request is None:
        return spark.createDataFrame([], scoring.PREDICTION_SCHEMA)
    warehouse = _new_warehouse(spark, "daily-predict")
    return jobs.predict_day(spark, folder, warehouse, request["day"], request["model_run"], request["requested_at"])


def _requested_predictions(layers: FeedLayers) -> DataFrame:
    return scoring.requested_predictions(layers.table(requests.RUN_REQUESTS), layers.feature_table,
                                         {m: layers.ranker(m) for m in layers.model_runs()})


def prediction_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored prediction table after every valid predict request, applied in request order."""
    rows = _requested_predictions(_layers(spark, folder, reuse=True))
    return jobs.store_predictions(_new_warehouse(spark, "predictions"), scoring.latest_predictions(rows))


def gate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The checks of every valid predict request's rows; only requests without a failure are stored."""
    layers = _layers(spark, folder, reuse=True)
    rows = materialize(_requested_predictions(layers))
    checks = materialize(scoring.prediction_failures(layers.table(requests.RUN_REQUESTS), rows))
    sound = rows.join(checks.where(~F.col("passed")), "request_id", "left_anti")
    jobs.store_predictions(_new_warehouse(spark, "gated-predictions"), scoring.latest_predictions(sound))
    return checks


# ------------------------------------------------------------------ streaming

def _delivery_sources(folder: str) -> dict[str, str]:
    """Each file table of the folder as a stream source (a glob naming its Parquet file)."""
    return {t: f"{folder.rstrip('/')}/{t}.parque[t]" for t in files.FILE_TABLES}


def raw_feed_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Both raw tables landed by the streaming upsert from a fresh checkpoint (paths never overlap)."""
    warehouse = _new_warehouse(spark, "stream-raw")
    for query in feed.start_raw_upsert(spark, _delivery_sources(folder), warehouse,
                                       scratch_path(spark, "stream-raw-checkpoints")):
        query.awaitTermination()
    return feed.read_raw(warehouse, files.PROGRAMME_FILES).unionByName(feed.read_raw(warehouse, files.RUNNER_FILES))


def stream_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-table delivery counts kept by the streaming load report, from a fresh checkpoint."""
    output = scratch_path(spark, "stream-load-report")
    feed.start_load_report(spark, _delivery_sources(folder), output,
                           scratch_path(spark, "stream-report-checkpoints")).awaitTermination()
    return spark.read.parquet(output).select("table_name", "files_seen", "rows_attempted", "failed_files")


def train_finish_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Runners of races from 2024-07-01 scored by a ranker learnt on the races before."""
    layers = _layers(spark, folder, reuse=True, facts_only=True)
    return ranker.train_and_score(layers.labelled_features)


# ------------------------------------------------------------------ further statistics

def horse_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-horse runs, wins, top-3 finishes, race days and drivers."""
    return insights.horse_stats(_layers(spark, folder).runs_with_race)


def racecourse_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Meetings, races, runs and field sizes per racecourse."""
    layers = _layers(spark, folder)
    return insights.racecourse_stats(layers.clean_races_full, layers.runs_with_race)


def favourite_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How often favourites won or placed, per discipline and month."""
    return insights.favourite_performance(_layers(spark, folder).runs_with_race)


def driver_form(spark: SparkSession, folder: str) -> DataFrame:
    """Per driver and race day, runs and wins over the previous 30 days."""
    return insights.driver_form(_layers(spark, folder).runs_with_race)


def runner_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each runner's horse last ran, and its finish there."""
    return insights.runner_history_features(_layers(spark, folder).runs_with_race)


def odds_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The move from reference to live odds, and how it relates to top-3 finishes per discipline."""
    return insights.odds_drift(_layers(spark, folder, reuse=True, facts_only=True).runs_with_race)


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each runner's past runs, read from its coded recent form."""
    return insights.recent_form(_layers(spark, folder).clean_runners)


def horse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each horse's strength from all comparisons with horses of its races."""
    return ratings.horse_ratings(_layers(spark, folder).fact_runs)


def sire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How the descendants of each sire perform, generation by generation."""
    layers = _layers(spark, folder, reuse=True)
    return pedigree.sire_lines(layers.dim_horse, layers.fact_runs)


def parent_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Sire and dam names that differ by one character."""
    return pedigree.parent_name_matches(_layers(spark, folder).clean_runners)


# ------------------------------------------------------------------ the feed over time

def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every key path and value type in the landed documents of both tables."""
    layers = _layers(spark, folder)
    return profile.schema_profile({files.PROGRAMME_FILES: layers.raw_programmes, files.RUNNER_FILES: layers.raw_runners})


def pre_race_runners(spark: SparkSession, folder: str) -> DataFrame:
    """Every runner as known just before its race, next to its result."""
    layers = _layers(spark, folder, reuse=True)
    return history.pre_race_runners(layers.table(files.RUNNER_FILES), layers.clean_races, layers.clean_runners)


def build_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """The feature store of a new deployment, stored by race day so that scoring reads one day alone."""
    return releases.store_features(_layers(spark, folder, reuse=True, facts_only=True), _new_warehouse(spark, "feature-store"))


def release_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Train a ranker on the races before 2024-07-01 of a new deployment; its nodes if it beats the supplied models after it."""
    layers, warehouse = _layers(spark, folder, reuse=True, facts_only=True), _new_warehouse(spark, "release")
    features = releases.store_features(layers, warehouse)
    return releases.release_ranker(warehouse, features, layers.fact_runs, (layers.table("model_features"), layers.table("ranker_nodes")),
                                   ranker.DEFAULT_CUTOFF)


def runner_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each runner's status and odds stayed the same."""
    return history.runner_versions(_layers(spark, folder).table(files.RUNNER_FILES))


def daily_statistics_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Driver and trainer statistics as they stood after each day, on a new deployment.

    One run takes in the history up to the day before the last, a second run that last day alone.
    """
    warehouse = _new_warehouse(spark, "standings")
    days = sorted(r[0] for r in _layers(spark, folder).table(files.RUNNER_FILES).select(
        keys.file_date(F.col("path"))).distinct().collect() if r[0] is not None)
    for batch in (days[:-1], days[-1:]):
        standings.add_days(warehouse, FeedLayers(spark, folder, file_dates=batch).fact_with_race)
    return standings.read(warehouse)


def late_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each race's arrival order, or none, as settled by a stream of runner files from a fresh checkpoint."""
    output = scratch_path(spark, "settled-races")
    results.start_settling(spark, _delivery_sources(folder)[files.RUNNER_FILES], output,
                           scratch_path(spark, "settling-checkpoints")).awaitTermination()
    return results.settled_races(spark, output)
