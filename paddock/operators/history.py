"""Runners as the feed knew them at some time: before the start, and from version to version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import keys
from paddock.operators import cleaning, staging
from paddock.sources import documents

# Runner columns known before the start, in published order.
KNOWN_BEFORE = ["numPartant", "horse_id", "driver", "statut", "win_rate", "place_rate", "odds_reference", "odds_live"]


def named_deliveries(files_df: DataFrame) -> DataFrame:
    """Deliveries with the race key that their file name gives; names without date, meeting or race are left out."""
    meeting, race = keys.runner_file_numbers(F.col("path"))
    day = keys.file_date(F.col("path"))
    return files_df.where(day.isNotNull() & meeting.isNotNull() & race.isNotNull()).withColumn(
        "file_race_id", keys.race_key(day, meeting, race))


def delivered_runners(deliveries: DataFrame) -> DataFrame:
    """Clean-typed runners of single deliveries (path, delivery_id, delivered_at and parsed body), one row per element."""
    landed = deliveries.select(F.col("delivery_id").alias("id"), F.col("path").alias("source_file"),
                               F.lit(None).cast("string").alias("file_hash"), F.col("delivered_at").alias("ingested_at"),
                               F.col("delivered_at").alias("updated_at"), "body")
    return cleaning.with_runner_derivations(staging.staged_runners(landed))


def last_before_start(runner_files: DataFrame, clean_race_rows: DataFrame) -> DataFrame:
    """Per race with a start, its last good runner file delivered before it.

    Late deliveries are dropped by their time alone, before anything is parsed.
    The pick is a partial aggregate, so a file that is delivered all the time is
    reduced to one candidate per task.
    """
    starts = clean_race_rows.where("start_time is not null").select(F.col("race_id").alias("file_race_id"), "start_time")
    early = named_deliveries(runner_files).join(starts, "file_race_id").where("delivered_at < start_time")
    order = F.struct("delivered_at", "path", "delivery_id")
    picked = documents.parse_deliveries(early).groupBy("file_race_id").agg(
        F.max(F.when(F.col("ok"), order)).alias("last"), F.max_by("body", F.when(F.col("ok"), order)).alias("body"))
    return picked.where("last is not null").select("last.*", "body")


def known_before_start(runner_files: DataFrame, clean_race_rows: DataFrame) -> DataFrame:
    """Clean-typed runners of each race's last file before the start; a runner listed twice in it fails the job."""
    before = delivered_runners(last_before_start(runner_files, clean_race_rows))
    once = F.count(F.lit(1)).over(Window.partitionBy("runner_id")) == 1
    return before.withColumn("runner_id", F.when(once, F.col("runner_id")).otherwise(
        F.raise_error(F.concat(F.lit("runner listed twice: "), "runner_id"))))


def pre_race_runners(runner_files: DataFrame, clean_race_rows: DataFrame, clean_runner_rows: DataFrame) -> DataFrame:
    """Every runner as it stood in the last file before the start, next to its final position and odds.

    Deliveries after the start change only ``final_position`` and ``final_odds``.
    A runner listed twice in that file fails the job.
    """
    before = known_before_start(runner_files, clean_race_rows).select(
        "runner_id", "race_id", F.col("landed_at").alias("known_at"), *KNOWN_BEFORE)
    starts = clean_race_rows.select("race_id", "start_time")
    finals = clean_runner_rows.select("runner_id", F.col("ordreArrivee").alias("final_position"),
                                      F.col("odds_live").alias("final_odds"))
    return before.join(starts, "race_id").join(finals, "runner_id", "left").select(
        "runner_id", "race_id", "start_time", "known_at", *KNOWN_BEFORE, "final_position", "final_odds")


VERSIONED = ["statut", "odds_reference", "odds_live"]


def _unbroken(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring rows with equal versioned columns: the first time, and the deliveries added up."""
    order = Window.partitionBy(*within).orderBy("since")
    state = F.struct(*VERSIONED)
    same = F.coalesce(F.lag(state).over(order).eqNullSafe(state), F.lit(False)) & (F.row_number().over(order) > 1)
    numbered = rows.withColumn("same", same).withColumn("series", F.count_if(~F.col("same")).over(order))
    return numbered.groupBy(*within, "series").agg(
        F.min("since").alias("since"), F.sum("n").alias("n"), F.any_value("race_id").alias("race_id"),
        *[F.any_value(c).alias(c) for c in VERSIONED]).drop("series")


def runner_versions(runner_files: DataFrame) -> DataFrame:
    """One row per runner and unbroken series of deliveries with the same status and odds.

    Series are found hour by hour and then joined across the hours of a runner, so a
    file that is delivered all the time is never sorted in one task.
    """
    good = documents.parse_deliveries(named_deliveries(runner_files)).groupBy("file_race_id", "delivered_at").agg(
        F.max(F.when(F.col("ok"), F.struct("path", "delivery_id"))).alias("last"),
        F.max_by("body", F.when(F.col("ok"), F.struct("path", "delivery_id"))).alias("body"))
    listed = delivered_runners(good.where("last is not null").select("last.*", "delivered_at", "body")).where("numPartant is not null")
    rows = listed.select("runner_id", "race_id", F.col("landed_at").alias("since"), "position_in_file", *VERSIONED,
                         F.date_trunc("hour", "landed_at").alias("hour"), F.lit(1).alias("n"))
    # Of a runner listed twice in one delivery the last counts.
    following = F.lead("since").over(Window.partitionBy("runner_id", "hour").orderBy("since", "position_in_file"))
    rows = rows.withColumn("next", following).where("next is null or next > since")
    series = _unbroken(_unbroken(rows, ["runner_id", "hour"]), ["runner_id"])
    ends = F.lead("since").over(Window.partitionBy("runner_id").orderBy("since"))
    return series.select("runner_id", F.col("since").alias("valid_from"), ends.alias("valid_to"), "race_id", *VERSIONED,
                         F.col("n").alias("nb_deliveries"))
