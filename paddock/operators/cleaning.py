"""Cleaning: typed, keyed race and runner tables with derived columns.

Each key keeps one row: the one from the file landed last (ties to the
larger path, then the later position in the file).  The pick is a ranking
window filtered to 1, which Spark limits per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import exact
from paddock.functions.dates import race_day, start_instant
from paddock.functions.names import normalize_parent_name


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: latest landing, then larger path, then later position."""
    order = Window.partitionBy(key).orderBy(F.col("landed_at").desc(), F.col("source_file").desc(),
                                            F.col("position_in_file").desc())
    return (df.where(F.col(key).isNotNull())
            .withColumn("_pick", F.row_number().over(order)).where("_pick = 1").drop("_pick"))


# ---------------------------------------------------------------- races

def with_race_times(staged: DataFrame) -> DataFrame:
    """Add the UTC start instant and the Paris race day."""
    start = start_instant(F.col("heureDepart"))
    return staged.withColumns({"start_time": start, "race_date": race_day(start)})


def race_local_date(staged: DataFrame) -> DataFrame:
    return with_race_times(staged).select("race_id", "source_file", "start_time", "race_date")


def clean_races_with_lineage(staged: DataFrame) -> DataFrame:
    """Clean races plus lineage columns used by later layers."""
    return latest_by_key(with_race_times(staged), "race_id")


def clean_races(staged: DataFrame) -> DataFrame:
    """The clean race table, one row per race key, exactly its contract columns."""
    return clean_races_with_lineage(staged).select(*schemas.CLEAN_RACES.fieldNames())


# ---------------------------------------------------------------- runners

def horse_id(name: Column, dam: Column, sire: Column, feed_id: Column) -> Column:
    """The feed's horse id when present (even empty), else trimmed name-dam-sire."""
    trimmed = F.nullif(F.trim(name), F.lit(""))
    return F.coalesce(feed_id, F.concat(trimmed, F.lit("-"), dam, F.lit("-"), sire))


def with_runner_derivations(staged: DataFrame) -> DataFrame:
    """Add normalised parents, horse id, career rates, odds and outcome flags (one projection)."""
    position = F.col("ordreArrivee")
    sire = normalize_parent_name(F.col("nomPere"))
    dam = normalize_parent_name(F.col("nomMere"))
    return staged.withColumns({
        "sire_normalized": sire,
        "dam_normalized": dam,
        "horse_id": horse_id(F.col("nom"), dam, sire, F.col("idCheval")),
        "win_rate": exact.rate_20(F.col("nombreVictoires"), F.col("nombreCourses")),
        "place_rate": exact.rate_20(F.col("nombrePlaces"), F.col("nombreCourses")),
        "is_winner": F.coalesce(position == 1, F.lit(False)),
        "is_top_3": F.coalesce(position <= 3, F.lit(False)),
        # Half away from zero to one place; above 9999.9 the cast fails the job.
        "odds_live": F.round("dernierRapportDirect_rapport", 1).cast("decimal(5,1)"),
        "odds_reference": F.round("dernierRapportReference_rapport", 1).cast("decimal(5,1)"),
        "is_favourite": F.col("dernierRapportDirect_favoris"),
    })


def normalize_names(staged: DataFrame) -> DataFrame:
    return staged.select("source_file", "runner_id",
                         normalize_parent_name(F.col("nomPere")).alias("sire_normalized"),
                         normalize_parent_name(F.col("nomMere")).alias("dam_normalized"))


def horse_identity(staged: DataFrame) -> DataFrame:
    return with_runner_derivations(staged).select("source_file", "runner_id", "horse_id")


def career_rates(staged: DataFrame) -> DataFrame:
    return with_runner_derivations(staged).select("source_file", "runner_id", "win_rate", "place_rate")


def outcome_flags(staged: DataFrame) -> DataFrame:
    return with_runner_derivations(staged).select("source_file", "runner_id", "is_winner", "is_top_3")


def clean_runners_with_lineage(staged: DataFrame) -> DataFrame:
    return latest_by_key(with_runner_derivations(staged), "runner_id")


def clean_runners(staged: DataFrame) -> DataFrame:
    """The clean runner table, one row per runner key, exactly its contract columns."""
    return clean_runners_with_lineage(staged).select(*schemas.CLEAN_RUNNERS.fieldNames())


def run_date_filter(clean_runner_rows: DataFrame, day) -> DataFrame:
    """Rows of one file date, as every daily step reads them; prunes date partitions when stored."""
    if day is None:
        raise ValueError("a run date is required")
    return (clean_runner_rows.where(F.col("file_date") == F.lit(day).cast("date"))
            .select("runner_id", "race_id", "file_date"))
