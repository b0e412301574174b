"""Marts: race and horse dimensions, the race-runner fact and the statistics.

The three statistics tables are recomputed whole: distinct counts and the
most frequent discipline do not add up across days.  They group with partial
aggregation, so a driver who rides a large share of all runners is combined
map-side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions import exact

DIM_RACE_COLUMNS = [c for c in schemas.CLEAN_RACES.fieldNames()
                    if c not in ("reunion_numExterne", "numReunion", "numExterne", "race_json")]

DIM_HORSE_COLUMNS = ["horse_id", "nom", "sexe", "race", "sire_normalized", "dam_normalized", "source_file"]


def dim_race(clean_race_rows: DataFrame) -> DataFrame:
    """Every clean race with the published dimension columns."""
    return clean_race_rows.select(*DIM_RACE_COLUMNS)


def dim_horse(clean_runner_rows: DataFrame) -> DataFrame:
    """One row per horse from its latest ingested runner row (then latest file date, then runner key)."""
    order = Window.partitionBy("horse_id").orderBy(F.col("ingested_at").desc(), F.col("file_date").desc(),
                                                   F.col("runner_id").desc())
    return (clean_runner_rows.where(F.col("horse_id").isNotNull())
            .withColumn("_pick", F.row_number().over(order)).where("_pick = 1")
            .select(*DIM_HORSE_COLUMNS))


# Race columns the fact and the statistics read, carried once through one join.
RACE_SIDE = ["race_date", "date_str", "discipline", "distance", "conditions", "nombreDeclaresPartants", "start_time"]


def runs_with_race(clean_runner_rows: DataFrame, clean_race_rows: DataFrame) -> DataFrame:
    """Every clean runner with its race's columns (prefixed ``race_``), NULL for orphans.

    The race side is projected to the few columns later layers need, so the
    join moves keys, dates and short texts only (or AQE broadcasts the side
    when its measured size is small).  The fact and the statistics input
    both come from this one join.
    """
    races = clean_race_rows.select(F.col("race_id").alias("race_key"),
                                   *[F.col(c).alias(f"race_{c}") for c in ["race_id"] + RACE_SIDE])
    return clean_runner_rows.join(races, clean_runner_rows["race_id"] == races["race_key"], "left")


def fact_from_runs(runs: DataFrame) -> DataFrame:
    """The fact columns of ``runs_with_race`` rows: race key and date from the race side."""
    return runs.select(
        "runner_id", F.col("race_race_id").alias("race_id"), "horse_id", F.col("race_race_date").alias("race_date"),
        *[c for c in schemas.FACT_RUNS.fieldNames() if c not in ("runner_id", "race_id", "horse_id", "race_date")])


def fact_runs(clean_runner_rows: DataFrame, clean_race_rows: DataFrame) -> DataFrame:
    """Every clean runner joined left to its race; orphans keep NULL race_id and race_date."""
    return fact_from_runs(runs_with_race(clean_runner_rows, clean_race_rows))


def fact_with_race_from_runs(runs: DataFrame) -> DataFrame:
    """The statistics input straight from ``runs_with_race``: rows whose race exists."""
    return runs.where(F.col("race_race_id").isNotNull()).select(
        "runner_id", F.col("race_race_id").alias("race_id"), "horse_id", "driver", "entraineur", "is_winner",
        "is_top_3", *[F.col(f"race_{c}").alias(c) for c in RACE_SIDE if c != "start_time"])


def orphan_runners(fact_rows: DataFrame, clean_runner_rows: DataFrame) -> DataFrame:
    """Fact rows without a race, with the race key their file name implies."""
    orphans = fact_rows.where(F.col("race_id").isNull()).select("runner_id", "file_date")
    implied = clean_runner_rows.select("runner_id", F.col("race_id").alias("expected_race_id"), "source_file")
    return orphans.join(implied, "runner_id").select("runner_id", "expected_race_id", "source_file", "file_date")


FACT_WITH_RACE_COLUMNS = ["runner_id", "race_id", "horse_id", "driver", "entraineur", "is_winner", "is_top_3",
                          "race_date", "date_str", "discipline", "distance", "conditions", "nombreDeclaresPartants"]


def fact_with_race(fact_rows: DataFrame, dim_race_rows: DataFrame) -> DataFrame:
    """Fact rows that have a race, with the race columns the statistics need; orphans drop out."""
    fact = fact_rows.select("runner_id", "race_id", "horse_id", "driver", "entraineur", "is_winner", "is_top_3")
    races = dim_race_rows.select("race_id", "race_date", "date_str", "discipline", "distance", "conditions",
                                 "nombreDeclaresPartants")
    return fact.join(races, "race_id", "inner").select(*FACT_WITH_RACE_COLUMNS)


def _person_stats(rows: DataFrame, person: str, extra=()) -> DataFrame:
    runs = F.count(F.lit(1))
    wins = F.count_if(F.col("is_winner"))
    top3 = F.count_if(F.col("is_top_3"))
    grouped = rows.where(F.col(person).isNotNull()).groupBy(person).agg(
        runs.alias("nb_participations"),
        F.count_distinct("race_date").alias("nb_jours_course"),
        wins.alias("nb_victoires"),
        top3.alias("nb_top_3"),
        F.min("race_date").alias("premiere_course"),
        F.max("race_date").alias("derniere_course"),
        F.mode("discipline", True).alias("discipline_principale"),
        *extra,
    )
    return grouped.select(
        person, "nb_participations", "nb_jours_course", "nb_victoires", "nb_top_3",
        exact.percent_2(F.col("nb_victoires"), F.col("nb_participations")).alias("taux_victoire_pct"),
        exact.percent_2(F.col("nb_top_3"), F.col("nb_participations")).alias("taux_top3_pct"),
        "premiere_course", "derniere_course", "discipline_principale",
        *[e for e in ("nb_chevaux_distincts",) if extra],
    )


def driver_stats(fact_race_rows: DataFrame) -> DataFrame:
    """Per driver (exact text): runs, race days, wins, top-3s, both rates, first/last day, main discipline."""
    return _person_stats(fact_race_rows, "driver")


def trainer_stats(fact_race_rows: DataFrame) -> DataFrame:
    """The driver statistics per trainer, plus the number of distinct horses."""
    return _person_stats(fact_race_rows, "entraineur",
                         extra=[F.count_distinct("horse_id").alias("nb_chevaux_distincts")])


def race_profile_stats(fact_race_rows: DataFrame) -> DataFrame:
    """Per (conditions, discipline, distance), NULLs forming their own groups."""
    declared = F.col("nombreDeclaresPartants")
    grouped = fact_race_rows.groupBy(F.col("conditions").alias("conditions_course"), "discipline", "distance").agg(
        F.count_distinct("race_id").alias("nb_courses"),
        F.count_distinct("date_str").alias("nb_jours_course"),
        F.count(F.lit(1)).alias("nb_participations"),
        F.sum(declared.cast("long")).alias("_declared_sum"),
        F.count(declared).alias("_declared_n"),
        F.max(declared).alias("max_partants"),
        F.min(declared).alias("min_partants"),
        F.min("race_date").alias("premiere_course"),
        F.max("race_date").alias("derniere_course"),
    )
    return grouped.select(
        "conditions_course", "discipline", "distance", "nb_courses", "nb_jours_course", "nb_participations",
        exact.mean_1(F.col("_declared_sum"), F.col("_declared_n")).alias("moy_partants_par_course"),
        "max_partants", "min_partants", "premiere_course", "derniere_course")
