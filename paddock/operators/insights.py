"""Further statistics over the race-runner fact: horses, racecourses, favourites, form and odds.

Most are grouped aggregations with partial (map-side) combining, so a
racecourse holding a quarter of all meetings is pre-aggregated in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import exact


def horse_stats(runs: DataFrame) -> DataFrame:
    """Per horse: runs, wins, top-3 finishes, first and last race day and distinct drivers.

    ``runs`` are runner rows joined to their races (see marts.runs_with_race);
    orphan runners, whose race is unknown, are left out.
    """
    rows = runs.where(F.col("race_race_id").isNotNull() & F.col("horse_id").isNotNull())
    grouped = rows.groupBy("horse_id").agg(
        F.count(F.lit(1)).alias("nb_participations"),
        F.count_if("is_winner").alias("nb_victoires"),
        F.count_if("is_top_3").alias("nb_top_3"),
        F.min("race_race_date").alias("premiere_course"),
        F.max("race_race_date").alias("derniere_course"),
        F.count_distinct("driver").alias("nb_drivers"),
    )
    return grouped.select(
        "horse_id", "nb_participations", "nb_victoires", "nb_top_3",
        exact.percent_2(F.col("nb_victoires"), F.col("nb_participations")).alias("taux_victoire_pct"),
        "premiere_course", "derniere_course", "nb_drivers")


def racecourse_stats(clean_races_full: DataFrame, runs: DataFrame) -> DataFrame:
    """Per racecourse (meeting venue code, NULL its own group): meetings, races, runs and field sizes."""
    races = clean_races_full.select("race_id", "date_str", "reunion_numOfficiel", "race_date",
                                    F.col("reunion_hippodrome_code").alias("racecourse"), "nombreDeclaresPartants")
    per_race_runs = (runs.where(F.col("race_race_id").isNotNull()).groupBy(F.col("race_race_id").alias("race_id"))
                     .agg(F.count(F.lit(1)).alias("runs")))
    joined = races.join(per_race_runs, "race_id", "left")
    grouped = joined.groupBy("racecourse").agg(
        F.count_distinct("date_str", "reunion_numOfficiel").alias("nb_reunions"),
        F.count(F.lit(1)).alias("nb_courses"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("nb_participations"),
        F.sum(F.col("nombreDeclaresPartants").cast("long")).alias("_declared"),
        F.count("nombreDeclaresPartants").alias("_declared_n"),
        F.min("race_date").alias("premiere_course"),
        F.max("race_date").alias("derniere_course"),
    )
    return grouped.select(
        "racecourse", "nb_reunions", "nb_courses", "nb_participations",
        exact.mean_1(F.col("_declared"), F.col("_declared_n")).alias("moy_partants_par_course"),
        "premiere_course", "derniere_course")


def favourite_performance(runs: DataFrame) -> DataFrame:
    """Per discipline and month: how often the favourite won or placed, against any runner."""
    rows = runs.where(F.col("race_race_id").isNotNull()).select(
        F.col("race_discipline").alias("discipline"),
        F.date_trunc("month", F.col("race_race_date")).cast("date").alias("month"),
        F.coalesce(F.col("is_favourite"), F.lit(False)).alias("fav"), "is_winner", "is_top_3")
    grouped = rows.groupBy("discipline", "month").agg(
        F.count(F.lit(1)).alias("nb_participations"),
        F.count_if("fav").alias("nb_favoris"),
        F.count_if(F.col("fav") & F.col("is_winner")).alias("favoris_gagnants"),
        F.count_if(F.col("fav") & F.col("is_top_3")).alias("favoris_top_3"),
        F.count_if("is_winner").alias("gagnants"),
    )
    return grouped.select(
        "discipline", "month", "nb_participations", "nb_favoris",
        exact.percent_2(F.col("favoris_gagnants"), F.col("nb_favoris")).alias("taux_victoire_favoris_pct"),
        exact.percent_2(F.col("favoris_top_3"), F.col("nb_favoris")).alias("taux_top3_favoris_pct"),
        exact.percent_2(F.col("gagnants"), F.col("nb_participations")).alias("taux_victoire_moyen_pct"))


def driver_form(runs: DataFrame, days: int = 30) -> DataFrame:
    """Per driver and race day: runs and wins over the ``days`` days before it.

    Runs are first counted per driver and day, so even the busiest driver is a
    short list of days when the window sorts them.
    """
    daily = (runs.where("race_race_id is not null and race_race_date is not null and driver is not null")
             .groupBy("driver", F.col("race_race_date").alias("race_date"))
             .agg(F.count(F.lit(1)).alias("runs"), F.count_if("is_winner").alias("wins")))
    before = Window.partitionBy("driver").orderBy(F.unix_date("race_date")).rangeBetween(-days, -1)
    return daily.select(
        "driver", "race_date", F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("runs_30d"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("wins_30d")
    ).withColumn("win_rate_30d", F.when(F.col("runs_30d") > 0, F.col("wins_30d") / F.col("runs_30d")))


def runner_history_features(runs: DataFrame) -> DataFrame:
    """Per runner: days since its horse's previous run on an earlier day, and its finish there.

    Non-runners are no previous run.  Runners without a horse id or race day
    have no history; each is a window of its own, so they never pile up in one task.
    """
    named = F.coalesce(F.col("horse_id") != "", F.lit(False)) & F.col("race_race_date").isNotNull()
    ran = named & ~F.col("statut").eqNullSafe("NON_PARTANT")
    earlier = (Window.partitionBy("horse_id", F.when(~named, F.col("runner_id")))
               .orderBy(F.unix_date("race_race_date")).rangeBetween(Window.unboundedPreceding, -1))
    run = F.struct("race_race_date", "race_start_time", "runner_id", "ordreArrivee")
    previous = runs.where("race_race_id is not null").withColumn(
        "_last", F.when(named, F.max(F.when(ran, run)).over(earlier)))
    return previous.select(
        "runner_id", F.col("race_race_id").alias("race_id"), "horse_id", F.col("race_race_date").alias("race_date"),
        F.date_diff("race_race_date", "_last.race_race_date").alias("days_since_last_run"),
        F.col("_last.ordreArrivee").alias("last_finish"), F.col("_last.runner_id").alias("previous_runner_id"))


def odds_drift(runs: DataFrame) -> DataFrame:
    """Per runner with both odds: the move to the live odds, and how moves relate to top-3 finishes in its discipline.

    Correlations use races with a result; without two distinct values on both sides they are NULL.
    """
    finished = F.max("ordreArrivee").over(Window.partitionBy("race_race_id")).isNotNull()
    rows = (runs.where("race_race_id is not null").withColumn("_finished", finished)
            .where("odds_live is not null and odds_reference > 0")
            .select("runner_id", F.col("race_race_id").alias("race_id"), F.col("race_discipline").alias("discipline"),
                    "odds_reference", "odds_live",
                    (F.col("odds_live").cast("double") / F.col("odds_reference").cast("double") - 1).alias("drift"),
                    "is_top_3", "_finished"))
    top_3 = F.col("is_top_3").cast("double")

    def correlation(move):
        varied = (F.min(move) < F.max(move)) & (F.min(top_3) < F.max(top_3))
        # corr() itself fails on values that are all equal.
        return F.when(varied, F.try_divide(F.covar_pop(move, top_3), F.stddev_pop(move) * F.stddev_pop(top_3)))

    per_discipline = rows.where("_finished").groupBy(F.col("discipline").alias("_discipline")).agg(
        F.count(F.lit(1)).alias("discipline_runs"), correlation(F.abs("drift")).alias("size_corr"),
        correlation(F.col("drift")).alias("drift_corr"))
    return (rows.join(per_discipline, F.col("discipline").eqNullSafe(F.col("_discipline")), "left")
            .drop("_discipline", "_finished").withColumn("discipline_runs", F.coalesce("discipline_runs", F.lit(0))))


# One past run in coded form: the finish or a letter, followed by the discipline.
PAST_RUN = "[0-9A-Z][a-z]"


def recent_form(runners: DataFrame) -> DataFrame:
    """One row per runner and past run coded in its ``musique``, in order.

    The code is a finishing place (one digit) or a capital letter, D for a
    disqualification, followed by the discipline in lower case; anything else
    between the runs is skipped.
    """
    runs = F.posexplode(F.regexp_extract_all("musique", F.lit(PAST_RUN), F.lit(0))).alias("place", "run")
    code = F.substring("run", 1, 1)
    return runners.select("runner_id", runs).select(
        "runner_id", (F.col("place") + 1).alias("run_no"), code.try_cast("int").alias("finish"),
        (code == "D").alias("disqualified"), F.substring("run", 2, 1).alias("discipline_code"))
