"""The feature store that rankers read: each runner as known before its race, with its own and its driver's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas

FORM_DAYS = 30

# Columns of the runners known before their race that the feature store is built from.
KNOWN = ["runner_id", "race_id", "horse_id", "driver", "numPartant", "age", "nombreCourses", "nombreVictoires", "win_rate", "place_rate",
         "odds_reference", "is_favourite", "driverChange", "deferre", "oeilleres"]


def last_runs(runners: DataFrame, runs: DataFrame) -> DataFrame:
    """``(runner_id, last)``: the last run of each runner's horse on an earlier day (NULL without one).

    Runs and runners are put in one order per horse, so runners need no run of their
    own on the day.  Non-runners are no runs; horses without an id have no history.
    """
    run = F.struct("race_race_date", "race_start_time", "runner_id", "ordreArrivee")
    past = runs.where("race_race_id is not null and race_race_date is not null and horse_id != ''").where(
        ~F.col("statut").eqNullSafe("NON_PARTANT")).select("horse_id", F.col("race_race_date").alias("race_date"), run.alias("run"))
    asked = runners.where("horse_id != ''").select("horse_id", "race_date", "runner_id")
    earlier = Window.partitionBy("horse_id").orderBy(F.unix_date("race_date")).rangeBetween(Window.unboundedPreceding, -1)
    return (past.unionByName(asked, allowMissingColumns=True).withColumn("last", F.max("run").over(earlier))
            .where("runner_id is not null").select("runner_id", "last"))


def driver_history(runners: DataFrame, runs: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Per driver and race day of ``runners``: runs and share of wins over the ``days`` days before."""
    rows = runs.where("race_race_id is not null and race_race_date is not null").select(
        "driver", F.col("race_race_date").alias("race_date"), F.lit(1).alias("ran"), F.col("is_winner").cast("int").alias("won"))
    asked = runners.select("driver", "race_date", F.lit(0).alias("ran"), F.lit(0).alias("won"))
    daily = rows.unionByName(asked).where("driver is not null").groupBy("driver", "race_date").agg(
        F.sum("ran").alias("ran"), F.sum("won").alias("won"))
    before = Window.partitionBy("driver").orderBy(F.unix_date("race_date")).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("ran").over(before), F.lit(0))
    return daily.select("driver", "race_date", total.alias("driver_runs_30d"),
                        F.try_divide(F.sum("won").over(before), total).alias("driver_win_rate_30d"))


def feature_store(known: DataFrame, clean_race_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per runner known before its race (see history.known_before_start) that has a horse id.

    Of ``known`` only the columns in ``KNOWN`` are read.
    ``runs`` are all runners joined to their races (see marts.runs_with_race); only
    those of earlier days count.
    """
    races = clean_race_rows.select("race_id", "race_date", "start_time", "distance", "discipline", "nombreDeclaresPartants")
    rows = known.select(*KNOWN).where("horse_id is not null").join(races, "race_id")
    drivers = driver_history(rows, runs)
    joined = rows.join(last_runs(rows, runs), "runner_id", "left").join(drivers, ["driver", "race_date"], "left")
    renamed = {"nombreCourses": "career_starts", "nombreVictoires": "career_wins", "driverChange": "driver_change", "deferre": "shoeing",
               "oeilleres": "blinkers", "nombreDeclaresPartants": "declared_runners"}
    typed = joined.withColumnsRenamed(renamed).withColumns({
        "days_since_last_run": F.date_diff("race_date", "last.race_race_date"), "last_finish": F.col("last.ordreArrivee")})
    return typed.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schemas.FEATURE_STORE])
