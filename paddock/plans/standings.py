"""Driver and trainer statistics carried forward day by day.

Two tables are stored, both partitioned by day.  ``person_standings`` holds each
name's totals after every day on which it ran; ``person_first_seen`` holds the race
days and horses that were new to a name on a day, which keeps distinct counts exact
without reading old runs again.  A run reads the new days' rows and these tables
only, and replaces the partitions of its days, so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions import exact
from paddock.functions.dates import parse_yyyymmdd
from paddock.plans.warehouse import Warehouse
from paddock.schemas import columns
from paddock.session import materialize

STANDINGS = columns("role string, name string, file_date date, runs bigint, wins bigint, top_3 bigint, days bigint, horses bigint, "
                    "first_race date, last_race date").add("disciplines", T.MapType(T.StringType(), T.LongType()))
FIRST_SEEN = columns("role string, name string, file_date date, kind string, value string")
PERSON = ["role", "name"]


def _people(rows: DataFrame) -> DataFrame:
    """One row per runner and role, with the file date as a day."""
    roles = F.array(F.struct(F.lit("driver").alias("role"), F.col("driver").alias("name")),
                    F.struct(F.lit("trainer").alias("role"), F.col("entraineur").alias("name")))
    return rows.select(F.explode(roles).alias("person"), parse_yyyymmdd(F.col("date_str")).alias("file_date"), "race_date", "discipline",
                       "is_winner", "is_top_3", "horse_id").select("person.*", "*").drop("person").where("name is not null")


def _first_seen(people: DataFrame, earlier: DataFrame) -> DataFrame:
    """Race days and horses on the first day that a name had them, without those stored for earlier days."""
    values = F.explode(F.array(F.struct(F.lit("day").alias("kind"), F.col("race_date").cast("string").alias("value")),
                               F.struct(F.lit("horse").alias("kind"), F.col("horse_id").alias("value"))))
    listed = people.select(*PERSON, "file_date", values.alias("v")).select(*PERSON, "file_date", "v.*").where("value is not null")
    first = listed.groupBy(*PERSON, "kind", "value").agg(F.min("file_date").alias("file_date"))
    return first.join(earlier, [*PERSON, "kind", "value"], "left_anti").select(*FIRST_SEEN.fieldNames())


def _disciplines(gains: DataFrame, days: DataFrame) -> DataFrame:
    """Per name and day, the runs in each discipline so far; a name has few disciplines, so each is listed every day."""
    listed = days.join(gains.select(*PERSON, "discipline").distinct(), PERSON)
    so_far = F.sum("n").over(Window.partitionBy(*PERSON, "discipline").orderBy("file_date"))
    counted = listed.join(gains, [*PERSON, "file_date", "discipline"], "left").withColumn("so_far", so_far).where("so_far > 0")
    return counted.groupBy(*PERSON, "file_date").agg(
        F.map_from_entries(F.collect_list(F.struct("discipline", "so_far"))).alias("disciplines"))


def add_days(warehouse: Warehouse, rows: DataFrame) -> None:
    """Add the runners of one or more days (see marts.fact_with_race), later than all other days stored.

    The last days stored may be given again; their rows are replaced.
    """
    people = materialize(_people(rows))
    first_day = people.agg(F.min("file_date")).first()[0]
    if first_day is None:
        return
    earlier = F.col("file_date") < F.lit(first_day)
    new = materialize(_first_seen(people, warehouse.read("person_first_seen", FIRST_SEEN).where(earlier).drop("file_date")))
    fresh = new.groupBy(*PERSON, "file_date").agg(F.count_if(F.col("kind") == "day").alias("days"),
                                                  F.count_if(F.col("kind") == "horse").alias("horses"))
    daily = people.groupBy(*PERSON, "file_date").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("is_winner").alias("wins"), F.count_if("is_top_3").alias("top_3"),
        F.min("race_date").alias("first_race"), F.max("race_date").alias("last_race"))
    # Each name's last standing joins in as if it were one more day's gains.
    before = warehouse.read("person_standings", STANDINGS).where(earlier).join(people.select(*PERSON).distinct(), PERSON, "left_semi")
    before = materialize(before.groupBy(*PERSON).agg(
        F.max_by(F.struct(*[c for c in STANDINGS.fieldNames() if c not in PERSON]), "file_date").alias("s")).select(*PERSON, "s.*"))
    totals = ["runs", "wins", "top_3", "days", "horses"]
    gains = daily.join(fresh, [*PERSON, "file_date"], "left").fillna(0, ["days", "horses"]).unionByName(before.drop("disciplines"))
    so_far = Window.partitionBy(*PERSON).orderBy("file_date")
    added = gains.select(*PERSON, "file_date", *[F.sum(c).over(so_far).alias(c) for c in totals],
                         F.min("first_race").over(so_far).alias("first_race"), F.max("last_race").over(so_far).alias("last_race"))
    by_discipline = people.where("discipline is not null").groupBy(*PERSON, "file_date", "discipline").agg(F.count(F.lit(1)).alias("n"))
    by_discipline = by_discipline.unionByName(before.select(*PERSON, "file_date", F.explode("disciplines").alias("discipline", "n")))
    found = added.join(_disciplines(by_discipline, gains.select(*PERSON, "file_date")), [*PERSON, "file_date"], "left").where(~earlier)
    warehouse.replace_partitions("person_first_seen", new)
    warehouse.replace_partitions("person_standings", found.select(*STANDINGS.fieldNames()))


def read(warehouse: Warehouse) -> DataFrame:
    """The statistics of every name after each day on which it ran; of equally frequent disciplines the first by name is the main one."""
    main = F.array_min(F.transform(F.map_entries("disciplines"), lambda d: F.struct((-d["value"]).alias("n"), d["key"].alias("name"))))["name"]
    return warehouse.read("person_standings", STANDINGS).select(
        *PERSON, "file_date", F.col("runs").alias("nb_participations"), F.col("days").alias("nb_jours_course"),
        F.col("wins").alias("nb_victoires"), F.col("top_3").alias("nb_top_3"),
        exact.percent_2(F.col("wins"), F.col("runs")).alias("taux_victoire_pct"),
        exact.percent_2(F.col("top_3"), F.col("runs")).alias("taux_top3_pct"), F.col("first_race").alias("premiere_course"),
        F.col("last_race").alias("derniere_course"), main.alias("discipline_principale"), F.col("horses").alias("nb_chevaux_distincts"))
