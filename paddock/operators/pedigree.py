"""Sires and dams: how a sire's descendants run, and parents' names that are likely misspelt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import exact
from paddock.functions.names import UNKNOWN, normalize_parent_name
from paddock.session import materialize

FEMALE = "FEMELLES"


def known_sires(horses: DataFrame) -> DataFrame:
    """``(name, sire)`` for every name that exactly one horse other than a mare bears."""
    male = horses.where(~F.col("sexe").eqNullSafe(FEMALE)).select(normalize_parent_name(F.col("nom")).alias("name"), "sire_normalized")
    return male.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.any_value("sire_normalized").alias("sire")).where(
        F.col("n") == 1).select("name", "sire")


def sire_generations(names: DataFrame, sires: DataFrame) -> DataFrame:
    """``(first, generation, sire)``: each name of ``names`` (column first) and its sire, grandsire and so on.

    Lines grow by one generation per pass and end at an unknown sire or at a name
    that they already hold, so no line is endless.
    """
    line = materialize(names.where(F.col("first") != UNKNOWN).select(
        "first", F.lit(1).alias("generation"), F.col("first").alias("sire"), F.array("first").alias("line")))
    found = []
    while not line.isEmpty():
        found.append(line.drop("line"))
        older = sires.select(F.col("name").alias("sire"), F.col("sire").alias("older")).where(F.col("older") != UNKNOWN)
        line = materialize(line.join(older, "sire").where(~F.array_contains("line", F.col("older"))).select(
            "first", (F.col("generation") + 1).alias("generation"), F.col("older").alias("sire"),
            F.array_append("line", F.col("older")).alias("line")))
    return reduce(DataFrame.unionByName, found) if found else line.drop("line")


def sire_lines(horses: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Per sire and generation: the descendants that ran, their runs, wins and win rate.

    Descendants are counted per direct sire before lines are followed, so the work
    on lines grows with the number of sires, not of horses.
    """
    horses = horses.where("horse_id != ''")
    runs = fact_rows.groupBy("horse_id").agg(F.count(F.lit(1)).alias("runs"), F.count_if("is_winner").alias("wins"))
    direct = materialize(horses.join(runs, "horse_id", "left").groupBy(F.col("sire_normalized").alias("first")).agg(
        F.count(F.lit(1)).alias("horses"), F.sum(F.coalesce("runs", F.lit(0))).alias("runs"),
        F.sum(F.coalesce("wins", F.lit(0))).alias("wins")))
    lines = sire_generations(direct.select("first"), materialize(known_sires(horses)))
    totals = lines.join(direct, "first").groupBy("sire", "generation").agg(
        F.sum("horses").alias("nb_horses"), F.sum("runs").alias("nb_runs"), F.sum("wins").alias("nb_wins"))
    return totals.withColumn("win_rate_pct", exact.percent_2(F.col("nb_wins"), F.col("nb_runs")))


def parent_names(clean_runner_rows: DataFrame) -> DataFrame:
    """``(role, name, horses)``: every known sire and dam name with the number of its horses."""
    parents = F.explode(F.array(F.struct(F.lit("sire").alias("role"), F.col("sire_normalized").alias("name")),
                                F.struct(F.lit("dam").alias("role"), F.col("dam_normalized").alias("name"))))
    named = clean_runner_rows.select(parents.alias("p"), F.nullif("horse_id", F.lit("")).alias("horse_id")).select("p.*", "horse_id")
    return named.where(F.col("name") != UNKNOWN).groupBy("role", "name").agg(F.count_distinct("horse_id").alias("horses"))


def close_names(names: DataFrame) -> DataFrame:
    """``(role, name_a, name_b)``: every two names of a role that differ by one inserted, deleted or replaced character.

    Each name is written once per character, without it.  Two names of which one
    character is replaced agree in such a text and its position; a name from which
    one character is deleted equals such a text.  Joining on these texts finds every
    pair once without comparing other names.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("name")))
    shorter = names.where("name != ''").select("role", "name", place.alias("place")).withColumn(
        "rest", F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)")))
    a, b = shorter.alias("a"), shorter.alias("b")
    same_place = (F.col("a.role") == F.col("b.role")) & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.place") == F.col("b.place"))
    replaced = a.join(b, same_place & (F.col("a.name") < F.col("b.name"))).select(
        "a.role", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"))
    # Deleting either of two equal neighbours gives the same text.
    deleted = shorter.select("role", F.col("name").alias("longer"), "rest").distinct().join(
        names.select("role", F.col("name").alias("rest")), ["role", "rest"])
    return replaced.unionByName(deleted.select("role", F.least("longer", "rest").alias("name_a"), F.greatest("longer", "rest").alias("name_b")))


def parent_name_matches(clean_runner_rows: DataFrame) -> DataFrame:
    """Sire and dam names one character apart, with the number of horses under each spelling."""
    names = materialize(parent_names(clean_runner_rows))
    matches = close_names(names.select("role", "name"))
    for side in "ab":
        matches = matches.join(names.select("role", F.col("name").alias(f"name_{side}"), F.col("horses").alias(f"horses_{side}")),
                               ["role", f"name_{side}"])
    return matches.select("role", "name_a", "name_b", "horses_a", "horses_b")
