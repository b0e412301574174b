"""Strength ratings of horses from who beat whom.

Every two horses that finished a race in different places are one comparison.
The ratings are those at which each horse's wins, less the wins expected of it
against its opponents, equal its rating; the rating itself pulls towards 0, so
horses with few races and horses that always win keep finite ratings, and groups
that never met share one scale.

All horses are updated at once, over and over: one pass joins the ratings to the
runners of each race, compares within the race and adds up per horse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

RATING_ERROR = 2e-4
LONGEST_SEARCH = 60  # passes with estimated steps before steps that are proven to settle take over


def race_finishes(fact_rows: DataFrame) -> DataFrame:
    """``(race_id, horse_id, place)`` of every horse that finished a known race."""
    return fact_rows.where("race_id is not null and ordreArrivee >= 1 and horse_id != ''").select(
        "race_id", "horse_id", F.col("ordreArrivee").alias("place"))


def _against_field(horse: Column) -> Column:
    """Wins less expected wins, the slope of the expected ones, and wins and losses of one horse against its race."""
    opponents = F.filter("field", lambda o: (o["horse_id"] != horse["horse_id"]) & (o["place"] != horse["place"]))

    def add(total: Column, opponent: Column) -> Column:
        chance = 1 / (1 + F.exp(opponent["rating"] - horse["rating"]))
        won = (horse["place"] < opponent["place"]).cast("int")
        return F.struct((total["pull"] + won - chance).alias("pull"), (total["slope"] + chance * (1 - chance)).alias("slope"),
                        (total["won"] + won).alias("won"), (total["lost"] + 1 - won).alias("lost"))

    start = F.struct(F.lit(0.0).alias("pull"), F.lit(0.0).alias("slope"), F.lit(0).alias("won"), F.lit(0).alias("lost"))
    return F.struct(horse["horse_id"].alias("horse_id"), F.aggregate(opponents, start, add).alias("sums"))


def _pulls(finishes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per horse, the sums of ``_against_field`` over its races; a race is a short list of runners."""
    races = finishes.join(ratings, "horse_id").groupBy("race_id").agg(
        F.collect_list(F.struct("horse_id", "place", "rating")).alias("field"))
    compared = races.select(F.explode(F.transform("field", _against_field)).alias("r")).select("r.horse_id", "r.sums.*")
    return compared.groupBy("horse_id").agg(F.sum("pull").alias("pull"), F.sum("slope").alias("slope"),
                                            F.sum("won").alias("won"), F.sum("lost").alias("lost"))


def horse_ratings(fact_rows: DataFrame, error: float = RATING_ERROR) -> DataFrame:
    """``(horse_id, strength, nb_won, nb_lost)`` for every horse with a comparison; strength is exp(rating).

    Passes end once no horse's rating is out of balance by more than ``error``.
    The imbalance bounds the distance to the exact ratings, because every horse is
    pulled towards 0 at least as strongly as its own rating.

    The length of each step is estimated from the last one.  Should that not settle
    within ``LONGEST_SEARCH`` passes, each horse moves by its imbalance over the
    steepest slope that its comparisons allow, which always gets closer.
    """
    finishes = materialize(race_finishes(fact_rows))
    start = finishes.select("horse_id").distinct().select(
        "horse_id", *[F.lit(0.0).alias(c) for c in ("rating", "step", "last_gap")], F.lit(1.0).alias("last_slope"))
    state, length, passes = materialize(start), 1.0, 0
    while True:
        gap = F.col("pull") - F.col("rating")
        balance = materialize(state.join(_pulls(finishes, state.select("horse_id", "rating")), "horse_id")
                              .where("won + lost > 0").withColumn("gap", gap))
        change = F.col("last_gap") - F.col("gap")
        worst, moved, turned = balance.agg(
            F.max(F.abs("gap")), F.sum(F.col("step") * F.col("step") * F.col("last_slope")), F.sum(F.col("step") * change)).first()
        if worst is None or worst <= error:
            return balance.select("horse_id", F.exp("rating").alias("strength"), F.col("won").cast("long").alias("nb_won"),
                                  F.col("lost").cast("long").alias("nb_lost"))
        passes += 1
        if passes > LONGEST_SEARCH:
            slope, length = 1 + (F.col("won") + F.col("lost")) / 2, 1.0
        else:
            slope = 1 + F.col("slope")
            length = moved / turned if passes > 1 and turned > 0 else 1.0
        step = F.lit(length) * F.col("gap") / slope
        state = balance.select("horse_id", (F.col("rating") + step).alias("rating"), step.alias("step"),
                               F.col("gap").alias("last_gap"), slope.alias("last_slope"))
