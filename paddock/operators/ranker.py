"""Learning a finish ranker from past races with Spark ML.

A pointwise model: logistic regression predicting the finish from the
pre-race features plus features relative to the rest of the field (share of
the implied win probability, rank of the odds, career rates against the
field average).  Field-relative features come from windows over one race,
whose size is bounded by the number of runners.  Training and scoring run
as Spark ML stages on the executors; nothing is collected but the fitted
coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Races before this day train the model; races from it on are scored.
DEFAULT_CUTOFF = dt.date(2024, 7, 1)

NUMERIC = ["age", "career_starts", "career_wins", "win_rate", "place_rate", "distance", "declared_runners"]


def ranking_features(features: DataFrame) -> DataFrame:
    """Add model inputs: NULL-safe values with indicators and field-relative features."""
    race = Window.partitionBy("race_id")
    odds = F.col("odds_reference")
    implied = F.when(odds > 0, 1.0 / odds)
    df = (features
          .withColumn("x_implied", F.coalesce(implied, F.lit(0.0)))
          .withColumn("x_field", F.count(F.lit(1)).over(race).cast("double"))
          .withColumn("x_implied_share", F.coalesce(F.col("x_implied") / F.sum("x_implied").over(race), F.lit(0.0)))
          .withColumn("x_odds_rank", F.coalesce(
              F.percent_rank().over(race.orderBy(F.col("odds_reference").asc_nulls_last())), F.lit(1.0)))
          .withColumn("x_no_odds", odds.isNull().cast("double"))
          .withColumn("x_log_odds", F.coalesce(F.log(F.when(odds > 0, odds)), F.lit(0.0)))
          .withColumn("x_favourite", F.coalesce(F.col("is_favourite").cast("double"), F.lit(0.0)))
          .withColumn("x_driver_change", F.coalesce(F.col("driver_change").cast("double"), F.lit(0.0))))
    for c in NUMERIC:
        value = F.col(c).cast("double")
        df = df.withColumn(f"x_{c}", F.coalesce(value, F.lit(0.0))).withColumn(f"x_{c}_missing", value.isNull().cast("double"))
    for c in ("win_rate", "place_rate"):
        df = df.withColumn(f"x_{c}_vs_field", F.col(f"x_{c}") - F.avg(f"x_{c}").over(race))
    return df


def input_columns(df: DataFrame) -> list[str]:
    return sorted(c for c in df.columns if c.startswith("x_"))


def with_relevance(rows: DataFrame) -> DataFrame:
    """Each row as a weighted yes and no: 1 / finish position says yes, the rest says no.

    The winner counts in full, the second half and so on; a runner without a
    finish position is a plain no.
    """
    place = F.col("ordreArrivee")
    relevance = F.when(place >= 1, 1.0 / place).otherwise(0.0)
    answers = F.array(F.struct(F.lit(1.0).alias("label"), relevance.alias("weight")),
                      F.struct(F.lit(0.0).alias("label"), (1.0 - relevance).alias("weight")))
    return rows.withColumn("_answer", F.explode(answers)).where("_answer.weight > 0").select(
        *rows.columns, "_answer.label", "_answer.weight")


def train_and_score(labelled: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Fit on races before ``cutoff`` (label: finish position) and score every runner from ``cutoff`` on."""
    prepared = ranking_features(labelled)
    inputs = input_columns(prepared)
    train = with_relevance(prepared.where(F.col("race_date") < F.lit(cutoff)))
    score = prepared.where(F.col("race_date") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, elasticNetParam=0.0,
                           maxIter=100),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("race_id", "horse_id", vector_to_array("probability")[1].alias("score"))


def top1_quality(scored: DataFrame, labelled: DataFrame) -> DataFrame:
    """Over scored races with a winner: share won by the top-scored runner, by the lowest odds,
    and the mean of 1/field size (the share a random pick would get)."""
    rows = scored.join(labelled.select("race_id", "horse_id", "is_winner", "odds_reference"), ["race_id", "horse_id"])
    race = Window.partitionBy("race_id")
    top_model = F.row_number().over(race.orderBy(F.col("score").desc_nulls_last(), "horse_id")) == 1
    top_odds = F.row_number().over(race.orderBy(F.col("odds_reference").asc_nulls_last(), "horse_id")) == 1
    flagged = rows.select("race_id", "is_winner", top_model.alias("m"), top_odds.alias("o"),
                          F.count(F.lit(1)).over(race).alias("n"))
    per_race = flagged.groupBy("race_id").agg(
        F.max(F.col("is_winner").cast("int")).alias("has_winner"),
        F.max((F.col("m") & F.col("is_winner")).cast("int")).alias("model_hit"),
        F.max((F.col("o") & F.col("is_winner")).cast("int")).alias("odds_hit"),
        F.max("n").alias("n"))
    return per_race.where("has_winner = 1").agg(
        F.count(F.lit(1)).alias("races"), F.avg("model_hit").alias("model_top1"),
        F.avg("odds_hit").alias("odds_top1"), F.avg(1.0 / F.col("n")).alias("random_top1"))
