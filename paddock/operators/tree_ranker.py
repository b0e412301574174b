"""Learning a tree ensemble that ranks runners, stored in the same tables as the supplied rankers.

Gradient-boosted trees tell winners from the rest by what was known before the
race.  Spark ML trains them on the executors; the finished model, whose size
depends on the number and depth of its trees alone, becomes rows of
``ranker_nodes`` and ``model_features``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators import scoring
from paddock.session import scratch_path

NUMERIC = ["odds_reference", "is_favourite", "win_rate", "place_rate", "career_starts", "career_wins", "age", "declared_runners",
           "distance", "driver_change", "days_since_last_run", "last_finish", "driver_runs_30d", "driver_win_rate_30d"]
CATEGORICAL = ["shoeing", "blinkers", "discipline"]
# Stands for a missing number.  It lies below all real ones, so every split sends missing values left.
MISSING = -1e6
TREES, DEPTH, BINS, STEP = 30, 4, 256, 0.15


def with_inputs(features: DataFrame) -> DataFrame:
    """Feature rows with the numbers that the trees are trained on."""
    return features.withColumns({f"n_{c}": F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in NUMERIC})


def train(labelled: DataFrame) -> PipelineModel:
    """Boosted trees for ``is_winner`` over feature rows; a missing category is one of its own."""
    rows = with_inputs(labelled).withColumn("label", F.col("is_winner").cast("double"))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"c_{c}" for c in CATEGORICAL], handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(rows)
    assembler = VectorAssembler(inputCols=[*[f"n_{c}" for c in NUMERIC], *[f"c_{c}" for c in CATEGORICAL]], outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, minInstancesPerNode=20, seed=1,
                          maxBins=max(BINS, *[len(levels) + 1 for levels in indexer.labelsArray]))
    return Pipeline(stages=[indexer, assembler, trees]).fit(rows)


def as_tables(spark: SparkSession, model: PipelineModel, model_run: str) -> tuple[DataFrame, DataFrame]:
    """The trained model as rows of ``model_features`` and ``ranker_nodes``."""
    names = [*NUMERIC, *CATEGORICAL]
    levels = [None] * len(NUMERIC) + [list(found) for found in model.stages[0].labelsArray]
    listed = [(model_run, i, name, known is not None, known) for i, (name, known) in enumerate(zip(names, levels))]

    path = scratch_path(spark, "trained-trees")
    model.stages[-1].save(path)
    weights = spark.read.parquet(f"{path}/treesMetadata").toDF("treeID", "metadata", "weight")
    split, answer = F.col("nodeData.split"), F.col("nodeData.split.leftCategoriesOrThreshold")
    known = F.get(F.array(*[F.array(*map(F.lit, found or [])).cast("array<string>") for found in levels]), split["featureIndex"])
    inner, categorical = F.col("nodeData.leftChild") >= 0, split["featureIndex"] >= len(NUMERIC)
    # The category after the last level is that of missing values.
    left_levels = F.transform(F.filter(answer, lambda c: c < F.size(known)), lambda c: F.get(known, c.cast("int")))
    columns = {
        "model_run": F.lit(model_run), "tree_id": F.col("treeID"), "node_id": F.col("nodeData.id"),
        "feature_name": F.when(inner, F.get(F.array(*map(F.lit, names)), split["featureIndex"])),
        "threshold": F.when(inner & ~categorical, F.get(answer, F.lit(0))),
        "left_levels": F.when(inner & categorical, left_levels),
        "missing_left": F.when(inner, ~categorical | F.array_contains(answer, F.size(known).cast("double"))),
        "left_child": F.when(inner, F.col("nodeData.leftChild")), "right_child": F.when(inner, F.col("nodeData.rightChild")),
        "leaf_value": F.when(~inner, F.col("nodeData.prediction") * F.col("weight"))}
    nodes = spark.read.parquet(f"{path}/data").join(weights, "treeID").select(*[c.alias(name) for name, c in columns.items()])
    return spark.createDataFrame(listed, schemas.MODEL_FEATURES), nodes


def hits(test: DataFrame, rankers: list[scoring.Ranker]) -> DataFrame:
    """``(model_run, races, hits)``: how many races of ``test`` each model's first choice won.

    ``test`` holds the feature rows of races with a winner, and ``is_winner``.
    """
    def of(ranker: scoring.Ranker) -> DataFrame:
        ranked = scoring.rank_predictions(scoring.score_runners(test, ranker, keep=("is_winner",)), keep=("is_winner",))
        return ranked.where("rank_in_race = 1").agg(F.count(F.lit(1)).alias("races"), F.count_if("is_winner").alias("hits")).select(
            F.lit(ranker.model_run).alias("model_run"), "races", "hits")

    counted = of(rankers[0])
    for ranker in rankers[1:]:
        counted = counted.unionByName(of(ranker))
    return counted
