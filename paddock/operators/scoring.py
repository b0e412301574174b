"""Ranker scoring: feature rows, alignment to a model's features, tree-ensemble scores, ranks.

The supplied ranker is a small, fixed tree ensemble (``ranker_nodes``) with
an ordered feature list (``model_features``).  Scoring walks every tree for
a whole Arrow batch at once with NumPy in ``mapInPandas``; the model can
also be compiled into one Spark Column (nested CASE WHEN per tree, summed).
Either way scoring is a narrow, per-row map with no shuffle, and what
travels to the executors is bounded by the model's size, never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import parse_ddmmyyyy

FEATURE_COLUMNS = ["race_date", "start_time", "race_id", "horse_id", "numPartant", "age", "career_starts",
                   "career_wins", "win_rate", "place_rate", "odds_reference", "is_favourite", "driver_change",
                   "shoeing", "blinkers", "distance", "discipline", "declared_runners"]


def feature_table(fact_rows: DataFrame, race_rows: DataFrame, keep_outcome: bool = False) -> DataFrame:
    """One pre-race feature row per runner with a race and a horse id; results left out.

    With ``keep_outcome`` the finish position and winner flag are kept too,
    as labels for training.
    """
    outcome = ["ordreArrivee", "is_winner", "is_top_3"] if keep_outcome else []
    fact = fact_rows.where(F.col("race_id").isNotNull() & F.col("horse_id").isNotNull()).select(*outcome,
        "race_id", "horse_id", "numPartant", "age",
        F.col("nombreCourses").alias("career_starts"), F.col("nombreVictoires").alias("career_wins"),
        F.col("win_rate").cast("double").alias("win_rate"), F.col("place_rate").cast("double").alias("place_rate"),
        F.col("odds_reference").cast("double").alias("odds_reference"), "is_favourite",
        F.col("driverChange").alias("driver_change"), F.col("deferre").alias("shoeing"),
        F.col("oeilleres").alias("blinkers"))
    races = race_rows.select("race_id", "race_date", "start_time", "distance", "discipline",
                             F.col("nombreDeclaresPartants").alias("declared_runners"))
    return fact.join(races, "race_id", "inner").select(*FEATURE_COLUMNS, *outcome)


def feature_table_from_runs(runs: DataFrame, keep_outcome: bool = False, keep: tuple = ()) -> DataFrame:
    """The feature table straight from runners joined to their races (see marts.runs_with_race).

    ``keep`` names further columns of the runs to carry along.
    """
    outcome = [*(["ordreArrivee", "is_winner", "is_top_3"] if keep_outcome else []), *keep]
    rows = runs.where(F.col("race_race_id").isNotNull() & F.col("horse_id").isNotNull())
    return rows.select(
        F.col("race_race_date").alias("race_date"), F.col("race_start_time").alias("start_time"),
        F.col("race_race_id").alias("race_id"), "horse_id", "numPartant", "age",
        F.col("nombreCourses").alias("career_starts"), F.col("nombreVictoires").alias("career_wins"),
        F.col("win_rate").cast("double").alias("win_rate"), F.col("place_rate").cast("double").alias("place_rate"),
        F.col("odds_reference").cast("double").alias("odds_reference"), "is_favourite",
        F.col("driverChange").alias("driver_change"), F.col("deferre").alias("shoeing"),
        F.col("oeilleres").alias("blinkers"), F.col("race_distance").alias("distance"),
        F.col("race_discipline").alias("discipline"), F.col("race_nombreDeclaresPartants").alias("declared_runners"),
        *outcome)


def feature_slice(features: DataFrame, day) -> DataFrame:
    """Feature rows of one race day with both ids present; a day without races gives no rows."""
    return features.where((F.col("race_date") == F.lit(day).cast("date"))
                          & F.col("race_id").isNotNull() & F.col("horse_id").isNotNull())


@dataclass
class Feature:
    position: int
    name: str
    categorical: bool
    levels: list = field(default_factory=list)


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left_levels: list | None
    missing_left: bool | None
    left: int | None
    right: int | None
    leaf: float | None


@dataclass
class Ranker:
    """A tree-ensemble ranker: ordered features and trees of nodes keyed by node id."""
    model_run: str
    features: list[Feature]
    trees: dict[int, dict[int, Node]]

    @property
    def size(self) -> int:
        return sum(len(t) for t in self.trees.values())


def model_runs(model_features: DataFrame) -> list[str]:
    return [r[0] for r in model_features.select("model_run").distinct().orderBy("model_run").collect()]


def load_ranker(model_features: DataFrame, ranker_nodes: DataFrame, model_run: str) -> Ranker:
    """Read one model's metadata (copies collapse)."""
    nodes = ranker_nodes.where(F.col("model_run") == model_run).dropDuplicates(["model_run", "tree_id", "node_id"])
    feats = (model_features.where(F.col("model_run") == model_run).dropDuplicates(["model_run", "position"])
             .orderBy("position").collect())
    features = [Feature(int(r["position"]), r["feature_name"], bool(r["is_categorical"]), list(r["levels"] or []))
                for r in feats]
    trees: dict[int, dict[int, Node]] = {}
    for r in nodes.collect():
        trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
            r["feature_name"], r["threshold"], list(r["left_levels"]) if r["left_levels"] is not None else None,
            r["missing_left"], None if r["left_child"] is None else int(r["left_child"]),
            None if r["right_child"] is None else int(r["right_child"]), r["leaf_value"])
    return Ranker(model_run, features, trees)


def _feature_value(df_columns: list[str], feature: Feature) -> Column:
    """A feature typed for the model: text when categorical, else double (booleans 1.0/0.0)."""
    if feature.name not in df_columns:
        return F.lit(None).cast("string" if feature.categorical else "double")
    value = F.col(feature.name)
    if feature.categorical:
        return value.cast("string")
    return value.try_cast("double")


def _typed_features(df: DataFrame, ranker: Ranker) -> list[Column]:
    types = dict(df.dtypes)
    out = []
    for f in ranker.features:
        if f.name in types and types[f.name] == "boolean" and not f.categorical:
            out.append(F.when(F.col(f.name), 1.0).when(~F.col(f.name), 0.0).otherwise(F.lit(None).cast("double")))
        else:
            out.append(_feature_value(df.columns, f))
    return out


def align_features(features: DataFrame, ranker: Ranker, keep: tuple = ()) -> DataFrame:
    """Project feature rows onto the model's ordered features as f_<position> columns, after the keys and ``keep``."""
    typed = _typed_features(features, ranker)
    return features.select("race_id", "horse_id", "numPartant", *keep,
                           *[c.alias(f"f_{f.position}") for c, f in zip(typed, ranker.features)])


def _goes_left(node: Node, feature: Feature | None) -> Column:
    missing_side = F.lit(bool(node.missing_left))
    if feature is None:
        return missing_side
    x = F.col(f"f_{feature.position}")
    if node.left_levels is not None:
        known = feature.levels
        return (F.when(x.isin(*node.left_levels), True)
                .when(x.isin(*known) if known else F.lit(False), False)
                .otherwise(missing_side))
    if node.threshold is None or feature.categorical:
        return missing_side
    usable = x.isNotNull() & ~F.isnan(x)
    return F.when(usable, x <= F.lit(float(node.threshold))).otherwise(missing_side)


def tree_expression(tree: dict[int, Node], by_name: dict[str, Feature]) -> Column:
    """Nested CASE WHEN expressions walking one tree from node 0 to a leaf value."""
    def walk(node_id: int | None, depth: int) -> Column:
        node = tree.get(node_id) if node_id is not None else None
        if node is None or depth > len(tree):
            return F.lit(0.0)
        if node.feature is None or (node.left is None and node.right is None):
            return F.lit(float(node.leaf) if node.leaf is not None else 0.0)
        return F.when(_goes_left(node, by_name.get(node.feature)), walk(node.left, depth + 1)) \
                .otherwise(walk(node.right, depth + 1))
    return walk(0, 0)


def score_expression(ranker: Ranker) -> Column:
    """The model's score over aligned columns: the sum of every tree's leaf value, in tree order."""
    by_name = {f.name: f for f in ranker.features}
    total = F.lit(0.0)
    for tree_id in sorted(ranker.trees):
        total = total + tree_expression(ranker.trees[tree_id], by_name)
    return total


def tree_arrays(ranker: Ranker) -> dict:
    """The ranker as plain arrays over the nodes of all trees, ready to ship to Python workers.

    Each categorical split has a row of answers, one per level of its feature
    and a last one for missing or unknown values.  The last node is an empty
    leaf, for children that the model lacks.
    """
    import numpy as np
    position = {f.name: i for i, f in enumerate(ranker.features)}
    levels = [dict.fromkeys(f.levels) if f.categorical else {} for f in ranker.features]
    order = [(tree_id, node_id) for tree_id in sorted(ranker.trees) for node_id in sorted(ranker.trees[tree_id])]
    index = {key: i for i, key in enumerate(order)}
    for tree_id, node_id in order:
        node = ranker.trees[tree_id][node_id]
        if node.left_levels is not None and node.feature in position and ranker.features[position[node.feature]].categorical:
            levels[position[node.feature]].update(dict.fromkeys(node.left_levels))
    empty = len(order)
    out = {"feature": np.full(empty + 1, -1), "threshold": np.full(empty + 1, np.nan), "leaf": np.zeros(empty + 1),
           "is_leaf": np.ones(empty + 1, dtype=bool), "missing_left": np.zeros(empty + 1, dtype=bool),
           "left": np.full(empty + 1, empty), "right": np.full(empty + 1, empty), "answers_at": np.full(empty + 1, -1)}
    answers: list[bool] = []
    for i, (tree_id, node_id) in enumerate(order):
        node = ranker.trees[tree_id][node_id]
        if node.feature is None or (node.left is None and node.right is None):
            out["leaf"][i] = node.leaf if node.leaf is not None else 0.0
            continue
        f, missing = position.get(node.feature, -1), bool(node.missing_left)
        out["is_leaf"][i], out["feature"][i], out["missing_left"][i] = False, f, missing
        out["left"][i] = index.get((tree_id, node.left), empty)
        out["right"][i] = index.get((tree_id, node.right), empty)
        if f >= 0 and ranker.features[f].categorical:
            if node.left_levels is not None:
                chosen, known = set(node.left_levels), set(ranker.features[f].levels)
                out["answers_at"][i] = len(answers)
                answers += [level in chosen or (level not in known and missing) for level in levels[f]] + [missing]
        elif node.threshold is not None and node.left_levels is None:
            out["threshold"][i] = node.threshold
    return out | {"model_run": ranker.model_run, "columns": [f"f_{f.position}" for f in ranker.features],
                  "categorical": [f.categorical for f in ranker.features], "levels": [list(x) for x in levels],
                  "answers": np.array(answers + [False], dtype=bool),
                  "roots": [index.get((tree_id, 0), empty) for tree_id in sorted(ranker.trees)],
                  "deepest": max((len(tree) for tree in ranker.trees.values()), default=0)}


def batch_scorer(model: dict, keep: tuple = ()):
    """A mapInPandas function scoring Arrow batches with the model's arrays.

    Levels become numbers once per batch.  Each tree is then walked for all
    rows at once: a step down is a few array look-ups, however many nodes the
    rows stand at.  The function is self-contained so that it ships to Python
    workers by value.
    """
    def score(batches):
        import numpy as np
        import pandas as pd
        for frame in batches:
            out = frame[["race_id", "horse_id", "numPartant", *keep]].copy()
            out["model_run"] = model["model_run"]
            rows = len(frame)
            # One more column of missing values, for splits on features that the model does not list.
            numbers = np.full((rows, len(model["columns"]) + 1), np.nan)
            codes = np.zeros((rows, len(model["columns"]) + 1), dtype=np.int64)
            for f, column in enumerate(model["columns"]):
                if model["categorical"][f]:
                    found = pd.Index(model["levels"][f], dtype=object).get_indexer(frame[column].astype(object))
                    codes[:, f] = np.where(found < 0, len(model["levels"][f]), found)
                else:
                    numbers[:, f] = frame[column].to_numpy(dtype=np.float64, na_value=np.nan)
            total = np.zeros(rows)
            for root in model["roots"]:
                node = np.full(rows, root, dtype=np.int64)
                for _ in range(model["deepest"]):
                    at = np.flatnonzero(~model["is_leaf"][node])
                    if not len(at):
                        break
                    here = node[at]
                    f, limit, answers_at = model["feature"][here], model["threshold"][here], model["answers_at"][here]
                    x = numbers[at, f]
                    go_left = np.where(np.isnan(x) | np.isnan(limit), model["missing_left"][here], x <= limit)
                    go_left = np.where(answers_at >= 0, model["answers"][np.where(answers_at >= 0, answers_at + codes[at, f], -1)],
                                       go_left)
                    node[at] = np.where(go_left, model["left"][here], model["right"][here])
                total = total + model["leaf"][node]
            out["score"] = total
            yield out
    return score


def score_runners(features: DataFrame, ranker: Ranker, method: str = "arrow", keep: tuple = ()) -> DataFrame:
    """One score per feature row; rows score independently of each other and of partitioning.

    ``method="arrow"`` (default) walks the trees with NumPy over Arrow
    batches; the model's arrays travel once per task.  ``method="expression"``
    compiles the model into one Column; it needs no Python workers, but Spark
    spends seconds compiling the generated code and, past a few hundred nodes,
    exceeds the JVM's method size limit and falls back to slower paths.
    Columns named in ``keep`` pass through unchanged.
    """
    aligned = align_features(features, ranker, keep)
    if method == "expression":
        return aligned.select("race_id", "horse_id", "numPartant", *keep, F.lit(ranker.model_run).alias("model_run"),
                              score_expression(ranker).alias("score"))
    kept = "".join(f"{name} {features.schema[name].dataType.simpleString()}, " for name in keep)
    schema = f"race_id string, horse_id string, numPartant int, {kept}model_run string, score double"
    return aligned.mapInPandas(batch_scorer(tree_arrays(ranker), keep), schema)


def rank_predictions(scored: DataFrame, keep: tuple = ()) -> DataFrame:
    """Number each race's runners from 1 by score descending (NaN as NULL, NULLs last), then horse id."""
    score = F.when(F.isnan("score"), F.lit(None).cast("double")).otherwise(F.col("score"))
    ranked = scored.withColumn("pred_score", score)
    order = Window.partitionBy("model_run", "race_id").orderBy(F.col("pred_score").desc_nulls_last(),
                                                               F.col("horse_id").asc())
    return ranked.select("race_id", "horse_id", "numPartant", "pred_score", "model_run",
                         F.row_number().over(order).alias("rank_in_race"), *keep)


def prediction_hit_rate(ranked: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Per model and race day: races with a winner, top-1 hits and the top-3 overlap."""
    outcomes = fact_rows.select("race_id", "horse_id", "race_date", "is_winner", "is_top_3")
    joined = ranked.join(outcomes, ["race_id", "horse_id"], "inner")
    per_race = joined.groupBy("model_run", "race_date", "race_id").agg(
        F.max(F.col("is_winner").cast("int")).alias("has_winner"),
        F.max((F.col("is_winner") & (F.col("rank_in_race") == 1)).cast("int")).alias("top1_hit"),
        F.count_if((F.col("rank_in_race") <= 3) & F.col("is_top_3")).alias("top3_hits"))
    counted = per_race.where(F.col("has_winner") == 1)
    return counted.groupBy("model_run", "race_date").agg(
        F.count(F.lit(1)).alias("n_races"),
        F.sum("top1_hit").cast("long").alias("top1_hits"),
        F.avg(F.col("top3_hits") / 3.0).alias("top3_in_top3"))


PREDICTION_SCHEMA = ("race_id string, horse_id string, numPartant int, pred_score decimal(10,5), model_run string, "
                     "rank_in_race int")
PREDICTION_COLUMNS = ["race_id", "horse_id", "numPartant", "pred_score", "model_run", "rank_in_race"]


def stored_score(pred_score: Column) -> Column:
    """The stored score: rounded half away from zero to 5 places."""
    return F.round(pred_score.cast("decimal(38,18)"), 5).cast("decimal(10,5)")


def requested_predictions(run_requests: DataFrame, features: DataFrame, rankers: dict) -> DataFrame:
    """Every row that a valid predict request is about to store, with its ``request_id`` and time.

    Only days requested of a model are scored with it.
    """
    valid = predict_requests(run_requests)
    race_days = features.select("race_id", F.col("race_date").alias("day")).distinct()
    scored = None
    for model, ranker in rankers.items():
        days = valid.where(F.col("model_run") == model).select(F.col("day").alias("race_date")).distinct()
        part = score_runners(features.join(days, "race_date", "left_semi"), ranker)
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        raise ValueError("no model to score with")
    score = F.when(~F.isnan("score"), F.col("score"))
    return scored.join(race_days, "race_id").join(valid, ["model_run", "day"]).select(
        "request_id", "requested_at", "race_id", "horse_id", "numPartant", score.alias("score"),
        F.col("day").alias("prediction_date"), "model_run")


def predict_requests(run_requests: DataFrame) -> DataFrame:
    """Predict requests with a valid date."""
    days = run_requests.where(F.col("job") == "predict").select(
        "request_id", "requested_at", "model_run", parse_ddmmyyyy(F.col("date_input")).alias("day"))
    return days.where(F.col("day").isNotNull())


def latest_predictions(requested: DataFrame) -> DataFrame:
    """The prediction table after applying the rows of every request in request order.

    Applying keyed upserts one request after another equals, per (race,
    horse), taking the row of the last request (by requested_at, then
    request_id) with the first request's time as ``ingested_at`` and the
    last one's as ``updated_at``.  Computed that way it is one set-based job
    instead of one write per request.
    """
    latest = requested.groupBy("race_id", "horse_id").agg(
        F.max_by(F.struct("numPartant", "score", "prediction_date", "model_run"),
                 F.struct("requested_at", "request_id")).alias("last"),
        F.min("requested_at").alias("ingested_at"), F.max("requested_at").alias("updated_at"))
    return latest.select("race_id", "horse_id", "last.numPartant", stored_score(F.col("last.score")).alias("pred_score"),
                         "last.prediction_date", "last.model_run", "ingested_at", "updated_at")


# What a row of the prediction table must hold: columns never NULL, longest texts and the score's bound.
PREDICTION_NOT_NULL = ["race_id", "horse_id", "prediction_date", "model_run", "ingested_at"]
PREDICTION_LENGTHS = {"race_id": 50, "horse_id": 100, "model_run": 50}
PREDICTION_SCORE_BOUND = 100_000


def prediction_failures(run_requests: DataFrame, requested: DataFrame) -> DataFrame:
    """One row per valid predict request and rule, with the number of its rows that break the rule."""
    return rule_failures(predict_requests(run_requests).select("request_id"), requested)


def rule_failures(requests: DataFrame, requested: DataFrame) -> DataFrame:
    """One row per request (column request_id) and rule of the prediction table, with the rows that break the rule.

    Requests without rows break none.  A repeated (race, horse) counts once.
    """
    rows = requested.withColumn("ingested_at", F.col("requested_at"))
    rules = {("not_null", c): F.col(c).isNull() for c in PREDICTION_NOT_NULL}
    rules |= {("max_length", c): F.char_length(c) > n for c, n in PREDICTION_LENGTHS.items()}
    rules["range", "pred_score"] = F.abs(F.round("score", 5)) >= PREDICTION_SCORE_BOUND
    counts = rows.groupBy("request_id").agg(*[F.count_if(broken).alias(f"{check}_{column}")
                                              for (check, column), broken in rules.items()])
    pairs = rows.where("race_id is not null and horse_id is not null").groupBy("request_id", "race_id", "horse_id").count()
    repeated = pairs.groupBy("request_id").agg(F.count_if(F.col("count") > 1).alias("primary_key_race_id,horse_id"))
    every = [*rules, ("primary_key", "race_id,horse_id")]
    joined = (requests.join(counts, "request_id", "left")
              .join(repeated, "request_id", "left"))
    listed = F.explode(F.array(*[F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                                          F.coalesce(F.col(f"`{check}_{column}`"), F.lit(0)).cast("long").alias("failures"))
                                 for check, column in every]))
    return joined.select("request_id", listed.alias("rule")).select("request_id", "rule.*").withColumn(
        "passed", F.col("failures") == 0)
