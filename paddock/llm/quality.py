"""Text quality scores from random-indexing word vectors.

Every word, and every two-byte word ending, gets a vector: the sum of fixed
random vectors of the words found near it.  Mean vectors over a document, and
how often it repeats a word at once, feed a network with one hidden layer; a
temperature fitted on rows kept aside calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import wordhash
from paddock.llm.language import held_out
from paddock.llm.store import in_small_batches

SAMPLE_ROWS = 4000
WORD_BITS = 15
DIMENSIONS = 32
GOOD_SCORE = 0.7


def units(found: wordhash.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word its row among the word vectors and, after those, its ending's row."""
    last = found.data[found.ends - 1].astype(np.int64)
    before = np.where(found.ends - found.starts > 1, found.data[found.ends - 2], 0).astype(np.int64)
    return (found.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), (1 << WORD_BITS) + before * 256 + last


def learn_vectors(blocks: Iterator[wordhash.Words], reach: int = 2, seed: int = 11) -> np.ndarray:
    """Random indexing: each unit's vector sums the random vectors of words up to ``reach`` away."""
    random = np.random.default_rng(seed)
    signs = random.choice(np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.float32), (1 << WORD_BITS, DIMENSIONS))
    rows = (1 << WORD_BITS) + 65536
    vectors = np.zeros((rows, DIMENSIONS), np.float32)
    for found in blocks:
        (word, ending), owner = units(found), found.owner
        for step in range(1, reach + 1):
            near = owner[:-step] == owner[step:]
            for here, there in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                for unit in (word, ending):
                    at, context = unit[here][near], signs[word[there][near]]
                    for dimension in range(DIMENSIONS):
                        vectors[:, dimension] += np.bincount(at, context[:, dimension], rows)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(lengths, 1e-6)


def pool(found: wordhash.Words, vectors: np.ndarray) -> np.ndarray:
    """One row per document: mean word vector, mean ending vector, share of repeated words."""
    pooled = np.zeros((len(found.counts), 2 * DIMENSIONS + 1), np.float32)
    full = np.flatnonzero(found.counts)
    if len(full):
        starts, counts = found.first[:-1][full], found.counts[full][:, None]
        for part, unit in enumerate(units(found)):
            pooled[full, part * DIMENSIONS:(part + 1) * DIMENSIONS] = \
                np.add.reduceat(vectors[unit], starts, axis=0) / counts
        same_text = found.owner[1:] == found.owner[:-1]
        again = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & same_text).astype(np.float32)
        pooled[full, -1] = np.add.reduceat(again, starts) / counts[:, 0]
    return pooled


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        hidden = np.maximum((pooled - self.centre) / self.scale @ inner + inner_bias, 0)
        return (hidden @ outer + outer_bias)[:, 0]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(pooled) / self.temperature)


def train_network(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 400, rate: float = 0.01,
                  decay: float = 1e-3, seed: int = 5) -> list[np.ndarray]:
    """Fit both layers by Adam on the log loss of all rows at once."""
    random = np.random.default_rng(seed)
    layers = [random.normal(0, (2 / inputs.shape[1]) ** 0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)]
    means, squares = [[np.zeros_like(x) for x in layers] for _ in range(2)]
    for step in range(1, steps + 1):
        middle = np.maximum(inputs @ layers[0] + layers[1], 0)
        error = (sigmoid(middle @ layers[2] + layers[3]) - labels[:, None]) / len(labels)
        back = error @ layers[2].T * (middle > 0)
        slopes = [inputs.T @ back + decay * layers[0], back.sum(0), middle.T @ error + decay * layers[2], error.sum(0)]
        for layer, slope, mean, square in zip(layers, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            layer -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits with the smallest log loss."""
    choices = np.geomspace(0.25, 8, 41)
    losses = [np.mean(np.logaddexp(0, np.where(labels == 1, -logits, logits) / t)) for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit(texts: pd.Series, labels: np.ndarray) -> QualityModel:
    """Learn vectors and network from labelled texts; every fifth text only calibrates."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], names=["text"])

    def blocks() -> Iterator[wordhash.Words]:
        return (wordhash.words(block.column("text")) for block in wordhash.blocks(batch, "text", 1 << 20))

    vectors = learn_vectors(blocks())
    pooled = np.concatenate([pool(found, vectors) for found in blocks()]).astype(float)
    aside = np.arange(len(labels)) % 5 == 0
    learn = ~aside if (~aside).any() else aside
    centre, scale = pooled[learn].mean(0), pooled[learn].std(0) + 1e-3
    model = QualityModel(vectors, centre, scale, train_network((pooled[learn] - centre) / scale, labels[learn]))
    model.temperature = fit_temperature(model.logits(pooled[aside]), labels[aside])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled rows, spread by a hash of the id; None without any label."""
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("id is not null and label is not null")
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "label"]).sample(frac=1, random_state=3))
    return fit(rows["text"], rows["label"].to_numpy(float)) if len(rows) else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text", good_score: float = GOOD_SCORE) -> DataFrame:
    """``(<id>, score, predicted)`` for every row, from its whole text.

    Null and empty texts get the score of a text without words; without a model
    every score is 0.5.  Ids may be null or repeated; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in wordhash.blocks(batch, "text"):
                known = shared.value
                scores = known.score(pool(wordhash.words(block.column("text")), known.vectors)) if known \
                    else np.full(block.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(scores.astype(float)), pa.array((scores >= good_score).astype("int32"))],
                    names=[id_column, "score", "predicted"])

    rows = in_small_batches(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return rows.mapInArrow(score, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every text of ``documents``, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
