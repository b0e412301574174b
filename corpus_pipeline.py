"""A training corpus from raw documents: five stages, each stored before the next reads it.

Documents without a recognisable language go, then exact copies, then near
copies but for one of each group, then documents that hold benchmark items.  What
is left is encoded as vocabulary pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, exact_dedup, language, pieces, similarity
from paddock.llm.store import stored


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be determined."""
    profiles = language.learn_profiles(docs)
    return (language.identify(docs, profiles).where(F.col("lang_pred") != language.UNDETERMINED)
            .select(docs.columns))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each text."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    dropped = (similarity.similar_documents(docs).where("doc_id is not null and doc_id != component_id")
               .select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text as piece ids."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("language", with_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
