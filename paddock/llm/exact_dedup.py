"""Exact deduplication that takes the largest groups of copies out before shuffling.

Texts are compared by the SHA-256 of their white-space-normalised form.  A
Misra-Gries summary of the digests, merged over all tasks, names every digest
that holds more than two in ``heavy_slots`` of the rows.  Those few are
counted exactly and broadcast, so their rows are decided where they are read;
all other digests are grouped by an ordinary shuffle, which no longer holds a
very large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.store import stored

HEAVY_SLOTS = 1024


def normalised(text: str):
    """Each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_counts(counts: pd.Series, slots: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``slots`` counters, each too low by the same bound."""
    if len(counts) <= slots:
        return counts
    counts = counts - counts.nlargest(slots + 1).iloc[-1]
    return counts[counts > 0]


def frequent_digests(digests: DataFrame, slots: int = HEAVY_SLOTS) -> DataFrame:
    """At most ``slots`` digests, among them each that holds over two in ``slots`` of the rows.

    A summary's counters are too low by at most one in ``slots`` of its rows, so
    such a digest keeps a sum that fewer than ``slots`` digests can reach.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = merge_counts(counts.add(batch["digest"].value_counts(), fill_value=0), slots)
        yield pd.DataFrame({"digest": counts.index.astype(object), "seen": counts.to_numpy("int64")})

    summaries = digests.select("digest").mapInPandas(summarise, "digest string, seen long")
    return (summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
            .orderBy(F.desc("seen"), "digest").limit(slots).select("digest"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 heavy_slots: int = HEAVY_SLOTS) -> DataFrame:
    """Decide for every row whether it stays: the row with the smallest id of each equal text.

    Returns ``(<id>, keep_id, group_size, kept, text_sha256)``, one row per input
    row.  A null text equals an empty one.  A null id loses to any other id; rows
    that repeat the winning id with the same text are all marked kept.  Other
    columns are not read.  An empty table gives an empty result.
    """
    digests = stored(docs.select(F.col(id_column).alias("id"),
                                 F.sha2(normalised(text_column), 256).alias("digest")), "digests")
    summary = F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    heavy = stored(digests.join(F.broadcast(frequent_digests(digests, heavy_slots)), "digest")
                   .groupBy("digest").agg(*summary), "heavy-digests")
    same = Window.partitionBy("digest")
    rest = (digests.join(F.broadcast(heavy), "digest", "left_anti")
            .withColumns({"keep_id": F.min("id").over(same), "group_size": F.count(F.lit(1)).over(same)}))
    decided = digests.join(F.broadcast(heavy), "digest").unionByName(rest)
    return decided.select(F.col("id").alias(id_column), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    dropped = exact_copies(docs, id_column, text_column).where(~F.col("kept")).select(
        F.col(id_column).alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text")).distinct()
    return docs.join(dropped, docs[id_column].eqNullSafe(dropped["_dropped_id"])
                     & (F.sha2(normalised(text_column), 256) == dropped["_dropped_text"]), "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each distinct text of ``documents``, and how many share it."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
