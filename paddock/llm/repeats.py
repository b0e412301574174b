"""Removal of word passages that an earlier document already has.

A passage is a window of consecutive words.  Comparing every window of a large
collection would shuffle one row per word, so windows are compared level by
level, each about twice as long as the one before.  At a level, every full
window is represented by the smallest hash among the shorter windows inside it;
neighbouring windows mostly share it, and equal windows always do.  Hashes seen
in one place only rule their windows out, and the survivors go on to the next
length, until none survive or the full length is reached.  There each remaining
window is traced to the smallest document id that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import wordhash
from paddock.llm.store import in_small_batches

WINDOW_WORDS = 13
FIRST_LENGTH = 6
FILTER_BITS = 26


def level_lengths(window: int, first: int = FIRST_LENGTH) -> list[int]:
    """Lengths from about ``first`` words on, each half of the next, up to ``window``."""
    lengths = [window]
    while (lengths[0] + 1) // 2 >= first:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def representatives(hashes: np.ndarray, window: int, length: int) -> np.ndarray:
    """For each window, the smallest hash of the ``length``-word windows inside it."""
    inner = wordhash.window_hashes(hashes, length)
    count = max(0, len(hashes) - window + 1)
    smallest = inner[:count].copy()
    for step in range(1, window - length + 1):
        np.minimum(smallest, inner[step:step + count], out=smallest)
    return smallest


def survivors(found: wordhash.Words, window: int, filters: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Which windows lie in one document and were seen in two places at every level so far."""
    alive = wordhash.window_fits(found, window)
    for length, bits in filters:
        place = representatives(found.hashes, window, length) >> np.uint64(64 - int(len(bits) * 64).bit_length() + 1)
        alive &= (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return alive


def repeated_bits(hashes: DataFrame, filter_bits: int) -> np.ndarray | None:
    """A bit map of the hashes that occur more than once; None if none does."""
    return bit_map(hashes.groupBy("hash").count().where("count > 1"), filter_bits)


def bit_map(hashes: DataFrame, filter_bits: int) -> np.ndarray | None:
    """A map with one bit set for the first ``filter_bits`` bits of each hash; None without hashes.

    Its size is fixed by ``filter_bits``.  A crowded map rules out fewer windows
    but never one in ``hashes``.
    """
    segment = min(19, filter_bits)  # bits that one task sets and sends in one piece

    def set_bits(repeated: pa.Table) -> pa.Table:
        place = repeated.column("place").to_numpy()
        flags = np.zeros(1 << segment, np.uint8)
        flags[place & ((1 << segment) - 1)] = 1
        return pa.table({"segment": [int(place[0] >> segment)], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    place = F.shiftrightunsigned("hash", 64 - filter_bits)
    found = (hashes.select(place.alias("place")).distinct()
             .groupBy(F.shiftright("place", segment)).applyInArrow(set_bits, "segment long, bits binary").collect())
    if not found:
        return None
    bits = np.zeros(1 << (filter_bits - 6), np.uint64)
    size = 1 << (segment - 6)
    for row in found:
        bits[row["segment"] * size:(row["segment"] + 1) * size] = np.frombuffer(row["bits"], np.uint64)
    return bits


def runs(flags: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of set flags over which the arrays in ``same`` stay equal."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for values in same:
        cut |= values[at[1:]] != values[at[:-1]]
    first = np.append(True, cut)
    return at[first], np.diff(np.append(np.flatnonzero(first), len(at)))


def find_repeats(docs: DataFrame, window: int, first_length: int, filter_bits: int) -> DataFrame:
    """Runs of windows, as (id, start word, count), that a document with a smaller id has too.

    ``docs`` has columns id and text.
    """
    spark = docs.sparkSession
    levels: list[tuple[int, object]] = []
    known = in_small_batches(docs.where("id is not null"))

    def hashes_at(length: int):
        shared = list(levels)

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = [(size, bits.value) for size, bits in shared]
            for batch in batches:
                for block in wordhash.blocks(batch, "text"):
                    found = wordhash.words(block.column("text"))
                    alive = survivors(found, window, filters)
                    smallest, owner = representatives(found.hashes, window, length), found.owner
                    first, _ = runs(alive, smallest, owner)
                    yield pa.RecordBatch.from_arrays([pa.array(smallest[first].view(np.int64))], names=["hash"])
        return emit

    for length in level_lengths(window, first_length)[:-1]:
        bits = repeated_bits(known.mapInArrow(hashes_at(length), "hash long"), filter_bits)
        if bits is None:
            return spark.createDataFrame([], "id long, start int, count int")
        levels.append((length, spark.sparkContext.broadcast(bits)))

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [(size, bits.value) for size, bits in levels]
        for batch in batches:
            parts = []
            for block in wordhash.blocks(batch, "text"):
                found = wordhash.words(block.column("text"))
                at = np.flatnonzero(survivors(found, window, filters))
                owner = found.owner[at]
                parts.append((wordhash.window_hashes(found.hashes, window)[at],
                              block.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[owner],
                              at - found.first[owner]))
            hashes, ids, starts = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
            # Within the batch, only the smallest id of each window still has to be compared
            # with other batches; the rest is settled and needs no common key.
            _, place = np.unique(hashes, return_inverse=True)
            smallest = np.full(place.max() + 1 if len(place) else 0, np.iinfo(np.int64).max)
            np.minimum.at(smallest, place, ids)
            settled = ids > smallest[place]
            order = np.append(True, (np.diff(starts) != 1) | (np.diff(ids) != 0)) if len(ids) else settled
            group = np.cumsum(order)
            for flags, same, done in ((settled, (group,), True), (~settled, (group, hashes), False)):
                first, count = runs(flags, *same)
                key = wordhash.mix(ids[first].view(np.uint64) + starts[first].astype(np.uint64)) if done else hashes[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[first]), pa.array(starts[first].astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(np.full(len(first), done))],
                    names=["key", "id", "start", "count", "settled"])

    windows = known.mapInArrow(full_windows, "key long, id long, start int, count int, settled boolean")
    earliest = F.first("id").over(Window.partitionBy("key", "settled").orderBy("id"))
    return (windows.withColumn("earliest", earliest).where("settled or id > earliest")
            .select("id", "start", "count"))


def joined_words(found: wordhash.Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    owner = found.owner[keep]
    starts, sizes = found.starts[keep], (found.ends - found.starts)[keep]
    inner = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
    lengths = sizes + inner
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    data = found.data[np.minimum(source, max(len(found.data) - 1, 0))] if len(source) else np.zeros(0, np.uint8)
    data[ends[inner] - 1] = 32
    sums = np.append(0, ends)
    offsets = sums[np.append(0, np.cumsum(np.bincount(owner, minlength=len(found.counts))))]
    return pa.LargeStringArray.from_buffers(len(found.counts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW_WORDS, first_length: int = FIRST_LENGTH,
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(<id>, text, n_words, n_removed)``: every document without the passages of earlier ones.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller id; all windows are judged on the input.  The words
    left are joined by one space.  A null text has no words.  Ids are integers.
    A row without an id is neither earlier nor later than others: it is kept whole
    and removes nothing.  Rows that repeat an id count as one document; what is
    removed from one is removed from all.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gone = (find_repeats(rows, window, first_length, filter_bits).groupBy("id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in wordhash.blocks(batch, "text"):
                found = wordhash.words(block.column("text"))
                starts, counts = block.column("starts"), block.column("counts")
                row = np.repeat(np.arange(len(block)), starts.value_lengths().fill_null(0).to_numpy())
                begin = starts.flatten().to_numpy().astype(np.int64)
                end = begin + counts.flatten().to_numpy() + window - 1
                total = found.counts[row]
                change = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(change, found.first[row] + np.minimum(begin, total), 1)
                np.add.at(change, found.first[row] + np.minimum(end, total), -1)
                keep = np.cumsum(change)[:-1] == 0
                left = np.bincount(found.owner[keep], minlength=len(block))
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), joined_words(found, keep), pa.array(found.counts.astype(np.int64)),
                     pa.array((found.counts - left).astype(np.int64))], names=["id", "text", "n_words", "n_removed"])

    return (rows.join(gone, "id", "left").mapInArrow(remove, "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text of ``documents`` earlier texts already have, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
