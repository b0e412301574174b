"""Finding benchmark items inside documents.

A document can only hold an item if it shares most word shingles with it, so it is
enough to probe every few words; where a shingle is shared, the shingle's place in the item says where an item-sized window would
start.  Each such window is compared with the items whose shingle led to it, and
the weighted similarity of their shingles decides; no estimate of it comes before.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.store import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BROADCAST_ROWS = 1_000_000


def computed(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas inside ``use`` read it many times."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-case words between white space; none for null."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def shingles(listed: Column, size: int, stride: int = 1) -> Column:
    """A hash of every ``stride``-th run of ``size`` words; all words as one if there are fewer, none without words."""
    return computed(listed, lambda known: F.when(F.size(known) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(known) - (size - 1)), F.lit(stride)),
        lambda at: F.xxhash64(F.slice(known, at, size)))).otherwise(F.array().cast("array<bigint>")))


def weighted_similarity(one: Column, other: Column) -> Column:
    """Shared weight by total weight of two shingle lists, each shingle weighing its number of occurrences."""
    def count(listed: Column, item: Column) -> Column:
        return F.size(F.filter(listed, lambda x: x == item))

    shared = F.aggregate(F.array_distinct(one), F.lit(0),
                         lambda total, item: total + F.least(count(one, item), count(other, item)))
    return computed(shared, lambda known: known / (F.size(one) + F.size(other) - known))


def longest_stride(counts: list[int], similarity: float, most: int = 8) -> int:
    """How many places apart a document can be probed without missing an item of any of these shingle counts.

    A similar window of ``m`` shingles, fewer than the item's ``n`` at a document's
    end, has at most ``m - (n + m) * s / (1 + s)`` that the item lacks, so it is
    enough if more places of it than that are probed.
    """
    return max([1, *(stride for stride in range(1, most + 1)
                     if all(m // stride > m - (n + m) * similarity / (1 + similarity)
                            for n in counts for m in range(max(1, int(n * similarity)), n + 1)))])


def probes(listed: Column, size: int, stride: int) -> Column:
    """Every ``stride``-th run of ``size`` words: where it begins and its hash."""
    return F.transform(shingles(listed, size, stride),
                       lambda shingle, at: F.struct((at * stride).alias("at"), shingle.alias("shingle")))


def small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a table that has at most ``rows`` rows; leave a larger one to a shuffled join."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                       similarity: float = SIMILARITY) -> DataFrame:
    """``(<id>, <item>, similarity, start_word, n_words)``: every item that a document holds, once, at its best place.

    ``similarity`` is that of the item's ``shingle_words``-word shingles and those
    of an item-sized window of the document.  Null or empty texts and items, and
    rows without an id, match nothing.  Items with equal texts are all reported.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    listed = words(F.col("text"))
    items = (benchmark.select(F.col(item_column).alias("item"), words(F.col(item_text_column)).alias("item_words"))
             .where("size(item_words) > 0").distinct())
    # Items with equal words have one key, so their windows are looked up once.
    items = stored(items.select("item", F.size("item_words").alias("item_size"), F.xxhash64("item_words").alias("item_key"),
                                shingles(F.col("item_words"), shingle_words).alias("item_shingles")), "items")

    places = items.select("item_key", "item_size", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    # An item shorter than a shingle has one of its own length, so documents are probed with that length, too.
    counts: dict[int, list[int]] = {}
    for size, count in items.select(F.least("item_size", F.lit(shingle_words)), F.size("item_shingles")).distinct().collect():
        counts.setdefault(size, []).append(count)
    strides = {size: longest_stride(known, similarity) for size, known in counts.items()} or {shingle_words: 1}
    seen = rows.select("id", F.inline(computed(listed, lambda known: F.concat(
        *(probes(known, size, stride) for size, stride in strides.items())))))
    starts = stored(seen.join(small(places), "shingle")
                    .select("id", F.greatest(F.lit(0), F.col("at") - F.col("offset")).alias("start"),
                            "item_size", "item_key")
                    .distinct(), "starts")

    place = F.struct("start", "item_size", "item_key")
    windows = (rows.join(starts.groupBy("id").agg(F.collect_list(place).alias("starts")), "id")
               .select("id", listed.alias("words"), "starts")
               .select("id", "words", F.explode("starts").alias("place"))
               .select("id", "place.*", F.slice("words", F.col("place.start") + 1, F.col("place.item_size")).alias("window")))
    similar = computed(shingles(F.col("window"), shingle_words),
                       lambda known: weighted_similarity(F.col("item_shingles"), known))
    scored = stored(windows.join(small(items.drop("item_size")), "item_key")
                    .select("id", "item", "start", F.size("window").alias("n_words"), similar.alias("similarity")), "windows")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words"))
    return (scored.where(F.col("similarity") >= similarity).groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.similarity",
                    (-F.col("best.before")).alias("start_word"), "best.n_words"))


def without_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    found = benchmark_passages(docs, benchmark, id_column, **options).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of ``benchmark`` that a text of ``documents`` contains, and where."""
    return benchmark_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
