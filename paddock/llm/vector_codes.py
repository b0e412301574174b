"""Short codes for vectors: each part of a vector is replaced by its nearest entry in a codebook.

The codebooks are learned by k-means, and every pass finds the nearest entry of
every part exactly.  Parts that lie close together are grouped in balls, built
once by the anchors hierarchy: anchors take over the points that are nearer to
them, close anchors are joined upwards from the middle, and each anchor's points
are divided in the same way downwards.  A ball keeps its centre, radius, number of
points and their sum.  A pass walks down the balls with a list of the entries that
may still be nearest to some point inside; once one entry is left it owns the whole
ball, whose stored sum is then added without looking at the points.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.store import in_small_batches, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
BLOCK_VECTORS = 4096  # vectors whose balls are built together
LEAF_POINTS = 64  # a ball with at most so many points is not divided further
BALLS = ("parent", "radius", "first", "count", "centre", "total")


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays; exact for whole numbers."""
    return (points * points).sum(1)[:, None] - 2 * points @ others.T + (others * others).sum(1)


def _lengths(differences: np.ndarray) -> np.ndarray:
    """The squared length of every row."""
    return np.einsum("ij,ij->i", differences, differences)


def anchors(points: np.ndarray) -> np.ndarray:
    """For each point, the number of its anchor; there are about as many anchors as points per anchor.

    Each new anchor is the point farthest from its own one, and takes over every
    point that is nearer to it.  Points nearer to their anchor than half of the way
    to the new one cannot change and are not looked at.
    """
    owner = np.zeros(len(points), np.int64)
    count = math.isqrt(len(points) - 1) + 1
    chosen = np.empty((count, points.shape[1]))
    chosen[0] = points[0]
    away = _lengths(points - points[0])
    for new in range(1, count):
        farthest = int(away.argmax())
        if away[farthest] == 0:
            break
        chosen[new] = points[farthest]
        gaps = _lengths(chosen[:new] - chosen[new])
        near = np.flatnonzero(4 * away > gaps[owner])
        distance = _lengths(points[near] - chosen[new])
        nearer = distance < away[near]
        taken = near[nearer]
        away[taken], owner[taken] = distance[nearer], new
    return owner


def _joined(centres: np.ndarray, radii: np.ndarray, counts: np.ndarray) -> list[tuple[int, int]]:
    """Join balls two by two, the pair with the smallest common ball first; joined pairs are numbered on."""
    size = 2 * len(centres) - 1
    centre, radius, count = np.zeros((size, centres.shape[1])), np.zeros(size), np.zeros(size)
    centre[:len(centres)], radius[:len(centres)], count[:len(centres)] = centres, radii, counts

    def common(ball: int, others: np.ndarray) -> np.ndarray:
        apart, share = np.sqrt(_lengths(centre[others] - centre[ball])), count[others] / (count[others] + count[ball])
        return np.maximum(share * apart + radius[ball], (1 - share) * apart + radius[others])

    cost = np.full((size, size), np.inf)
    for ball in range(1, len(centres)):
        cost[ball, :ball] = common(ball, np.arange(ball))
    pairs, alive = [], np.arange(size) < len(centres)
    for new in range(len(centres), size):
        a, b = divmod(int(cost[:new, :new].argmin()), new)
        pairs.append((a, b))
        count[new] = count[a] + count[b]
        centre[new] = (count[a] * centre[a] + count[b] * centre[b]) / count[new]
        radius[new] = cost[a, b]
        cost[[a, b]], cost[:, [a, b]], alive[[a, b]] = np.inf, np.inf, False
        rest = np.flatnonzero(alive[:new])
        cost[new, rest] = common(new, rest)
        alive[new] = True
    return pairs


def hierarchy(points: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """An order of the points in which every ball is a run of neighbours, and the balls, parents before children."""
    order, balls = np.arange(len(points)), []

    def divide(first: int, count: int, parent: int) -> None:
        inside = points[order[first:first + count]].astype(float)
        balls.append((parent, first, count))
        here = len(balls) - 1
        owner = anchors(inside) if count > LEAF_POINTS else np.zeros(count, np.int64)
        sizes = np.bincount(owner)
        if len(sizes) == 1:
            return
        sums = np.stack([np.bincount(owner, column) for column in inside.T], 1)
        centres = sums / sizes[:, None]
        radii = np.zeros(len(sizes))
        np.maximum.at(radii, owner, np.sqrt(_lengths(inside - centres[owner])))
        pairs = _joined(centres, radii, sizes)
        # Walk down the joined pairs; each anchor's points are moved next to those of its neighbours in the tree.
        members, start = np.split(order[first:first + count][np.argsort(owner, kind="stable")], np.cumsum(sizes)[:-1]), first
        total = list(sizes) + [0] * len(pairs)
        for i, (a, b) in enumerate(pairs):
            total[len(sizes) + i] = total[a] + total[b]
        todo = [(ball, here) for ball in reversed(pairs[-1])]
        while todo:
            ball, above = todo.pop()
            if ball < len(sizes):
                order[start:start + sizes[ball]] = members[ball]
                divide(start, int(sizes[ball]), above)
                start += int(sizes[ball])
            else:
                balls.append((above, start, total[ball]))
                todo += [(child, len(balls) - 1) for child in reversed(pairs[ball - len(sizes)])]

    divide(0, len(points), -1)
    parent, first, count = np.array(balls, np.int64).T
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], 0)])
    total = sums[first + count] - sums[first]
    centre = total / count[:, None]
    radius = np.zeros(len(balls))
    for ball in range(len(balls)):
        inside = points[order[first[ball]:first[ball] + count[ball]]]
        radius[ball] = math.sqrt(_lengths(inside - centre[ball]).max())
    return order, {"parent": parent, "radius": radius, "first": first, "count": count, "centre": centre, "total": total}


def candidates(balls: dict[str, np.ndarray], entries: np.ndarray) -> np.ndarray:
    """For each ball, which entries may be nearest to a point in it; a ball inherits its parent's list and shortens it.

    An entry is ruled out where the ball lies wholly nearer to the entry nearest to
    the centre.  Equal distances rule out nothing, except that of two equal entries
    only the first counts.
    """
    distance = _distances(balls["centre"], entries.astype(float))
    nearest = distance.argmin(1)
    apart = np.sqrt(np.maximum(_distances(entries.astype(float), entries.astype(float)), 0))[nearest]
    lead = distance - distance[np.arange(len(nearest)), nearest][:, None]
    # The slack covers the rounding of distances.
    slack = 1e-9 * (distance.max(initial=1) + 1)
    open_entries = lead <= 2 * balls["radius"][:, None] * apart + slack
    unique = np.zeros(len(entries), bool)
    unique[np.unique(entries, axis=0, return_index=True)[1]] = True
    open_entries &= unique
    for ball in np.flatnonzero(balls["parent"] >= 0):
        open_entries[ball] &= open_entries[balls["parent"][ball]]
    return open_entries


def nearest_entries(points: np.ndarray, balls: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each ball that one entry owns whole (else -1), and the nearest entry of each point.

    ``points`` are in the order of the hierarchy.  Points in owned balls take the
    owner; all others are compared with the entries left on their smallest ball's list.
    """
    left = candidates(balls, entries)
    owner = np.where(left.sum(1) == 1, left.argmax(1), -1)
    smallest = np.zeros(len(points), np.int64)
    for ball, (first, count) in enumerate(zip(balls["first"].tolist(), balls["count"].tolist())):
        smallest[first:first + count] = ball
    nearest = owner[smallest]
    open_points = np.flatnonzero(nearest < 0)
    distance = _distances(points[open_points], entries)
    distance[~left[smallest[open_points]]] = np.iinfo(np.int64).max
    nearest[open_points] = distance.argmin(1)
    return owner, nearest


def entry_sums(points: np.ndarray, balls: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the number and the sum of the points nearest to it; owned balls give theirs as stored."""
    owner, nearest = nearest_entries(points, balls, entries)
    above = balls["parent"]
    top = np.flatnonzero((owner >= 0) & ((above < 0) | (owner[above] < 0)))
    single = np.ones(len(points), bool)
    for ball in top:
        single[balls["first"][ball]:balls["first"][ball] + balls["count"][ball]] = False
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    np.add.at(counts, owner[top], balls["count"][top])
    np.add.at(sums, owner[top], balls["total"][top])
    np.add.at(counts, nearest[single], 1)
    np.add.at(sums, nearest[single], points[single])
    return counts, sums


def _lists(values: np.ndarray) -> pa.Array:
    """An array of rows as one list value."""
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.reshape(-1)))


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``(id, label, whole)``: usable vectors, each component as the whole number below ``scale`` times its value."""
    value = F.col(f"`{vector_column}`")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(value.isNotNull() & finite & (F.size(value) > 0)).select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("whole"))


def build_balls(whole: DataFrame, parts: int) -> DataFrame:
    """One row per block of vectors: their ids and labels, and for every part the points in the order of its balls."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                rows = block.column("whole").flatten().to_numpy().reshape(block.num_rows, parts, -1)
                built = [hierarchy(rows[:, part]) for part in range(parts)]
                ends = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": pa.ListArray.from_arrays(ends, block.column("id")),
                    "label": pa.ListArray.from_arrays(ends, block.column("label")),
                    "place": _lists(np.stack([order for order, _ in built])),
                    "points": _lists(np.stack([rows[order, part] for part, (order, _) in enumerate(built)])),
                    "balls": _lists(np.array([len(balls["parent"]) for _, balls in built])),
                    **{name: _lists(np.concatenate([balls[name] for _, balls in built])) for name in BALLS}})

    kinds = {field.name: field.dataType.simpleString() for field in whole.schema}
    lists = ", ".join(f"{name} array<{'double' if name in ('radius', 'centre') else 'long'}>" for name in BALLS)
    return in_small_batches(whole).mapInArrow(
        build, f"id array<{kinds['id']}>, label array<{kinds['label']}>, place array<long>, points array<long>, "
               f"balls array<long>, {lists}")


def block_parts(batch: pa.RecordBatch, row: int, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """For every part of a stored block: where its points lie in the block, the points and the balls."""
    value = {name: batch.column(name)[row].values.to_numpy() for name in ("place", "points", "balls", *BALLS)}
    place, points = value["place"].reshape(parts, -1), value["points"].reshape(parts, len(value["place"]) // parts, -1)
    ends = np.cumsum(value["balls"])
    for name in ("centre", "total"):
        value[name] = value[name].reshape(ends[-1], -1)
    for part in range(parts):
        here = slice(ends[part] - value["balls"][part], ends[part])
        yield place[part], points[part], {name: value[name][here] for name in BALLS}


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Every task adds up its balls first, so what is shuffled and collected depends
    on the size of the codebooks only.
    """
    parts, size, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, (_, points, balls) in enumerate(block_parts(batch, row, parts)):
                    more, added = entry_sums(points, balls, codebooks[part])
                    counts[part] += more
                    sums[part] += added
        part, entry = np.nonzero(counts)
        for place in range(width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(np.full(len(part), place)), pa.array(counts[part, entry]),
                 pa.array(sums[part, entry, place])], names=["part", "entry", "place", "n", "total"])

    added = in_small_batches(blocks).mapInArrow(add, "part long, entry long, place long, n long, total long")
    following = codebooks.copy()
    for row in added.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        following[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return following


def first_codebooks(whole: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the ``entries`` vectors with the smallest ids; fewer vectors give fewer entries."""
    first = whole.orderBy("id").limit(entries).select("whole").collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    return np.array([row["whole"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``(id, label, code, error)``: the nearest entry of every part, and the squared distances to them added up."""
    parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = batch.column("id")[row].values, batch.column("label")[row].values
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, (place, points, balls) in enumerate(block_parts(batch, row, parts)):
                    _, nearest = nearest_entries(points, balls, codebooks[part])
                    codes[place, part] = nearest
                    error[place] += _lengths(points - codebooks[part][nearest])
                text = codes.tobytes().hex()
                code = pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)])
                yield pa.RecordBatch.from_arrays([ids, labels, code, pa.array(error)], names=["id", "label", "code", "error"])

    kinds = [blocks.schema[name].dataType.elementType.simpleString() for name in ("id", "label")]
    return in_small_batches(blocks).mapInArrow(assign, f"id {kinds[0]}, label {kinds[1]}, code string, error long")


def codebook_hash(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(<id>, code, error, label_error)`` for every usable vector, and the codebooks.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance
    between the vector (in steps of 1/``scale``) and its code, and ``label_error``
    the errors of all vectors with the same label added up; null labels are equal.
    Null or empty vectors and those with a null or non-finite component give no row.
    All vectors must have the same length, a multiple of ``parts``.  Of equally near entries the first counts.  Vectors may repeat; ids should be
    unique, since equal ids leave open which vectors the codebooks start from.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column, label_column, scale), "whole-vectors")
    codebooks = first_codebooks(whole, parts, entries)
    if not codebooks.size:
        return whole.select(F.col("id").alias(id_column), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error")), codebooks
    blocks = stored(build_balls(whole, parts), "balls")
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)
    coded = stored(encode(blocks, codebooks), "codes")
    sums = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same_label"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error"), codebooks


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, with the hash of the codebooks that they refer to."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return codes.withColumn("codebooks_sha256", F.lit(codebook_hash(codebooks)))
