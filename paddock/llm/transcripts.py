"""Repairing conversations: turns that are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns, or nothing.  Each turn can be kept, given another role or
deleted, and turns can be inserted; every edit has a whole-number cost.  The
edits of a conversation are the arcs of a lattice whose nodes are "so many turns
read, and who spoke last", and the cheapest repair is a shortest path through it.
The path is found by auction: every node has a price, a path grows along the arc
that the prices allow and shrinks where a price is too low, which raises it.  The
final prices are distances, so exactly the arcs that lose nothing belong to
cheapest repairs; following the first letter among them gives the repair whose
letters sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.store import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 0, 1, 2, 5, 5

# Who spoke last: nobody, the system, a user or an assistant; a conversation may end with the first or the last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {NOBODY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
MAY_END = (NOBODY, ASSISTANT)
ROLE_NAMES = {"u": "user", "a": "assistant"}
ORDERLY = {"su", "ua", "au"}

# A turn's sign is its role's initial, in capitals if the turn is cut off; these stand for turns that no role or no edit fits.
OTHER_ROLE, UNUSABLE = "o", "-"


def arcs(signs: str, node: int) -> list[tuple[str, int, int]]:
    """The edits open at a node as (letter, cost, next node), in the order of their letters."""
    place, speaker = divmod(node, 4)
    inserted = ("I", INSERT_COST, 4 * place + SPEAKER[NEXT[speaker]])
    if place == len(signs):
        return [inserted]
    found = [("D", DELETE_COST, node + 4), inserted]
    if signs[place] != UNUSABLE:
        role, extra = signs[place].lower(), CUT_OFF_COST if signs[place].isupper() else 0
        if role == NEXT[speaker] or (role == "s" and speaker == NOBODY):
            found.append(("K", KEEP_COST + extra, 4 * place + 4 + SPEAKER[role]))
        found.append(("R", REROLE_COST + extra, 4 * place + 4 + SPEAKER[NEXT[speaker]]))
    return found


def auction_prices(signs: str) -> list[int]:
    """The cost of the cheapest way from every node to a sound end.

    Paths start from the last turn backwards, so each soon meets a node whose
    price is final, and the work grows with the number of turns.
    """
    prices = [0] * (4 * len(signs) + 4)
    final = bytearray(len(prices))
    for speaker in MAY_END:
        final[4 * len(signs) + speaker] = 1
    for origin in reversed(range(len(prices))):
        path = [origin]
        while not final[path[-1]]:
            cost, target = min((cost + prices[target], target) for _, cost, target in arcs(signs, path[-1]))
            if prices[path[-1]] == cost:
                path.append(target)
            else:
                prices[path[-1]] = cost
                if len(path) > 1:
                    path.pop()
        for node in path:
            final[node] = 1
    return prices


def cheapest_edits(signs: str) -> tuple[int, str]:
    """The least cost of a repair, and the edits' letters; of equally cheap repairs the one that sorts first."""
    prices, node, letters = auction_prices(signs), NOBODY, []
    while node // 4 < len(signs) or node % 4 not in MAY_END:
        letter, node = next((letter, target) for letter, cost, target in arcs(signs, node)
                            if prices[node] == cost + prices[target])
        letters.append(letter)
    return prices[NOBODY], "".join(letters)


def repaired_roles(roles: list[str], audit: str) -> Iterator[tuple[int | None, str]]:
    """The turns left by the edits: the position of the original turn (None if inserted) and the role."""
    speaker, place = NOBODY, 0
    for letter in audit:
        if letter in "KR":
            role = roles[place] if letter == "K" else ROLE_NAMES[NEXT[speaker]]
            yield place, role
        elif letter == "I":
            role = ROLE_NAMES[NEXT[speaker]]
            yield None, role
        if letter != "D":
            speaker = SPEAKER[role[0]]
        if letter != "I":
            place += 1


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn without its text: a key of the text, and the turn's first fault."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    keyed = turns.select("conversation", "turn", "role", F.sha2("text", 256).alias("text_key"), last.alias("last"))
    said = Window.partitionBy("conversation", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(F.col("last") == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.col("last").isin(*SENTENCE_ENDS), "truncated"))
    return keyed.withColumn("nth", F.row_number().over(said)).withColumn("fault", fault).drop("last", "nth")


def _plain_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    filled = [F.coalesce(F.col(f"`{name}`"), F.lit(" ")).alias(alias) for name, alias in ((role, "role"), (text, "text"))]
    return turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"), *filled)


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """The rows of each conversation, from batches in which they lie together; the id is the first column."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and row[0] != current:
                yield current, rows
                rows = []
            current = row[0]
            rows.append(row[1:])
    if rows:
        yield current, rows


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation with its counts and edits, and one per repaired turn with its place."""
    schema, out = None, []
    names = ["conversation", "place", "new_role", "role", "text_key", "gaps", "blank", "duplicate", "truncated", "illegal",
             "cost", "audit"]

    def ready() -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*out), schema)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def remembered() -> Iterator[pa.RecordBatch]:
        nonlocal schema
        for batch in batches:
            schema = schema or [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string(),
                                *[pa.int64()] * 6, pa.string()]
            yield batch

    for conversation, rows in _by_conversation(remembered()):
        turns, roles, keys, faults = zip(*rows)
        initials = [role[:1] if role[:1] in SPEAKER else OTHER_ROLE for role in roles]
        signs = "".join(UNUSABLE if fault in ("blank", "duplicate") else initial.upper() if fault else initial
                        for initial, fault in zip(initials, faults))
        cost, audit = cheapest_edits(signs)
        known = {turn for turn in turns if turn is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:]))
        out.append((conversation, None, None, None, None, gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
                    illegal, cost, audit))
        for place, (origin, role) in enumerate(repaired_roles(roles, audit)):
            old = (None, None) if origin is None else (roles[origin], keys[origin])
            out.append((conversation, place, role, *old, *[None] * 7))
            if len(out) >= 10_000:
                yield ready()
                out.clear()
    if out:
        yield ready()


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation and the repaired turns.

    The first table has one row per conversation: ``gaps`` (turn numbers left out
    between the first and the last), how many turns are ``blank``, ``duplicate``
    (same role and text as an earlier turn) or ``truncated`` (not ending in
    ``.!?``), each turn counted for its first fault only, ``illegal`` neighbours,
    the ``cost`` of the repair and its ``audit``: the first letters of the edits
    keep, rerole, delete and insert in order.  The second has
    ``(<conversation>, place, role, text)`` for every turn after the repair.

    Turns are taken by their number, nulls first, then by role and a hash of the
    text.  Null roles and texts count as one space, an empty text as blank; a turn
    without a known role can only be deleted or given one.  Rows without a
    conversation id form one conversation.  Other columns are not read.  A task
    holds the roles and marks of one conversation at a time, never its texts.
    """
    plain = _plain_turns(turns, conversation_column, turn_column, role_column, text_column)
    in_order = (_marked(plain).repartition("conversation")
                .sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text_key"))
    kind = plain.schema["conversation"].dataType.simpleString()
    solved = stored(in_order.select("conversation", "turn", "role", "text_key", "fault").mapInArrow(
        _solve, f"conversation {kind}, place long, new_role string, role string, text_key string, gaps long, blank long, "
                "duplicate long, truncated long, illegal long, cost long, audit string"), "transcripts")
    report = solved.where("place is null").select(
        F.col("conversation").alias(conversation_column), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    # A kept turn is the first with its role and text, so these three columns name its text.
    texts = plain.groupBy("conversation", "role", F.sha2("text", 256).alias("text_key")).agg(F.any_value("text").alias("text"))
    kept = solved.where("place is not null").alias("k")
    same = (F.col("k.conversation").eqNullSafe(F.col("t.conversation")) & (F.col("k.role") == F.col("t.role"))
            & (F.col("k.text_key") == F.col("t.text_key")))
    repaired = kept.join(texts.alias("t"), same, "left").select(
        F.col("k.conversation").alias(conversation_column), "place", F.col("new_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        ids, sums = [], []
        for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is not None and conversation == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                current, digest = conversation, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(sums, pa.string())],
                                         names=["id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([digest.hexdigest()])],
                                         names=["id", "sha256"])


def transcript_hashes(repaired: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """``(<conversation>, sha256)``: the SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    ``repaired`` is the second table of ``repair_conversations``.  Turns pass
    through the hash one after the other, so long conversations take no memory.
    """
    rows = (repaired.select(F.col(f"`{conversation_column}`").alias("id"), "place", "role", "text")
            .repartition("id").sortWithinPartitions("id", "place").select("id", "role", "text"))
    hashed = rows.mapInArrow(_digest, f"id {rows.schema['id'].dataType.simpleString()}, sha256 string")
    return hashed.select(F.col("id").alias(conversation_column), "sha256")
