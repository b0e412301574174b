"""Encoding texts as the best-scoring sequence of a vocabulary's pieces, and back.

Spaces are written as ``▁`` and a text is cut into units, each the spaces before
a word and the word itself.  The distinct units of a block of documents form one
relational lattice: all their substrings up to the longest piece are joined to
the piece table by hash, and the matches, grouped by unit and end position, are
folded from left to right into the path with the highest score.  A character that
no piece covers becomes its UTF-8 bytes.  All units are folded together in numpy,
inside the tasks that read the documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import wordhash
from paddock.llm.store import in_small_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED_UNITS = 200_000  # encoded units that a task keeps for its next documents
REMEMBERED_PIECES = 4_000_000  # their pieces together
TOGETHER = 256  # places up to which all units are folded at once; the few longer ones go on alone
# No piece has a space after another character or holds a line break, so the best path never crosses a cut.
_UNIT = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")


def load_vocabulary(path: str) -> tuple[list[str], list[float], int]:
    """Pieces and scores by id, and the id of the first of the 256 byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], model.piece_to_id("<0x00>")


def units(text: str | None) -> list[str]:
    """The text's units in order: each word with the spaces before it, line breaks, and spaces that no word follows."""
    return _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


class Spans:
    """Hashes of any substring of some characters, from running sums."""

    def __init__(self, characters: np.ndarray):
        self.inverse = wordhash.powers(wordhash.BASE_INVERSE, len(characters) + 1)
        codes = wordhash.mix(characters.astype(np.uint64) + np.uint64(1))
        self.sums = np.append(np.uint64(0), np.cumsum(codes * wordhash.powers(wordhash.BASE, len(characters))))

    def hashes(self, size: int) -> np.ndarray:
        """Of the ``size`` characters from each place on."""
        count = max(0, len(self.sums) - size)
        return wordhash.mix((self.sums[size:] - self.sums[:count]) * self.inverse[:count] + np.uint64(size))


class PieceTable:
    """The vocabulary, ready to be joined to substrings."""

    def __init__(self, vocabulary: tuple[list[str], list[float], int]):
        names, scores, self.first_byte = vocabulary
        ids = [i for i, name in enumerate(names) if not self.first_byte <= i < self.first_byte + 256
               and not re.fullmatch("<.*>", name)]
        hashes = np.array([Spans(code_points([names[i]])).hashes(len(names[i]))[0] for i in ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int64)[order]
        self.scores = np.array([scores[i] for i in ids], float)[order]
        self.longest = max((len(names[i]) for i in ids), default=1)
        self.together = max(TOGETHER, self.longest)
        self.by_bytes = min(self.scores, default=0.0) - 10  # score of a character spelled in bytes
        self.seen = np.zeros(1 << 22, bool)  # rules out most substrings before the join
        self.seen[hashes >> np.uint64(42)] = True

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the substrings that are pieces, and the rows of those pieces."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        row = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        match = self.hashes[row] == hashes[maybe]
        return maybe[match], row[match]

    def fold_on(self, edges: list[tuple[np.ndarray, np.ndarray]], start: int, best: np.ndarray, came: np.ndarray) -> None:
        """Carry one long unit's best paths on from place ``together`` to its end, a stretch at a time."""
        for done in range(self.together, len(best) - 1, 4096):
            last, back = min(done + 4096, len(best) - 1), done - self.longest
            scores = [score[start + back:start + last].tolist() for score, _ in edges]
            totals, sizes = best[back:done + 1].tolist(), []
            for end in range(self.longest + 1, last - back + 1):
                top, chosen = -np.inf, 0
                for size, score in enumerate(scores, 1):
                    total = totals[end - size] + score[end - size]
                    if total > top:
                        top, chosen = total, size
                totals.append(top)
                sizes.append(chosen)
            best[done + 1:last + 1], came[done + 1:last + 1] = totals[self.longest + 1:], sizes

    def encode(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units one after the other, and where each unit's begin (with the end)."""
        characters = code_points(distinct)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        starts = np.cumsum(lengths) - lengths
        spans, edges = Spans(characters), []
        ends = np.repeat(starts + lengths, lengths)
        for size in range(1, self.longest + 1):
            place, row = self.join(spans.hashes(size))
            inside = place + size <= ends[place]
            score = np.full(len(characters), self.by_bytes if size == 1 else -np.inf)
            piece = np.full(len(characters), -1, np.int32)
            score[place[inside]], piece[place[inside]] = self.scores[row[inside]], self.ids[row[inside]]
            edges.append((score, piece))
        # best and size by end position; each unit has one place more than characters.
        base = starts + np.arange(len(distinct))
        best, came = np.full(len(characters) + len(distinct), -np.inf), np.zeros(len(characters) + len(distinct), np.int64)
        best[base] = 0
        order = np.argsort(-lengths, kind="stable")
        for end in range(1, min(self.together, int(lengths.max(initial=0))) + 1):
            order = order[:np.searchsorted(-lengths[order], -end, "right")]
            here, first = base[order] + end, starts[order] + end
            for size in range(1, min(end, self.longest) + 1):
                total = best[here - size] + edges[size - 1][0][first - size]
                better = total > best[here]
                best[here[better]], came[here[better]] = total[better], size
        for unit in np.flatnonzero(lengths > self.together).tolist():
            self.fold_on(edges, int(starts[unit]), best[base[unit]:base[unit] + lengths[unit] + 1],
                         came[base[unit]:base[unit] + lengths[unit] + 1])
        found, at, open_units = [], lengths.copy(), np.flatnonzero(lengths)
        while len(open_units):
            size = came[base[open_units] + at[open_units]]
            at[open_units] -= size
            found.append((starts[open_units] + at[open_units], size, open_units))
            open_units = open_units[at[open_units] > 0]
        place, size, unit = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        order = np.argsort(place)
        place, size, unit = place[order], size[order], unit[order]
        ids = np.stack([piece for _, piece in edges])[size - 1, place]
        uncovered = [chr(c).encode() for c in characters[place[ids < 0]].tolist()]
        width = np.ones(len(ids), np.int64)
        width[ids < 0] = [len(x) for x in uncovered]
        ids = np.repeat(ids, width)
        ids[ids < 0] = np.frombuffer(b"".join(uncovered), np.uint8).astype(np.int32) + self.first_byte
        return ids, np.append(0, np.cumsum(np.bincount(unit, width, len(distinct)).astype(np.int64)))


def speller(vocabulary: tuple[list[str], list[float], int]) -> Callable[[pa.Array], pa.Array]:
    """A function from lists of piece ids to the texts that they stand for."""
    names, _, first_byte = vocabulary
    spelled = [bytes([i - first_byte]) if first_byte <= i < first_byte + 256 else name.replace(SPACE, " ").encode()
               for i, name in enumerate(names)]
    letters, widths = np.frombuffer(b"".join(spelled), np.uint8), np.array([len(x) for x in spelled])
    begins = np.cumsum(widths) - widths

    def spell(pieces: pa.Array) -> pa.Array:
        ids = pieces.flatten().to_numpy()
        ends = np.cumsum(widths[ids])
        data = letters[np.arange(widths[ids].sum()) + np.repeat(begins[ids] - (ends - widths[ids]), widths[ids])].tobytes()
        rows = np.append(0, ends)[np.append(0, np.cumsum(pieces.value_lengths().fill_null(0).to_numpy()))].tolist()
        # The space before the first word is not part of the text.
        return pa.array([data[start + 1:end].decode("utf-8", "replace") if known else None for start, end, known in
                         zip(rows, rows[1:], pieces.is_valid().to_pylist())], pa.string())

    return spell


def encode(docs: DataFrame, vocabulary: tuple[list[str], list[float], int], id_column: str = "doc_id",
           text_column: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """``(<id>, pieces, exact)`` for every row: the whole text as piece ids, and whether they decode to it exactly.

    A null or empty text has no pieces.  Ids may be null or repeated; other
    columns are not read.
    """
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, spell = PieceTable(vocabulary), speller(vocabulary)
        number: dict[str, int] = {}
        for batch in batches:
            for block in wordhash.blocks(batch, "text", block_bytes):
                if not number or len(number) > REMEMBERED_UNITS or len(ids) > REMEMBERED_PIECES:
                    number, ids, first = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
                known = len(number)
                listed = [np.array([number.setdefault(unit, len(number)) for unit in units(text.as_py())], np.int64)
                          for text in block.column("text")]
                more, begins = table.encode(list(islice(number, known, None)))
                ids, first = np.append(ids, more), np.append(first, begins[1:] + len(ids))
                unit = np.concatenate(listed)
                counts = np.diff(first)[unit]
                ends = np.cumsum(counts)
                offsets = np.append(0, ends)[np.append(0, np.cumsum([len(x) for x in listed]))]
                pieces = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()),
                    pa.array(ids[np.arange(counts.sum()) + np.repeat(first[unit] - (ends - counts), counts)], pa.int32()))
                exact = pc.equal(spell(pieces), block.column("text").cast(pa.string()).fill_null(""))
                yield pa.RecordBatch.from_arrays([block.column("id"), pieces, exact], names=[id_column, "pieces", "exact"])

    rows = in_small_batches(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode_batches, f"`{id_column}` {kind}, pieces array<int>, exact boolean")


def decode(encoded: DataFrame, vocabulary: tuple[list[str], list[float], int], pieces_column: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that the piece ids stand for; null ids give null.

    It equals the encoded text unless that has the character ``▁``, which comes back as a space.
    """
    spell = speller(vocabulary)

    @F.arrow_udf("string")
    def spelled(pieces: pa.Array) -> pa.Array:
        return spell(pieces)

    return in_small_batches(encoded).withColumn("decoded", spelled(F.col(pieces_column)))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_pieces, pieces, exact)``: piece ids of every text, and whether they decode to it exactly."""
    return encode(docs, load_vocabulary(model_path)).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"),
                                                            "pieces", "exact")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` as piece ids; the model is looked up in the folder named by ``TOKENIZER_DIR``."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
