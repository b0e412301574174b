"""Texts as the ids of a byte-pair vocabulary, and back.

The vocabulary never joins characters across white space, so a text's ids are
those of its words one after the other.  Every task keeps a table of the different
words it has met: each is encoded once, by the vocabulary's own library, and its
ids are joined back to every place where the word stands.  Decoding joins ids to
the vocabulary's pieces in the same way.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.llm import wordhash
from paddock.llm.store import in_small_batches
from paddock.llm.token_counts import TOKENIZER_FILE, load_tokenizer

KNOWN_WORDS = 500_000  # words that a task keeps before it starts a new table


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)]


class WordTable:
    """Different words and their ids."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The table's row of each word; new words are encoded and added."""
        if len(self.rows) > KNOWN_WORDS:
            self.__init__(self.tokenizer)
        new = [word for word in words if word not in self.rows]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        encoded = [found.ids for found in self.tokenizer.encode_batch(new, add_special_tokens=False)]
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in encoded)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null text has none."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        places = split.flatten().dictionary_encode()
        row = self.find(places.dictionary.to_pylist())[places.indices.to_numpy()]
        counts = self.ends[row + 1] - self.ends[row]
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(split.value_lengths().to_numpy()))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gathered(self.ids, self.ends[row], counts)))


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
           block_bytes: int = 1 << 22) -> DataFrame:
    """``(<id>, ids)`` for every row: the whole text in ids, as the library gives them without added tokens.

    The file must be one of a vocabulary that drops white space.  A null or empty
    text has no ids.  Ids of rows may be null or repeated; other columns are not read.
    """
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(load_tokenizer(tokenizer_path))
        for batch in batches:
            for block in wordhash.blocks(batch, "text", block_bytes):
                yield pa.RecordBatch.from_arrays([block.column("id"), table.encode(block.column("text"))], names=[id_column, "ids"])

    rows = in_small_batches(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")))
    return rows.mapInArrow(encode_batches, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the pieces of each row's ids joined by single spaces; null ids give null, unknown ids no piece."""
    @F.arrow_udf("string")
    def spelled(ids: pa.Array) -> pa.Array:
        pieces = _pieces(tokenizer_path)
        places = ids.flatten()
        known = pc.less(places, len(pieces))
        if not pc.all(known).as_py():
            places = pc.if_else(known, places, None)
        named = pa.ListArray.from_arrays(_offsets(ids), pieces.take(places))
        joined = pc.binary_join(named, " ") if not named.flatten().null_count else pa.array(
            [" ".join(x for x in row if x is not None) for row in named.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), joined, None)

    return in_small_batches(encoded).withColumn("decoded", spelled(F.col(ids_column)))


def _offsets(lists: pa.Array) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())), pa.int32())


_PIECES: dict[str, pa.Array] = {}


def _pieces(tokenizer_path: str) -> pa.Array:
    """The vocabulary's pieces by id, once per process; ids without a piece are null."""
    if tokenizer_path not in _PIECES:
        tokenizer = load_tokenizer(tokenizer_path)
        size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
        _PIECES[tokenizer_path] = pa.array([tokenizer.id_to_token(i) for i in range(size)], pa.string())
    return _PIECES[tokenizer_path]


@F.arrow_udf(StringType())
def ids_hash(ids: pa.Array) -> pa.Array:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    data, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), _offsets(ids).to_pylist()
    return pa.array([hashlib.sha256(data[4 * start:4 * end]).hexdigest() for start, end in zip(ends, ends[1:])])


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids each text of ``documents`` has, and hashes of the ids and of what they decode to.

    The vocabulary is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_hash("ids").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
