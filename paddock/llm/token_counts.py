"""Token counts without token ids.

The tokenizer never joins characters across white space, so the words between
white space are its units.  Each distinct word of an Arrow batch is tokenized
once; the counts are joined to the words of every document and summed.  No
document's ids are ever built, and no rows are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import wordhash
from paddock.llm.store import in_small_batches

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
_LOADED: dict[str, object] = {}


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` file, once per process, without padding or truncation."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _LOADED[path] = Tokenizer.from_file(path)
        _LOADED[path].no_padding()
        _LOADED[path].no_truncation()
    return _LOADED[path]


def pieces_per_word(found: wordhash.Words, tokenizer, chunk: int = 20_000) -> np.ndarray:
    """For each word, its number of tokens; every distinct word is tokenized once."""
    _, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
    counts = np.zeros(len(first), np.int64)
    for start in range(0, len(first), chunk):
        part = [found.data[found.starts[i]:found.ends[i]].tobytes().decode("utf-8", "replace")
                for i in first[start:start + chunk]]
        counts[start:start + chunk] = [len(x) for x in tokenizer.encode_batch(part, add_special_tokens=False)]
    return counts[place]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = CONTEXT_TOKENS, block_bytes: int = 1 << 24) -> DataFrame:
    """``(<id>, n_bytes, n_tokens, over_limit)`` for every row, over its whole text.

    Counts equal those of the library without begin, end or other added tokens.
    A null or empty text has 0 bytes and 0 tokens.  Ids may be null or repeated;
    other columns are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            for block in wordhash.blocks(batch, "text", block_bytes):
                found = wordhash.words(block.column("text"))
                sums = np.concatenate([[0], np.cumsum(pieces_per_word(found, tokenizer))])
                tokens = sums[found.first[1:]] - sums[found.first[:-1]]
                sizes = np.diff(wordhash.text_bytes(block.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                    names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    rows = in_small_batches(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text of ``documents``, and which texts exceed the context length.

    The tokenizer file is looked up in the folder named by ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
