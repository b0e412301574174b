"""Word pieces against the vocabulary's own library, text by text; the texts are made up."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import token_counts, word_pieces

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

ODD_TEXTS = [None, "", " \n\t", "It's  HERE now", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "é́ ́x", "ΑΣ Σ ΑΣΑ",
             "x" * 20_000, "日本語のテキスト 123 ½ İ", "word " * 5000, "a b\u0085c\x1cd\x0be", "don't 'S we'll", "﻿🙂🙂 👍🏽"]


def test_ids_and_decoded_texts_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(word_pieces, "KNOWN_WORDS", 50)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices("abcé'’ \n<|>1２.,ßÅ̊　", k=rng.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = token_counts.load_tokenizer(path)
    rows = (word_pieces.decode(word_pieces.encode(docs, path, block_bytes=300), path)
            .withColumn("hash", word_pieces.ids_hash(F.col("ids"))).collect())
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, texts[row["doc_id"]]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert row["hash"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_nulls_unknown_ids_and_empty_tables(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, 10_000_000, 320])], "row int, ids array<int>")
    piece = token_counts.load_tokenizer(path).id_to_token(320)
    assert {r["row"]: r["decoded"] for r in word_pieces.decode(rows, path).collect()} == {1: None, 2: "", 3: f"{piece} {piece}"}
    assert word_pieces.encode(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
