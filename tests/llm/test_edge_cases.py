"""Text operators on made-up texts that are easy to get wrong."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from paddock.llm import language, quality, surrogates, wordhash


def test_quality_ignores_the_neighbouring_document():
    vectors = np.zeros(((1 << quality.WORD_BITS) + 65536, quality.DIMENSIONS), np.float32)
    alone = quality.pool(wordhash.words(pa.array(["same"])), vectors)
    after = quality.pool(wordhash.words(pa.array(["the same", "same", "same same"])), vectors)
    assert alone[0, -1] == after[1, -1] == 0 and after[2, -1] == 0.5


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["½", "①", "Ⅷ", "12 !", "", None, "the"])], "doc_id long, text string")
    learned = language.learn_profiles(spark.createDataFrame([(1, "the cat and the dog", "en")], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(docs, learned).collect()}
    assert {found[i] for i in range(6)} == {("und", 0.0)} and found[6][0] == "en"


def test_many_short_addresses_stay_distinct(spark):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    docs = spark.createDataFrame([(i, f"Write to {letters[i % 36]}@{letters[i // 36]}.example") for i in range(1000)], "doc_id long, text string")
    found = [re.search(r"\S+@\S+", r["text"]).group() for r in surrogates.replace_personal_data(docs, "key").collect()]
    assert len(set(found)) == 1000


def test_kinds_of_personal_data(spark):
    # Made-up people and numbers.
    texts = ["Call 555-123-4567 or 030 1234567.", "Dr. Anna Berg at 2001:db8::8a2e:370:7334, to DE89 3704 0044 0532 0130 00",
             "Card 4952 9359 0025 3052 here", "At 1717221600000, book 9783161484100, order 4952935900253053 of std::add::fee",
             "Order 4952935900253053 for card 4952935900253052"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [found[i]["n_replaced"] for i in range(5)] == [2, 3, 1, 0, 1] and found[3]["text"] == texts[3]
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \d{3} \d{7}\.", found[0]["text"])
    assert re.fullmatch(r"Dr\. \w+ \w+ at [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}, to DE\d\d( \d{4}){4} \d\d", found[1]["text"])
    card = re.fullmatch(r"Card (4\d{3} \d{4} \d{4} \d{4}) here", found[2]["text"])[1]
    digits = [int(c) for c in card.replace(" ", "")]
    assert sum(digits[1::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[::2]) % 10
    assert found[4]["text"].startswith("Order 4952935900253053 for card 4") and not found[4]["text"].endswith("4952935900253052")
    for i in (0, 1, 2):
        assert not set(re.findall(r"[\d:]{6,}|Anna|Berg", texts[i])) & set(re.findall(r"[\d:]{6,}|\w+", found[i]["text"]))
