"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language, most
frequent first.  A document's own most frequent n-grams are compared with each
profile by the out-of-place distance: how far each n-gram's rank is from its
rank in the profile, and the full profile length if it is missing there.  The
nearest profile names the language.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.store import in_small_batches

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """Lower-case words of letters, each between single spaces; empty without a letter."""
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if words else ""


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of ``text``, as integers in ascending order, and their counts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    pairs = (points[:-1] << 21) | points[1:]
    return np.unique(np.concatenate([points, pairs, (pairs[:-1] << 21) | points[2:]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in rank order; the smaller n-gram wins a tie."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   language_column: str = "lang", sample_per_language: int = SAMPLE_PER_LANGUAGE,
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """One profile per language, from at most ``sample_per_language`` of its labelled rows.

    The sample is spread by a hash of the id, so it is the same in every run.
    Rows without a language or text teach nothing.
    """
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    rows = labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                           F.col(text_column).alias("text")).where("language is not null and text is not null")
    sample = (rows.select("id", "language").distinct().withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_per_language).select("id", "language"))

    def profile(sampled: pd.DataFrame) -> pd.DataFrame:
        total = pd.Series(dtype="int64")
        for start in range(0, len(sampled), 50):
            found, counts = ngrams("".join(map(letters, sampled["text"].iloc[start:start + 50])))
            total = total.add(pd.Series(counts, index=found), fill_value=0)
        top = most_frequent(total.index.to_numpy("int64"), total.to_numpy(), size)
        return pd.DataFrame({"language": sampled["language"].iloc[0], "place": range(len(top)), "gram": top})

    learned = (rows.join(F.broadcast(sample), ["id", "language"]).groupBy("language")
               .applyInPandas(profile, "language string, place int, gram long").toPandas())
    return {language: part.sort_values("place")["gram"].to_numpy("int64")
            for language, part in learned.groupby("language") if len(part)}


class Profiles:
    """All profiles in one table: for each n-gram its rank in every language."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, np.int64)
        for column, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), column] = np.arange(len(profiles[language]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its share of all languages' similarities."""
        words = letters(text)
        if not words or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        top = most_frequent(*ngrams(words), self.size)
        at = np.searchsorted(self.grams, top)
        at[at < len(self.grams)] = np.where(self.grams[at[at < len(self.grams)]] == top[at < len(self.grams)],
                                            at[at < len(self.grams)], len(self.grams))
        ranks = self.ranks[at]
        out_of_place = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        similarity = 1 - out_of_place / (len(top) * self.size)
        best = int(np.argmin(out_of_place))
        return self.languages[best], float(similarity[best] / similarity.sum()) if similarity.sum() else 0.0


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from the whole text.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when no profile was learned.  Equal distances go to the language first
    in the alphabet.  Columns of those two names in ``docs`` are replaced.
    """
    known = Profiles(profiles, size)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.nearest(text) for text in texts], columns=["lang_pred", "score"])

    return (in_small_batches(docs).withColumn("_language", nearest(F.col(text_column)))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of all ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (identify(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
