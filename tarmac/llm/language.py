"""Language of texts by naive Bayes over hashed character n-grams.

Each text is a bag of runs of two and three characters, hashed into buckets.
Training counts buckets per language with Spark; the log-probability matrix that
follows has a fixed number of buckets per language and is broadcast.  A text's
score is the sum of the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Multipliers of the characters of an n-gram.
_MIX = [np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]
#: Characters hashed at a time.
_BLOCK = 1 << 18
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits of any kind, such as ``²``, are none."""
    return any(map(str.isalpha, text or ""))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of two and three characters, in lower case, a block at a time."""
    for k in range(0, len(text), _BLOCK):
        codes = np.frombuffer(f" {text[max(0, k - 2) : k + _BLOCK].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        two = codes[:-1] * _MIX[0] + codes[1:] * _MIX[1]
        three = two[:-1] + codes[2:] * _MIX[2]
        for hashed in (two, three):
            yield (hashed ^ (hashed >> np.uint32(15))) * _MIX[0] >> np.uint32(18)


class LanguageModel:
    """Languages and the log-probability of each bucket in each of them."""

    def __init__(self, languages: list[str], counts: np.ndarray, docs: np.ndarray):
        smooth = counts + 0.5
        self.languages = languages
        self.table = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)  # a row for each bucket
        self.prior = np.log(docs / docs.sum())

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        score = self.prior.copy()
        for buckets in ngram_buckets(text):
            score += self.table[buckets].sum(axis=0, dtype=np.float64)
        odds = np.exp(score - score.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(docs: DataFrame) -> LanguageModel:
    """A model of the labelled rows of ``docs``; rows without ``lang`` or letters teach nothing."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if has_letter(text):
                    own = seen.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    own[BUCKETS] += 1  # documents
                    for buckets in ngram_buckets(text):
                        own[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in seen.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": own[at]})

    counted = docs.where("lang is not null").select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    total = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # languages times buckets at most
    languages = sorted(total["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[total["bucket"], [languages.index(x) for x in total["lang"]]] = total["n"]
    return LanguageModel(languages, table[:BUCKETS], table[BUCKETS])


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Whether a row is kept from training, to judge the model by: a fifth of all ids."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Language of every document, by a model of those that are not held out."""
    model = train(docs.where(~held_out()))
    return predicted(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language: those without a letter go.

    A null ``lang`` becomes the language predicted from the text; labels stay as they are.
    Where no row is labelled, no language can be told and all rows stay.
    """
    model = train(docs.where(~held_out()))
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(t)[0] for t in texts])

    # as a deterministic function it would run once for the filter and again for the column
    told = docs.select(F.struct(*docs.columns).alias("row"), language.asNondeterministic()("text").alias("told")).where(F.col("told") != UNKNOWN)
    return told.select(*[(F.coalesce("row.lang", "told") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])
