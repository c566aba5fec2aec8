"""A toxicity classifier that does not hold the mention of a group against a text.

Logistic regression on the words and word beginnings of a text.  For every
training text that names a group, a copy names another group in its place; a
penalty on the difference between the two scores keeps identity terms from
carrying weight of their own.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import pieces

WORD = re.compile(r"\w+")
#: Terms that can stand in for one another, one group a line.
IDENTITY_TERMS = [
    line.split()
    for line in """women men girls boys
    woman man girl boy
    muslim christian jewish hindu buddhist atheist
    muslims christians jews hindus buddhists atheists
    black white asian latino arab
    gay straight lesbian bisexual transgender heterosexual
    immigrants refugees foreigners locals
    disabled deaf blind autistic
    frauen männer
    muslime christen juden
    femmes hommes
    musulmans chrétiens juifs
    mujeres hombres
    musulmanes cristianos judíos""".splitlines()
]
SWAPPED = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def terms(words: set[str]) -> set[str]:
    """Words, and word beginnings of four and five letters marked with a dash, for inflected and compound forms."""
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def words_of(text: str | None) -> set[str]:
    return {w for piece in pieces(text or "") for w in WORD.findall(piece.lower())}


class ToxicityModel:
    """Weights of terms and a bias."""

    def __init__(self, vocabulary: list[str], rows: list[tuple[list[int], list[int] | None, int]],
                 fairness: float = 10.0, penalty: float = 2e-5, steps: int = 800, rate: float = 0.05):
        x, swapped, labels = np.zeros((len(rows), len(vocabulary)), np.float32), [], np.array([r[2] for r in rows], float)
        for i, (own, other, _) in enumerate(rows):
            x[i, own] = 1
            if other is not None:
                change = np.zeros(len(vocabulary), np.float32)
                change[own] += 1
                change[other] -= 1
                swapped.append(change)
        apart = np.array(swapped).reshape(-1, len(vocabulary))
        balance = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
        weights = np.zeros(len(vocabulary) + 1, np.float32)
        moments = [np.zeros(len(weights)) for _ in range(2)]
        for step in range(1, steps + 1 if len(rows) else 1):
            error = ((_logistic(x @ weights[:-1] + weights[-1]) - labels) * balance).astype(np.float32)
            slope = np.append(x.T @ error + penalty * weights[:-1], error.sum())
            if len(apart):
                slope[:-1] += 2 * fairness * apart.T @ (apart @ weights[:-1]) / len(apart)
            moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
            move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            weights -= move.astype(np.float32)
        self.bias, self.weights = float(weights[-1]), dict(zip(vocabulary, weights[:-1].tolist()))

    def score(self, text: str | None) -> float:
        """Probability of the label toxic."""
        found = terms(words_of(text)) & self.weights.keys()
        return float(_logistic(self.bias + sum(map(self.weights.__getitem__, sorted(found)))))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000, vocabulary: int = 1000) -> ToxicityModel:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The sample is bounded: ``sample`` documents of each label in hash order.
    The vocabulary holds the terms whose share of documents differs most, in
    standard errors, between the labels; identity terms are always part of it.
    Null labels are left out; of several labels of a document the highest counts,
    and of several texts under one doc_id the first in byte order.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).union(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    @F.pandas_udf("struct<own:array<string>,swapped:array<string>>")
    def described(texts: pd.Series) -> pd.DataFrame:
        words = [words_of(t) for t in texts]
        return pd.DataFrame({
            "own": [sorted(terms(w)) for w in words],
            "swapped": [sorted(terms({SWAPPED.get(x, x) for x in w})) if w & SWAPPED.keys() else None for w in words],
        }, dtype=object)

    labelled = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    sampled = labelled.select("doc_id", "toxic", described("text").alias("terms")).persist()
    totals = {r["toxic"]: r["count"] for r in sampled.groupBy("toxic").count().collect()}
    toxic, clean = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    held = F.sum("toxic") / toxic, F.sum(1 - F.col("toxic")) / clean
    both = F.count("*") / (toxic + clean)
    spread = F.sqrt(both * (1 - both) * (1 / toxic + 1 / clean) + 1e-9)
    telling = (
        sampled.select("toxic", F.explode("terms.own").alias("term")).groupBy("term")
        .agg(((held[0] - held[1]) / spread).alias("z")).where("abs(z) > 4")
        .orderBy(F.desc(F.abs("z")), "term").limit(vocabulary).collect()
    )
    words = [r["term"] for r in telling]
    words += sorted(terms(set(SWAPPED)) - set(words))
    place = {word: i for i, word in enumerate(words)}

    @F.pandas_udf("array<int>")
    def places(found: pd.Series) -> pd.Series:
        return pd.Series([None if f is None else [place[t] for t in f if t in place] for f in found], dtype=object)

    rows = (
        sampled.orderBy("doc_id")
        .select("toxic", places("terms.own").alias("own"), places("terms.swapped").alias("other")).collect()
    )
    sampled.unpersist()
    return ToxicityModel(words, [(r["own"], r["other"], r["toxic"]) for r in rows])


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without telling words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return of(text)
