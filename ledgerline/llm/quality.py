"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features serves all grades; ordered
thresholds turn its score into the probability of each grade or a higher one
(the cumulative-link model).  Selection can use the expected grade or the
probability of the top grades.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import pieces

BUCKETS = 2048
RUNS = re.compile(r"(.)\1+")
SHAPE = {c: ("X" if chr(c).isupper() else "x" if chr(c).isalpha() else "9" if chr(c).isdigit() else chr(c)) for c in range(0x250)}


def bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % BUCKETS


class _Places(dict):
    """Buckets of a word and of its shape (``Word!!`` has the shape ``Xx!``), remembered while they are few."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) > 50_000:
            self.clear()
        self[word] = places = bucket(word.lower()), bucket("shape " + RUNS.sub(r"\1", word.translate(SHAPE))[:8])
        return places


PLACES = _Places()


def features(text: str | None) -> np.ndarray:
    """Share of each bucket among the words of a text: words, their shapes, and words that repeat the one before."""
    counts, total = np.zeros(BUCKETS), 0
    for piece in pieces(text or ""):
        words = piece.split()
        total += len(words)
        found = Counter(words)
        places = np.array([PLACES[w] for w in found], np.int64).reshape(-1, 2)
        times = np.fromiter(found.values(), np.float64, len(found))
        counts += np.bincount(places[:, 0], times, BUCKETS) + np.bincount(places[:, 1], times, BUCKETS)
        counts[bucket("again")] += sum(map(str.__eq__, words, words[1:]))
    return counts / max(total, 1)


class OrdinalModel:
    """Cumulative-link regression: P(grade > k) = 1 / (1 + exp(threshold k - weights . x))."""

    def __init__(self, x: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 300, rate: float = 0.05):
        self.grades = np.unique(grades)
        self.spread = x.std(0) + 1e-3 if len(x) else np.ones(BUCKETS)
        self.mean = x.mean(0) if len(x) else np.zeros(BUCKETS)
        x = self.scaled(x)
        above = (grades[:, None] > self.grades[None, :-1]).astype(np.float32)
        self.weights, self.thresholds = np.zeros(BUCKETS, np.float32), np.linspace(-1, 1, len(self.grades) + 1)[1:-1]
        moments = [np.zeros(BUCKETS + above.shape[1]) for _ in range(2)]
        for step in range(1, steps + 1 if above.size else 1):
            error = ((self.tails(x) - above) / len(x)).astype(np.float32)
            slope = np.concatenate([x.T @ error.sum(1) + penalty * self.weights, -error.sum(0)])
            moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
            move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:BUCKETS].astype(np.float32)
            self.thresholds = np.sort(self.thresholds - move[BUCKETS:])

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Features in standard deviations, held to five so that one word repeated all through a text cannot outvote the rest."""
        return np.clip((x - self.mean) / self.spread, -5, 5).astype(np.float32)

    def tails(self, x: np.ndarray) -> np.ndarray:
        """P(grade > k) for every grade k but the highest, from standardised features."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - (x @ self.weights)[:, None], -30, 30)))

    def predict(self, texts) -> pd.DataFrame:
        """``expected_grade`` and ``top_probability``; null where no rating was learned."""
        if not len(self.grades):
            return pd.DataFrame({"expected_grade": [None] * len(texts), "top_probability": None}, dtype="float64")
        texts = list(texts)
        tails = np.concatenate([
            self.tails(self.scaled(np.array([features(t) for t in texts[at : at + 256]]))) for at in range(0, len(texts), 256)
        ] or [np.empty((0, len(self.grades) - 1))])
        expected = self.grades[0] + tails @ np.diff(self.grades)
        return pd.DataFrame({"expected_grade": expected, "top_probability": tails[:, -1] if tails.shape[1] else 1.0})


def fit(docs: DataFrame, ratings: DataFrame, sample: int = 6000) -> OrdinalModel:
    """Model from ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade).

    The sample is bounded: ``sample`` rated documents in hash order.  Null
    grades are left out; of several ratings of a document the lowest counts,
    and of several texts under one doc_id the first in byte order.
    """
    chosen = (
        ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    @F.pandas_udf("struct<places:array<int>,shares:array<float>>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = [features(t) for t in texts]
        return pd.DataFrame({
            "places": [np.flatnonzero(r).astype(np.int32) for r in rows], "shares": [r[r > 0].astype(np.float32) for r in rows]
        })

    rated = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    rows = rated.select("doc_id", "grade", sparse("text").alias("x"))
    found = rows.toPandas().sort_values("doc_id")
    x = np.zeros((len(found), BUCKETS), np.float32)
    for i, row in enumerate(found["x"]):
        x[i, np.asarray(row["places"], int)] = row["shares"]
    return OrdinalModel(x, found["grade"].to_numpy(float))


def grade(text: Column, model: OrdinalModel, spark) -> Column:
    """Struct (expected_grade, top_probability) for a text column; null and empty texts are graded as having no features."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, top_probability double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return of(text)


def well_written(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose probability of the top grade is at least ``least``; all of them where nothing was rated."""
    score = grade(F.col("text"), fit(docs, ratings), docs.sparkSession)["top_probability"]
    rows = docs.select(F.struct("*").alias("row"), score.alias("top"))
    return rows.where(F.coalesce(F.col("top"), F.lit(1.0)) >= least).select("row.*")
