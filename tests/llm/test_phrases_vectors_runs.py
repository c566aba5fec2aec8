"""Phrase mining, nearest vectors and periodic runs on rows made up for the tests, against plain versions."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import forest, phrases, runs

# ---- periodic runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period <= len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def circling_text(rng, size):
    words = []
    while len(words) < size:
        if words and rng.random() < 0.4:
            first = rng.randrange(len(words))
            words += words[first : rng.randint(first + 1, len(words))] * rng.randint(1, 5)
        else:
            words.append(rng.choice("abcdefgh"[: rng.choice([1, 3, 8])]))
    return " \t\n"[rng.randrange(3)].join(words)


def test_runs_match_plain_version(spark):
    rng = random.Random(4)
    texts = [circling_text(rng, rng.choice([5, 30, 100])) for _ in range(150)]
    texts += [None, "", " \n", "one", "a " * 11, "a " * 12, "ab ba " * 3000, "é ü " * 6]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, runs string")
    for row in rows.select("id", runs.periodic_runs(F.col("text")).alias("found")).collect():
        words = (texts[row["id"]] or "").split()
        expected = plain_runs(words)
        assert [tuple(r) for r in row["found"]["runs"]] == expected
        repeated = {i for s, length, p in expected for i in range(s + p, s + length)}
        assert row["found"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_summary_names_the_longest_run(spark):
    rows = [(1, "x y " * 6 + "z " * 12), (2, "no run here"), (2, "no run here"), (None, None)]
    found = runs.summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:6] for r in found] == [(1, 2, 0, 12, 2, 6000), (2, 0, *[None] * 4), (2, 0, *[None] * 4), (None, 0, *[None] * 4)]
    assert runs.summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---- phrases


def plain_collocations(rows, least, top):
    lower, counts, out = str.maketrans(string.ascii_uppercase, string.ascii_lowercase), defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    for lang, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * frequent[p[i:j]]
        }
        ranked = []
        for p, a in frequent.items():
            cuts = [(2_000_000 * a // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        total = sum(n for p, n in times.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, ranges", [(1 << 21, 1 << 23), (500, 2000)])
def test_phrases_match_plain_version(spark, monkeypatch, shard, ranges):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "RANGE_CHARS", ranges)  # so that common words and pairs fill several ranges
    monkeypatch.setattr(phrases, "SAMPLED", 256)
    rng = random.Random(6)
    words = ["The", "of", "of", "rain", "Été", "straße", "x", "copper wire", "stone bridge arch", "a. b", "tab\tline", "end\r\n"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("fr", ""), ("fr", "one"), ("en", "the the " * 2000), *[("de", "very same text, twice")] * 9]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, text string, times int")
    found = phrases.collocations(docs, least=8, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 8, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


# ---- nearest vectors


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK", 200)  # so that leaves are shared out
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((30, 12))
    near = (centres[rng.integers(0, 30, 3000)] + 0.2 * rng.standard_normal((3000, 12))).astype("f4").tolist()
    rows = [(i, v, "own") for i, v in enumerate(near)] + [(i, near[7], "own") for i in range(3000, 3900)]
    odd = [None, [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [], [1.0] * 5]
    rows += [(4000 + 100 * i, v, "own") for i, v in enumerate(odd)] + [(None, near[0], "own"), rows[100]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = forest.nearest(vectors, F.col("vec_id") % 100 == 0, sample_size=1000, leaf_size=100).collect()
    ids, values = np.arange(3900), np.array([v for _, v, _ in rows[:3900]])
    by_query, hits = defaultdict(list), 0
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(by_query) == list(range(0, 3900, 100))
    for query, got in by_query.items():
        distance = np.sqrt(((values - values[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert [s for _, _, s in got] == [distance[i] for _, i, _ in got] == sorted(distance[i] for _, i, _ in got)
        hits += len({i for _, i, _ in got} & set(ids[np.lexsort((ids, distance))[:10]]))
    assert hits >= 0.9 * 390


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)]
    found = forest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 4)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == [3, 2, 1, 0]
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert forest.nearest(nothing, F.lit(True)).count() == 0
