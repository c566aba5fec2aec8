"""Phrases whose words belong together, from counts held in weighted automata.

Each task reads its texts in shards.  The sorted sequences of up to four words
that start at the words of a shard become an acyclic automaton: a path spells a
sequence, its last arc weighs as often as it occurs, and sequences that begin
alike share their arcs.  A phrase therefore weighs as much as all paths that
begin with it, and these lie side by side in the order of their words.

That order is cut into ranges that hold about equally much of the corpus, and
each shard sends one automaton per range.  The automata of a range are united
and their weights summed from the leaves up, so a common word or pair costs no
task more than others: if its paths fill several ranges, its sums do too, and
they are added last.  The two parts of a phrase are then looked up in the
united counts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import stored

LONGEST = 4
#: Words of a shard, and characters of text whose sequences share a range.
SHARD_WORDS, RANGE_CHARS = 1 << 21, 1 << 23
#: Bits that place a word in the order of sequences.
BITS = 15
#: Characters of text for each sequence that helps to place the ranges.
SAMPLED = 1 << 16
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"." * len(BREAKS) + b" " + bytes(range(97, 123)))
STATES = "lang string, range int, words binary, arcs array<binary>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, with ``b"."`` where a piece ends."""
    return (text or "").encode().translate(PLAIN).replace(b".", b" . ").split()


def place(word: bytes) -> int:
    """The place of a word in the order of sequences; 0 is the end of a sequence."""
    return 1 + zlib.crc32(word) % ((1 << BITS) - 1)


def _sequence_places(places: np.ndarray) -> np.ndarray:
    """Places of whole sequences, given those of their words in columns."""
    return places.astype(np.int64) @ (1 << BITS * np.arange(LONGEST - 1, -1, -1))


def _packed(values: np.ndarray) -> bytes:
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, chr(data[0]), offset=1).astype(np.int64)


def automaton(paths: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """Arcs of the automaton that accepts sorted, distinct ``paths``: labels and out-degrees by depth, then weights.

    A path opens a new state where it first departs from the path before it.
    """
    arcs, new, above = [], np.zeros(len(paths), bool), None
    new[0] = True
    for depth in range(LONGEST):
        new[1:] |= paths[1:, depth] != paths[:-1, depth]
        opened = np.flatnonzero(new)
        if above is not None:
            arcs.append(_packed(np.diff(np.searchsorted(opened, np.append(above, len(paths))))))
        arcs.append(_packed(paths[opened, depth]))
        above = opened
    return [*arcs, _packed(weights)]


def paths_of(arcs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The paths and weights of an automaton."""
    parts = [_unpacked(a) for a in arcs]
    columns = [parts[0]]
    for degrees, labels in zip(parts[1:-1:2], parts[2:-1:2]):
        columns = [np.repeat(column, degrees) for column in columns] + [labels]
    return np.stack(columns, axis=1), parts[-1]


def shard_sequences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences that start at each word, and how often; ``ids`` has 0 after each piece."""
    ids = np.append(ids, [0, 0])
    size = int(ids.max()) + 1
    pairs, pair = np.unique(np.where(ids[:-1] > 0, ids[:-1] * size + ids[1:], 0), return_inverse=True)
    after = np.where(ids[1:-1] > 0, np.append(pair[2:], 0), 0)
    both, times = np.unique((pair[:-1] * len(pairs) + after)[ids[:-2] > 0], return_counts=True)
    first, second = pairs[both // len(pairs)], pairs[both % len(pairs)]
    return np.stack([first // size, first % size, second // size, second % size], axis=1), times


def _shards(ends: np.ndarray):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in held:
                    held[lang] = (defaultdict(count(1).__next__, {b".": 0}), [])
                ids, texts = held[lang]
                words = words_of(text)
                texts += [np.fromiter(map(ids.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
                size += len(words)
                if size >= SHARD_WORDS:
                    yield from _automata(held, ends)
                    held, size = {}, 0
        yield from _automata(held, ends)

    return read


def _automata(held: dict, ends: np.ndarray) -> Iterator[pd.DataFrame]:
    """One automaton for each language and range of a shard."""
    for lang, (ids, texts) in held.items():
        words = np.array(list(ids), dtype=object)
        places = np.array([0] + [place(w) for w in words[1:]])
        # Numbered in the order of their places, words sort like their sequences.
        order = np.argsort(places, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        paths, weights = shard_sequences(rank[np.concatenate(texts)])
        words, places = words[order], places[order]
        part = np.searchsorted(ends, _sequence_places(places[paths]), side="right")
        by_part = np.argsort(part, kind="stable")
        paths, weights, part = paths[by_part], weights[by_part], part[by_part]
        rows = []
        for number in np.unique(part):
            low, high = np.searchsorted(part, [number, number + 1])
            used, labels = np.unique(np.append(paths[low:high].ravel(), 0), return_inverse=True)
            arcs = automaton(labels[:-1].reshape(-1, LONGEST), weights[low:high])
            rows.append((lang, int(number), b" ".join(words[used[1:]]), arcs))
        yield pd.DataFrame(rows, columns=["lang", "range", "words", "arcs"])


def _united(ends: np.ndarray, least: int):
    def unite(key: tuple, automata: pd.DataFrame) -> pd.DataFrame:
        """Phrases of a range that occur ``least`` times, or that reach into other ranges, and the empty phrase for all."""
        lang, number = key
        ids = defaultdict(count(1).__next__)
        paths, weights = [], []
        for words, arcs in zip(automata["words"], automata["arcs"]):
            labels = np.array([0] + [ids[w] for w in words.split(b" ")])
            some, times = paths_of(arcs)
            paths.append(labels[some])
            weights.append(times)
        paths, weights, size = np.concatenate(paths), np.concatenate(weights), len(ids) + 1
        first, head = np.unique(paths[:, 0] * size + paths[:, 1], return_inverse=True)
        second, tail = np.unique(paths[:, 2] * size + paths[:, 3], return_inverse=True)
        both = head * len(second) + tail
        order = np.argsort(both, kind="stable")
        new = np.flatnonzero(np.diff(both[order], prepend=-1))
        paths, weights = paths[order[new]], np.add.reduceat(weights[order], new)
        words = [b"", *ids]
        places = np.array([0] + [place(w) for w in words[1:]])
        phrases, sums = [""], [int(weights.sum())]
        opened = np.zeros(len(paths), bool)
        opened[0] = True
        for depth in range(LONGEST):
            opened[1:] |= paths[1:, depth] != paths[:-1, depth]
            start = np.flatnonzero(opened)
            total, prefix = np.add.reduceat(weights, start), paths[start, : depth + 1]
            low = _sequence_places(np.pad(places[prefix], ((0, 0), (0, LONGEST - depth - 1))))
            high = low + (1 << BITS * (LONGEST - depth - 1)) - 1
            whole = (np.searchsorted(ends, low, side="right") == number) & (np.searchsorted(ends, high, side="right") == number)
            told = (prefix[:, -1] > 0) & ((total >= least) | ~whole)
            phrases += [b" ".join([words[i] for i in path]).decode() for path in prefix[told].tolist()]
            sums += total[told].tolist()
        return pd.DataFrame({"lang": lang, "phrase": phrases, "times": sums})

    return unite


def range_ends(docs: DataFrame) -> np.ndarray:
    """Where to cut the order of sequences: places found at even distances in the corpus, so that ranges are alike in size.

    They decide how work is shared out, never what is counted.
    """
    length, chance = F.length("text"), F.pmod(F.xxhash64("text"), F.lit(SAMPLED))
    spots = docs.select("text", F.floor((length + chance) / SAMPLED).cast("int").alias("spots"), chance.alias("shift")).where("spots > 0")
    at = F.pmod(F.col("spot") * SAMPLED + F.col("shift"), length).cast("int")
    cut = spots.select("text", "shift", F.explode(F.sequence(F.lit(1), "spots")).alias("spot")).select(F.substring("text", at, F.lit(200)).alias("cut"))

    @F.pandas_udf("long")
    def found(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = words_of(text)
            words = words[1:] if len(words) > 1 else words
            while words and words[0] == b".":
                words = words[1:]
            sequence = (words + [b"."] * LONGEST)[:LONGEST]
            until = sequence.index(b".") if b"." in sequence else LONGEST
            out.append(int(_sequence_places(np.array([place(w) for w in sequence[:until]] + [0] * (LONGEST - until)))))
        return pd.Series(out, dtype="int64")

    placed = stored(cut.select(found("cut").alias("place")), "sequence-places")
    ranges = int(placed.count() * SAMPLED / RANGE_CHARS)
    if ranges < 2:
        return np.empty(0, np.int64)
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    return np.unique(placed.agg(F.percentile_approx("place", shares, F.lit(20 * ranges))).first()[0])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, times) of all phrases of up to four words that occur ``least`` times; the empty phrase counts all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    ends = range_ends(docs)
    sums = docs.mapInPandas(_shards(ends), STATES).groupBy("lang", "range").applyInPandas(
        _united(ends, least), "lang string, phrase string, times long")
    totals = sums.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return totals.where((F.col("phrase") == "") | (F.col("times") >= least))


def _parts(words: Column, size: int, shortest: int) -> list[Column]:
    """All stretches of a phrase of ``size`` words that are shorter than it."""
    return [
        F.array_join(F.slice(words, start, length), " ")
        for length in range(shortest, size) for start in range(1, size - length + 2)
    ]


def collocations(docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of every language.

    ``docs`` has lang (null: ``und``) and text (null: empty); repeated rows count
    as often as they come.  Words are lower-cased in A-Z, separated by blanks, and
    no phrase reaches across ``. , ; : ! ?`` or a line end.  ``a`` counts the
    phrase, ``l`` and ``r`` its two parts where it falls apart most easily, ``n``
    all words of the language.  ``score`` is 2,000,000 a / (l + r), rounded down:
    how exclusively the parts meet each other.  A phrase inside a longer one goes
    if ``contained`` percent or more of its occurrences are the longer phrase's.
    Phrases that occur fewer than ``least`` times do not count.  Ties go to the
    more frequent phrase, then to the smaller one in byte order.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").withColumn("size", F.size(words))
    cuts = F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("first"),
            F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("rest"),
        ),
    ))
    parted = phrases.where("size > 1").select("lang", "phrase", F.col("times").alias("a"), cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (l + r)")
    scored = (
        parted.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    )
    inner = [phrases.where(F.col("size") == s).select("lang", "times", F.explode(F.array(*_parts(words, s, 2))).alias("phrase")) for s in range(3, LONGEST + 1)]
    longer = inner[0].union(inner[1]).groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * contained, F.lit(True)))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # First within shares of a language, so that no task sorts all of its phrases.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
