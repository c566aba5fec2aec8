"""Documents that hold benchmark passages, found by greedy string tiling.

Windows of ``window`` words are rolled over both sides by Karp-Rabin hashing
and joined where equal.  For each text and item, the longest match that does
not overlap an earlier one is marked again and again; the share of the item's
words covered by these tiles decides, whatever their order, so a passage whose
sentences were reordered is still caught.

Phrases that many items share make no pairs by themselves: an item is only
looked up by its rarest windows, and those left out together cover too few of
its words to reach the coverage asked for.

Document windows are first tested against a Bloom filter of the benchmark's
windows.  Its size is fixed, so it can be sent to every task however large the
benchmark is; a full filter would only let more windows through to the join.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import pieces, stored

WORD = re.compile(r"\w+")
FILTER_BITS = 22
BASE = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Word hashes, remembered while the vocabulary stays small."""

    def __missing__(self, word: str) -> int:
        if len(self) > 50_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


KNOWN = _Hashes()


def hashed(text: str) -> np.ndarray:
    parts = [np.fromiter(map(KNOWN.__getitem__, WORD.findall(p.lower())), np.uint64) for p in pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def rolled(words: np.ndarray, window: int) -> np.ndarray:
    """Karp-Rabin hashes (signed 64 bit) of every window of words, by position."""
    count = max(len(words) - window + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(window):
        out = out * BASE + words[i : i + count]
    return (out ^ (out >> np.uint64(32))).view(np.int64)


def item_marks(text: str, window: int) -> tuple[int, np.ndarray]:
    """Words of a benchmark item and the hashes of its windows; a shorter item is one window of its own."""
    words = hashed(text)
    return len(words), rolled(words, min(window, len(words))) if len(words) else np.empty(0, np.int64)


def text_marks(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of every window of a text and of every line that is shorter than one."""
    lines = [hashed(line) for line in (text or "").splitlines()]
    if not lines:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.cumsum([len(line) for line in lines])
    short = [(end - len(line), rolled(line, len(line))[0]) for end, line in zip(ends, lines) if 0 < len(line) < window]
    found = rolled(np.concatenate(lines), window)
    at = np.concatenate([np.arange(len(found)), np.array([p for p, _ in short], np.int64)])
    return at, np.concatenate([found, np.array([h for _, h in short], np.int64)])


def telling(commonness: np.ndarray, words: int, window: int, coverage: float) -> list[int]:
    """Positions of the windows that an item has to be looked up by.

    The commonest are left out as long as all words in them are too few for
    ``coverage``: a text that shares no other window cannot reach it.
    """
    covered, kept = np.zeros(words, bool), []
    for p in np.argsort(-commonness, kind="stable"):
        more = covered.sum() + np.count_nonzero(~covered[p : p + window])
        if more < coverage * words:
            covered[p : p + window] = True
        else:
            kept.append(int(p))
    return kept


def tiles(matches: list[tuple[int, int]], window: int) -> list[tuple[int, int, int]]:
    """Greedy tiling (document position, item position, words) from the positions of equal windows."""
    runs, waiting = {}, []
    for p, q in sorted(set(matches)):
        start = runs.get(p - q)
        if start is not None and start[0] + start[1] == p:
            start[1] += 1
        else:
            runs[p - q] = start = [p, 1]
            waiting.append((p - q, start))
    heap = [(-(count + window - 1), p, p - diagonal) for diagonal, (p, count) in waiting]
    heapq.heapify(heap)
    in_doc, in_item, out = set(), set(), []
    while heap:
        size, p, q = heapq.heappop(heap)
        free = [p + i not in in_doc and q + i not in in_item for i in range(-size)]
        if all(free):
            out.append((p, q, -size))
            in_doc.update(range(p, p - size))
            in_item.update(range(q, q - size))
            continue
        start = None
        for i, ok in enumerate([*free, False]):
            if ok and start is None:
                start = i
            elif not ok and start is not None:
                if i - start >= window:
                    heapq.heappush(heap, (start - i, p + start, q + start))
                start = None
    return out


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, coverage: float = 0.5) -> DataFrame:
    """(doc_id, doc_hash, item_id, coverage, passages) where a document covers enough of a benchmark item.

    ``passages`` lists (word, item_word, words) per tile.  An item shorter than
    ``window`` words is found where it makes up a whole line, since so few words
    also occur by chance within sentences.  Items with the same text are one
    item, named by the smallest item_id.  Null texts and texts without words
    match nothing.  ``doc_hash`` is ``xxhash64(text)``: equal texts are tiled
    once, and it tells rows with the same doc_id apart; repeated rows give one
    result.
    """
    width, least = window, coverage

    @F.pandas_udf("struct<item_words:int,windows:array<long>>")
    def marked(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([item_marks(t, width) for t in texts], columns=["item_words", "windows"])

    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = stored(items.select("item_id", marked("text").alias("marks")).select("item_id", "marks.*"), "benchmark-items")
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    filled = items.select(F.explode("windows").alias("window")).select(
        F.shiftright(place, 6).cast("int").alias("cell"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    cells, counts = np.zeros(1 << (FILTER_BITS - 6), np.int64), np.zeros(1 << (FILTER_BITS - 6), np.int64)
    # At most one row per cell, whatever the size of the benchmark.
    for cell, bits, count in filled.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")), F.count("*")).collect():
        cells[cell], counts[cell] = bits, count
    context = docs.sparkSession.sparkContext
    bloom = context.broadcast(np.unpackbits(cells.view(np.uint8), bitorder="little").view(bool))
    common = context.broadcast(counts)

    @F.pandas_udf("array<long>")
    def lookups(sizes: pd.Series, windows: pd.Series) -> pd.Series:
        cell = np.uint64(64 - FILTER_BITS + 6)
        return pd.Series([
            found[telling(common.value[found.view(np.uint64) >> cell], size, min(width, size), least)]
            for size, found in zip(sizes, windows)
        ], dtype=object)

    @F.pandas_udf("array<struct<word:int,window:long>>")
    def seeds(texts: pd.Series) -> pd.Series:
        present, out = bloom.value, []
        for text in texts:
            at, found = text_marks(text, width)
            hits = np.flatnonzero(present[found.view(np.uint64) >> np.uint64(64 - FILTER_BITS)])
            out.append([{"word": int(at[i]), "window": int(found[i])} for i in hits])
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<struct<word:int,item_word:int,words:int>>")
    def tiled(sizes: pd.Series, matches: pd.Series) -> pd.Series:
        return pd.Series([
            tiles([(p, q) for m in found for p in m["at"] for q in m["item_at"]], min(width, size))
            for size, found in zip(sizes, matches)
        ], dtype=object)

    hits = docs.select("doc_id", F.xxhash64("text").alias("doc_hash"), F.explode(seeds("text")).alias("seed"))
    hits = stored(hits.select("doc_id", "doc_hash", "seed.*"), "benchmark-hits")
    places = hits.groupBy("doc_hash", "window").agg(F.collect_set("word").alias("at"))
    item_places = items.select("item_id", F.posexplode("windows").alias("item_word", "window"))
    item_places = item_places.groupBy("item_id", "window").agg(F.collect_list("item_word").alias("item_at"))
    looked_up = items.select("item_id", "item_words", F.explode(lookups("item_words", "windows")).alias("window"))
    pairs = hits.select("doc_hash", "window").distinct().join(looked_up, "window").select("doc_hash", "item_id", "item_words").distinct()
    covered = F.aggregate("passages", F.lit(0), lambda total, tile: total + tile["words"]) / F.col("item_words")
    found = (
        pairs.join(item_places, "item_id")
        .join(places, ["doc_hash", "window"])
        .groupBy("doc_hash", "item_id", "item_words")
        .agg(F.collect_list(F.struct("at", "item_at")).alias("matches"))
        .withColumn("passages", tiled("item_words", "matches"))
        .select("doc_hash", "item_id", covered.alias("coverage"), "passages")
        .where(F.col("coverage") >= coverage)
    )
    return hits.select("doc_id", "doc_hash").distinct().join(found, "doc_hash").select(
        "doc_id", "doc_hash", "item_id", "coverage", "passages")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 5, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents that ``contaminated`` reports."""
    # Stored first: its size is then known, and a text that very many rows share can be dealt to several tasks.
    found = stored(contaminated(docs, benchmark, window, coverage).select("doc_hash").distinct(), "benchmark-texts")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("doc_hash"))
    return rows.join(found, "doc_hash", "left_anti").select("row.*")
