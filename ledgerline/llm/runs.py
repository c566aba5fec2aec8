"""Stretches of a text that repeat with a fixed period, found in its compressed form.

Re-Pair turns the words of a text into a grammar: pairs of neighbouring symbols
that occur more than once become one symbol, the most frequent first, until no
pair repeats; what is left is paired up as a balanced tree.  Pairs that do not
touch each other are replaced together, so a text needs few passes and numpy
works on many texts at once.

A run that crosses the boundary between the halves of a symbol is searched for
once, however often the symbol occurs, and copied to all its places.  Every run
of the text crosses the boundary of the smallest symbol that holds it whole;
parts of it found in smaller symbols lie inside it and are merged away.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two primes below 2**31; equal remainders of both mean equal stretches of words.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 69069069)
#: Words of many short texts that are worked on together.
WORDS_AT_ONCE = 1 << 19

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _powers(base: int, prime: int, size: int) -> np.ndarray:
    out = np.ones(max(size, 1), np.int64)
    known = 1
    while known < size:
        more = min(known, size - known)
        out[known : known + more] = out[:more] * (int(out[known - 1]) * base % prime) % prime
        known += more
    return out


class Stretches:
    """Compares stretches of a word sequence in constant time."""

    def __init__(self, words: np.ndarray):
        size = len(words) + 1
        self.tables = []
        for base, prime in zip(BASES, PRIMES):
            values = np.random.default_rng(base).integers(1, prime, int(words.max(initial=0)) + 1)
            power = _powers(base, prime, size)
            sums = np.concatenate([[0], np.cumsum(values[words] * power[:-1] % prime) % prime])
            self.tables.append((prime, power, sums))
        mixed = words.astype(np.uint64)
        padded = np.concatenate([np.zeros(3, np.uint64), mixed, np.zeros(5, np.uint64)])
        #: The three words from a place on, as one number; index 0 is three words before the first.
        self.threes = (padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + padded[2:]

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the words from ``a`` and those from ``b`` > ``a`` on agree for ``length`` words."""
        same = np.ones(len(a), bool)
        for prime, power, sums in self.tables:
            same &= (sums[a + length] - sums[a]) % prime * power[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on (or before them), up to ``most``."""
        found = np.zeros(len(a), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            step = 1 << bit
            open_ = np.flatnonzero(found + step <= most)
            shift = -found[open_] - step if back else found[open_]
            found[open_[self.equal(a[open_] + shift, b[open_] + shift, step)]] += step
        return found


def crossing(words: Stretches, first: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, Spans]:
    """Runs inside [first, end) that hold the words on both sides of ``middle``: (which span, (start, end, period)).

    For each period, the words around the middle are compared with those one
    period later and one earlier; the longest agreement on both sides is the run.
    """
    longest = (end - first) // 2
    parts = []
    for later in (True, False):
        periods = np.minimum(end - middle if later else middle - first, longest)
        span = np.repeat(np.arange(len(first)), periods)
        period = np.arange(len(span)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        at = middle[span] - (0 if later else period)
        # A run agrees with itself one period on for 6 words or more, three of which lie on one side.
        threes = words.threes
        alike = (threes[at + 3] == threes[at + period + 3]) | (threes[at] == threes[at + period])
        parts.append((span[alike], at[alike], period[alike]))
    span, at, period = (np.concatenate(column) for column in zip(*parts))
    ahead = words.common(at, at + period, end[span] - at - period, back=False)
    behind = words.common(at, at + period, at - first[span], back=True)
    run = ahead + behind >= np.maximum(period, least - period)
    span, start, stop, period = span[run], (at - behind)[run], (at + period + ahead)[run], period[run]
    order = np.lexsort((period, stop, start, span))
    span, start, stop, period = span[order], start[order], stop[order], period[order]
    new = np.ones(len(span), bool)
    new[1:] = (span[1:] != span[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return span[new], (start[new], stop[new], period[new])


def symbols(ids: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The grammar of each text, a pass at a time: (place, middle, end, symbol) of every pair that becomes a symbol.

    Equal symbol numbers of one pass stand for equal words.
    """
    start, end, next_id = np.arange(len(ids)), np.arange(1, len(ids) + 1), int(ids.max(initial=0)) + 1
    while True:
        inner = text[1:] == text[:-1]
        if not inner.any():
            return
        often = np.bincount(ids) > 1
        may = np.flatnonzero(inner & often[ids[:-1]] & often[ids[1:]])
        _, pair, times = np.unique(ids[may] * next_id + ids[may + 1], return_inverse=True, return_counts=True)
        # Of pairs that overlap, the more frequent one wins; equals are told apart by a scrambled number.
        rank = np.full(len(ids) + 1, -1, np.int64)
        repeated = times[pair] > 1
        at, pair = may[repeated], pair[repeated]
        rank[at + 1] = times[pair] << 32 | (pair * 0x9E3779B1) & 0xFFFFFFFF
        # In a row of one symbol, every second pair counts.
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (pair[1:] != pair[:-1])
        row = np.flatnonzero(new)[np.cumsum(new) - 1]
        rank[at[(np.arange(len(at)) - row) % 2 == 1] + 1] = -1
        here = rank[1:-1]
        chosen = (here >= 0) & (here > rank[:-2]) & (here > rank[2:])
        # Texts in which nothing repeats any more: neighbours are paired in order.
        done = np.ones(int(text[-1]) + 1, bool)
        done[text[at]] = False
        opening = np.concatenate([[0], np.flatnonzero(~inner) + 1])
        place = np.arange(len(ids)) - np.repeat(opening, np.diff(np.append(opening, len(ids))))
        chosen |= inner & done[text[:-1]] & (place[:-1] % 2 == 0)
        left = np.flatnonzero(chosen)
        number = np.arange(len(left)) + len(ids)
        known = np.zeros(len(ids), np.int64)
        known[at] = pair
        again = here[left] >= 0
        number[again] = known[left[again]]
        yield start[left], end[left], end[left + 1], number
        _, number = np.unique(number, return_inverse=True)
        ids[left] = next_id + number
        end[left] = end[left + 1]
        keep = np.ones(len(ids), bool)
        keep[left + 1] = False
        start, end, text = start[keep], end[keep], text[keep]
        _, ids = np.unique(ids[keep], return_inverse=True)
        next_id = int(ids.max(initial=0)) + 1


def runs(ids: np.ndarray, text: np.ndarray, least: int = 12) -> Spans:
    """All runs (start, end, period) of at least ``least`` words and two periods, by start, then period.

    ``ids`` are the words of one or more texts, ``text`` the ascending number of
    the text that each belongs to; texts share no ids.
    """
    words, found = Stretches(ids), []
    for first, middle, end, number in symbols(ids.astype(np.int64), text):
        long = np.flatnonzero(end - first >= least)
        if not len(long):
            continue
        first, middle, end, number = first[long], middle[long], end[long], number[long]
        _, once, which = np.unique(number, return_index=True, return_inverse=True)
        span, (start, stop, period) = crossing(words, first[once], middle[once], end[once], least)
        # Each place of a symbol gets the runs of its first place, moved along.
        order = np.argsort(span, kind="stable")
        begin, size = np.searchsorted(span[order], np.arange(len(once))), np.bincount(span, minlength=len(once))
        copies = size[which]
        place = np.repeat(np.arange(len(which)), copies)
        run = order[np.repeat(begin[which], copies) + np.arange(len(place)) - np.repeat(np.cumsum(copies) - copies, copies)]
        moved = first[place] - first[once][which[place]]
        found.append((start[run] + moved, stop[run] + moved, period[run]))
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, stop, period = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = stop + period * (len(ids) + 1)
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, stop, period = start[whole], stop[whole], period[whole]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    shortest = np.ones(len(start), bool)
    shortest[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    start, stop, period = start[shortest], stop[shortest], period[shortest]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _numbered(words: list[bytes]) -> np.ndarray:
    seen = defaultdict(count().__next__)
    return np.fromiter(map(seen.__getitem__, words), np.int64, len(words))


def _together(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, as many as are worked on at once."""
    batch, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if batch and size + len(words) > WORDS_AT_ONCE:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


def periodic_runs(text: Column, least: int = 12) -> Column:
    """Runs of a text column: struct<runs: array<struct<start, length, period>>, collapsed: string>.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least ``least`` words (6 or more) that repeats its first
    ``period`` words, the fewest possible, at least once in full, and that no
    neighbouring word continues.  ``collapsed`` holds the words, joined by
    single spaces, that are not a repetition within a run.  Null and wordless
    texts have no run and an empty ``collapsed``.
    """
    if least < 6:
        raise ValueError("runs have 6 words or more")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def of(texts: pd.Series) -> pd.DataFrame:
        found, kept = [], []
        for batch in _together(texts):
            sizes = np.array([len(words) for words in batch])
            edges = np.concatenate([[0], np.cumsum(sizes)])
            if edges[-1]:
                ids = np.concatenate([_numbered(words) + edge for words, edge in zip(batch, edges)])
                start, stop, period = runs(ids, np.repeat(np.arange(len(batch)), sizes), least)
            else:
                start = stop = period = np.empty(0, np.int64)
            bounds = np.searchsorted(start, edges)
            for number, words in enumerate(batch):
                low, high, edge = bounds[number], bounds[number + 1], edges[number]
                first, last, cycle = start[low:high] - edge, stop[low:high] - edge, period[low:high]
                found.append([{"start": s, "length": e - s, "period": p} for s, e, p in zip(first.tolist(), last.tolist(), cycle.tolist())])
                if low < high:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, first + cycle, 1)
                    np.add.at(change, last, -1)
                    words = [word for word, repeats in zip(words, np.cumsum(change).tolist()) if not repeats]
                kept.append(b" ".join(words).decode())
        return pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(kept, dtype=object)})

    return of(text)


def summary(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): how many runs it has, the longest, and digests of all and of the rest.

    Of the longest runs, the first counts, and of those the one with the
    shortest period; without a run these columns are null.  ``exponent_milli``
    says how often the period fits, in thousandths.  ``runs_sha256`` digests
    one line ``start,length,period`` a run.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines"))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
