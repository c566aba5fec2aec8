"""Removal of lines and passages that occur again in other documents or further down in the same one.

A text is cut into units at line ends, after sentence ends and before
capitalised words, so that a passage pasted into the middle of a line still
falls apart into the same units.  What is compared are sequences of units: from
every unit on, and back from every unit, the fewest that have ``words`` words
together.  Any longer passage that two texts share is covered by such
sequences, while units that are common only one by one, like single names or
"See also.", do not count.  Lines of fewer words are compared whole.  Of each
sequence and line the occurrence with the smallest doc_id, then the earliest in
the text, is kept, and all later ones are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import stored

BETWEEN = re.compile(r"\s*\n\s*|(?<=[.!?])\s+|\s+(?=[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ])")


def units(text: str) -> Iterator[tuple[int, int]]:
    """Offsets (start, end) of the units of a text that hold anything but white space."""
    start = 0
    for gap in BETWEEN.finditer(text):
        if gap.start() > start:
            yield start, gap.start()
        start = gap.end()
    if text[start:].strip():
        yield start, len(text)


def compared(text: str, spans: list[tuple[int, int]], words: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Sequences of units (first, end) to look for in other texts, in order, and the number of words before each unit."""
    before = [0, *accumulate(len(text[start:end].split()) for start, end in spans)]
    found = set()
    for unit in range(len(spans)):
        end = bisect_left(before, before[unit] + words)
        if end < len(before):
            found.add((unit, end))
        if before[unit + 1] >= words:
            found.add((bisect_right(before, before[unit + 1] - words) - 1, unit + 1))
    starts = [i for i, (start, _) in enumerate(spans) if i == 0 or "\n" in text[spans[i - 1][1] : start]]
    found.update((a, b) for a, b in zip(starts, [*starts[1:], len(spans)]) if before[b] - before[a] < words)
    return sorted(found), before


def digests(text: str | None, words: int) -> list[int]:
    """Signed 64-bit digests of the compared sequences, blind to letter case and to the kind of white space."""
    text = text or ""
    sequences, before = compared(text, list(units(text)), words)
    plain = text.lower().split()
    hashes = (xxhash.xxh3_64_intdigest(" ".join(plain[before[a] : before[b]])) for a, b in sequences)
    return [h - (1 << 64) if h >> 63 else h for h in hashes]


def cut(text: str | None, repeated: list[int] | None, words: int) -> tuple[str | None, list[tuple[int, int]]]:
    """The text without its repeated sequences, given by their numbers, and the offsets of what went."""
    if text is None or repeated is None or len(repeated) == 0:
        return text, []
    spans = list(units(text))
    sequences, _ = compared(text, spans, words)
    return without(text, spans, {unit for number in repeated for unit in range(*sequences[number])})


def without(text: str, spans: list[tuple[int, int]], gone: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The text without some of its units, and the offsets of what went; neighbours go as one."""
    removed, left, at = [], [], 0
    for out, run in groupby(range(len(spans)), gone.__contains__):
        if out:
            run = list(run)
            removed.append((spans[run[0]][0], spans[run[-1]][1]))
    for start, end in removed:
        left.append(text[at:start])
        at = end
    left.append(text[at:])
    return "".join(left).strip() if removed else text, removed


def remove_repeats(docs: DataFrame, words: int = 10) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and any more) with its text cleaned, under ``row``, and ``removed``.

    ``removed`` lists the cut spans as code point offsets into the original
    text.  Null texts stay null and empty texts stay empty.  Documents without
    an id rank after all others.  Rows that agree in doc_id and text count as
    one document and keep or lose the same passages.
    """
    size = words

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([digests(t, size) for t in texts], dtype=object)

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cleaned(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = [cut(t, r, size) for t, r in zip(texts, repeated)]
        return pd.DataFrame({"text": [t for t, _ in rows], "removed": [g for _, g in rows]}, dtype=object)

    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    found = stored(docs.select(key.alias("doc"), hashed("text").alias("digests")), "digests").select(
        "doc", F.posexplode("digests").alias("place", "digest")
    )
    first = found.groupBy("digest").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
    # Stored, the join starts from plain rows on both sides and Spark can split a digest that very many documents hold.
    shared = stored(first.where("n > 1").select("digest", "first"), "repeated")
    again = found.join(shared, "digest").where(
        (F.col("doc") != F.col("first.doc")) | (F.col("place") != F.col("first.place"))
    )
    repeated = again.groupBy("doc").agg(F.collect_list("place").alias("repeated"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc"))
    return (
        rows.join(repeated, "doc", "left")
        .select("row", cleaned("row.text", "repeated").alias("clean"))
        .select(F.col("row").withField("text", F.col("clean.text")).alias("row"), F.col("clean.removed").alias("removed"))
    )
