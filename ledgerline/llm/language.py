"""Language identification by cross-parsing entropy.

Labelled text of each language is indexed in a suffix automaton.  A document is
then parsed from left to right into the longest phrases that occur in that text;
the language whose text explains the document in the fewest phrases, normalised
by its length, wins.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import pieces

LANE = 256
SPACE, PAD, OTHER = 0, 1, 2
#: Where letters outnumber the symbols, the rarer ones are spelled with this many of them.
DIGITS = 16
NONE = 255


class CrossParser:
    """Automata of all languages as one table of (next state, phrase ended) per state and symbol.

    Every letter of the samples can be told from every other: the most frequent
    have a symbol of their own, further ones a sequence of equal length, so the
    table stays narrow however many scripts there are.  Letters that no sample
    holds are one symbol.  Of languages that explain a text equally well, the
    first in ``samples`` wins.
    """

    def __init__(self, samples: dict[str, list[str]], letters: int = 61):
        self.languages = list(samples)
        seen = Counter(c for texts in samples.values() for t in texts for c in t.lower() if c.isalpha())
        self.symbols = np.zeros(0x110000, np.uint8)
        self.symbols[[c for c in range(0x110000) if chr(c).isalpha()]] = OTHER
        ranked = np.array([ord(letter) for letter, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))], np.int64)
        single = letters if len(ranked) <= letters else letters - DIGITS
        self.symbols[ranked[:single]] = np.arange(OTHER + 1, OTHER + 1 + len(ranked[:single]))
        self.further, rare = [], np.arange(len(ranked[single:]))
        while rare.size and (not self.further or DIGITS ** (len(self.further) + 1) < len(rare)):
            digits = np.full(0x110000, NONE, np.uint8)
            digits[ranked[single:]] = OTHER + 1 + single + rare // DIGITS ** (len(self.further) + 1) % DIGITS
            self.further.append(digits)
        self.symbols[ranked[single:]] = OTHER + 1 + single + rare % DIGITS
        self.width = letters + OTHER + 1
        tables, self.roots, states = [], [], 0
        for texts in samples.values():
            table = _automaton(np.concatenate([self.encode(t) for t in texts] or [np.empty(0, np.uint8)]).tolist(), self.width)
            root = table[0].copy()
            restart = np.where(root >= 0, root, 0)
            ended = table < 0
            following = np.where(ended, restart, table) + states
            following[:, PAD] = np.arange(len(table)) + states
            ended[:, PAD] = False
            tables.append(following * self.width * 2 + ended)
            self.roots.append(states * self.width * 2)
            states += len(table)
        self.table = np.concatenate([*tables, np.empty((0, self.width), np.int64)]).astype(np.int64 if states * self.width * 2 >= 1 << 31 else np.int32).ravel()

    def encode(self, text: str) -> np.ndarray:
        """Letters as symbols; everything between two words is one space."""
        letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbols[letters]
        if self.further:
            symbols = np.stack([symbols, *(digits[letters] for digits in self.further)], axis=1).ravel()
            symbols = symbols[symbols != NONE]
        kept = symbols != SPACE
        kept[1:] |= symbols[:-1] != SPACE
        return symbols[kept]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases needed per text and language.  Texts are cut into lanes that are parsed side by side."""
        lanes, owner = [], []
        for number, text in enumerate(texts):
            symbols = self.encode(text)
            lanes.append(np.pad(symbols, (0, -len(symbols) % LANE), constant_values=PAD).reshape(-1, LANE))
            owner.append(np.full(len(lanes[-1]), number))
        columns, owner = np.ascontiguousarray(np.concatenate(lanes).T.astype(self.table.dtype)), np.concatenate(owner)
        counts = np.zeros((len(texts), len(self.languages)))
        for language, root in enumerate(self.roots):
            state, total = np.full(columns.shape[1], root, self.table.dtype), np.ones(columns.shape[1], np.int32)
            for symbols in columns:
                found = self.table[(state >> 1) + symbols]
                total += found & 1
                state = found & ~1
            counts[:, language] = np.bincount(owner, total, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score``, the winner's share when a phrase more makes a language e times less likely."""
        if not self.languages:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
        counts, batch, owner, size = np.zeros((len(texts), len(self.languages))), [], [], 0
        for number, text in enumerate(texts):
            for piece in pieces(text or ""):
                batch.append(piece)
                owner.append(number)
                size += len(piece)
                if size > 1 << 21:
                    np.add.at(counts, owner, self.phrases(batch))
                    batch, owner, size = [], [], 0
        if batch:
            np.add.at(counts, owner, self.phrases(batch))
        letters = np.array([any(c.isalpha() for c in text or "") for text in texts], bool)
        best = counts.argmin(1)
        share = 1 / np.exp(counts.min(1, keepdims=True) - counts).sum(1)
        return pd.DataFrame({
            "lang": np.where(letters, np.array(self.languages, object)[best], "und"), "score": np.where(letters, share, 0.0)
        })


def _automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a symbol sequence; -1 where there is none."""
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        current = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in following[at]:
            following[at][symbol] = current
            at = link[at]
        if at != -1:
            target = following[at][symbol]
            if length[at] + 1 != length[target]:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = clone
                while at != -1 and following[at].get(symbol) == target:
                    following[at][symbol] = clone
                    at = link[at]
                target = clone
            link[current] = target
        last = current
    table = np.full((len(following), width), -1, np.int64)
    for state, edges in enumerate(following):
        for symbol, target in edges.items():
            table[state, symbol] = target
    return table


def sample_text(labelled: DataFrame, total: int = 100_000, excerpt: int = 200) -> dict[str, list[str]]:
    """Excerpts per language from ``labelled`` (doc_id, text, lang), most frequent language first.

    The sample is bounded: ``total`` characters shared by all languages, in
    excerpts of ``excerpt`` characters from hash-random places of hash-random
    documents.  There is room for ``total / excerpt`` languages; more are an error.
    """
    labelled = labelled.where("lang is not null and text is not null")
    room = total // excerpt
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(room + 1).collect()
    if not sizes:
        return {}
    if len(sizes) > room:
        raise ValueError(f"more than {room} languages: raise total")
    each = max(1, total // len(sizes) // excerpt)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], 2.0 * each / row["count"])])
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.lit(1), F.length("text") - excerpt)) + 1
    rows = (
        labelled.where(chance < share[F.col("lang")])
        .select("lang", chance.alias("chance"), F.substring("text", place.cast("int"), F.lit(excerpt)).alias("text"))
        .orderBy("chance", "text")
        .limit(4 * each * len(sizes))
        .collect()
    )
    return {row["lang"]: [r["text"] for r in rows if r["lang"] == row["lang"]][:each] for row in sizes}


def identify_language(text: Column, samples: dict[str, list[str]], spark) -> Column:
    """Struct (lang, score) for a text column; ``und`` with score 0 where there is no letter or nothing was learned."""
    parser = spark.sparkContext.broadcast(CrossParser(samples))

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return parser.value.predict(texts.tolist())

    return of(text)
