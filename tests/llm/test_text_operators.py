"""The text operators on small tables made up for the tests, odd rows included, against plain versions."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from ledgerline.llm import (
    components, decontamination, fixity, language, mixing, passages, quality, simhash, spotsigs, toxicity,
)

WORDS = "river stone lamp garden winter copper window bridge summer paper silver cloud table forest engine".split()
DOC = "doc_id long, text string, source string, fp string, row int"


def sentence(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(words)).capitalize() + "."


def docs(spark, rows):
    """Rows (doc_id, text, source) with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "own", 7) for r in rows], DOC)


ODD = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (3, " \n\t", None), (4, "word", "b"), (None, "é" * 5000, "b")]


# ---- near duplicates

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_plain_version():
    rng = random.Random(1)
    for text in [None, "", "One", "Two\x0bwords", "a b c d", sentence(rng, 300), "x " * 700_000]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_join_exactly_the_close_fingerprints(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)  # so that shared keys are compared in several blocks
    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(40)}
    for start in list(bits)[:12]:
        for _ in range(8):
            start ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, distance + 1))})
            bits.add(start)
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    group = {b: b for b in signed}
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) % (1 << 64)).bit_count() <= distance and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "fp long"), distance)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert {b: found.get(b, b) for b in signed} == group


def test_variants_of_fingerprints_are_never_broadcast(spark, capsys):
    simhash.fingerprint_links(spark.range(1000).withColumnRenamed("id", "fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    text = sentence(rng, 400)
    rows = [(7, text, "a"), (5, text + " end", "a"), (9, sentence(rng, 50), "a"), (None, text, "b"), *ODD]
    kept = simhash.one_per_group(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "fp", "row"]
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 4, 5, 9]
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


# ---- repeated passages

def test_passages_stay_where_they_stood_first(spark):
    rng = random.Random(3)
    passage = " ".join(sentence(rng, 9) for _ in range(6))
    own = [sentence(rng, 12) for _ in range(4)]
    rows = [
        (2, f"{own[0]} in the middle {passage} of a line", "a"), (1, f"{own[1]}\n{passage}", "a"), (3, passage, None),
        (4, f"See also. {own[2]}", "a"), (5, f"See also. {own[3]}", "a"), *[(None, t, s) for _, t, s in ODD],
    ]
    found = {r["row"]["doc_id"]: r for r in passages.remove_repeats(docs(spark, rows)).where("row.doc_id is not null").collect()}
    assert found[1]["row"]["text"] == rows[1][1] and found[4]["row"]["text"] == rows[3][1] and found[5]["row"]["text"] == rows[4][1]
    assert found[3]["row"]["text"] == "" and found[3]["removed"][0].asDict() == {"start": 0, "end": len(passage)}
    start, end = found[2]["removed"][0]
    assert rows[0][1][start:end] == passage
    assert found[2]["row"]["text"] == rows[0][1][:start] + rows[0][1][end:]
    assert passages.remove_repeats(docs(spark, rows)).count() == len(rows)
    assert passages.remove_repeats(docs(spark, [])).count() == 0


def test_repeated_lines_go_however_short(spark):
    rng = random.Random(10)
    own = [sentence(rng, 12) for _ in range(6)]
    rows = [(i, f"{own[i]}\nShare this. Read more\n{own[i + 3]}", "a") for i in range(3)]
    rows += [(3, "Top\nalone\nTOP", "a"), (4, "Share this. Read more about it", "a")]
    found = {r["row"]["doc_id"]: r["row"]["text"] for r in passages.remove_repeats(docs(spark, rows)).collect()}
    assert found[0] == rows[0][1] and found[4] == rows[4][1]
    assert [found[i].split("\n") for i in (1, 2)] == [[own[i], "", own[i + 3]] for i in (1, 2)]
    assert found[3] == "Top\nalone"


def test_unique_text_of_common_pieces_stays(spark):
    rows = [
        (1, "Die Frau geht in das Haus und der Mann sieht den Hund vor dem Tor", "a"),
        (2, "Heute kocht Die Frau geht in das Zimmer. Dort steht Haus und der Garten", "a"),
        (3, "Am Abend ruft Mann sieht den Baum. Es bellt Hund vor dem Tor", "a"),
        (4, "Der Hund vor dem Haus und der Mann sieht den Garten. Die Frau geht in das Zimmer", "a"),
        (5, "Anna Berta Clara Dora Emma Frida Greta Hanna Ida Jana Karla Lena", "a"),
        (6, "Lena Karla Jana Ida Hanna Greta Frida Emma Dora Clara Berta Anna", "a"),
        (7, "Zuletzt Anna Berta Clara Dora Emma Frida Greta Hanna Ida Jana Karla", "a"),
    ]
    found = {r["row"]["doc_id"]: r["row"]["text"] for r in passages.remove_repeats(docs(spark, rows)).collect()}
    assert [found[i] for i in range(1, 7)] == [text for _, text, _ in rows[:6]]
    assert found[7] == "Zuletzt"


def test_shared_sequences_are_covered_to_both_ends():
    rng = random.Random(11)
    for _ in range(200):
        shared = " ".join(sentence(rng, rng.choice([1, 2, 5, 9, 14])) for _ in range(rng.randint(1, 7)))
        one, two = (f"{sentence(rng, 3)} {shared} {sentence(rng, 3)}" for _ in range(2))
        known = set(passages.digests(one, 10))
        left, gone = passages.cut(two, [i for i, d in enumerate(passages.digests(two, 10)) if d in known], 10)
        assert [two[a:b] for a, b in gone] == ([shared] if len(shared.split()) >= 10 else [])


# ---- benchmark leaks

def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    parts = [sentence(rng, 8) for _ in range(4)]
    filler = sentence(rng, 40)
    rows = [
        (1, f"{filler} {parts[2]} {parts[0]} and {parts[3]} {parts[1]}", "a"), (2, f"{filler} {parts[0]}", "a"),
        (3, filler, "a"), (None, " ".join(parts), None), *[r for r in ODD if r[0] != 3],
    ]
    benchmark = spark.createDataFrame([(10, " ".join(parts)), (11, " ".join(parts)), (12, "short"), (13, None)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contaminated(docs(spark, rows), benchmark).collect()}
    assert set(found) == {1, None} and found[1]["item_id"] == 10 and found[1]["coverage"] == 1.0 and len(found[1]["passages"]) == 4
    clean = decontamination.without_benchmark(docs(spark, rows), benchmark)
    assert clean.count() == len(rows) - 2 and clean.columns == docs(spark, []).columns
    assert decontamination.contaminated(docs(spark, rows), benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_lines_of_their_own(spark):
    rows = [
        (1, "Some words before\nWho wrote it?\nand after", "a"), (2, "Nobody knows who wrote it today", "a"),
        (3, "who  wrote it", "a"), (4, "who wrote", "a"),
    ]
    benchmark = spark.createDataFrame([(7, "Who wrote it?"), (8, "?!"), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(docs(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["passages"][0]["word"]) for r in found} == {(1, 7, 1.0, 3), (3, 7, 1.0, 0)}


def test_leaks_equal_a_comparison_of_every_text_with_every_item(spark):
    """Half of the items begin with one phrase, which most texts hold too."""
    rng = random.Random(8)
    phrase = "which of the following sentences is the right one"
    items = [f"{phrase if i % 2 else ''} {sentence(rng, rng.randint(6, 30))}" for i in range(30)]
    rows = []
    for i in range(120):
        parts = [phrase, sentence(rng, 20)]
        for item in rng.sample(items, 2):
            words = item.split()
            start = rng.randrange(len(words))
            parts += [" ".join(words[start:]), sentence(rng, 3), " ".join(words[:start])][: rng.randint(1, 3)]
        rng.shuffle(parts)
        rows.append((i, " ".join(parts), "a"))
    expected = set()
    for doc_id, text, _ in rows:
        words = text.lower().split()
        for item_id, item in enumerate(items):
            own = item.lower().split()
            equal = [(p, q) for p in range(len(words) - 4) for q in range(len(own) - 4) if words[p : p + 5] == own[q : q + 5]]
            share = sum(size for _, _, size in decontamination.tiles(equal, 5)) / len(own)
            if share >= 0.5:
                expected.add((doc_id, item_id, round(share, 9)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(docs(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], round(r["coverage"], 9)) for r in found} == expected and len(expected) > 50


def test_phrases_of_many_items_are_not_looked_up():
    # Nine words in five common windows, then eleven of the item's own: the common ones cover less than half.
    common = np.array([900] * 5 + [1] * 11)
    assert decontamination.telling(common, 20, 5, 0.5) == list(range(5, 16))
    assert decontamination.telling(common, 20, 5, 0.0) == list(range(16))


def test_tiles_never_overlap_and_take_the_longest_first():
    # A run of eight windows crosses one of three; the shorter keeps what is free only if a whole window is left.
    matches = [(10 + i, i) for i in range(8)] + [(17 + i, 20 + i) for i in range(3)]
    assert decontamination.tiles(matches, 5) == [(10, 0, 12)]


# ---- source mix

def plain_targets(sizes, weights, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in full}
        full |= over


def test_every_source_meets_its_target(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(300)]
    rows += [(900, "w " * 3, "e"), *[r for r in ODD if r[0] is None]]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = plain_targets(sizes, [1, 2, 3], 3)
    data = docs(spark, rows)
    found = mixing.mix(data).collect()
    by_id = {i: source for i, _, source in rows}
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    for source in "abcde":
        own = [r for r in found if r["doc_id"] is not None and by_id[r["doc_id"]] == source]
        assert own[0]["target"] == pytest.approx(expected[source])
    assert sum(r["taken"] for r in found) == pytest.approx(sum(sizes.values()), abs=len(sizes))
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(data.repartition(5)).collect()))
    assert mixing.mix(docs(spark, [])).count() == 0
    assert mixing.mixed_documents(data).columns == [*data.columns, "taken"]


# ---- archive fixity

def test_audit_locates_each_damaged_record(spark):
    records = [(f"file{i % 3}", 5000 * i, f"record {i}".encode()) for i in range(200)]
    damaged = dict(enumerate(records))
    damaged[17] = (*records[17][:2], b"other")
    damaged[50] = (*records[50][:2], None)
    del damaged[101]
    schema = "archive string, start long, payload binary"
    lost = [("file9", None, b"x"), ("file9", None, b"x"), ("file9", None, b"y"), ("file9", None, None)]  # no offset
    left, right = spark.createDataFrame(records, schema), spark.createDataFrame([*damaged.values(), *lost], schema)
    found = Counter((r["archive"], r["start"], r["fault"]) for r in fixity.audit(left, right, width=1 << 14, fanout=8, levels=3).collect())
    assert found == {
        ("file2", 85000, "differs"): 1, ("file2", 250000, "differs"): 1, ("file2", 505000, "missing_right"): 1,
        ("file9", None, "missing_left"): 3,
    }
    again = left.union(left.where("start = 5000"))  # one copy too many
    assert [tuple(r) for r in fixity.audit(left, again).collect()] == [("file1", 5000, "differs")]
    assert fixity.audit(left, left).count() == 0 and fixity.audit(left.limit(0), left.limit(0)).count() == 0


# ---- main text


# ---- document fingerprints

def test_alike_fingerprints_match_all_pairs(spark):
    rng = random.Random(6)
    base = [" the ".join(sentence(rng, 3) for _ in range(30)) for _ in range(4)]
    texts = [b + " of " + sentence(rng, 4) * rng.randint(0, 3) for b in base for _ in range(4)] + ["", "one two", None]
    prints = sorted({spotsigs.fingerprint(t) for t in texts})
    expected = {(a, b) for a, b in itertools.combinations(prints, 2) if spotsigs.likeness(a, b) >= 0.8}
    found = spotsigs.alike_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint string"))
    assert expected and {(r["a"], r["b"]) for r in found.collect()} == expected


# ---- classifiers

def test_language_of_unseen_text(spark):
    rng = random.Random(7)
    letters = {"x": "abcde", "y": "fghij"}
    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    rows = [(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(60)]
    samples = language.sample_text(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert list(samples) == ["x", "y"]
    found = language.CrossParser(samples).predict([text("x"), text("y"), None, "12 !", "", text("y") * 9000])
    assert found["lang"].tolist() == ["x", "y", "und", "und", "und", "y"] and found["score"].between(0, 1).all()
    assert language.CrossParser({}).predict(["abc"])["lang"].tolist() == ["und"]


def test_ordered_grades(spark):
    rng = random.Random(8)
    def text(grade):
        return " ".join(rng.choice(WORDS) + ("!!" if rng.random() > grade / 3 else "") for _ in range(80))
    rows = [(i, text(i % 4), "a") for i in range(400)]
    ratings = spark.createDataFrame([(i, i % 4) for i in range(300)] + [(1, None), (None, 2)], "doc_id long, grade int")
    model = quality.fit(docs(spark, rows), ratings)
    held = model.predict([r[1] for r in rows[300:]])
    by_grade = [held["expected_grade"][g::4].mean() for g in range(4)]
    assert by_grade == sorted(by_grade) and by_grade[3] - by_grade[0] > 2
    assert quality.well_written(docs(spark, ODD), ratings.limit(0)).count() == len(ODD)


def test_identity_terms_carry_no_weight_of_their_own(spark):
    # Made-up sentences: insults mark the toxic ones, which also name one group more often than the others.
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic and rng.random() < 0.8 else rng.choice(["christians", "muslims", "jews"])
        rows.append((i, f"{sentence(rng, 6)} {group} {'blockhead' if toxic else rng.choice(WORDS)} {sentence(rng, 6)}", "a"))
        labels.append((i, int(toxic)))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, rows), known)
    assert model.score("what a blockhead") > 0.7 > 0.3 > model.score("the muslims in our street")
    assert abs(model.score("we met muslims there") - model.score("we met christians there")) < 0.02
    assert 0 <= model.score(None) == model.score("") < 0.7


# ---- page markup

TITLED = "<h1>Title</h1><p>Text of it.</p>"


# ---- languages with many letters


def plain_phrases(text, samples):
    """Phrases a text is cut into when each is the longest that a sample of the language holds."""
    count, at = 1, 0
    for end in range(1, len(text) + 1):
        if text[at:end] not in samples:
            count, at = count + 1, end - 1 if text[end - 1] in samples else end
    return count


def test_scripts_of_many_letters_are_told_apart():
    # Made-up text: two languages write with the same 800 signs, but join them differently.
    rng = random.Random(8)
    signs = [chr(0x4E00 + i) for i in range(800)]
    words = {lang: ["".join(rng.choices(signs, k=3)) for _ in range(300)] for lang in ("one", "two")}
    words["latin"] = WORDS
    sample = {lang: ["".join(rng.choices(w, k=800))] for lang, w in words.items()}
    parser = language.CrossParser(sample)
    assert len({tuple(parser.encode(s)) for s in signs if any(s in t for texts in sample.values() for t in texts)}) > 700
    texts = [("".join(rng.choices(words[lang], k=12)), lang) for lang in words for _ in range(20)]
    assert parser.predict([t for t, _ in texts])["lang"].tolist() == [lang for _, lang in texts]


def test_phrases_match_plain_parsing():
    rng = random.Random(9)
    sample = {lang: ["".join(rng.choices("abcdef", weights, k=400))] for lang, weights in (("x", [9, 5, 1, 1, 1, 1]), ("y", [1, 1, 1, 5, 9, 1]))}
    parser = language.CrossParser(sample)
    texts = ["".join(rng.choices("abcdef", k=rng.randrange(1, 250))) for _ in range(30)]
    assert parser.phrases(texts).tolist() == [[plain_phrases(t, s[0]) for s in sample.values()] for t in texts]


def test_texts_under_one_id_are_learned_from_once(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 12) if i % 2 else "x x x", "a") for i in range(40)]
    ratings = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, grade int")
    repeated = docs(spark, rows + [(0, "z later text", "a"), (0, None, "a")] * 50)
    texts = [text for _, text, _ in rows] + ["", None]
    once, often = (quality.fit(d, ratings).predict(pd.Series(texts)) for d in (docs(spark, rows), repeated))
    assert np.allclose(once, often)
    labels = ratings.withColumnRenamed("grade", "toxic")
    once, often = (toxicity.fit(d, labels) for d in (docs(spark, rows), repeated))
    assert [once.score(t) for t in texts] == pytest.approx([often.score(t) for t in texts])
