"""Spelling groups, license notices and resampling against plain searches, over small and odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from viewstat.llm import licenses, resampling, spelling


def apart(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :] and len(a) == len(b))


def grouped(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def rows(table) -> dict[str, tuple]:
    found = table.collect()
    assert len(found) == len({r.word for r in found})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


def test_spelling_groups_match_all_pairs(spark):
    # random words over few letters have very many near ones, also through doubled letters
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.choice([3, 3, 4, 6, 7, 12, 13, 30]) for _ in range(700)}
    counts |= {"house": 900, "houses": 400, "housees": 40, "hoouses": 9, "z" * 3000: 3, "z" * 3001: 6}
    assert rows(spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))) == grouped(counts)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STEP", 10)
    texts = ["Señora señora SEÑORA, house-house", "house\n" * 3, None, "", "Ωhouse日house1 four", "×÷×÷×"]
    table = spark.createDataFrame([(t, 1, "x") for t in texts * 2], "text string, n int, word string")
    found = {r.word: r.n for r in spelling.count_words(table, least=1).collect()}
    plain = Counter(w for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    assert found == {w: n for w, n in plain.items() if len(w) >= 5}
    assert spelling.spelling_groups(spelling.count_words(table.limit(0))).collect() == []


def test_exact_names_are_found_wherever_words_stand(spark):
    rng = random.Random(2)
    parts = ["mit", "MIT", "apache", "license", "License", "general", "public", "the", "é", "x1"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", ", ", "--"]) for _ in range(rng.randint(0, 60))) for _ in range(200)] + ["", None]
    found = licenses.add_notices(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, notices string")).collect()
    for row in found:
        text = texts[row.id] or ""
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
        for notice in licenses.NAMES:
            phrase = notice.words.split()
            expected = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            assert [h.first_word for h in row.notices if h.notice == notice.words and not h.edits] == expected
        assert row.n_words == len(words)
        for hit in row.notices:
            assert re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text[hit.start : hit.end].lower()) == words[hit.first_word : hit.last_word + 1]


def test_edited_notices_are_found_within_their_bound():
    def labels(text):
        return {(h["label"], h["edits"]) for h in licenses.search(text.encode())[1]}

    assert labels("under the MIT Licence.") == {("mit", 1)}
    assert labels("under the MTI Licence.") == set()
    assert labels("the GNÜ Genral Publik License") == {("gpl", 2)}
    assert labels("Redistributions and use in source and binary form") == {("bsd", 2)}
    assert labels("a permit license, a licensed mit") == set()
    many = licenses.search(("MIT license " * 2000 + "mit licens").encode())[1]
    assert len(many) == 2001 and [h["edits"] for h in many] == [0] * 2000 + [1]


def test_plain_words_do_not_depend_on_steps(monkeypatch):
    text = ("one, two\n\nthree -- " * 9).encode()
    whole = licenses.plain_words(text)
    monkeypatch.setattr(licenses, "STEP", 7)
    assert licenses.plain_words(text) == whole == b" " + b"one two three " * 9


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_the_formula(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "STEP", 40)
    rng = random.Random(7)
    vocabulary = ["Alpha", "beta", "ga-mma", "delta", "é", "7"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(120)] + [None, "", "alpha " * 25, "alpha " * 25]
    target = ["alpha beta alpha 7", None, "beta"]

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in side for b in features(text)[1]) for side in (texts, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected, order = {}, []
    for i, text in enumerate(texts):
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (len(found), weight, score)
        order += [(-score, i)] if n >= 20 else []
    ranks = {i: r + 1 for r, (_, i) in enumerate(sorted(order)[: len(order) * 30 // 100])}
    docs = spark.createDataFrame([(i, x, "kept", 5) for i, x in enumerate(texts)], "doc_id long, text string, s string, rank int")
    found = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30, longest=longest, buckets=50).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in found} == expected
    assert {r.doc_id: r["rank"] for r in found if r["rank"]} == ranks and {r.s for r in found} == {"kept"}
    assert resampling.resample(docs.where("doc_id < 0"), docs.where("doc_id < 0")).collect() == []


def test_a_sample_is_nearer_to_its_target(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    drawn = resampling.resample(docs, docs.where("lang = 'fr'"), percent=10).where(F.col("rank").isNotNull())
    assert drawn.where("lang = 'fr'").count() > 0.9 * drawn.count() > 10
