"""Operators on texts against brute-force versions, over small rows and odd ones."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed_domains
from viewstat.llm import chat, fingerprints, language_model, languages, mixing, pieces, quality_rules, repeats, similar_sets, url_lists
from viewstat.llm.arrays import minimizers, runs, stream

LINE = "the quick brown fox jumps over the lazy dog and then it sleeps under a tree all day long"
OTHER = "a wholly different text about rivers and hills with many words that no other text has in it today"
TEXTS = [LINE, LINE, LINE + " again", OTHER, f"{OTHER[:40]} {LINE} end", "", None, "one two", "one two", "é" * 60, "x" * 300, "x" * 300 + "y"]
DOCS = "doc_id long, text string, score string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", None) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_near_duplicates_match_all_pairs(docs, nothing):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_sets.similar_groups(nothing).count() == 0


def test_repeats_match_all_strings(docs, nothing, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 300)
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        expected[i] = (bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone))))
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected
    assert repeats.remove_repeats(nothing).count() == 0


def strings_removed(texts, length=50):
    first, left = {}, {}
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first.setdefault(text[at : at + length], i) < i:
                gone[at : at + length] = b"\1" * length
        left[i] = "".join(c for c, g in zip(text, gone) if not g)
    return left


def test_repeats_across_steps_match_all_strings(spark):
    # random letters stand for texts with passages in common; some texts are whole copies
    rng = np.random.default_rng(3)
    passages = ["".join(rng.choice(list("abcdefgh "), n)) for n in range(50, 70)]
    texts = []
    for i in range(240):
        fill = ["".join(rng.choice(list("abcdefgh "), n)) for n in rng.integers(0, 40, 3)]
        texts.append(texts[int(rng.integers(i))] if i % 5 == 4 else fill[0] + passages[rng.integers(20)] + fill[1] + passages[rng.integers(20)] + fill[2])
    rows = [(i, t) for i, t in enumerate(texts)]
    expected = strings_removed(texts)
    for seed in range(2):
        docs = spark.createDataFrame([rows[i] for i in np.random.default_rng(seed).permutation(len(rows))], "doc_id long, text string")
        found = repeats.remove_repeats(docs, step=150).collect()
        assert {r.doc_id: bytes(r.kept).decode() for r in found} == expected


def test_passages_are_cut_out_in_little_memory():
    data = np.frombuffer(("aé日😀" * 100_000).encode(), np.uint8)
    start = np.arange(0, len(data) - 60, 10)
    tracemalloc.start()
    found = repeats.cut_out(data, start, np.full(len(start), 60))
    gone = np.zeros(len(data), bool)
    gone[[0, 2, 14, 18]] = True
    repeats.widen(gone, data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found, np.lib.stride_tricks.sliding_window_view(data, 60)[start].ravel())
    assert np.flatnonzero(gone).tolist() == [0, 1, 2, 13, 14, 15, 16, 17, 18, 19]
    assert peak < 3 * len(found)  # a position for each byte takes eight times as much


def test_winnowing_matches_every_window():
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(list("ab "), n)) for n in (0, 1, 4, 5, 9, 12, 40, 300)]
    data, offsets = stream(pa.array(texts))
    place, _ = minimizers(data, offsets, 5, 8)
    for text, lo, hi in zip(texts, offsets[:-1], offsets[1:]):
        grams = (runs(np.frombuffer(text.encode(), np.uint8), 5) >> np.uint64(20)).tolist() if len(text) >= 5 else [0][: len(text)]
        chosen = set()
        for s in range(max(1, len(grams) - 7) if grams else 0):
            window = grams[s : s + 8]
            chosen.add(s + max(i for i, g in enumerate(window) if g == min(window)))
        assert sorted(chosen) == (place[(place >= lo) & (place < hi)] - lo).tolist()


def test_fingerprints_of_equal_and_empty_texts(docs, nothing):
    found = {r.doc_id: r for r in fingerprints.add_fingerprints(docs, {"text": "print"}).collect()}
    assert found[0]["print"] == found[1]["print"] and found[0].score == "kept"
    assert found[5]["print"].hashes == found[6]["print"].hashes == []
    assert fingerprints.add_fingerprints(nothing, {"text": "print"}).count() == 0


def best_path(vocabulary, text):
    """Scores by a plain search over all pieces that end at each byte."""
    texts = {bytes(vocabulary.text[a : a + n]): i for i, (a, n) in reversed(list(enumerate(zip(vocabulary.starts, vocabulary.sizes)))) if n and i not in vocabulary.byte_ids}
    data = b" " + text.encode()
    best = [0.0] + [-1e18] * len(data)
    for end in range(1, len(best)):
        for start in range(max(0, end - 50), end):
            piece = texts.get(data[start:end], vocabulary.byte_ids[data[start]] if end - start == 1 else None)
            if piece is not None:
                best[end] = max(best[end], best[start] + vocabulary.scores[piece])
    return best[-1]


def test_pieces_have_the_best_score_and_come_back(docs, nothing):
    vocabulary = pieces.read_vocabulary()
    texts = [LINE, "  two  blanks ", "日本語 ñ ▁", "a" * 300, "\n\tx"]
    for text, ids in zip(texts, pieces.encode(pa.array(texts), vocabulary).to_pylist()):
        assert vocabulary.scores[ids].sum() == pytest.approx(best_path(vocabulary, text))
    found = pieces.add_pieces(docs, vocabulary).collect()
    assert all(r.round_trip and r.score == "kept" for r in found) and found[6].token_ids == []
    assert pieces.add_pieces(nothing, vocabulary).count() == 0


def test_streamed_search_equals_the_whole_one(monkeypatch):
    # these scores add up without rounding, so equal paths tie exactly
    known = [(i, t, s) for i, (t, s) in enumerate([(b"a", -3.0), (b"b", -3.5), (b"aa", -4.0), (b"ab", -5.0), (b"bab", -4.5), (b"abba", -6.25)])]
    vocabulary = pieces.build_vocabulary(known, list(range(6, 262)))
    draw = np.random.default_rng(5)
    texts = [bytes(draw.choice([97, 98], n).astype(np.uint8)) for n in (1, 63, 64, 65, 900)]
    texts += [b"a" * 501, b"ab" * 300, b"ba" * 70 + b"c" + b"ab" * 90]  # the paths of equal letters never meet
    whole = pieces.encode(pa.array(texts), vocabulary).to_pylist()
    monkeypatch.setattr(pieces, "WINDOW", 16)
    parts = [list(pieces.search_stream(vocabulary, np.frombuffer(b" " + t, np.uint8))) for t in texts]
    assert len(parts[4]) > 10 and [len(x) for x in parts[5]] == [1, 251]  # the blank in front, then all the rest
    assert pieces.encode(pa.array(texts), vocabulary).to_pylist() == whole
    monkeypatch.setattr(pieces, "STEP", 8)
    assert pieces.encode(pa.array(texts), vocabulary).to_pylist() == whole


def test_language_model_counts_and_learns(spark, docs, nothing, sf0001):
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") != 3).collect()}
    tokens = {i: re.findall(r"\S+", (t or "").lower()) + ["\n"] for i, t in enumerate(TEXTS)}
    known = Counter(w for i, x in tokens.items() if i != 3 for w in x)
    for i, x in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(x), sum(w in known for w in x), sum(known.values()))
        base = sum(np.log10((known[w] + 0.1) / (sum(known.values()) + 0.1 * (len(known) + 1))) for w in x)
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    unseen = language_model.score_texts(table, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0 AND n_tokens > 100")
    assert unseen.agg(F.avg("bits_per_byte")).first()[0] < 3.5  # letters at random take 4.7
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_bits_of_all_bytes_are_listed_together():
    text = np.frombuffer(b"a bee and a bear", np.uint8)
    first = np.arange(len(text)) == 0
    code = language_model.byte_code(np.bincount(text, minlength=256))
    order, ends, slots, values = language_model.bits(text, first, code)
    hashes = language_model.contexts(text, first)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        assert sorted(order[: b - a]) == [at for at, c in enumerate(text) if code[1][c] > i]
        for at, place in zip(order.tolist(), range(a, b)):
            word, size = int(code[0][text[at]]), int(code[1][text[at]])
            assert values[place] == word >> (size - i - 1) & 1
            node = (word >> (size - i) | 1 << i) * 0x85EBCA77 % (1 << 32)
            assert [int(s[place]) for s in slots] == [(int(h[at]) ^ node) * 0xC2B2AE3D % (1 << 32) >> 12 for h in hashes]


def test_language_model_knows_the_order_of_words(spark):
    # made-up word chains: each word has one successor
    chain = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath"]
    texts = [" ".join((chain * 3)[i % 8 : i % 8 + 12]) for i in range(400)]
    texts += [" ".join(chain), " ".join(reversed(chain)), " ".join(chain), None, "", "x" * 70_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(1)
    found = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") < 400).where("doc_id >= 400").collect()}
    assert found[400] > found[401] + 3  # a thousand times as likely as the same words backwards
    assert found[400] == pytest.approx(found[402]) and found[403] == pytest.approx(found[404])
    assert all(np.isfinite(x) and x < 0 for x in found.values())


def test_quality_counts(docs, nothing, spark):
    text = "\n".join([LINE, LINE, "# $5 & more !", "", " "])
    m = quality_rules.measure(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    words = text.split()
    assert (m[0].measures.n_words, m[0].measures.word_chars) == (len(words), sum(map(len, words)))
    assert (m[0].measures.n_symbols, m[0].measures.n_dup_lines, m[0].measures.n_repeat_words) == (3, 1, 2 * len(LINE.split()))
    assert m[1].measures.n_words == 0
    assert {r.doc_id for r in quality_rules.apply_rules(docs).collect() if "too_short" in r.failed} >= {5, 6, 7}
    assert quality_rules.apply_rules(nothing).count() == 0


def test_languages_are_told_apart(spark, docs, nothing, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    test = F.col("doc_id") % 3 == 0
    model = languages.fit_languages(table.where(~test))
    right = languages.identify(table.where(test), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    odd = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert odd[5].lang_pred == odd[6].lang_pred == "und" and not odd[6].accepted
    assert {r.lang_pred for r in languages.identify(docs, languages.fit_languages(docs)).collect()} == {"und"}
    assert languages.identify(nothing, model).count() == 0


def test_unlearned_languages_are_rejected(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    short = spark.createDataFrame([(-1, "A.", "en"), (-2, "B.", "es"), (-3, "C.", "fr")], table.schema)  # made up: texts without a trigram
    test = F.col("doc_id") % 3 == 0
    model = languages.fit_languages(table.where(~test & (F.col("lang") != "de")).union(short))
    found = languages.identify(table.where(test | (F.col("lang") == "de")), model)
    accepted = dict(found.groupBy(F.col("lang") == "de").agg(F.avg(F.col("accepted").cast("double"))).collect())
    assert accepted[True] < 0.05 and accepted[False] > 0.95


def test_mixture_meets_its_targets(spark):
    # invented word lists stand for two domains
    rows = [(i, ("alpha beta gamma " if i % 4 else "delta omega sigma ") * (5 + i % 3)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 > 0, "a").otherwise("b").alias("domain"))
    mixed, model = mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}, repeat=True)
    used = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("membership")[i]) for i in range(2)]
    a, b, low = mixed.agg(*used, F.min("rate")).first()
    assert model.names == ("a", "b") and low >= 0
    assert a / (a + b) == pytest.approx(0.5, abs=0.02)
    alone, _ = mixing.mix(docs, labels.where("false"))
    assert {r.rate for r in alone.collect()} == {1.0}


def test_ten_labels_are_enough_for_words_of_their_own(spark):
    # invented words stand for two domains, one of them rare
    rare = [i % 60 == 0 for i in range(600)]
    docs = spark.createDataFrame([(i, ("omega " if r else "alpha ") * 3 + f"beta gamma{i % 7}") for i, r in enumerate(rare)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 600").select("doc_id", F.when(F.col("doc_id") % 60 == 0, "rare").otherwise("common").alias("domain"))
    mixed, model = mixing.mix(docs, labels)
    found = {r.doc_id: r.membership[1] for r in mixed.collect()}
    assert model.names == ("common", "rare")
    assert all((found[i] > 0.5) == r for i, r in enumerate(rare))
    assert found[600] == found[601] == pytest.approx(10 / 600, abs=1e-3)


def test_rare_toxic_text_costs_no_clean_documents(spark, tmp_path):
    # invented words stand for clean, poor and toxic text
    kinds = ["toxic" if i % 200 == 0 else "poor" if i % 100 == 1 else "good" for i in range(6000)]
    words = {"good": "alpha beta gamma", "poor": "click here now", "toxic": "delta omega sigma"}
    docs = spark.createDataFrame([(i, f"{words[k]} " * (5 + i % 3) + str(i)) for i, k in enumerate(kinds)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(k == "good"), int(k == "toxic")) for i, k in enumerate(kinds)], "doc_id long, quality int, toxic int")
    marks.write.parquet(f"{tmp_path}/labels.parquet")
    kept = Counter(kinds[r.doc_id] for r in mixed_domains(spark, docs, str(tmp_path)).collect())
    assert kept["good"] == kinds.count("good")
    assert kept["toxic"] <= 0.01 * kept.total() and kept["poor"] <= 0.04 * kept.total()


def test_mixture_limits():
    limited = [False, True, True]
    (good, _), poor, toxic = mixing.goals([985.0, 10.0, 5.0], [0.95, 0.04, 0.01], limited)
    assert good >= 985 and poor[0] == 10 < poor[1] and toxic[0] == 5 < toxic[1]
    ends = mixing.goals([770.0, 110.0, 120.0], [0.95, 0.04, 0.01], limited)
    assert [low / sum(x for x, _ in ends) for low, _ in ends] == pytest.approx([0.95, 0.04, 0.01])
    assert mixing.goals([0.0, 0.0, 5.0], [0.95, 0.04, 0.01], limited)[2][0] >= 5


def test_chat_layouts_come_back(spark):
    text = "</s>[INST] <|end|>\n <\\|turn|> ok [/INST]"  # made up to look like the marks of a template
    rows = spark.createDataFrame([(1, 1, "assistant", text, 0), (1, 0, "user", None, 0)], "id long, turn long, role string, text string, extra long")
    one = chat.format_chats(rows, "id").select(chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned(F.col("formatted"), F.col("loss_runs")).alias("l")).first()
    assert [tuple(t) for t in one.t] == [("user", ""), ("assistant", text)] and one.l == text
    for table in (
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", text)])], "id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", text)])], "id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame([(1, "hi", text)], "id long, prompt string, response string"),
        spark.createDataFrame([(1, "hi", "", text)], "id long, instruction string, input string, output string"),
    ):
        turns = chat.format_chats(table, "id").select(chat.read_turns(F.col("formatted"))).first()[0]
        assert [tuple(t) for t in turns] == [("user", "hi"), ("assistant", text)]
    assert chat.conversation_digests(rows.where("false"), "id").count() == 0


def test_rows_of_several_layouts_keep_their_turns(spark):
    # conversations made up for the test
    said = "id long, messages array<struct<role:string,content:string>>, prompt string, response string, instruction string, input string, output string, note string"
    both = [("user", "hi"), ("assistant", "yes")]
    rows = [
        (1, both, None, None, None, None, None, "x"),
        (2, None, "hi", "yes", None, None, None, None),
        (3, [], None, None, "hi", None, "yes", None),
        (4, None, None, None, "a", "b", "yes", "x"),
        (5, None, "hi", None, None, None, None, None),  # no answer
        (6, both, "hi", "no", None, None, None, None),  # two layouts, both whole
        (7, [("user", None)], "hi", "yes", None, None, None, None),  # only one of two is whole
        (8, None, None, None, None, None, None, None),
    ]
    found = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, said), "id").collect()}
    assert found == {1: both, 2: both, 3: both, 4: [("user", "a\n\nb"), ("assistant", "yes")], 5: [("user", "hi"), ("assistant", None)], 6: both, 7: both, 8: []}

    said = "id long, turn int, role string, text string, prompt string, completion string"
    rows = [(1, 1, "assistant", "yes", None, None), (1, 0, "user", "hi", None, None), (2, None, None, None, "hi", "yes")]
    found = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical_turns(spark.createDataFrame(rows, said), "id").collect()}
    assert found == {1: both, 2: both}


def test_url_lists_hold_at_fetch_time(spark):
    entries = spark.createDataFrame(
        [("bad.example", 10, True), ("bad.example", 20, False), ("ok.example/forum", 0, True), (None, 1, True)], "pattern string, at long, listed boolean"
    )
    rows = [("http://x.bad.example/a?b", 9, None), ("http://x.bad.example/a?b", 10, "bad.example"), ("https://BAD.example:80", 19, "bad.example"), ("http://bad.example", 20, None)]
    rows += [("http://ok.example/forum/1", 5, "ok.example/forum"), ("http://ok.example/forums", 5, None), ("HTTP://OK.example/Forum", 5, None), (None, 5, None), ("http://bad.example", None, None), ("http://notbad.example", 15, None)]
    captures = spark.createDataFrame([(*r, i) for i, r in enumerate(rows + rows)], "url string, fetched_at long, want string, pattern long")
    found = url_lists.filter_captures(captures, entries).collect()
    assert len(found) == 2 * len(rows) and all(r.listed_as == r.want and r.listed == (r.want is not None) for r in found)
