"""License notices in texts, found even if a few characters differ.

A notice may have as many edits as ``allowed`` says. Cut into one piece more than
that, it keeps at least one piece unchanged, so exact searches for the pieces
find every place where it can stand. There the ``regex`` library looks for the
notice with a bounded number of errors and gives the best match.

Texts are compared as words: runs of a to z, digits and characters from U+0080
on, A to Z lower-cased, with one blank between them. A notice begins and ends
with a word.

Defined results: a null or empty text has no words and no notices; repeated rows
are searched alike; overlapping notices are all reported, each place once for
each notice; columns named like the added ones are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.llm.arrays import STEP
from viewstat.llm.tables import add_columns

#: For each byte of UTF-8 what a word has there: A to Z lower-cased, a to z, digits and bytes from 0x80 on; else a blank.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")


@dataclass(frozen=True)
class Notice:
    """A short notice in plain words, and the license it names."""

    label: str
    words: str

    @property
    def allowed(self) -> int:
        """Edits that still count as this notice: one for every ten characters."""
        return len(self.words) // 10

    @cached_property
    def pieces(self) -> list[tuple[int, bytes]]:
        """(place, text) of the pieces of which one stays unchanged."""
        n, size = self.allowed + 1, len(self.words)
        cuts = [size * i // n for i in range(n + 1)]
        return [(a, self.words[a:b].encode()) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<= )(?:{regex.escape(self.words, special_only=True)}){{e<={self.allowed}}}(?= )")


#: The names of the best-known licenses.
NAMES = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)
#: Names of other licenses, and the first words of notices that name none.
NOTICES = NAMES + (
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("cc", "licensed under cc by"),
    Notice("cc", "creative commons attribution"),
)


def plain_words(text: bytes) -> bytes:
    """The words of a text with a blank around each."""
    plain, parts, at = text.translate(PLAIN), [], 0
    while at < len(plain):
        end = plain.find(b" ", at + STEP)
        end = len(plain) if end < 0 else end
        parts.append(b" ".join(plain[at:end].split()))
        at = end
    return b" ".join([b"", *filter(None, parts), b""])


def places(plain: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of each place in ``plain`` where ``notice`` stands.

    Edited places that overlap an exact or an earlier one are left out: the same
    words often match with a character more or less.
    """
    spare, size = notice.allowed, len(notice.words)
    starts = set()
    for place, piece in notice.pieces:
        at = plain.find(piece)
        while at >= 0:
            starts.add(at - place)
            at = plain.find(piece, at + 1)
    whole = b" %b " % notice.words.encode()
    exact = sorted(s for s in starts if s > 0 and plain.startswith(whole, s - 1))
    edited = {}
    for start in starts.difference(exact):
        # an edited notice can begin a few characters earlier or later; none of them has more than 4 bytes
        low = max(0, start - 1 - 4 * spare)
        window = plain[low : max(0, start) + size + 1 + 8 * spare].decode("utf-8", "surrogateescape")
        match = notice.pattern.search(window)
        if match and sum(match.fuzzy_counts):
            begin, end = (low + len(window[:i].encode("utf-8", "surrogateescape")) for i in match.span())
            edited[begin] = (begin, end, sum(match.fuzzy_counts))
    found, last = [(s, s + size, 0) for s in exact], 0
    for begin, end, edits in sorted(edited.values()):
        before = bisect_left(exact, end) - 1
        if begin >= last and (before < 0 or exact[before] + size <= begin):
            found.append((begin, end, edits))
            last = end
    return found


def word_spans(text: bytes, wanted: set[int]) -> dict[int, tuple[int, int]]:
    """Where the words with the given numbers begin and end, in characters."""
    spans, at, read = {}, 0, 0
    last = max(wanted, default=-1)
    for n, word in zip(range(last + 1), WORD.finditer(text.translate(PLAIN))):
        if n in wanted:
            at += len(text[read : word.start()].decode())
            read = word.start()
            spans[n] = (at, at + len(text[read : word.end()].decode()))
    return spans


def search(text: bytes, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[dict]]:
    """The number of words, and every notice found: where it stands in words and in characters, and its edits."""
    plain = plain_words(text)
    hits = sorted((*place, i) for i, notice in enumerate(notices) for place in places(plain, notice))
    number, at, blanks = {}, 0, 0
    for place in sorted({p for hit in hits for p in hit[:2]}):
        blanks += plain.count(b" ", at, place)
        number[place], at = blanks - 1, place
    spans = word_spans(text, set(number.values()))
    found = [
        {
            "label": notices[i].label,
            "notice": notices[i].words,
            "first_word": number[start],
            "last_word": number[end],
            "start": spans[number[start]][0],
            "end": spans[number[end]][1],
            "edits": edits,
        }
        for start, end, edits, i in hits
    ]
    return plain.count(b" ") - 1, found


HITS = "array<struct<label: string, notice: string, first_word: bigint, last_word: bigint, start: bigint, end: bigint, edits: bigint>>"


def add_notices(table: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``table`` with ``n_words`` and ``notices``, the places of all notices in the order of the text."""
    integers = ("first_word", "last_word", "start", "end", "edits")
    kind = pa.list_(pa.struct([(c, pa.int64() if c in integers else pa.string()) for c in ("label", "notice", *integers)]))

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [search((value.as_py() or "").encode(), notices) for value in batch.column(text)]
        return [pa.array([n for n, _ in found], pa.int64()), pa.array([hits for _, hits in found], kind)]

    return add_columns(table, text, f"n_words bigint, notices {HITS}", work)


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licenses; exact places of the three best-known names are counted on their own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    named = F.filter("notices", lambda hit: (hit["edits"] == 0) & hit["notice"].isin([n.words for n in NAMES]))
    likeness = F.transform("notices", lambda hit: 1 - hit["edits"] / F.length(hit["notice"]))

    def labels(hits) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")

    return add_notices(docs).withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        F.col("notices"),
    )
