"""Groups of words that are spelling variants of one another.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A word's form is the most frequent of its near words if that is at
least ``ratio`` times as frequent as the word itself, and its root is where the
forms lead in the end.

Near words are found with chunks. The longer word is cut into two halves: one
edit leaves one of them as it is, and of the other half's two chunks one as
well. The shorter word gives the stretches that such chunks can meet, at their
own place or one beside it. Words that agree on a half and a chunk are compared;
the place of their first difference tells which agreement counts, so every pair
comes once.

Defined results: words are runs of the letters A to Z, a to z and U+00C0 to
U+00FF, and only A to Z are lower-cased; a null or empty text has none; repeated
rows count again; equal frequencies are decided by the smaller word in code-point
order; an empty table gives no words; other columns of the texts play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstat.llm.arrays import slices
from viewstat.session import cut_lineage

SHORTEST = 5
LEAST = 3
RATIO = 2
CHUNKS = 4
STEP = 1 << 20

#: For each Latin-1 byte what a word has there: a letter, lower-cased if it is A to Z, or a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text as Latin-1, in pieces of about a megabyte."""
    plain = (text or "").encode("latin-1", "replace").translate(LETTERS)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + STEP)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def count_words(table: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n) for every word of at least ``shortest`` letters that all texts together have ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            counts: Counter = Counter()
            for value in batch.column(text):
                for found in words(value.as_py()):
                    counts.update(found)
            long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= shortest}
            yield pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    counted = table.select(text).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def agreements(word: str, size: Column, shift: int) -> Column:
    """What ``word`` shares with each word of ``size`` letters, ``shift`` more than its own, that differs in one chunk only."""
    found = []
    for i in range(CHUNKS):
        start, end = F.floor(size * i / CHUNKS).cast("int"), F.floor(size * (i + 1) / CHUNKS).cast("int")
        before = F.substring(word, F.lit(1), start)
        after = F.substring(word, end + 1 - shift, size - end)
        found.append(F.struct(F.xxhash64(size, F.lit(i), before, after).alias("key"), end.alias("end")))
    return F.array(*found)


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words of (word, n) that are one edit apart, in both directions."""
    size = F.char_length("word")
    longer = counted.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(agreements("word", size, 0)))
    both = F.concat(agreements("word", size, 0), agreements("word", size + 1, 1))
    other = counted.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(both["key"]).alias("key"))
    once = (F.char_length("a") > F.char_length("b")) | (F.col("a") < F.col("b"))
    first_difference = F.substring("a", F.lit(1), F.col("end")) != F.substring("b", F.lit(1), F.col("end"))
    pairs = longer.join(other, "key").where(once & first_difference & (F.levenshtein("a", "b", 1) == 1))
    ways = [F.struct(F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ways)))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms are followed until they lead no further.

    Every round doubles the steps taken. A form is more frequent than its word by
    a fixed ratio, so chains are short and never closed.
    """
    now = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def spelling_groups(counted: DataFrame, ratio: float = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of (word, n)."""
    if ratio <= 1:
        raise ValueError("a form has to be more frequent than its word")
    counted = cut_lineage(counted.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counted).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    near = cut_lineage(near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = follow(near.where(F.col("form").isNotNull()))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
