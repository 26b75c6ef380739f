"""Drawing documents that resemble a target collection.

Words and runs of words are features, which a checksum deals to buckets. A
bucket's gain tells how much more common it is in the target than in the
documents, and a document's weight is the sum over its features. Weights plus
Gumbel noise are ranked, so the highest ones are a sample in which a document's
chance grows with its likeness to the target. The noise depends on the seed and
the document's id alone, so a repeated or restarted job draws the same sample.

Texts are read as bytes: a table of 256 bytes lower-cases A to Z and blanks what
separates words. A run of words has the checksum of its first words, carried on
over a blank and the next word.

Defined results: a null or empty text has no features and weight 0; texts with
fewer words than ``least_words`` are never drawn; repeated rows are drawn alike,
and equal scores go to the smaller id; with no target every document is as
likely as the others; an empty table gives no rows; columns named like the added
ones are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.llm.arrays import STEP, slices
from viewstat.llm.licenses import PLAIN
from viewstat.llm.tables import add_columns
from viewstat.operators.ranking import global_rank
from viewstat.session import cut_lineage

BUCKETS = 10_000
LEAST_WORDS = 20
SEED = 2024


def checksums(text: str | None, longest: int) -> Iterator[tuple[int, list[int]]]:
    """(length, checksums) of all runs of 1 to ``longest`` words, in pieces of about a megabyte of text."""
    plain, at, before = (text or "").encode().translate(PLAIN), 0, []
    while at < len(plain):
        end = plain.find(b" ", at + STEP)
        end = len(plain) if end < 0 else end
        # the last words of the piece before begin runs that end in this one
        words = before + plain[at:end].split()
        sums = list(map(crc32, words))
        yield 1, sums[len(before) :]
        if longest > 1:
            following = [b" " + word for word in words]
            for n in range(2, longest + 1):
                sums = list(map(crc32, following[n - 1 :], sums))
                yield n, sums[max(0, len(before) - n + 1) :]
            before = words[1 - longest :]
        at = end


def count_features(table: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n) over all texts; buckets without a feature are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            seen: Counter = Counter()
            for value in batch.column(text):
                for _, sums in checksums(value.as_py(), longest):
                    seen.update(sums)
            dealt: Counter = Counter()
            for value, n in seen.items():
                dealt[value % buckets] += n
            yield pa.RecordBatch.from_arrays([pa.array(dealt.keys(), pa.int64()), pa.array(dealt.values(), pa.int64())], ["bucket", "n"])

    return table.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """What a feature of each bucket adds to a weight, in thousandths of a natural logarithm.

    ``docs`` and ``target`` are (bucket, n). One number for each bucket comes to
    the driver, whatever the size of the tables.
    """
    both = docs.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t")))
    counts = {r.bucket: (r.s, r.t) for r in both.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).collect()}
    s, t = np.array([counts.get(b, (0, 0)) for b in range(buckets)], dtype=np.float64).reshape(-1, 2).T
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64).tolist()


def add_weights(table: DataFrame, gains: list[int], text: str = "text", longest: int = 1) -> DataFrame:
    """``table`` with ``n_words``, ``n_features`` and ``weight``."""
    gain = np.array(gains)

    def one(value: str | None) -> tuple[int, int, int]:
        words = features = weight = 0
        for n, sums in checksums(value, longest):
            words += len(sums) if n == 1 else 0
            features += len(sums)
            weight += int(gain[np.array(sums, np.int64) % len(gain)].sum())
        return words, features, weight

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.fromiter(chain.from_iterable(one(v.as_py()) for v in batch.column(text)), np.int64).reshape(-1, 3)
        return [pa.array(column) for column in found.T]

    return add_columns(table, text, "n_words bigint, n_features bigint, weight bigint", work)


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and ``key``."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(mark, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, key: str = "doc_id", text: str = "text", longest: int = 2, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Every document with its weight and score, and its ``rank`` if it is drawn.

    Of the documents that have ``least_words`` words, ``percent`` in a hundred
    are drawn. ``text`` is not returned.
    """
    gains = bucket_gains(count_features(docs, text, longest, buckets), count_features(target, text, longest, buckets), buckets)
    weighed = add_weights(docs, gains, text, longest).drop(text)
    # written first: finding the ranges of a global order reads its input once more
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise(F.col(key), seed)))
    eligible = F.col("n_words") >= least_words
    order = [(~eligible).cast("int"), F.col("score").desc(), F.col(key)]
    placed = global_rank(scored, order, "rank", dense_ties=False)
    drawn = F.floor(percent * placed.where(eligible).select(F.count(F.lit(1))).scalar() / 100)
    return placed.withColumn("rank", F.when(eligible & (F.col("rank") <= drawn), F.col("rank")))


def run_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts by their single words."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns) for name, columns in (("documents", ("doc_id", "text")), ("benchmark", ("text",))))
    return resample(docs, target, longest=1).select("doc_id", "n_features", "weight", "score", "rank")
