"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed byte trigrams. Each language
has several centroids, found by clustering its vectors, so one language may hold
unlike kinds of text. A text gets the language of the centroid with the highest
cosine; if it is further from that centroid than nearly all training texts of the
language are when cut to about its length, it is rejected.

How often a trigram occurs is counted over all training texts. Only the
centroids are fitted on a sample, of about ``SAMPLE`` texts for each language.

Defined results: a text that is null or has no letter is ``und`` with score 0
and rejected; a text too short for a trigram is rejected too; ties go to the first language in the alphabet; repeated rows are
judged alike; without any training text everything is ``und``; columns named
like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.llm.arrays import stream
from viewstat.llm.tables import add_columns

BUCKETS = 4096
SAMPLE = 400
CENTROIDS = 3
#: A text is rejected if it is further away than this share of the training texts.
NEARLY_ALL = 0.99
#: Limits for texts of 1, 2, 4, ... trigrams; the last is for all longer ones.
LENGTHS = 11
#: A centroid with fewer texts of a length has the limit of its language.
ENOUGH = 50
UNKNOWN = "und"

#: A to Z in lower case; all other ASCII characters but letters as blanks.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """``names[i]`` is the language of ``centroids[i]``; its texts of ``2**b`` trigrams or more lie within ``radius[i, b]``."""

    weights: np.ndarray
    centroids: np.ndarray
    names: tuple[str, ...]
    radius: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each bucket of trigrams occurs in the whole text."""
    data, offsets = stream(texts)
    counts = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    if len(data) < 3:
        return counts
    step = 1 << 20
    flat = counts.reshape(-1)
    for lo in range(0, len(data) - 2, step):
        code = _LETTERS[data[lo : lo + step + 2]]
        a, b, c = code[:-2], code[1:-1], code[2:]
        bucket = ((a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(20)).astype(np.int64)
        where = np.arange(lo, lo + len(a))
        first, last = np.searchsorted(offsets, [lo, lo + len(a) - 1], side="right") - 1
        inner = np.clip(offsets[first : last + 2] - lo, 0, len(a))
        text = np.repeat(np.arange(last - first + 1), np.diff(inner))
        good = ((a & b & c) != 32) | (a != b) | (b != c)
        good &= where + 2 < offsets[1:][first + text]
        found = np.bincount((text * BUCKETS + bucket)[good], minlength=(last - first + 1) * BUCKETS)
        flat[first * BUCKETS : (last + 1) * BUCKETS] += found
    return counts


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = counts * weights
    size = np.sqrt(np.einsum("ij,ij->i", out, out))
    return out / np.maximum(size, 1e-12)[:, None]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _text_frequency(table: DataFrame, text: str) -> np.ndarray:
    """In how many texts each bucket occurs; each task sends one row of sums for a batch."""

    def run(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                total += (trigram_counts(batch.column(0).slice(at, 256)) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    found = table.select(text).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BUCKETS)
    for bucket, n in found:
        out[bucket] = n
    return out


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: (centroids, length of the sum of each one's members).

    It starts from the row nearest to the mean, then from rows far from all before.
    """
    start = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(start) < min(k, len(rows)):
        nearest = (rows @ rows[start].T).max(axis=1)
        start.append(int(np.argsort(nearest, kind="stable")[len(rows) // 20]))
    centres = rows[start]
    for _ in range(rounds):
        of = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[of == i].sum(axis=0) if (of == i).any() else centres[i] for i in range(len(centres))])
        length = np.maximum(np.linalg.norm(sums, axis=1), 1e-12)
        centres = sums / length[:, None]
    return centres, length


def _distances(texts: pa.Array, own: np.ndarray, model: LanguageModel, length: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(b, nearest centroid, distance) of the texts, cut to about ``2**b`` trigrams; shorter ones are left out.

    ``own`` tells which centroids each text's language has. A text doesn't count
    as a part of its centroid, or it would seem nearer than new texts are.
    """
    texts = texts.cast(pa.binary())
    size = np.diff(stream(texts)[1])
    whole = vectors(trigram_counts(texts), model.weights)
    near = np.where(own, whole @ model.centroids.T, -1)
    member = near.argmax(axis=1)
    total = length[member]
    others = np.sqrt(np.maximum(total**2 - 2 * total * near[np.arange(len(member)), member] + 1, 0))
    for b in range(LENGTHS):
        rows = np.flatnonzero(size >= 2**b + 2)
        if not len(rows):
            return
        part = vectors(trigram_counts(pc.binary_slice(texts.take(pa.array(rows)), 0, 2**b + 2)), model.weights)
        near = np.where(own[rows], part @ model.centroids.T, -1)
        at = np.arange(len(rows)), member[rows]
        without = near[at] * total[rows] - np.einsum("ij,ij->i", part, whole[rows])
        near[at] = np.where(others[rows] > 0.01, without / np.maximum(others[rows], 0.01), 0)
        yield b, near.argmax(axis=1), 1 - near.max(axis=1)


def _limits(found: list[tuple[int, int, float]], names: list[str]) -> np.ndarray:
    """The radius of each centroid for each length, from (centroid, length, distance); longer texts never have a wider one."""
    centroid, length, distance = (np.array(x) for x in zip(*found)) if found else np.zeros((3, 0))
    language = np.unique(names, return_inverse=True)[1]
    radius = np.ones((len(names), LENGTHS))
    for i in range(len(names)):
        for b in range(LENGTHS):
            near = distance[(centroid == i) & (length == b)]
            if len(near) < ENOUGH:
                near = distance[(language[centroid.astype(int)] == language[i]) & (length == b)]
            if len(near):
                radius[i, b] = np.quantile(near, NEARLY_ALL)
    return np.minimum.accumulate(radius, axis=1)


def fit_languages(table: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows of ``table`` that have a language and a letter.

    The sample for the centroids is chosen by a hash of ``key`` and the text.
    """
    known = table.where(F.col(language).isNotNull() & has_letter(F.col(text))).select(text, language, F.xxhash64(key, text).alias("at"))
    sizes = dict(known.groupBy(language).count().collect())
    if not sizes:
        return LanguageModel(np.zeros(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32), (), np.zeros((0, LENGTHS)))
    weights = np.log((1 + sum(sizes.values())) / (1 + _text_frequency(known, text))).astype(np.float32)
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col(language) == name, min(1.0, sample / n)).otherwise(share)
    drawn = known.where(F.pmod("at", F.lit(1_000_000)) < share * 1_000_000).select(language, text)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = vectors(trigram_counts(part.column(1)), weights).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in found], pa.binary())], ["name", "vector"])

    rows: dict[str, list[bytes]] = {}
    for name, vector in drawn.mapInArrow(run, "name string, vector binary").collect():
        rows.setdefault(name, []).append(bytes(vector))
    centroids, names, lengths = [], [], []
    for name in sorted(rows):
        own = np.stack([np.frombuffer(x, np.float32) for x in sorted(rows[name])])
        centres, length = cluster(own, CENTROIDS)
        centroids.append(centres)
        names += [name] * len(centres)
        lengths.append(length)
    if not names:
        return LanguageModel(weights, np.zeros((0, BUCKETS), np.float32), (), np.zeros((0, LENGTHS)))
    model = LanguageModel(weights, np.concatenate(centroids).astype(np.float32), tuple(names), np.ones((len(names), LENGTHS)))
    length = np.concatenate(lengths)

    def measure(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = np.array(part.column(0).to_pylist())[:, None] == np.array(names)
                for b, nearest, distance in _distances(part.column(1), own, model, length):
                    yield pa.RecordBatch.from_arrays([pa.array(nearest, pa.int32()), pa.array(np.full(len(nearest), b), pa.int32()), pa.array(distance, pa.float64())], ["centroid", "length", "distance"])

    found = drawn.mapInArrow(measure, "centroid int, length int, distance double").collect()  # a few numbers for each sampled text
    return replace(model, radius=_limits(found, names))


def identify(table: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``table`` with lang_pred, score (cosine, 0 to 1) and accepted."""
    names = np.array([*model.names, UNKNOWN])

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        if not model.names:
            n = batch.num_rows
            return [pa.array([UNKNOWN] * n, pa.string()), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))]
        counts = trigram_counts(batch.column(text))
        near = vectors(counts, model.weights) @ model.centroids.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(best)), best].astype(np.float64), 0, 1)
        size = np.clip(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), 0, LENGTHS - 1)
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array((score > 0) & (1 - score <= model.radius[best, size]))]

    found = add_columns(table, text, "lang_pred string, score double, accepted boolean", work, rows=1024)
    letters = has_letter(F.col(text))
    return found.withColumns(
        {
            "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(letters, F.col("score")).otherwise(0.0),
            "accepted": F.col("accepted") & letters,
        }
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
