"""Scoring texts with a language model that mixes predictions in the logistic domain.

Running text is predicted bit by bit, each byte as a short code for frequent and
a long one for rare bytes. The contexts reach over the ends of words: the last
bytes, the word so far, and the word so far with the one before. What followed a
context in all training text gives its log-odds; weights learned online, of
their own for each set of contexts that training has seen, combine them. The
product over a word's bits is mixed with the word's frequency in training and
its share of the document so far. The sum over a text is its logarithmic
probability; with its length it gives bits per byte.

Words are runs of characters other than white space, A to Z as a to z, and every
text ends with an end mark, which counts as a token. Of white space only the
character that ends a word is predicted.

Contexts are hashed to a fixed number of slots, so their counts have a fixed size
and are added up over all tasks. To count words, Spark deals documents to blocks
and words to buckets. A block sends each of its different words once; the word's
bucket counts it over all blocks and answers. So neither a frequent word nor a
large vocabulary ever meets in one task. Only counts of slots, weights and totals
reach the driver.

Defined results: a null or empty text is just an end mark; without training
texts all words are new; repeated rows are scored alike, and counted as often as
they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.llm.arrays import IN_WORD, byte_codes, powers, slices, stream, words
from viewstat.session import fresh_dir

BLOCK_BYTES = 12 << 20
#: Bytes that are predicted at once; contexts of longer texts begin anew after so many.
PIECE = 1 << 16
#: Contexts of each bit: the last 3 and 5 bytes, the word so far, and that with the word before.
CONTEXTS = 4
SLOT_BITS = 20
GATES = 1 << CONTEXTS
#: Log-odds are kept as whole numbers, so many for each unit.
SCALE = 12
#: What was seen is counted after so many bytes.
ROUND = 1 << 19
END = np.uint64(0x0E0D0E0D0E0D0E0D)
END_BYTE = 255  # never part of UTF-8
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U = np.uint64
_CODES = byte_codes(True)
_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = powers(_BASE, 2 * PIECE + 2), powers(pow(_BASE, -1, 1 << 64), 2 * PIECE + 2)


def byte_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits, number of bits) of a Huffman code for bytes that occur so often."""
    counts = np.maximum(counts, max(1, int(counts.sum()) >> 16))
    heap = sorted((int(n), i, [i]) for i, n in enumerate(counts))
    code, size = np.zeros(256, np.uint32), np.zeros(256, np.uint32)
    while len(heap) > 1:
        (n, i, zero), (m, _, one) = heapq.heappop(heap), heapq.heappop(heap)
        code[one] |= np.uint32(1) << size[one]
        size[zero + one] += 1
        heapq.heappush(heap, (n + m, i, zero + one))
    return code, size


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, whether a text or a part of one begins there): all texts with end marks, about ``PIECE`` bytes at a time."""
    size = np.diff(offsets)
    parts = np.maximum(1, -(-size // PIECE))
    begin = np.repeat(offsets[:-1] - PIECE * (np.cumsum(parts) - parts), parts) + PIECE * np.arange(parts.sum())
    last = np.zeros(len(begin), dtype=bool)
    last[np.cumsum(parts) - 1] = True
    stop = np.append(begin[1:], offsets[-1])
    # with end marks, so that many empty texts are split too
    reach = np.cumsum(stop - begin + 1)
    a = 0
    while a < len(begin):
        z = max(a + 1, int(np.searchsorted(reach, (reach[a - 1] if a else 0) + PIECE, side="right")))
        text = np.insert(_LOWER[data[begin[a] : stop[z - 1]]], stop[a:z][last[a:z]] - begin[a], END_BYTE)
        first = np.zeros(len(text) + 1, dtype=bool)
        first[begin[a:z] - begin[a] + np.cumsum(last[a:z]) - last[a:z]] = True
        yield text, first[:-1]
        a = z


def contexts(text: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Hashes of the ``CONTEXTS`` contexts of each byte."""
    at = np.arange(len(text), dtype=np.int32)
    place = at - np.maximum.accumulate(at * first)
    found, context = [], np.zeros(len(text), dtype=np.uint32)
    padded = np.zeros(len(text) + 5, dtype=np.uint32)
    padded[5:] = text
    padded[5:] += np.uint32(1)
    for back in range(1, 6):
        context += padded[5 - back : -back] * (place >= back)
        context *= np.uint32(0x2C1B3C6D)
        context ^= context >> np.uint32(15)
        if back in (3, 5):
            found.append(context.copy())
    total = np.zeros(len(text) + 1, dtype=_U)
    np.cumsum(_CODES.take(text, mode="clip") * _UP[: len(text)], out=total[1:])
    new = first.copy()
    new[1:] |= ~IN_WORD.take(text[:-1], mode="clip")
    begin = np.maximum.accumulate(at * new).astype(np.int64)
    word = (total[:-1] - total[begin]) * _DOWN[begin]
    word = ((word ^ word >> _U(29)) * _U(_BASE) >> _U(32)).astype(np.uint32)
    before = word[begin - 1]
    before[first[begin]] = 1
    return [*found, word, (before * np.uint32(0x85EBCA77) ^ word) * np.uint32(0x2C1B3C6D) + np.uint32(7)]


def bits(text: np.ndarray, first: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """(order, ends, slots of each context, values) of the first bits of all bytes, then the second ones, and so on.

    Bytes come in descending length of their codes, so those that have a further
    bit are the first. All bits are in one array: a context's slots are then read
    together, while they are in a core's cache.
    """
    size = code[1][text]
    order = np.argsort((255 - size).astype(np.uint8), kind="stable")
    size, value = size[order], code[0][text][order]
    left = len(text) - np.cumsum(np.bincount(size))[:-1]
    ends = np.concatenate([[0], np.cumsum(left)])
    nodes, bit = np.empty(ends[-1], np.uint32), np.empty(ends[-1], np.uint32)
    for i, (n, a, b) in enumerate(zip(left, ends, ends[1:])):
        rest = size[:n] - np.uint32(i)
        nodes[a:b] = (value[:n] >> rest | np.uint32(1 << i)) * np.uint32(0x85EBCA77)
        bit[a:b] = value[:n] >> (rest - np.uint32(1)) & np.uint32(1)
    slots = []
    for h in contexts(text, first):
        h, slot = h.take(order, mode="clip"), np.empty(ends[-1], np.uint32)
        for n, a, b in zip(left, ends, ends[1:]):
            np.bitwise_xor(h[:n], nodes[a:b], out=slot[a:b])
        slot *= np.uint32(0xC2B2AE3D)
        slot >>= np.uint32(32 - SLOT_BITS)
        slots.append(slot)
    return order, ends, slots, bit


def log_odds(seen: np.ndarray) -> np.ndarray:
    """For each context and slot the log-odds of a 1, from the counts of 0 and 1; 0 if there are none."""
    zeros, ones = seen[:, ::2].astype(np.float32), seen[:, 1::2].astype(np.float32)
    odds = np.clip(np.rint(np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1))) * SCALE), -127, 127).astype(np.int8)
    odds[(odds == 0) & (zeros + ones > 0)] = 1
    return odds


def _inputs(odds: np.ndarray, slots: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """(gate, log-odds by each context); the gate tells which contexts training has seen."""
    found = [o.take(s, mode="clip") for o, s in zip(odds, slots)]
    gate = np.zeros(len(found[0]), dtype=np.uint8)
    for i, x in enumerate(found):
        gate |= (x != 0) * np.uint8(1 << i)
    return gate, found


def _mixed(inputs: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Log-odds of a 1."""
    total = np.zeros(len(inputs[0]), dtype=np.float32)
    for x, w in zip(inputs, weights):
        total += x * w
    return total


@dataclass(frozen=True)
class BitModel:
    """The code of bytes, the log-odds of each context's slots, and the weights of each gate."""

    code: tuple[np.ndarray, np.ndarray]
    odds: np.ndarray
    weights: np.ndarray

    def log_probability(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms of the probability of each byte, and of each text's end."""
        found, ends = [], []
        for text, first in pieces(data, offsets):
            order, ends_of, slots, bit = bits(text, first, self.code)
            gate, inputs = _inputs(self.odds, slots)
            gate = gate.astype(np.int64)
            total = _mixed(inputs, [w.take(gate, mode="clip") for w in self.weights])
            total *= 1 - 2 * bit.astype(np.float32)
            wrong = 1 + np.exp(total)
            inverse = np.ones(len(text))
            for a, b in zip(ends_of, ends_of[1:]):
                inverse[: b - a] *= wrong[a:b]
            score = np.empty(len(text), dtype=np.float32)
            score[order] = -np.log(inverse)
            end = text == END_BYTE
            inside = IN_WORD[text]
            inside[1:] |= inside[:-1] & ~end[:-1]
            score[~inside] = 0
            found.append(score[~end])
            ends.append(score[end])
        return np.concatenate(found), np.concatenate(ends)


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    width = values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * width).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def _unpacked(table: pa.Table | pa.RecordBatch, column: str, kind) -> np.ndarray:
    return np.frombuffer(stream(table.column(column))[0].tobytes(), kind)


def _tokens(table: pa.Table, text: str) -> tuple[np.ndarray, ...]:
    """(start, hash, document) of all tokens; an end mark starts where its text ends."""
    data, offsets = stream(table.column(text))
    start, _, code = words(data, offsets)
    last = np.searchsorted(start, offsets[1:])
    sizes = np.diff(np.concatenate([[0], last])) + 1
    return np.insert(start, last, offsets[1:]), np.insert(code, last, END), np.repeat(np.arange(len(sizes)), sizes)


def _count_words(parts: int, text: str):
    """Each different word of a block, with how often training texts of the block have it."""

    def run(table: pa.Table) -> pa.Table:
        _, code, doc = _tokens(table, text)
        found, which = np.unique(code, return_inverse=True)
        learn = np.asarray(table.column("__learn"))[doc]
        count = np.bincount(which, weights=learn, minlength=len(found)).astype(np.uint32)
        to = (found % _U(parts)).astype(np.int64)
        order = np.argsort(to.astype(np.min_scalar_type(parts)), kind="stable")
        to, found, count = to[order], found[order], count[order]
        first = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
        cuts = np.append(first, len(to))
        block = np.full(len(first), table.column("__block")[0].as_py(), np.int32)
        return pa.table(
            {"bucket": to[first].astype(np.int32), "block": block, "codes": _packed(found, cuts), "counts": _packed(count, cuts)}
        )

    return run


_WORDS = "bucket int, block int, codes binary, counts binary"


_BUCKET = "blocks binary, cuts binary, codes binary, counts binary"


def _gather(table: pa.Table) -> pa.Table:
    """All words of a bucket as one row; ``cuts`` are where those of each block begin."""
    cuts = (stream(table.column("codes"))[1] // 8).astype(np.int64)
    whole = {c: [stream(table.column(c))[0].tobytes()] for c in ("codes", "counts")}
    return pa.table({"blocks": [np.asarray(table.column("block")).tobytes()], "cuts": [cuts.tobytes()]} | whole)


def _each(work):
    """``work`` on every bucket of a stored table, where a row is a bucket."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(pa.Table.from_batches([batch.slice(i, 1)])).to_batches()

    return run


def _totals(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(index of each row's words, count) of the different words in a bucket."""
    code, count = _unpacked(table, "codes", _U), _unpacked(table, "counts", np.uint32)
    found, which = np.unique(code, return_inverse=True)
    return which, np.bincount(which, weights=count, minlength=len(found)).astype(np.int64)


def _sum_words(table: pa.Table) -> pa.Table:
    total = _totals(table)[1]
    return pa.table({"tokens": [int(total.sum())], "types": [int((total > 0).sum())]})


def _answer(table: pa.Table) -> pa.Table:
    """For each word of each block its count in training."""
    which, total = _totals(table)
    cuts, codes = _unpacked(table, "cuts", np.int64), _unpacked(table, "codes", _U)
    return pa.table({"block": _unpacked(table, "blocks", np.int32), "codes": _packed(codes, cuts), "counts": _packed(total[which], cuts)})


def _count_bytes(text: str):
    """How often each byte occurs."""

    def run(batches):
        total = np.zeros(256, dtype=np.int64)
        for batch in slices(batches, text):
            data, offsets = stream(batch.column(text))
            total += np.bincount(_LOWER[data], minlength=256)
            total[END_BYTE] += len(offsets) - 1
        yield pa.RecordBatch.from_pydict({"byte": pa.array(range(256), pa.int32()), "n": total})

    return run


_LEARNED = "part int, seen binary, n bigint, weights array<double>"


def _learn(text: str, code: tuple[np.ndarray, np.ndarray]):
    """Counts of what follows each context in running text, and weights learned on the way.

    Text is predicted from what was counted before; the log-odds are renewed whenever that has doubled.
    """

    def run(batches):
        seen = np.zeros((CONTEXTS, 2 << SLOT_BITS), dtype=np.uint32)
        weights = np.full((CONTEXTS, GATES), 1 / CONTEXTS / SCALE, dtype=np.float32)
        odds, done, learned, counted, renewed = None, 0, 0, 0, 0

        for batch in slices(batches, text):
            for piece, first in pieces(*stream(batch.column(text))):
                _, ends, slots, bit = bits(piece, first, code)
                if odds is not None:
                    gates, inputs = _inputs(odds, slots)
                    for a, b in zip(ends, ends[1:]):
                        # bytes of one gate side by side, so that they have their weights and sums together
                        order = np.argsort(gates[a:b], kind="stable")
                        n = np.bincount(gates[a:b], minlength=GATES)
                        some = np.flatnonzero(n)
                        begin = (np.cumsum(n) - n)[some]
                        part = [x[a:b].take(order, mode="clip").astype(np.float32) for x in inputs]
                        total = _mixed(part, [np.repeat(w, n) for w in weights])
                        error = bit[a:b].take(order, mode="clip").astype(np.float32) - 1 / (1 + np.exp(-total))
                        for o, x in enumerate(part):
                            weights[o, some] += 0.3 / SCALE**2 * np.add.reduceat(error * x, begin) / (n[some] + 100)
                    learned += len(piece)
                for o, s in enumerate(slots):
                    # in order, so that neighbours in memory are counted one after the other
                    np.add.at(seen[o], np.sort(s << np.uint32(1) | bit), np.uint32(1))
                done += len(piece)
                if done >= ROUND:
                    counted, done = counted + done, 0
                    if counted >= 2 * renewed:
                        odds, renewed = log_odds(seen), counted
        rows = seen.reshape(32, -1)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(range(32), pa.int32()), "seen": [r.tobytes() for r in rows], "n": [learned] + [0] * 31, "weights": pa.array([weights.ravel().tolist()] + [[]] * 31, pa.list_(pa.float64()))}
        )

    return run


def _sum_learned(table: pa.Table) -> pa.Table:
    """Log-odds of all tasks' counts, and the mean of their weights."""
    seen = np.zeros((1, len(table.column("seen")[0].as_py()) // 4), dtype=np.float64)
    for x in table.column("seen"):
        seen[0] += np.frombuffer(x.as_buffer(), np.uint32)
    n, weights = np.asarray(table.column("n")), table.column("weights").to_pylist()
    mean = np.average(weights, axis=0, weights=n + 1e-9).tolist() if weights[0] else []
    return pa.table({"part": table.column("part")[:1], "seen": [log_odds(seen).tobytes()], "n": [int(n.sum())], "weights": pa.array([mean], pa.list_(pa.float64()))})


def fit_bits(docs: DataFrame, text: str = "text") -> BitModel:
    """What the running text of ``docs`` teaches of each context."""
    counts = np.zeros(256, dtype=np.int64)
    for byte, n in docs.select(text).mapInArrow(_count_bytes(text), "byte int, n bigint").groupBy("byte").agg(F.sum("n")).collect():
        counts[byte] = n
    code = byte_code(counts)
    rows = sorted(docs.select(text).mapInArrow(_learn(text, code), _LEARNED).groupBy("part").applyInArrow(_sum_learned, _LEARNED).collect())  # 32 rows of fixed size
    if not rows:
        return BitModel(code, np.zeros((CONTEXTS, 1 << SLOT_BITS), np.int8), np.zeros((CONTEXTS, GATES), np.float32))
    odds = np.frombuffer(b"".join(bytes(r.seen) for r in rows), np.int8).reshape(CONTEXTS, -1)
    return BitModel(code, odds, np.array(rows[0].weights, dtype=np.float32).reshape(CONTEXTS, GATES))


def _score(table: pa.Table, answers: pa.Table, text: str, names: list[str], tokens: int, types: int, model: BitModel) -> pa.Table:
    """Scores of a block's documents."""
    start, code, doc = _tokens(table, text)
    # the answers are for the different words of the block
    _, at = np.unique(code, return_inverse=True)
    count = _unpacked(answers, "counts", np.int64)[np.argsort(_unpacked(answers, "codes", _U))][at]
    n = np.bincount(doc, minlength=table.num_rows)
    base = np.bincount(doc, np.log10((count + 0.1) / (tokens + 0.1 * (types + 1))), minlength=len(n))
    by_bytes, by_end = model.log_probability(*stream(table.column(text)))
    spelled, last = np.empty(len(code)), np.zeros(len(code), dtype=bool)
    last[np.cumsum(n) - 1] = True
    spelled[last] = by_end
    if not last.all():
        spelled[~last] = np.add.reduceat(by_bytes, start[~last], dtype=np.float64)
    # how often the document already has the word, and the share of its words that were repeats
    key = doc << 32 | at
    order = np.argsort(key, kind="stable")
    first = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    run = np.arange(len(order))
    before = np.empty(len(order), dtype=np.int64)
    before[order] = run - np.maximum.accumulate(np.where(first, run, 0))
    place = run - np.repeat(np.cumsum(n) - n, n)
    repeats = np.concatenate([[0], np.cumsum(before > 0)])
    repeats = repeats[:-1] - np.repeat(repeats[np.cumsum(n) - n], n)
    trust = 0.5 * (repeats + 0.1) / (place + 2)
    by_words = (1 - trust) * 0.5 * count / max(1, tokens) + trust * before / np.maximum(1, place)
    with np.errstate(divide="ignore"):
        score = np.logaddexp(np.log(by_words), np.log((1 - trust) * 0.5) + spelled) / np.log(10)
    columns = [table.column(c) for c in names]
    new_columns = [n, np.bincount(doc, count > 0, minlength=len(n)).astype(np.int64), np.full(len(n), tokens), base, np.bincount(doc, score, minlength=len(n))]
    size = np.diff(stream(table.column(text))[1])
    new_columns.append(-new_columns[-1] * np.log2(10) / np.maximum(size, 1))
    return pa.table(columns + [pa.array(c) for c in new_columns], names=[*names, "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte), learning from rows where ``learn`` is true.

    ``base_score`` is the score by smoothed word frequencies alone; both are
    logarithms to base 10.
    """
    spark = docs.sparkSession
    parts = 1 + int((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) / BLOCK_BYTES)
    dealt = docs.select(key, text, F.coalesce(learn, F.lit(False)).alias("__learn"), F.pmod(F.xxhash64(key, text), F.lit(parts)).cast("int").alias("__block"))
    path = fresh_dir(spark, "words")
    dealt.groupBy("__block").applyInArrow(_count_words(parts, text), _WORDS).groupBy("bucket").applyInArrow(_gather, _BUCKET).write.parquet(path)
    buckets = spark.read.schema(_BUCKET).parquet(path)
    totals = buckets.mapInArrow(_each(_sum_words), "tokens bigint, types bigint").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = (x or 0 for x in totals)
    answers = buckets.mapInArrow(_each(_answer), "block int, codes binary, counts binary")
    model = spark.sparkContext.broadcast(fit_bits(docs.where(learn), text))

    def score(table: pa.Table, words: pa.Table) -> pa.Table:
        return _score(table, words, text, [key], tokens, types, model.value)

    kind = docs.schema[key].dataType.simpleString()
    return dealt.groupBy("__block").cogroup(answers.groupBy("block")).applyInArrow(score, f"`{key}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double")


def run_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model that learns from nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
