"""Removing text that an earlier document already has, down to single bytes.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id. All strings of that length are compared, overlapping
ones too, by sorting suffixes; yet no sort sees more than a few megabytes:

1. A document with exactly the text of an earlier one goes as a whole. The others
   are dealt to blocks. The smallest ``K``-gram of each string is its
   anchor; equal strings have equal anchors. Blocks learn which of their anchors
   other documents have, too.
2. Only the stretches with such anchors are sent on, each different stretch once
   for a block, to the bucket of their anchor.
3. A bucket sorts the suffixes of its stretches. From their Burrows-Wheeler
   transform it derives the common prefixes by increasing length, extending all
   intervals backwards by one byte at a time and stopping at ``LENGTH``. What is
   still one interval then is one string, and its smallest document is known.
4. Blocks remove what documents with smaller ids have.

A passage in very many documents adds one stretch for each block and not one for
each document, so neither a block nor a bucket grows with the number of copies.

Defined results: a null text is empty; a text shorter than ``LENGTH`` stays
whole; documents with the same id don't remove from each other; a row without an
id comes after all others; an empty table gives an empty result; columns named
like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewstat.llm.arrays import STEP, mix, ranges, stream, window_runs

LENGTH = 50
K = 32
BLOCK_BYTES = 12 << 20
#: Bytes that are hashed together and suffixes that are sorted together, about: few enough for a core's cache.
HASHED_BYTES = 1 << 15
SORTED_BYTES = 1 << 17
_LAST = (1 << 63) - 1
_U = np.uint64


def common_strings(text: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): positions of ``text``, read in a circle, in the order of their suffixes.

    Neighbours in the order have the same group if they start with the same
    ``length`` bytes.
    """
    n = len(text)
    more = np.resize(text, n + 8).astype(np.int64)
    rank = more[:n].copy()
    for i in range(1, 8):
        rank <<= 8
        rank |= more[i : n + i]
    rank = rank.view(_U)
    width = 8
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        dense = np.empty(n, dtype=np.int64)
        dense[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if width >= length:
            break
        rank = (dense << 32 | np.roll(dense, -width)).view(_U)
        width *= 2
    where = np.empty(n, dtype=np.int64)
    where[order] = np.arange(n)
    following = where[(order + 1) % n]  # a step back in the transform: the suffix without its first byte
    first = text[order]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    one = np.flatnonzero(~new)
    left, right = following[one - 1], following[one]
    for _ in range(1, length):
        group = np.cumsum(new, dtype=np.int32)
        differ = group[left] != group[right]
        new[one[differ]] = True
        same = ~differ
        one, left, right = one[same], left[same], right[same]
    return order, np.cumsum(new) - 1


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int, step: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, key, first, last) for runs of strings with the same anchor, step by step.

    The strings start from ``first`` to ``last``. The key is a hash of all bytes
    of the stretch: of its first and its last string, which overlap.

    A run that reaches over the end of a step is put together first, so a text has
    the same stretches wherever it lies in ``data``.
    """

    def string(hashes, at):
        return hashes[at] * _U(0xD6E8FEB86659FD93) + hashes[at + length - K]

    def keyed(anchor, _, first, last, head, tail):
        return anchor, mix(head * _U(0x9E3779B97F4A7C15) + tail + (last - first).astype(_U)), first, last

    held = None
    for lo, hashes, _, _, first, last, gram in window_runs(data, offsets, K, length - K + 1, step):
        if not len(first):
            continue
        place = lo - (gram & _U(STEP - 1)).astype(np.int64)
        found = [gram >> _U(20), place, first + lo, last + lo, string(hashes, first), string(hashes, last)]
        if held and held[1][0] == place[0]:
            found[2][0], found[4][0] = held[2][0], held[4][0]
        elif held:
            found = [np.concatenate(x) for x in zip(held, found)]
        held = [x[-1:] for x in found]
        if len(found[0]) > 1:
            yield keyed(*[x[:-1] for x in found])
    if held:
        yield keyed(*held)


def _copies(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """(``copy``): ids of documents whose whole text an earlier one has."""
    texts = docs.where((F.octet_length(text) >= length) & F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("copy"), F.unhex(F.md5(text)).alias("code"))
    first = texts.groupBy("code").agg(F.min("copy").alias("least"), F.max("copy").alias("most")).where("least < most")
    return texts.join(first, "code").where("copy > least").select("copy").distinct()


def _block(table: pa.Table, key: str, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = stream(table.column(text))
    return data, offsets, np.asarray(table.column(key).combine_chunks().fill_null(_LAST))


def _new(ordered: np.ndarray) -> np.ndarray:
    """Where each value of a sorted array begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _owner(offsets: np.ndarray, place: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, place, side="right") - 1


def cut_out(data: np.ndarray, start: np.ndarray, size: np.ndarray, rows: int = 1 << 12) -> np.ndarray:
    """The given ranges of ``data``, one after the other; the positions of ``rows`` ranges are held at a time."""
    out, done = np.empty(int(size.sum()), data.dtype), 0
    for a in range(0, len(start), rows):
        part = data[ranges(start[a : a + rows], size[a : a + rows])]
        out[done : done + len(part)] = part
        done += len(part)
    return out


def widen(gone: np.ndarray, data: np.ndarray) -> None:
    """Mark all bytes of each UTF-8 character of which ``gone`` marks one, in place."""
    later = (data[1:] & 0xC0) == 0x80
    for _ in range(3):
        gone[:-1] |= gone[1:] & later
    for _ in range(3):
        gone[1:] |= gone[:-1] & later


def _packed(numbers: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values, each with the 32-bit ``numbers`` from one start to the next."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * 4).astype(np.int32).tobytes()), pa.py_buffer(numbers.astype(np.uint32).tobytes())])


def _unpacked(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = stream(values)
    return np.frombuffer(data.tobytes(), np.uint32), offsets // 4


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, characters: bool = False, step: int = HASHED_BYTES) -> DataFrame:
    """``docs`` without ``text``, but with kept (its remaining bytes), n_bytes, n_removed and n_spans.

    With ``characters`` a character goes if any of its bytes does, so that what is
    left is valid text. Blocks hash ``step`` bytes at a time.
    """
    parts = 1 + int((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) / BLOCK_BYTES)
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "__block")
    dealt = docs.withColumn("__block", F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(parts)).cast("int"))
    names = [f.name for f in docs.schema.fields if f.name != text]

    def bucket(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (anchor % _U(parts)).astype(np.int64), (anchor // _U(parts)).astype(np.uint32)

    def without_copies(table: pa.Table, others: pa.Table) -> pa.Table:
        return table.filter(pc.invert(pc.is_in(table.column(key), others.column("copy").combine_chunks().drop_null())))

    def anchors(table: pa.Table, others: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "anchors": pa.array([], pa.binary())})
        block = table.column("__block")[0].as_py()
        data, offsets, _ = _block(without_copies(table, others), key, text)
        found = [gram >> _U(20) for *_, gram in window_runs(data, offsets, K, length - K + 1, step)]
        found = np.sort(np.concatenate(found)) if found else np.zeros(0, _U)
        to, rest = bucket(found[_new(found)])
        order = np.argsort(to, kind="stable")
        to, rest = to[order], rest[order]
        starts = _new(to)
        return pa.table(
            {
                "bucket": pa.array(to[starts].astype(np.int32)),
                "block": pa.array(np.full(len(starts), block, np.int32)),
                "anchors": _packed(rest, np.append(starts, len(to))),
            }
        )

    def shared(table: pa.Table) -> pa.Table:
        """Of the anchors in a bucket, those that two or more blocks have."""
        rest, starts = _unpacked(table.column("anchors"))
        _, which, count = np.unique(rest, return_inverse=True, return_counts=True)
        common = count[which] > 1
        ends = np.concatenate([[0], np.cumsum(common)])[starts]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "anchors": _packed(rest[common], ends), "copy": pa.nulls(table.num_rows, pa.int64())})

    def stretches(table: pa.Table, others: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "key": pa.array([], pa.int64()), "anchor": pa.array([], pa.int64()), "bytes": pa.array([], pa.binary()), "least": pa.array([], pa.int64()), "most": pa.array([], pa.int64())})
        block = table.column("__block")[0].as_py()
        data, offsets, ids = _block(without_copies(table, others), key, text)
        others = others.filter(pc.is_valid(others.column("bucket")))
        rest, starts = _unpacked(others.column("anchors"))
        known = np.sort(np.repeat(np.asarray(others.column("bucket")).astype(np.int64), np.diff(starts)) << 32 | rest)
        found = []
        for anchor, code, first, last in _stretches(data, offsets, length, step):
            to, rest = bucket(anchor)
            found.append((anchor, code, first.astype(np.int32), (last - first).astype(np.int32), ids[_owner(offsets, first)], _member(to << 32 | rest, known)))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 6
        anchor, code, first, more, doc, common = columns
        del found, columns, known
        # anchors that two documents of this block have
        common = common.astype(bool)
        alone = np.flatnonzero(~common)
        alone = alone[np.argsort(anchor[alone])]
        new = _new(anchor[alone])
        if len(new):
            docs_of = doc[alone]
            several = np.minimum.reduceat(docs_of, new) != np.maximum.reduceat(docs_of, new)
            common[alone] = np.repeat(several, np.diff(np.append(new, len(alone))))
        use = np.flatnonzero(common)
        use = use[np.argsort(code[use])]
        new = _new(code[use])
        one = use[new]
        least, most = (f.reduceat(doc[use], new) if len(new) else doc[:0] for f in (np.minimum, np.maximum))
        size = more[one].astype(np.int64) + length
        text_ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        data = cut_out(data, first[one].astype(np.int64), size)
        return pa.table(
            {
                "bucket": pa.array(bucket(anchor[one].astype(_U))[0].astype(np.int32)),
                "block": pa.array(np.full(len(one), block, np.int32)),
                "key": pa.array(code[one].astype(_U).view(np.int64)),
                "anchor": pa.array(anchor[one].astype(np.int64)),
                "bytes": pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(text_ends.tobytes()), pa.py_buffer(data.tobytes())]),
                "least": pa.array(least),
                "most": pa.array(most),
            }
        )

    def owners(table: pa.Table) -> pa.Table:
        """For runs of strings in a stretch the smallest document that has them, if it isn't the block's own."""
        code = np.asarray(table.column("key"))
        anchor = np.asarray(table.column("anchor"))
        least, most, block = (np.asarray(table.column(c)) for c in ("least", "most", "block"))
        data, offsets = stream(table.column("bytes"))
        out = []
        shares = 1 + len(data) // SORTED_BYTES
        share = (mix(anchor.astype(_U)) % _U(shares)).astype(np.int64)
        by_share = np.argsort(share, kind="stable")
        for rows in np.split(by_share, np.flatnonzero(np.diff(share[by_share])) + 1):
            if not len(rows):
                continue
            _, one, which = np.unique(code[rows], return_index=True, return_inverse=True)
            doc = np.full(len(one), _LAST)
            np.minimum.at(doc, which, least[rows])
            start, size = offsets[rows[one]], np.diff(offsets)[rows[one]]
            strings = size - length + 1
            found = np.repeat(doc, strings)
            # a stretch that is the only one of its anchor has no string in common with others
            _, of, count = np.unique(anchor[rows[one]], return_inverse=True, return_counts=True)
            mixed = count[of] > 1
            if mixed.any():
                order, group = common_strings(data[ranges(start[mixed], size[mixed])], length)
                by_place = np.full(len(order), _LAST)
                strings_at = ranges(np.cumsum(size[mixed]) - size[mixed], strings[mixed])
                by_place[strings_at] = np.repeat(doc[mixed], strings[mixed])
                new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
                smallest = np.minimum.reduceat(by_place[order], new)
                by_place[order] = smallest[group]
                found[np.repeat(mixed, strings)] = by_place[strings_at]
            owner = np.repeat(np.arange(len(one)), strings)
            turn = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])]))
            count = np.diff(np.append(turn, len(found)))
            at = turn - (np.cumsum(strings) - strings)[owner[turn]]
            # each row of the stretch gets the runs that are found for its bytes
            runs_of = np.bincount(owner[turn], minlength=len(one))
            begin = np.cumsum(runs_of) - runs_of
            pick = ranges(begin[which], runs_of[which])
            row = np.repeat(rows, runs_of[which])
            smaller = found[turn][pick] < most[row]
            row, pick = row[smaller], pick[smaller]
            out.append((block[row], code[row], at[pick], count[pick], found[turn][pick]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 5
        kinds = (np.int32, np.int64, np.int32, np.int32, np.int64)
        return pa.table({n: pa.array(c.astype(k)) for n, c, k in zip(("block", "key", "at", "n", "least"), columns, kinds)})

    kept_schema = T.StructType([f for f in docs.schema.fields if f.name != text] + T._parse_datatype_string("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").fields)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            table = table.slice(0, 0)
        data, offsets, ids = _block(table, key, text)
        copied = np.asarray(pc.is_in(table.column(key), found.column("copy").combine_chunks().drop_null()))
        found = found.filter(pc.is_valid(found.column("key")))
        code, at, n, least = (np.asarray(found.column(c)) for c in ("key", "at", "n", "least"))
        order = np.argsort(code, kind="stable")
        code, at, n, least = code[order], at[order], n[order], least[order]
        edge = np.zeros(len(data) + 1, dtype=np.int32)
        if len(code):
            for _, own, first, _ in _stretches(data, offsets, length, step):
                own = own.view(np.int64)
                a, b = np.searchsorted(code, own, side="left"), np.searchsorted(code, own, side="right")
                pick = ranges(a, b - a)
                start = np.repeat(first, b - a) + at[pick]
                later = ids[_owner(offsets, start)] > least[pick]
                np.add.at(edge, start[later], 1)
                np.add.at(edge, (start + n[pick] + length - 1)[later], -1)
        np.add.at(edge, offsets[:-1][copied], 1)
        np.add.at(edge, offsets[1:][copied], -1)
        gone = np.cumsum(edge[:-1], dtype=np.int32, out=edge[:-1]) > 0
        if characters:
            widen(gone, data)
        edge[0] = 0
        np.cumsum(gone, dtype=np.int32, out=edge[1:])
        total = edge[offsets].astype(np.int64)
        del edge
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = gone[edges]
        spans = np.searchsorted(np.flatnonzero(begins), offsets)
        left = (offsets - total).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~gone].tobytes())])
        columns = [table.column(c) for c in names] + [kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(total)), pa.array(np.diff(spans))]
        return pa.table(columns, names=[f.name for f in kept_schema.fields])

    narrow = dealt.select(key, text, "__block")
    copies = _copies(docs, key, text, length).select(F.pmod(F.xxhash64("copy"), F.lit(parts)).cast("int").alias("block"), "copy")
    whole = copies.groupBy("block")
    sent = narrow.groupBy("__block").cogroup(whole).applyInArrow(anchors, "bucket int, block int, anchors binary")
    common = sent.groupBy("bucket").applyInArrow(shared, "block int, bucket int, anchors binary, copy bigint").unionByName(copies, allowMissingColumns=True)
    sent = narrow.groupBy("__block").cogroup(common.groupBy("block")).applyInArrow(stretches, "bucket int, block int, key bigint, anchor bigint, bytes binary, least bigint, most bigint")
    found = sent.groupBy("bucket").applyInArrow(owners, "block int, key bigint, at int, n int, least bigint").unionByName(copies, allowMissingColumns=True)
    return dealt.groupBy("__block").cogroup(found.groupBy("block")).applyInArrow(cut, kept_schema)


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that earlier ones have."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
