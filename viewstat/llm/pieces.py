"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search finds the pieces of a vocabulary with the highest sum of scores. It
reads a text as a stream and keeps the scores of a window as long as the longest
piece. Where the backpointers of all its boundaries lead to one and the same
boundary, the ids up to there are final and leave the memory. Until then a byte
costs one number.

Where no piece of the vocabulary reaches over a boundary, all paths meet whatever
the scores. Most of these boundaries lie between words, so the short stretches
between them are searched once for each batch, all at the same time.

The model file is only read, never trained. If it holds merge ranks (BPE) and
not probabilities, a piece of rank r scores ``-log(r)``, as word frequencies fall
with their rank; long pieces then win over their parts, but ids can differ from
those of a merging encoder. Bytes without a piece are encoded one by one, so
decoding always gives back the exact text.

Defined results: a null or empty text has no ids; of equal scores the path with
the longer last piece wins; equal texts have equal ids; columns named like the
added ones are replaced.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewstat.llm.arrays import STEP, byte_codes, ranges, span_hashes, stream
from viewstat.llm.tables import add_columns

MODEL = "piece_bpe_32k.model"
#: Longer stretches are searched as a stream, so many bytes at a time.
WINDOW = 1 << 14
_CODES = byte_codes(False)


@dataclass(frozen=True)
class Vocabulary:
    """A trie of the pieces' bytes; a blank stands for the mark of a word's start.

    ``keys`` holds parent node * 256 + byte in order, ``children`` the node it
    leads to, ``piece_at`` the piece that ends in a node (or -1).
    """

    keys: np.ndarray
    children: np.ndarray
    piece_at: np.ndarray
    scores: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    byte_ids: np.ndarray
    joined: np.ndarray  # joined[a * 256 + b]: some piece holds the bytes a, b side by side


def build_vocabulary(pieces: list[tuple[int, bytes, float]], byte_ids: list[int]) -> Vocabulary:
    """From (id, bytes, score) and the ids that stand for the single bytes 0 to 255."""
    count = max([*byte_ids, *(i for i, _, _ in pieces)]) + 1
    edges: dict[int, int] = {}
    ends, texts = {}, [b""] * count
    scores = np.full(count, min((s for _, _, s in pieces), default=0.0) - 1.0)
    joined = np.zeros(1 << 16, dtype=bool)
    for i, text, score in pieces:
        node = 0
        for byte in text:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        ends[node], texts[i], scores[i] = i, text, score
        for a, b in zip(text, text[1:]):
            joined[a << 8 | b] = True
    for byte, i in enumerate(byte_ids):
        texts[i] = bytes([byte])
    keys = np.array(sorted(edges), dtype=np.int64)
    piece_at = np.full(len(edges) + 1, -1, dtype=np.int32)
    piece_at[list(ends)] = list(ends.values())
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    return Vocabulary(
        keys, np.array([edges[k] for k in keys.tolist()], dtype=np.int64), piece_at, scores, np.frombuffer(b"".join(texts), np.uint8),
        np.cumsum(sizes) - sizes, sizes, np.array(byte_ids, dtype=np.int32), joined,
    )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Of a SentencePiece model file with byte pieces, by default ``MODEL`` in the folder ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    ids = range(model.vocab_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        scores = {i: -float(np.log(2 - s)) for i, s in scores.items()}
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return build_vocabulary([(i, model.id_to_piece(i).replace("▁", " ").encode(), scores[i]) for i in plain], byte_ids)


def _matches(vocabulary: Vocabulary, text: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, piece) of all pieces in ``text`` that end at ``limit[position]`` at the latest."""
    at, node = np.arange(len(text)), np.zeros(len(text), dtype=np.int64)
    places, pieces, alone = [], [], np.ones(len(text), dtype=bool)
    depth = 0
    while len(at):
        key = node << 8 | text[at + depth]
        edge = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
        good = vocabulary.keys[edge] == key
        at, node = at[good], vocabulary.children[edge[good]]
        depth += 1
        piece = vocabulary.piece_at[node]
        ends = piece >= 0
        places.append(at[ends])
        pieces.append(piece[ends])
        if depth == 1:
            alone[at[ends]] = False
        more = at + depth < limit[at]
        at, node = at[more], node[more]
    single = np.flatnonzero(alone)
    return np.concatenate([*places, single]), np.concatenate([*pieces, vocabulary.byte_ids[text[single]]])


def search(vocabulary: Vocabulary, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, number of ids) of the best path through each stretch of ``text``, all stretches in step."""
    text = text[ranges(start, size)]
    start = np.cumsum(size) - size
    place, piece = _matches(vocabulary, text, np.repeat(start + size, size))
    stretch = np.repeat(np.arange(len(size)), size)[place]
    step = place - start[stretch]
    short = step.max(initial=0) < 1 << 16
    order = np.argsort(step.astype(np.uint16) if short else step, kind="stable")
    step, piece = step[order], piece[order]
    source = (place + stretch)[order]  # each stretch has one boundary more than bytes
    target = source + vocabulary.sizes[piece]
    score = vocabulary.scores[piece]
    best = np.full(len(text) + len(size), -np.inf)
    back = np.zeros(len(best), dtype=np.int32)
    first = start + np.arange(len(size))
    best[first] = 0
    cuts = np.concatenate([[0], np.flatnonzero(step[1:] != step[:-1]) + 1, [len(step)]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        reached = best[source[a:b]] + score[a:b]
        to = target[a:b]
        better = reached > best[to]
        best[to[better]] = reached[better]
        back[to[better]] = piece[a:b][better]
    ids, owners = [], []
    owner, at = np.arange(len(size)), first + size
    while len(owner):
        found = back[at]
        ids.append(found)
        owners.append(owner)
        at = at - vocabulary.sizes[found]
        more = at > first[owner]
        owner, at = owner[more], at[more]
    counts = np.bincount(np.concatenate(owners), minlength=len(size)) if owners else np.zeros(0, np.int64)
    out, end = np.empty(int(counts.sum()), dtype=np.int32), np.cumsum(counts)
    for back_step, (owner, found) in enumerate(zip(owners, ids)):
        out[end[owner] - 1 - back_step] = found
    return out, counts


def search_stream(vocabulary: Vocabulary, text: np.ndarray) -> Iterator[np.ndarray]:
    """The ids of the best path through one long stretch, in parts that are final."""
    longest = int(vocabulary.sizes.max())
    sizes = vocabulary.sizes
    last = array("i")  # the last piece of the best path to each boundary after `done`
    done, wait = 0, WINDOW
    best, back = [0.0] + [-np.inf] * longest, [0] * (longest + 1)

    def path(end: int) -> np.ndarray:
        found = []
        while end > done:
            found.append(last[end - done - 1])
            end -= int(sizes[found[-1]])
        return np.array(found[::-1], dtype=np.int32)

    for lo in range(0, len(text), WINDOW):
        part = text[lo : lo + WINDOW + longest]
        n = min(WINDOW, len(text) - lo)
        place, piece = _matches(vocabulary, part, np.full(len(part), len(part)))
        order = np.argsort(place, kind="stable")
        order = order[: np.searchsorted(place[order], n)]
        place, piece = place[order], piece[order]
        best += [-np.inf] * n
        back += [0] * n
        for at, to, i, score in zip(place.tolist(), (place + sizes[piece]).tolist(), piece.tolist(), vocabulary.scores[piece].tolist()):
            if best[at] + score > best[to]:
                best[to], back[to] = best[at] + score, i
        last.extend(back[1 : n + 1])
        best, back = best[n:], back[n:]
        end = lo + n
        if end == len(text):
            yield path(end)
        elif end - done >= wait:
            alive = set(range(max(done, end + 1 - longest), end + 1))
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(latest - int(sizes[last[latest - done - 1]]))
            meeting = alive.pop()
            if meeting > done:
                yield path(meeting)
                del last[: meeting - done]
                done, wait = meeting, WINDOW
            else:
                wait = 2 * (end - done)  # each byte is traced back only a few times


def best_paths(vocabulary: Vocabulary, text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, first, count): the ids of a stretch are ``count`` of all ``ids`` from ``first`` on."""
    short, long = np.flatnonzero(size <= WINDOW), np.flatnonzero(size > WINDOW)
    ids, counts = search(vocabulary, text, start[short], size[short])
    more = [np.concatenate(list(search_stream(vocabulary, text[a : a + n]))) for a, n in zip(start[long].tolist(), size[long].tolist())]
    count = np.empty(len(size), dtype=np.int64)
    count[short], count[long] = counts, [len(x) for x in more]
    order = np.concatenate([short, long])
    first = np.empty(len(size), dtype=np.int64)
    first[order] = np.cumsum(count[order]) - count[order]
    return np.concatenate([ids, *more]), first, count


def _next_boundary(vocabulary: Vocabulary, data: np.ndarray, at: int, end: int) -> int:
    """The first boundary from ``at`` on that no piece reaches over, ``end`` at the latest."""
    for lo in range(at, end, STEP):
        part = data[lo - 1 : min(lo + STEP, end)].astype(np.int32)
        free = np.flatnonzero(~vocabulary.joined[part[:-1] << 8 | part[1:]])
        if len(free):
            return lo + int(free[0])
    return end


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """The ids of each text."""
    data, offsets = stream(texts)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)  # a text begins as a word does
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    ids, ends = [], np.zeros(len(offsets), dtype=np.int64)
    lo, done = 0, 0
    while lo < len(data):
        part = data[lo : lo + 4 * STEP]
        meet = np.empty(len(part) + 1, dtype=bool)
        meet[0], meet[-1] = True, lo + len(part) == len(data)
        meet[1:-1] = ~vocabulary.joined[part[:-1].astype(np.int32) << 8 | part[1:]]
        a, b = np.searchsorted(offsets, [lo, lo + len(part)], side="left")
        meet[offsets[a:b] - lo] = True
        bounds = np.flatnonzero(meet)
        if len(bounds) < 2:  # one stretch fills all of this part
            text_end = int(offsets[np.searchsorted(offsets, lo, side="right")])
            to = _next_boundary(vocabulary, data, lo + len(part), text_end)
            a, b = np.searchsorted(offsets, [lo, to], side="left")
            ends[a:b] = done
            for found in search_stream(vocabulary, data[lo:to]):
                ids.append(found)
                done += len(found)
            lo = to
            continue
        start, end = bounds[:-1], bounds[1:]
        _, one, which = np.unique(span_hashes(part, start, end, _CODES), return_index=True, return_inverse=True)
        found, first, counts = best_paths(vocabulary, part, start[one], (end - start)[one])
        size = counts[which]
        ids.append(found[ranges(first[which], size)])
        total = np.concatenate([[0], np.cumsum(size)]) + done
        a, b = np.searchsorted(offsets, [lo, lo + bounds[-1]], side="left")
        ends[a:b] = total[np.searchsorted(bounds, offsets[a:b] - lo)]
        lo, done = lo + int(bounds[-1]), int(total[-1])
    ends[np.searchsorted(offsets, len(data)) :] = done
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


def decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of ids, as bytes."""
    flat, ends = np.asarray(ids.flatten()), np.asarray(ids.offsets)
    ends = ends - ends[0]
    size = vocabulary.sizes[flat]
    data = vocabulary.text[ranges(vocabulary.starts[flat], size)]
    offsets = np.concatenate([[0], np.cumsum(size)])[ends]
    filled = np.diff(offsets) > 0
    data = np.delete(data, offsets[:-1][filled])
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])


def same_texts(texts: pa.Array, others: pa.Array) -> np.ndarray:
    """Whether each text has the bytes of the other, a null text counting as empty."""
    (a, i), (b, j) = stream(texts), stream(others)
    same = np.diff(i) == np.diff(j)
    if len(a) == len(b) and same.all():
        wrong = np.flatnonzero(a != b)
        same[np.searchsorted(i, wrong, side="right") - 1] = False
        return same
    return np.array([x and np.array_equal(a[i[n] : i[n + 1]], b[j[n] : j[n + 1]]) for n, x in enumerate(same)])


def add_pieces(table: DataFrame, vocabulary: Vocabulary, text: str = "text", without: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with token_ids, n_tokens and round_trip: whether decoding gives back the exact text."""

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = encode(batch.column(text), vocabulary)
        return [ids, pa.array(np.diff(np.asarray(ids.offsets)).astype(np.int64)), pa.array(same_texts(batch.column(text), decode(ids, vocabulary)))]

    return add_columns(table, text, "token_ids array<int>, n_tokens bigint, round_trip boolean", work, without)


def run_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_pieces(docs, read_vocabulary(), without=("text",))
