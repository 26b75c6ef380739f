"""Texts of an Arrow batch as one stream of bytes, and hashes of their words.

The operators that work on bytes or words read a whole batch as one ``uint8``
array with document offsets, so numpy handles thousands of texts per call.
The stream is processed in steps of fixed length: memory does not depend on
the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

#: White space that ends a word: blank, tab, line feed, vertical tab, form feed, return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place) so that every bit can be used on its own."""
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code for each byte; with ``fold_case`` A to Z share the codes of a to z."""
    codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    out[0] = 1
    return np.multiply.accumulate(out)


_FOLDED = byte_codes(True)
_POWERS: list[np.ndarray] = []


def _step_powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS.extend((powers(_BASE, STEP + 1), powers(_INVERSE, STEP + 1)))
    return _POWERS[0], _POWERS[1]


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``.

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    where = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    where = where.astype(np.int64)
    return np.frombuffer(data, np.uint8)[where[0] : where[-1]], where - where[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 * STEP) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: at most ``most`` bytes of ``column`` each, or one row."""
    for batch in batches:
        _, offsets = stream(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each ``data[start:end]``; spans are in order and don't overlap.

    A span's hash is the difference of two running sums over powers of a base,
    moved back to the first power.
    """
    up, down = _step_powers()
    points = np.stack([start, end], axis=1).ravel()
    sums = np.empty(len(points), dtype=_U)
    carry = _U(0)
    for lo in range(0, len(data) + 1, STEP):
        part = data[lo : lo + STEP]
        total = np.empty(len(part) + 1, dtype=_U)
        total[0] = 0
        np.cumsum(codes[part] * up[: len(part)], out=total[1:])
        total = total * _U(pow(_BASE, lo, 1 << 64)) + carry
        a, b = np.searchsorted(points, [lo, lo + STEP])
        sums[a:b] = total[points[a:b] - lo]
        carry = total[-1]
    far = np.array([pow(_INVERSE, i * STEP, 1 << 64) for i in range(len(data) // STEP + 1)], dtype=_U)
    return mix((sums[1::2] - sums[::2]) * down[start % STEP] * far[start // STEP])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, hash) of every word; hashes ignore the case of A to Z.

    Words never reach over the end of a text.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IN_WORD[data]
    new_text = np.zeros(len(data) + 1, dtype=bool)
    new_text[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    return start, end, span_hashes(data, start, end, _FOLDED)


def runs(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on; a shorter rest gets no hash.

    Built by doubling: a run of ``2 m`` joins two neighbouring runs of ``m``.
    """
    codes = byte_codes(False)
    whole, done = None, 0
    part, width = codes[data], 1
    left = length
    while left:
        if left & 1:
            if whole is None:
                whole = part
            else:
                size = len(data) - done - width + 1
                whole = whole[:size] * _U(pow(_BASE, width, 1 << 64))
                whole += part[done : done + size]
            done += width
        left >>= 1
        if left:
            joined = part[:-width] * _U(pow(_BASE, width, 1 << 64))
            joined += part[width:]
            part, width = joined, 2 * width
    return mix(whole)


def window_runs(data: np.ndarray, offsets: np.ndarray, k: int, window: int, step: int = STEP) -> Iterator[tuple]:
    """Which ``k``-gram is the smallest of each window of ``window`` grams, step by step.

    Gives for each step its start, the hashes of its grams, its grams with their positions, how
    many of them it is to decide on, and (first, last, gram): windows that start
    from ``first`` to ``last`` have the smallest ``gram``, the rightmost of equal
    ones. Windows never reach over the end of a text.

    A gram is a 44-bit hash with its position in the step, counted down, in the
    low 20 bits, so one minimum finds both. A step has fewer than ``step`` bytes,
    ``STEP`` at most; windows with the same gram on both sides of its end are
    given in two parts.
    """
    sizes = np.diff(offsets)
    full = sizes >= k + window - 1
    begin, final = offsets[:-1][full], (offsets[1:] - k - window + 1)[full]
    low = _U(STEP - 1)
    reach = step - k - window + 1
    for lo in range(0, len(data) - k + 1, reach):
        part = data[lo : lo + step - 1]
        hashes = runs(part, k)
        grams = hashes & ~low
        grams |= low - np.arange(len(grams), dtype=_U)
        n = min(len(grams), reach)
        a, b = np.searchsorted(final, lo), np.searchsorted(begin, lo + n)
        edge = np.zeros(n + 1, dtype=np.int64)
        np.add.at(edge, np.maximum(begin[a:b] - lo, 0), 1)
        np.add.at(edge, np.minimum(final[a:b] - lo + 1, n), -1)
        starts = np.flatnonzero(np.cumsum(edge[:n]))
        if not len(starts):
            yield lo, hashes, grams, n, starts, starts, grams[:0]
            continue
        least, width = grams, 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: width - window], least[window - width :])
        least = least[starts]
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = starts[np.concatenate([new[1:], [len(starts)]]) - 1]
        yield lo, hashes, grams, n, starts[new], last, least[new]


def minimizers(data: np.ndarray, offsets: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, 44-bit hash) of the smallest ``k``-gram of each window of ``window`` grams.

    A text with fewer grams is one window, and a text of fewer than ``k`` bytes
    one gram; an empty text has none. Two texts that share ``k + window - 1``
    bytes share a choice there.
    """
    sizes = np.diff(offsets)
    small = (sizes >= k) & (sizes < k + window - 1)
    first, stop = offsets[:-1][small], (offsets[1:] - k + 1)[small]
    low = _U(STEP - 1)
    places, hashes = [], []
    for lo, _, grams, n, _, _, chosen in window_runs(data, offsets, k, window):
        a, b = np.searchsorted(first, [lo, lo + n])
        if b > a:
            ends = np.stack([first[a:b], stop[a:b]], axis=1).ravel() - lo
            chosen = np.concatenate([chosen, np.minimum.reduceat(np.append(grams, low), ends)[::2]])
        places.append((low - (chosen & low)).astype(np.int64) + lo)
        hashes.append(chosen >> _U(20))
    tiny = (sizes > 0) & (sizes < k)
    for at, size in zip(offsets[:-1][tiny], sizes[tiny]):
        places.append(np.array([at]))
        hashes.append(mix(np.array([hash_bytes(data[at : at + size].tobytes())], dtype=_U)) >> _U(20))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    place, found = np.concatenate(places), np.concatenate(hashes)
    order = np.argsort(place, kind="stable")
    place, found = place[order], found[order]
    new = np.concatenate([[True], place[1:] != place[:-1]])
    return place[new], found[new]


def hash_bytes(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    shift = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - shift, size)


def grouped(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Offsets that split sorted ``places`` by text."""
    return np.searchsorted(places, offsets).astype(np.int64)
