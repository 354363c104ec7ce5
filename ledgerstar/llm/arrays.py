"""Array routines over the texts of an Arrow batch.

A batch's strings lie end to end in one byte buffer, so words, their hashes and
windows of words are found for all its texts at once.  ``slices`` cuts a batch
so that the working arrays stay small however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_GATHERED = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_ROLL = np.uint64(0xD6E8FEB86659FD93)

_codes = np.arange(256)
#: Bytes that belong to words when words end at ASCII white space.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Bytes that belong to words made of ASCII digits, lower-case letters and non-ASCII characters.
ALPHANUMERIC = ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A)) \
    | (_codes >= 0x80)
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column holding about ``limit`` bytes each; a longer text is alone."""
    column = column.cast(pa.large_string())
    at = _offsets(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def _offsets(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(column.buffers()[1], dtype=np.int64)
    return raw[column.offset:column.offset + len(column) + 1]


def texts(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's start (plus the end); null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    at = _offsets(column)
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return (_LOWER[flat] if lower else flat), at - at[0]


@dataclass
class Words:
    """The words of several texts: byte ranges, 64-bit hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(flat: np.ndarray, at: np.ndarray, member: np.ndarray) -> Words:
    """Maximal runs of ``member`` bytes; no word crosses from one text into the next."""
    inside = member[flat]
    before, after = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(flat))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), first)
    sizes = ends - starts
    begin = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum()), dtype=np.int32) - np.repeat(begin.astype(np.int32), sizes)
    factors = mix((np.arange(int(sizes.max()), dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    terms = factors[place]
    terms *= flat[inside].astype(np.uint64) + np.uint64(1)
    hashes = mix(np.add.reduceat(terms, begin) + sizes.astype(np.uint64) * _GOLDEN)
    return Words(starts, ends, hashes, first)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values (``len - width + 1`` of them)."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    total, done, power, size, factor = None, 0, values, 1, _ROLL
    left = width
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                if total is None:
                    total = power.copy()
                else:  # what is done so far, followed by the next ``size`` values
                    n = len(values) - done - size + 1
                    total = total[:n] * factor + power[done:done + n]
                done += size
            left >>= 1
            if left:
                power = power[:-size] * factor + power[size:]
                factor = factor * factor
                size *= 2
        return mix(total[:len(values) - width + 1])


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` words may start at each word without leaving its text."""
    n = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return room >= width


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), one range after another."""
    total = int(sizes.sum())
    step = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return step + np.arange(total, dtype=step.dtype)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of all ranges [start, start + size), end to end; little memory beyond the result."""
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, flat.dtype)
    cuts = np.searchsorted(ends, np.arange(_GATHERED, len(out), _GATHERED)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if a < b:
            out[ends[a] - sizes[a]:ends[b - 1]] = flat[ranges(starts[a:b], sizes[a:b])]
    return out


def kept_words(flat: np.ndarray, w: Words, gone: np.ndarray) -> pa.Array:
    """Each text's words but for those that are ``gone``, joined by one space."""
    size = (w.ends - w.starts + 1)[~gone]
    where = ranges(w.starts[~gone], size)
    ends = np.cumsum(size)
    where[ends - 1] = len(flat)  # a space follows each word
    rest = np.append(flat, np.uint8(0x20))[where].tobytes()
    at = np.append(0, ends)[w.first - np.append(0, np.cumsum(gone))[w.first]]
    return pa.array([rest[i:max(i, j - 1)] for i, j in zip(at[:-1], at[1:])],
                    pa.binary()).cast(pa.string())


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges [start, end)."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching ranges joined into maximal ones, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return starts[at], np.maximum.reduceat(reach, at)


_ZSTD = pa.Codec("zstd", compression_level=3)


def pack(x: np.ndarray) -> bytes:
    """Compressed numbers: all their first bytes, then all second bytes, and so on."""
    planes = x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def unpack(x: pa.Scalar, kind) -> np.ndarray:
    """The numbers of type ``kind`` that ``pack`` has packed."""
    data = x.as_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    planes = np.frombuffer(_ZSTD.decompress(data[8:], size), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
