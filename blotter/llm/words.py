"""Vectorised words and shingles of Arrow text columns.

Texts are cut into words and hashed on their UTF-8 bytes with numpy, a bounded
number of bytes at a time, so the cost is a few nanoseconds a byte and the
memory does not depend on the length of a text. ASCII capitals count as small
letters. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the arrays of a segment fit into a core's cache.
SEGMENT = 1 << 18

_rng = np.random.default_rng(20_240_611)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = int(_rng.integers(1, 2**62)) * 2 + 1
_PLACE = (_rng.integers(1, 2**62, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

#: Bytes that belong to words, by the kind of word.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse modulo 2**64."""
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[:1] = 1
        tables.append(np.cumprod(factors))
    return tables[0], tables[1]


_UP, _DOWN = _powers(SEGMENT)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 bounds of its texts in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hashed_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of all words, and with np.searchsorted(starts, bounds)
    the first word of each text. Starts and ends are byte places in data."""
    hashes, starts, ends, at = [], [], [], 0
    up, down = _UP, _DOWN
    while at < len(data):
        to = min(at + SEGMENT, len(data))
        inside = word_bytes[data[at:to]]
        while to < len(data) and inside[-1] and inside.any():
            gaps = np.flatnonzero(~inside)
            if len(gaps):
                to, inside = at + int(gaps[-1]) + 1, inside[: int(gaps[-1]) + 1]
                break
            to = min(to + SEGMENT, len(data))
            inside = word_bytes[data[at:to]]
        joined = inside[1:] & inside[:-1]
        cuts = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to, "left")] - at
        joined[cuts[cuts > 0] - 1] = False
        first = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
        past = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + 1
        if to - at > len(up):
            up, down = _powers(to - at)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data[at:to]] * up[: to - at])])
        hashes.append(mix((total[past] - total[first]) * down[first]))
        starts.append(first + at)
        ends.append(past + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def ngrams(words: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash of each run of n words, `step` places apart; the run may cross texts, which callers drop."""
    size = max(len(words) - (n - 1) * step, 0)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out += words[k * step : k * step + size] * _PLACE[k % 64]
    return mix(out)


def texts_in_slices(column: pa.Array | pa.ChunkedArray, most: int = 2 * SEGMENT) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row past the last, bytes, bounds) of runs of texts that hold
    about `most` bytes together; a longer text comes alone."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(bounds) - 1:
        past = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, "right")) - 1)
        yield row, past, data[bounds[row] : bounds[past]], bounds[row : past + 1] - bounds[row]
        row = past
