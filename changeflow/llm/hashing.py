"""Vectorised hashing of text held in Arrow buffers.

An Arrow string column keeps its texts end to end in one UTF-8 buffer. The
helpers here hash substrings and words of all those texts at once with numpy,
so a task never loops over characters in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(6364136223846793005)
#: Values that are worked on at once, so that what lies between input and result stays small.
STEP = 1 << 15
#: One random 64-bit weight for each byte value.
BYTE_WEIGHTS = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def text_buffer(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset:] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def bounded(batch: pa.RecordBatch | pa.Array, *texts: str, size: int = 2 << 20):
    """Slices of a batch (or of a string array) whose texts have about ``size`` bytes each, since hashing needs many times that."""
    ends = np.zeros(len(batch) + 1, np.int64)
    for column in [batch[t] for t in texts] or [batch]:
        ends[1:] += np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(False))
    lo = 0
    while lo < len(batch):
        hi = min(len(batch), max(lo + 1, int(np.searchsorted(ends, ends[lo] + size))))
        yield batch.slice(lo, hi - lo)
        lo = hi


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n, and their inverses modulo 2**64."""
    if len(_powers.get("up", ())) <= n:
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        for name, base in (("up", BASE), ("down", inverse)):
            steps = np.full(max(n + 1, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RollingHash:
    """64-bit hashes of any substrings of one byte buffer, from prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_WEIGHTS[data] * up[:len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from every start that has as many."""
        out = np.empty(max(0, len(self.sums) - width), np.uint64)
        for lo in range(0, len(out), STEP):
            hi = min(len(out), lo + STEP)
            out[lo:hi] = mix((self.sums[lo + width:hi + width] - self.sums[lo:hi]) * self.down[lo:hi])
        return out

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) of every ``width`` neighbouring values."""
    out = np.empty(max(0, len(values) - width + 1), values.dtype)
    for lo in range(0, len(out), STEP):
        part, have = values[lo:lo + STEP + width - 1], 1
        while have * 2 <= width:
            part = pick(part[:-have], part[have:])
            have *= 2
        rest = width - have
        out[lo:lo + STEP] = pick(part[:-rest], part[rest:]) if rest else part
    return out


_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and n + 1 bounds of each text's share.

    Words are what stands between ASCII white space; A-Z count as a-z. A text
    of fewer words gives one hash for its whole sequence, a text without words
    gives none.
    """
    n = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    inside = ~_SEPARATOR[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's first byte never continues the text before it
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate((inside[1:], [False]))
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    word = RollingHash(_LOWER[data]).spans(start, end)
    owner = np.searchsorted(start, offsets)  # words before each text
    count = np.diff(owner)
    made = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - owner[:-1], made)
    stop = np.repeat(owner[1:], made)
    out = np.full(len(at), words, np.uint64)
    for k in range(words):
        there = at + k < stop
        out = mix(out * BASE + np.where(there, word[np.minimum(at + k, len(word) - 1)], np.uint64(k)))
    return out, bounds
