"""Which 64-bit keys occur in more than one place of a corpus, without moving a row per key.

Documents are dealt into batches of bounded size. Each batch sends its sorted,
distinct keys, split into key ranges and packed as binary, to the task that
owns the range. That task keeps a logarithmic family of sorted runs: a new run
is merge-scanned against every level, then levels of like size merge. It
answers each batch with one bit per key. However often a key occurs, a batch
names it once, so a hot key weighs no more than any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "batch long, step int, span int, keys binary"
ANSWERS = "batch long, step int, span int, repeated binary"


def in_batches(docs: DataFrame, columns: dict[str, str], text: str, batch_bytes: int) -> tuple[DataFrame, int]:
    """The columns (new name: column), dealt into batches of about ``batch_bytes`` of text.

    Also returns the number of batches. Copies of a row may share a batch; a
    text longer than a batch has one with few others.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    batches = max(1, math.ceil(total / batch_bytes))
    rows = docs.select(*(F.col(c).alias(n) for n, c in columns.items()))
    key = F.pmod(F.xxhash64(*[F.col(n) for n in columns if columns[n] != text], F.octet_length(columns_text(columns, text))), F.lit(batches))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("batch", key).repartition(parts, "batch"), batches


def columns_text(columns: dict[str, str], text: str) -> str:
    return next(n for n, c in columns.items() if c == text)


class RunFamily:
    """Sorted runs of keys in levels whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, run: np.ndarray) -> None:
        """Scan a sorted run of distinct keys against every level, mark what both hold, and keep it."""
        marks = np.zeros(len(run), bool)
        for keys, seen in self.levels:
            at, hit = _find(keys, run)
            marks |= hit
            seen[at[hit]] = True
        self.levels.append((run, marks))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            self._merge()

    def _merge(self) -> None:
        (a, x), (b, y) = self.levels.pop(), self.levels.pop()
        keys = np.concatenate([b, a])
        order = np.argsort(keys, kind="stable")  # two sorted runs: a merge
        keys, marks = keys[order], np.concatenate([y, x])[order]
        first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        self.levels.append((keys[first], marks[first]))  # both copies of a shared key carry the mark

    def repeated(self, run: np.ndarray) -> np.ndarray:
        """Which keys of a run that was added occur in another run as well."""
        while len(self.levels) > 1:
            self._merge()
        keys, marks = self.levels[0]
        return marks[np.searchsorted(keys, run)]


def _find(keys: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, run), max(0, len(keys) - 1))
    return at, keys[at] == run if len(keys) else np.zeros(len(run), bool)


def pack_keys(batch: int, step: int, keys: np.ndarray, spans: int) -> pa.Table:
    """Rows of KEYS for a batch's sorted distinct keys: one for each range that has any."""
    bounds = span_bounds(keys, spans)
    full = np.flatnonzero(np.diff(bounds))
    return pa.table({"batch": np.full(len(full), batch, np.int64), "step": np.full(len(full), step, np.int32), "span": full.astype(np.int32),
                     "keys": pa.array([squeeze(keys[bounds[k]:bounds[k + 1]]) for k in full], pa.binary())})


def squeeze(keys: np.ndarray) -> bytes:
    """Sorted keys as their steps, byte by byte: the first bytes of all steps are zeros, which compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueeze(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def span_bounds(keys: np.ndarray, spans: int) -> np.ndarray:
    """Where each of ``spans`` equal key ranges begins in sorted keys."""
    edges = np.array([k * (1 << 64) // spans for k in range(spans)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def find_repeated(keys: DataFrame, spans: int) -> DataFrame:
    """Answer every row of KEYS with a bit for each key: does another batch hold it too?"""

    def scan(batches):
        family, runs = RunFamily(), []
        for rows in batches:
            for row in rows.to_pylist():
                run = unsqueeze(row.pop("keys"))
                family.add(run)
                runs.append((row, run))
        for row, run in runs:
            bits = np.packbits(family.repeated(run)).tobytes()
            yield pa.RecordBatch.from_pylist([row | {"repeated": bits}], schema=_ANSWER)

    return keys.repartitionById(spans, "span").mapInArrow(scan, ANSWERS)


_ANSWER = pa.schema([("batch", pa.int64()), ("step", pa.int32()), ("span", pa.int32()), ("repeated", pa.binary())])


def repeated_flags(keys: np.ndarray, answers: pa.Table, step: int, spans: int) -> np.ndarray:
    """Put a batch's answers back beside its sorted distinct keys."""
    flags, bounds = np.zeros(len(keys), bool), span_bounds(keys, spans)
    for row in answers.to_pylist():
        if row["step"] == step:
            lo, hi = bounds[row["span"]], bounds[row["span"] + 1]
            flags[lo:hi] = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=hi - lo)
    return flags
