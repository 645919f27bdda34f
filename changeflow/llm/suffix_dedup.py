"""Removing long passages that occur more than once anywhere in a corpus.

A byte is removed when a string of ``length`` bytes that covers it also starts
somewhere else, in another document or in the same one. Strings never cross
documents and are judged on the input, so overlapping repeats all count.

Strings of one length only have to be told equal or not, so sorted 64-bit hashes
of fixed windows stand for the suffixes that start there; no suffix array is
built. The hashes of each batch of documents enter a logarithmic family of
levels (``repeats``) that finds the matches. This happens twice:

1. Windows of 64 bytes at starts which the text itself selects (the least hash
   of each 64 neighbours), so that copies select alike. A long repeat consists
   of selected starts that are all repeated.
2. Windows of ``length`` bytes, only where step 1 leaves a long repeat possible.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm import repeats
from changeflow.llm.encoding import forget_words
from changeflow.llm.hashing import RollingHash, sliding, text_buffer

#: Bytes of a sparse prefix, and neighbouring starts of which the least key is selected.
PREFIX = 64
#: Text that one task hashes at a time.
BATCH_BYTES = 2 << 20
_LAST = np.uint64(2**64 - 1)


class _Suffixes:
    """The suffixes of one batch's texts that can start a repeat of ``length`` bytes."""

    def __init__(self, texts: pa.ChunkedArray, length: int):
        forget_words()
        self.data, self.offsets = text_buffer(texts)
        self.length, self.hash = length, RollingHash(self.data)
        keys = self.hash.windows(PREFIX)
        _close(keys, self.offsets, PREFIX, _LAST)
        self.least = sliding(keys, PREFIX)  # by the first of PREFIX neighbouring starts
        self.inside = np.ones(len(self.least), bool)
        _close(self.inside, self.offsets, 2 * PREFIX - 1, False)
        self.keys = keys

    def sparse(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys of the selected starts, and which of them this batch repeats."""
        if not len(self.least):
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        reach = np.zeros(len(self.least) + 2 * (PREFIX - 1), np.uint64)
        np.copyto(reach[PREFIX - 1:1 - PREFIX], self.least, where=self.inside)
        chosen = self.keys[sliding(reach, PREFIX, np.maximum) == self.keys]
        return _distinct(chosen)

    def possible(self, keys: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Starts of ``length`` bytes within which every selected start is repeated."""
        n = len(self.data) - self.length + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        turn = np.flatnonzero(np.concatenate(([True], self.least[1:] != self.least[:-1])))
        known = np.zeros(len(turn), bool)
        there = self.inside[turn] | (np.add.reduceat(self.inside, turn, dtype=np.int64) > 0)
        known[there] = repeated[np.searchsorted(keys, self.least[turn[there]])] if len(keys) else False
        alone = np.repeat(~known, np.diff(np.append(turn, len(self.least))))
        count = np.concatenate(([0], np.cumsum(alone, dtype=np.int32)))
        room = self.length - 2 * PREFIX + 2  # runs of neighbours inside the string
        fine = count[room:room + n] == count[:n]
        _close(fine, self.offsets, self.length, False)
        return np.flatnonzero(fine)

    def full(self, starts: np.ndarray) -> np.ndarray:
        return self.hash.spans(starts, starts + self.length)


def _close(values: np.ndarray, offsets: np.ndarray, width: int, value) -> None:
    """Overwrite the starts from which ``width`` bytes would leave their text."""
    for end, begin in zip(offsets[1:].tolist(), offsets[:-1].tolist(), strict=True):
        values[max(begin, end - width + 1):end] = value


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, count = np.unique(keys, return_counts=True)
    return keys, count > 1


def find_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its repeated bytes removed.

    Returns the columns of ``docs`` without the text, plus ``n_bytes``,
    ``n_removed``, ``spans`` (start and end of each maximal removed run, in
    bytes) and ``kept`` (the remaining bytes end to end; a run may end inside a
    character). A null text is empty, and a text below ``length`` bytes stays
    whole. Columns of ``docs`` with these names give way to the new ones. A
    repeated row repeats its text, so both copies lose it. ``length``
    is 128 at least. Prefixes count as equal when their 64-bit keys are.
    """
    if length < 2 * PREFIX:
        raise ValueError(f"length must be {2 * PREFIX} at least")
    shipping.ensure()
    columns = {f"c{k}": c for k, c in enumerate(docs.columns)}
    text = repeats.columns_text(columns, text_col)
    others = {n: c for n, c in columns.items() if n != text and c not in ("n_bytes", "n_removed", "spans", "kept")}
    batches, _ = repeats.in_batches(docs, columns, text_col, BATCH_BYTES)
    spans = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_of = lambda table: table["batch"][0].as_py()

    def sparse(rows: pa.Table) -> pa.Table:
        return repeats.pack_keys(key_of(rows), 1, _Suffixes(rows[text], length).sparse()[0], spans)

    def candidates(rows: pa.Table, answers: pa.Table):
        suffixes = _Suffixes(rows[text], length)
        keys, twice = suffixes.sparse()
        starts = suffixes.possible(keys, twice | repeats.repeated_flags(keys, answers, 1, spans))
        return suffixes, starts, suffixes.full(starts)

    def full(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return repeats.pack_keys(0, 2, np.zeros(0, np.uint64), spans)
        return repeats.pack_keys(key_of(rows), 2, _distinct(candidates(rows, answers)[2])[0], spans)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        suffixes, starts, prefixes = candidates(rows, answers)
        keys, twice = _distinct(prefixes)
        repeated = twice | repeats.repeated_flags(keys, answers, 2, spans)
        starts = starts[repeated[np.searchsorted(keys, prefixes)]] if len(keys) else starts
        return _cut(rows, list(others), suffixes, starts)

    schema = batches.select(*others).schema
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    result = (f"{fields}, " if fields else "") + "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    by_batch = batches.groupBy("batch")
    first = repeats.find_repeated(by_batch.applyInArrow(sparse, repeats.KEYS), spans)
    second = repeats.find_repeated(by_batch.cogroup(first.groupBy("batch")).applyInArrow(full, repeats.KEYS), spans)
    found = by_batch.cogroup(first.unionByName(second).groupBy("batch")).applyInArrow(remove, result)
    return found.withColumnsRenamed(others)


def _cut(rows: pa.Table, others: list[str], suffixes: _Suffixes, starts: np.ndarray) -> pa.Table:
    data, offsets = suffixes.data, suffixes.offsets
    turns = np.zeros(len(data) + 1, np.int32)
    np.add.at(turns, starts, 1)
    np.add.at(turns, starts + suffixes.length, -1)
    gone = np.cumsum(turns[:-1]) > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], gone[:-1]))
    begin = np.flatnonzero(gone & (~before | edge[:-1]))
    after = np.concatenate((gone[1:], [False]))
    end = np.flatnonzero(gone & (~after | edge[1:])) + 1
    removed = np.concatenate(([0], np.cumsum(gone)))[offsets]
    kept = pa.py_buffer(data[~gone])
    place = (offsets - removed).astype(np.int32)
    first = np.searchsorted(begin, offsets).astype(np.int32)
    base = np.repeat(offsets[:-1], np.diff(first))
    pairs = pa.StructArray.from_arrays([pa.array(begin - base), pa.array(end - base)], ["start", "end"])
    return pa.table({c: rows[c] for c in others} | {
        "n_bytes": np.diff(offsets), "n_removed": np.diff(removed), "spans": pa.ListArray.from_arrays(pa.array(first), pairs),
        "kept": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(place), kept])})


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without any 200 bytes that occur twice, with a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_repeated_passages(docs, 200)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
