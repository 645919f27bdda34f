"""Packing documents into fixed-length training sequences without reordering them.

The tokens of a partition's documents form one stream, which is cut into
windows of at most ``length`` tokens. Cutting at a document's end is free,
cutting at a sentence's end costs a little, cutting inside a sentence costs
more, and each token of padding costs one. A dynamic programme over the
possible cuts finds the cheapest windows.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.encoding import default_tokenizer, encoder

#: Costs of a cut, in tokens of padding that it may save.
SENTENCE_CUT, INNER_CUT = 2, 12
#: Tokens that are planned together; what follows the last settled window moves on to the next plan.
PLAN_TOKENS = 1 << 19
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def plan_windows(ends: np.ndarray, costs: np.ndarray, length: int, last: bool) -> list[int]:
    """Window ends for a stream whose possible cheap cuts are ``ends`` with their ``costs``.

    With f(p) the least cost of a stream cut at p, a window from q to p costs
    ``length - (p - q)`` of padding, so f(p) = cost(p) + length - p + min(f(q) + q)
    over the last ``length`` tokens. That minimum sits at the head of a queue
    kept in rising order. A cut inside a sentence only pays for a full window,
    from the head of the queue just before it leaves.

    The stream's rest is cut into powers of two, which need no padding, where
    that is cheaper than padding it. Unless ``last``, the rest stays uncut.
    """
    at, before, score = [0], [-1], [0]  # cuts, their predecessor, f(p) + p
    queue = deque([0])

    def cut(p: int, cost: int) -> None:
        head = queue[0]
        value = score[head] + length + cost
        while queue and score[queue[-1]] >= value:
            queue.pop()
        queue.append(len(at))
        at.append(p)
        before.append(head)
        score.append(value)

    for p, cost in zip(ends.tolist(), costs.tolist(), strict=True):
        while at[queue[0]] + length < p:
            head = queue[0]
            cut(at[head] + length, INNER_CUT)
            if queue[0] == head:
                queue.popleft()
        cut(p, cost)
    total = int(ends[-1]) if len(ends) else 0
    if last and at[-1] == total and len(at) > 1:
        # the stream's end is no cut to pay for: close it from the best of the cuts that reach it
        reach = [k for k in range(max(0, len(at) - 1 - length), len(at) - 1) if total - length <= at[k] < total]
        rest = lambda k: min(length - (total - at[k]), INNER_CUT * ((total - at[k]).bit_count() - 1))
        best = min(reach, key=lambda k: score[k] - at[k] + rest(k))
        tail = [total]
        if length - (total - at[best]) > INNER_CUT * ((total - at[best]).bit_count() - 1):
            p, tail = at[best], []
            for bit in range((total - p).bit_length() - 1, -1, -1):
                if (total - at[best]) >> bit & 1:
                    tail.append(p := p + (1 << bit))
    else:
        best, tail = queue[0], []
    found = []
    while best > 0:
        found.append(at[best])
        best = before[best]
    return found[::-1] + tail


class _Stream:
    """Documents waiting to be cut, as one run of ids."""

    def __init__(self, dtype: np.dtype, breaks: np.ndarray, length: int):
        self.breaks, self.length = breaks, length
        self.ids = np.zeros(0, dtype)
        self.docs = np.zeros((0, 4), np.int64)  # id, is null, tokens cut off before, all tokens
        self.windows = 0

    def cut(self, last: bool) -> pa.RecordBatch | None:
        left = self.docs[:, 3] - self.docs[:, 2]
        doc_end = np.cumsum(left)
        sentence = np.flatnonzero(self.breaks[self.ids]) + 1
        ends = np.union1d(sentence, doc_end)
        costs = np.where(np.isin(ends, doc_end, assume_unique=True), 0, SENTENCE_CUT)
        windows = np.array(plan_windows(ends, costs, self.length, last), np.int64)
        if not len(windows):
            return None
        stop = int(windows[-1])
        edges = np.union1d(np.concatenate(([0], windows)), doc_end[doc_end < stop])
        begin, size = edges[:-1], np.diff(edges)
        doc = np.searchsorted(doc_end, begin, "right")
        window = np.searchsorted(windows, begin, "right")
        inside = self.docs[doc, 2] + begin - (doc_end - left)[doc]
        wide = self.ids[:stop].astype("<u4")
        packed = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(wide)])
        first = (TaskContext.get().partitionId() << 36) + self.windows
        out = pa.RecordBatch.from_arrays(
            [pa.array(self.docs[doc, 0], mask=self.docs[doc, 1] > 0), pa.array(inside), pa.array(size), pa.array(self.docs[doc, 3]),
             pa.array(first + window), pa.array(begin - np.concatenate(([0], windows))[window]), packed],
            [c.split()[0] for c in PIECES.split(", ")])
        self.windows += len(windows)
        keep = int(np.searchsorted(doc_end, stop, "right"))
        rest = self.docs[keep:].copy()
        if len(rest):
            rest[0, 2] = rest[0, 3] - (doc_end[keep] - stop)
        self.ids, self.docs = self.ids[stop:], rest
        return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents into sequences of at most ``length`` tokens, in the order they are read.

    Returns the pieces of documents: ``start`` (ids of the document before the
    piece), ``length``, ``doc_tokens`` (all ids of the document with the end
    id), the sequence, the piece's ``offset`` there, and its ``ids`` as
    little-endian unsigned 32-bit integers. Every id lies in exactly one piece.

    A null text is empty and gives its end id alone. Rows with equal ids are
    documents of their own. Texts of any length are cut whole. Each partition is
    packed by itself in bounded memory; nothing is shuffled.
    """

    shipping.ensure()

    def pack(batches):
        enc = encoder(tokenizer)
        breaks = np.zeros(1 << (8 * enc.dtype.itemsize) if enc.dtype.itemsize < 4 else max(enc.vocabulary.values()) + 1, bool)
        breaks[[i for t, i in enc.vocabulary.items() if t.endswith((".", "!", "?", "Ċ"))]] = True  # U+010A: the byte-level line feed
        end, stream = np.array([end_id], enc.dtype).tobytes(), _Stream(enc.dtype, breaks, length)
        waiting, rows, size = [], [], 0

        def flush(last: bool):
            stream.ids = np.concatenate([stream.ids, np.frombuffer(b"".join(waiting), enc.dtype)])
            stream.docs = np.concatenate([stream.docs, np.array(rows, np.int64).reshape(-1, 4)])
            waiting.clear()
            rows.clear()
            return stream.cut(last)

        for batch in batches:
            for doc_id, ids in zip(batch["id"].to_pylist(), enc.each(batch["text"].fill_null("").to_pylist()), strict=True):
                waiting.append(ids + end)
                n = len(waiting[-1]) // enc.dtype.itemsize
                rows.append((doc_id or 0, doc_id is None, 0, n))
                size += n
                if size >= PLAN_TOKENS:
                    size = 0
                    if (out := flush(False)) is not None:
                        yield out
        if (out := flush(True)) is not None:
            yield out

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 tokens, with a CRC-32 of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
