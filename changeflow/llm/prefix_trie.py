"""The trie of conversations that open with the same turns, and what sharing them saves.

Each conversation is reduced to one digest a turn, and conversations are sorted
by these. All that open with the same turns then stand side by side. For each
prefix, the first and the last of them are found by binary search over the
number of turns that neighbours share, with a sparse table that knows the least
such number of any range. Every prefix is searched for by itself, so blocks of
the sorted list are worked on at once; the few prefixes that reach over the end
of a block are put together at last.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.components import save

#: Conversations in a block.
BLOCK = 1 << 14
WIDTH = 16
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PIECES = "block long, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", ends string, node binary, parent binary"
MERGED = "conv_id long, depth long, " + ", ".join(f"{c} long" for c in COUNTS) + ", ends string, node binary, parent binary"


class RangeMinimum:
    """Sparse table: the least value of any range of an array, and how far it stays at or above a bound."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (width := 1 << len(self.levels)) <= len(values):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:len(values) - width + 1], below[width // 2:]))

    def least(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The least of ``values[lo:hi + 1]``."""
        level = np.frexp(hi - lo + 1)[1] - 1
        out = np.empty(len(lo), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = level == k
            out[at] = np.minimum(values[lo[at]], values[hi[at] - (1 << k) + 1])
        return out

    def extent(self, at: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest range lo..hi around ``at`` whose values after lo are all at least ``bound``."""
        lo, hi = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            values, step = self.levels[k], 1 << k
            right = np.minimum(hi + 1, len(values) - 1)
            hi += step * ((hi + 1 < len(values)) & (values[right] >= bound))
            left = np.maximum(lo - step + 1, 0)
            lo -= step * ((lo - step >= 0) & (values[left] >= bound))
        return lo, hi


def _shared(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations share from the start; -1 where there is none to compare."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // WIDTH
    differ = np.flatnonzero((np.frombuffer(a, "V16", size) != np.frombuffer(b, "V16", size)))
    return int(differ[0]) if len(differ) else size


def _neighbours(batches):
    for batch in batches:
        before, first, last, after = (batch[c].to_pylist() for c in ("before", "first", "last", "after"))
        yield pa.RecordBatch.from_arrays([batch["block"], pa.array(map(_shared, before, first), pa.int64()), pa.array(map(_shared, last, after), pa.int64())],
                                         ["block", "before", "after"])


def _prefix_names(key: bytes, depth: int) -> list[bytes]:
    """A digest of each prefix of up to ``depth`` turns."""
    running, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(running.digest())
        running.update(key[d * WIDTH:(d + 1) * WIDTH])
    return names


def _block_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """All prefixes in a block of sorted conversations; those that reach beyond it have a ``node`` name."""
    rows = rows.sort_by("place")
    before, after = edges["before"][0].as_py(), edges["after"][0].as_py()
    keys, convs = rows["key"].to_pylist(), rows["conv_id"].to_numpy()
    n, size = len(keys), np.array([len(k) // WIDTH for k in keys])
    offset = np.concatenate(([0], np.cumsum(size)))
    codes = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    chars = np.concatenate(([0], np.cumsum(rows["chars"].combine_chunks().flatten().to_numpy())))

    row = np.repeat(np.arange(n), size)
    depth = np.arange(len(row)) - offset[row]
    other = offset[np.maximum(row - 1, 0)] + depth
    same = (row > 0) & (depth < size[row - 1])
    same[same] = (codes[same] == codes[other[same]]).all(1)
    differ = np.append(np.flatnonzero(~same), len(row))
    shared = np.minimum(differ[np.searchsorted(differ, offset[:-1])] - offset[:-1], size)
    shared[0] = before
    table, least = RangeMinimum(shared), RangeMinimum(convs)

    # a prefix is looked for at the first conversation that has it
    start = np.where(np.arange(n) > 0, shared + 1, 0)
    made = size - start + 1
    base = np.concatenate(([0], np.cumsum(made)))
    row = np.repeat(np.arange(n), made)
    depth = np.arange(base[-1]) - base[row] + start[row]
    lo, hi = table.extent(row, depth)
    up, up_end = table.extent(row, np.maximum(depth - 1, 0))
    parent = base[up] + np.maximum(depth - 1, 0) - start[up]
    goes_on = (lo == 0) & (depth <= before)
    is_open = goes_on | ((hi == n - 1) & (depth <= after))

    leaf = np.concatenate(([0], np.cumsum(np.append(shared[1:], after) < size)))
    common = np.concatenate(([0], np.cumsum(chars[offset[:-1] + np.maximum(shared, 0)] - chars[offset[:-1]])))
    above = chars[offset[row] + np.maximum(depth - 1, 0)] - chars[offset[row]]
    first = lo + ~goes_on  # the first conversation that adds no text of its own
    ends = [""] * len(row)
    last = np.flatnonzero(np.append((shared[1:] != size[1:]) | (size[1:] != size[:-1]), True))  # of each run of equal conversations
    for a, b in zip([0, *(last[:-1] + 1).tolist()], last.tolist(), strict=True):
        ends[base[a] + size[a] - start[a]] = ",".join(map(str, convs[a:b + 1].tolist()))
    ends = [e if o else hashlib.sha256(e.encode()).hexdigest() for e, o in zip(ends, is_open.tolist(), strict=True)]
    left, right = _prefix_names(keys[0], max(before, 0)), _prefix_names(keys[-1], max(after, 0))
    name = lambda k: left[depth[k]] if goes_on[k] else right[depth[k]]
    nodes = [name(k) if o else None for k, o in enumerate(is_open.tolist())]
    child = depth > 0
    return pa.table({
        "block": pa.array(np.full(len(row), edges["block"][0].as_py())), "conv_id": least.least(lo, hi), "depth": depth,
        "parent_conv_id": pa.array(least.least(up, up_end), mask=~child), "n_convs": hi - lo + 1,
        "n_children": np.bincount(parent[child & ~goes_on], minlength=len(row)), "n_leaves": leaf[hi + 1] - leaf[lo],
        "saved_tokens": common[hi + 1] - common[first] - (hi + 1 - first) * above, "ends": ends,
        "node": pa.array(nodes, pa.binary()), "parent": pa.array([nodes[p] if c else None for p, c in zip(parent.tolist(), child.tolist(), strict=True)], pa.binary())})


def _put_together(batches):
    """One row for each node from its parts, which come in order."""
    held, ends, done = None, None, []

    def closed():
        return [held | {"ends": ends.hexdigest()}] if held else []

    for batch in batches:
        for part in batch.to_pylist():
            if held is None or held["node"] != part["node"]:
                done += closed()
                held, ends, any_end = {k: part[k] for k in ("conv_id", "depth", *COUNTS, "node", "parent")}, hashlib.sha256(), False
            else:
                held["conv_id"] = min(held["conv_id"], part["conv_id"])
                for c in COUNTS:
                    held[c] += part[c]
            if part["ends"]:
                ends.update((("," if any_end else "") + part["ends"]).encode())
                any_end = True
        yield _merged(done)
        done = []
    yield _merged(closed())


def _merged(rows: list[dict]) -> pa.RecordBatch:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, types[t]) for n, t in (f.split(" ") for f in MERGED.split(", "))]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns`` (conv_id, turn, role, text), down from the empty one.

    Returns ``conv_id``, the least of the conversations that start with the
    sequence, and ``depth``, its turns, which together name it; ``parent_conv_id``;
    ``n_convs``, these conversations; ``n_children``; ``n_leaves``, the childless
    sequences that continue it or are it; ``saved_tokens``, the characters that
    need not be kept again if it and all that continues it are kept once; and
    ``ends_sha256``, a digest of the ids of the conversations that end with it,
    ascending and joined by commas.

    Turns follow their number, nulls first, then role and digest. Null roles and
    texts are empty, repeated rows are turns of their own. ``conversations`` may
    name conversations that have no turns. Rows without a conversation id and
    other columns play no part. No conversations give no rows.

    Only digests and lengths are gathered, 24 bytes a turn, and a conversation's
    stand in one row. Copies of a conversation are dealt out by their ids.
    """
    shipping.ensure()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), code.alias("code"), F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = whole.select("conv_id", F.unhex(F.concat_ws("", F.transform("t", lambda t: t["code"]))).alias("key"), F.transform("t", lambda t: t["chars"]).alias("chars"))
    whole = whole.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("place", F.monotonically_increasing_id())
    whole = save(whole.withColumn("block", F.floor(F.col("place") / block)), "sorted")

    ends = whole.groupBy("block").agg(F.min_by("key", "place").alias("first"), F.max_by("key", "place").alias("last"))
    line = Window.orderBy("block")  # one row a block
    ends = ends.withColumn("before", F.lag("last").over(line)).withColumn("after", F.lead("first").over(line))
    ends = ends.mapInArrow(_neighbours, "block long, before long, after long")
    pieces = save(whole.groupBy("block").cogroup(ends.groupBy("block")).applyInArrow(_block_nodes, PIECES), "prefixes")
    parts = pieces.where("node is not null").repartition("node").sortWithinPartitions("node", "block")
    merged = save(parts.mapInArrow(_put_together, MERGED), "prefixes")

    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    nodes = pieces.where("node is null").drop("block", "node").unionByName(merged.drop("node"), allowMissingColumns=True).join(above, "parent", "left")
    return nodes.select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *COUNTS, F.col("ends").alias("ends_sha256"))
