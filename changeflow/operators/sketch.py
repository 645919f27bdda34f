"""Count-Min sketch kept as a table of cells.

A sketch of width ``w`` and depth ``d`` is the table ``(row, cell, count)``
with at most ``w * d`` rows. Adding items is an ``explode`` into their ``d``
cells and a grouped count, so every map task folds its items into at most
``w * d`` partial cells before the shuffle, however many distinct items
there are. Two sketches merge by adding counts per cell, which makes the
sketch a plain table that can be stored, reloaded and extended.

An item's estimate is the smallest of its ``d`` cell counts: never below the
true count, and above it by more than ``eps * N`` with probability at most
``delta`` (Cormode and Muthukrishnan, 2005), with ``w = ceil(e / eps)`` and
``d = ceil(ln(1 / delta))``.

The row hash functions are ``xxhash64(row, item)`` reduced modulo ``w``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import shipping
from ..session import scratch_path


@dataclass(frozen=True)
class SketchShape:
    eps: float = 0.001
    delta: float = 1e-10

    @property
    def width(self) -> int:
        return math.ceil(math.e / self.eps)

    @property
    def depth(self) -> int:
        return math.ceil(math.log(1.0 / self.delta))


def _as_key(item: Column) -> Column:
    return item.cast("string")


def item_cells(df: DataFrame, item: str, shape: SketchShape = SketchShape(),
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per item and sketch row: ``row`` and ``cell`` of the item."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(shape.depth - 1))).alias("row")
    exploded = df.select(*keep, F.col(item).alias("_item"), rows)
    cell = F.pmod(F.xxhash64(F.col("row"), _as_key(F.col("_item"))), F.lit(shape.width))
    return exploded.withColumn("cell", cell.cast("int"))


def build_sketch(df: DataFrame, item: str, shape: SketchShape = SketchShape()) -> DataFrame:
    """The sketch of the items in column ``item``: ``(row, cell, count)``."""
    return (item_cells(df, item, shape).groupBy("row", "cell")
            .agg(F.count(F.lit(1)).alias("count")))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Sum cell counts of several sketches of the same shape."""
    union = sketches[0]
    for s in sketches[1:]:
        union = union.unionByName(s)
    return union.groupBy("row", "cell").agg(F.sum("count").cast("long").alias("count"))


def estimate(items: DataFrame, item: str, sketch: DataFrame, shape: SketchShape = SketchShape(),
             out: str = "estimate") -> DataFrame:
    """Estimated count of each distinct item of ``items`` from ``sketch``.

    The sketch has at most ``width * depth`` rows whatever the data size, so
    it is broadcast to the lookup.
    """
    distinct = items.select(item).where(F.col(item).isNotNull()).distinct()
    cells = item_cells(distinct, item, shape).select(F.col("_item").alias(item), "row", "cell")
    looked = cells.join(F.broadcast(sketch), on=["row", "cell"], how="left")
    return looked.groupBy(item).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias(out))


def heavy_hitters(estimates: DataFrame, total: Column, share: float = 0.01,
                  est: str = "estimate") -> DataFrame:
    """Items whose estimate is at least ``share`` of ``total``."""
    return estimates.where(F.col(est) >= F.lit(share) * total)


def running_estimates(df: DataFrame, item: str, order: Sequence[str], shape: SketchShape = SketchShape(),
                      keep: Sequence[str] = (), out: str = "estimate", block: int = 1 << 16) -> DataFrame:
    """For each record, add its item to the sketch and emit the item's estimate.

    Records are taken in ``order`` (which must be unique) and dealt into
    blocks of ``block`` neighbours. Each block is first reduced to its own
    sketch. The sum of the sketches before it says where each cell starts, and
    the block then counts on from there, so a record stays one row throughout.
    Returns the order columns, the item and ``keep``.
    """
    shipping.ensure()
    columns = list(dict.fromkeys([*order, item, *keep]))
    placed = df.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    path = scratch_path(df.sparkSession, f"occurrences-{uuid.uuid4().hex}")
    placed = placed.withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)  # both passes must see the same blocks
    cell = lambda row: row * shape.width + F.pmod(F.xxhash64(row, _as_key(F.col(item))), F.lit(shape.width)).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.lit(shape.depth - 1)), cell)
    rows = df.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_block", F.floor(F.col("_place") / block)).withColumn("_cells", cells)
    size = shape.width * shape.depth

    def sketch(batch: pa.Table) -> pa.Table:
        counts = np.bincount(batch["_cells"].combine_chunks().flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(counts)
        return pa.table({"_block": pa.array(np.full(len(used), batch["_block"][0].as_py())), "_cell": used, "_count": counts[used]})

    def count_on(batch: pa.Table, starts: pa.Table) -> pa.Table:
        batch = batch.sort_by("_place")
        seen = np.zeros(size, np.int64)
        seen[starts["_cell"].to_numpy()] = starts["_start"].to_numpy()
        by_row = batch["_cells"].combine_chunks().flatten().to_numpy().reshape(-1, shape.depth).T
        least = np.full(batch.num_rows, np.iinfo(np.int64).max)
        for at in by_row:
            turn = np.argsort(at, kind="stable")
            first = np.flatnonzero(np.diff(at[turn], prepend=-1))
            nth = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at))) + 1
            least[turn] = np.minimum(least[turn], seen[at[turn]] + nth)
        return batch.select(columns).append_column(out, pa.array(least))

    totals = rows.select("_block", "_cells").groupBy("_block").applyInArrow(sketch, "_block long, _cell long, _count long")
    before = Window.partitionBy("_cell").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_block", "_cell", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    result = df.select(*columns).withColumn(out, F.lit(None).cast("long")).schema
    return rows.groupBy("_block").cogroup(starts.groupBy("_block")).applyInArrow(count_on, result)
