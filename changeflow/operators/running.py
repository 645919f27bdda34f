"""Running (prefix) aggregates that do not put a hot key into one task.

A running value per record, such as a running total per user or stream time
per shard, is a window ``partitionBy(key).orderBy(order)``. Spark gives one
task to each window partition, so a key holding a third of the rows (or a
global scan with no key at all) runs on one core. These operators scan in
two levels instead:

1. every row gets a coarse bucket that rises with the order (an hour of its
   ``ts``, or a block of its offset);
2. the running value is computed inside each (key, bucket) with a window,
   which spreads a hot key over its buckets;
3. a small table of per-(key, bucket) totals is scanned in bucket order to
   give the total of all earlier buckets, and joined back on (key, bucket),
   which is also the partitioning the window left behind, so the large side
   is not shuffled again.

The bucket must never decrease along the order within a key. Rows that tie
on the full order (exact copies) are peers: each sees the total including
all of them, which is what a record with repeated deliveries needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P = "_run_"

# name -> (aggregate over rows, aggregate over bucket totals, combine(prefix, running))
_AGGS = {
    "sum": (F.sum, F.sum, lambda before, run: F.coalesce(before, F.lit(0)) + run),
    "count": (F.count, F.sum, lambda before, run: F.coalesce(before, F.lit(0)) + run),
    "max": (F.max, F.max, lambda before, run: F.greatest(before, run)),
    "min": (F.min, F.min, lambda before, run: F.least(before, run)),
}


def _key_struct(keys: list[str]) -> Column:
    """All key columns as one struct: a plain equi-join on it still matches null keys."""
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


def hour_bucket(ts: str = "ts", seconds: int = 3600) -> Column:
    """Bucket rising with event time: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / (seconds * 1_000_000))


def offset_block(offset: str = "offset", bits: int = 16) -> Column:
    """Bucket rising with arrival: the offset without its low ``bits`` bits."""
    return F.shiftright(F.col(offset), bits)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      value: str | Column, out: str, agg: str = "sum",
                      bucket: Column | None = None, peers: bool = True,
                      one_per_peer_group: bool = False) -> DataFrame:
    """Add ``out``: the aggregate of ``value`` over the key's rows up to this one.

    ``agg`` is one of sum, count, max or min. ``bucket`` defaults to the hour
    of ``ts``. With ``peers=True`` rows that tie on ``order`` share a value
    that includes all of them; with ``peers=False`` each row counts only the
    rows before it and itself. ``one_per_peer_group`` keeps one row of each
    group of ties (copies of one record), inside the same window, without
    another shuffle.
    """
    keys = list(keys)
    fn, merge, combine = _AGGS[agg]
    val = F.col(value) if isinstance(value, str) else value
    b = (df.withColumn(_P + "k", _key_struct(keys))
         .withColumn(_P + "b", bucket if bucket is not None else hour_bucket())
         .withColumn(_P + "x", val))
    inner = Window.partitionBy(_P + "k", _P + "b").orderBy(*order)
    frame = inner if peers else inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn(_P + "r", fn(F.col(_P + "x")).over(frame))
    if one_per_peer_group:
        order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
        b = b.withColumn(_P + "prev", F.lag(order_key).over(inner))
        b = b.where(F.col(_P + "prev").isNull() | (F.col(_P + "prev") != order_key)).drop(_P + "prev")

    totals = (df.withColumn(_P + "k", _key_struct(keys))
              .withColumn(_P + "b", bucket if bucket is not None else hour_bucket())
              .groupBy(_P + "k", _P + "b").agg(fn(val).alias(_P + "t")))
    prior = Window.partitionBy(_P + "k").orderBy(_P + "b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(_P + "k", _P + "b", merge(F.col(_P + "t")).over(prior).alias(_P + "p"))

    # The totals grow with keys x buckets, so they are never broadcast: a
    # sort-merge join on (key, bucket) reuses the window's partitioning and
    # order, and only the small side moves.
    joined = b.join(totals.hint("merge"), on=[_P + "k", _P + "b"], how="left")
    result = combine(F.col(_P + "p"), F.col(_P + "r"))
    if agg == "count":
        result = result.cast("long")
    return joined.withColumn(out, result).drop(_P + "k", _P + "b", _P + "x", _P + "r", _P + "p")


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null for the first).

    Same two-level plan as ``running_aggregate``: ``lag`` inside each
    (key, bucket); a bucket's first row takes the value of the last row of
    the key's previous non-empty bucket, read from a small per-bucket table.
    """
    keys = list(keys)
    b = (df.withColumn(_P + "k", _key_struct(keys))
         .withColumn(_P + "b", bucket if bucket is not None else hour_bucket()))
    inner = Window.partitionBy(_P + "k", _P + "b").orderBy(*order)
    b = (b.withColumn(_P + "lag", F.lag(value).over(inner))
         .withColumn(_P + "n", F.row_number().over(inner)))
    last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    totals = b.groupBy(_P + "k", _P + "b").agg(last.alias(_P + "last"))
    prior = Window.partitionBy(_P + "k").orderBy(_P + "b")
    totals = totals.select(_P + "k", _P + "b", F.lag(_P + "last").over(prior).alias(_P + "p"))
    joined = b.join(totals.hint("merge"), on=[_P + "k", _P + "b"], how="left")
    prev = F.when(F.col(_P + "n") == 1, F.col(_P + "p")).otherwise(F.col(_P + "lag"))
    return joined.withColumn(out, prev).drop(_P + "k", _P + "b", _P + "lag", _P + "n", _P + "p")
