"""Session windows: activity separated by more than a gap.

Per key, rows sorted by time form one session while each is at most ``gap``
after the previous one; a longer silence starts a new session. A session
runs from its first to its last event.

Spark's ``session_window`` aggregate shuffles every event of a key into one
task before merging, so a key with a large share of the events is built on
one core. Sessions here are built in two levels instead:

1. ``session_window`` inside each (key, time bucket) gives partial sessions;
   a hot key is spread over its buckets;
2. the partial sessions of a key (far fewer than its events) are merged in
   start order: a partial session starts a new session when it begins more
   than ``gap`` after the previous one ended.

Rows are put back into their sessions with an equi-join on (key, bucket)
against the sessions listed once per bucket they cover. With ``gap`` no
longer than a bucket, every covered bucket holds an event of the session,
so that listing is never larger than the events themselves.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_P = "_ses_"


def _bucket(col: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(col) / (bucket_seconds * 1_000_000))


def sessions(df: DataFrame, keys: Sequence[str], gap_seconds: int, ts: str = "ts",
             aggs: Sequence[tuple[str, Column, str]] = (), bucket_seconds: int | None = None) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end``, ``events`` and extra aggregates.

    ``aggs`` holds (name, expression over rows, merge) triples, where merge is
    ``"sum"``, ``"min"`` or ``"max"`` and says how partial values combine.
    """
    keys = list(keys)
    bucket_seconds = bucket_seconds or max(3600, gap_seconds)
    merge_fns = {"sum": F.sum, "min": F.min, "max": F.max}
    rows = df.where(F.col(ts).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    partial = (rows.withColumn(_P + "b", _bucket(F.col(ts), bucket_seconds))
               .groupBy(*keys, _P + "b", F.session_window(F.col(ts), f"{gap_seconds} seconds"))
               .agg(F.min(ts).alias(_P + "s"), F.max(ts).alias(_P + "e"),
                    F.count(F.lit(1)).alias(_P + "n"),
                    *[expr.alias(_P + "a_" + name) for name, expr, _ in aggs]))
    by_start = Window.partitionBy(*keys).orderBy(_P + "s", _P + "e")
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    prev_end = F.max(_P + "e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col(_P + "s") > prev_end + gap), 1).otherwise(0)
    numbered = (partial.withColumn(_P + "new", starts)
                .withColumn(_P + "id", F.sum(_P + "new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    merged = numbered.groupBy(*keys, _P + "id").agg(
        F.min(_P + "s").alias("session_start"), F.max(_P + "e").alias("session_end"),
        F.sum(_P + "n").cast("long").alias("events"),
        *[merge_fns[m](_P + "a_" + name).alias(name) for name, _, m in aggs])
    return merged.drop(_P + "id")


def assign_sessions(df: DataFrame, sess: DataFrame, keys: Sequence[str], ts: str = "ts",
                    bucket_seconds: int = 3600) -> DataFrame:
    """Add ``session_start`` and ``session_end`` of the session holding each row."""
    keys = list(keys)
    kc = {k: _P + "k_" + k for k in keys}
    spans = sess.select(*[F.col(k).alias(kc[k]) for k in keys],
                        F.col("session_start").alias(_P + "ss"), F.col("session_end").alias(_P + "se"))
    spans = spans.withColumn(_P + "b", F.explode(F.sequence(_bucket(F.col(_P + "ss"), bucket_seconds),
                                                            _bucket(F.col(_P + "se"), bucket_seconds))))
    rows = df.withColumn(_P + "rb", _bucket(F.col(ts), bucket_seconds))
    cond = [F.col(k) == F.col(kc[k]) for k in keys]
    cond += [F.col(_P + "rb") == F.col(_P + "b"), F.col(ts) >= F.col(_P + "ss"), F.col(ts) <= F.col(_P + "se")]
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    joined = rows.join(spans, on=on, how="left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.col(_P + "ss").alias("session_start"), F.col(_P + "se").alias("session_end"))


def insert_event(starts: list, ends: list, counts: list, t, gap) -> tuple[list, tuple]:
    """Add an event at ``t`` to one key's sorted, disjoint sessions (in place).

    Sessions whose span widened by ``gap`` on each side holds ``t`` merge
    with it. Returns the merged-away sessions as ``(start, end)`` pairs and
    the resulting session ``(start, end, count)``. Works on any ordered time
    values (timestamps or integers) with a matching ``gap``.
    """
    lo = bisect_left(ends, t - gap)
    hi = lo
    while hi < len(starts) and starts[hi] <= t + gap:
        hi += 1
    gone = [(starts[i], ends[i]) for i in range(lo, hi)]
    start = min([t] + starts[lo:hi])
    end = max([t] + ends[lo:hi])
    count = 1 + sum(counts[lo:hi])
    starts[lo:hi] = [start]
    ends[lo:hi] = [end]
    counts[lo:hi] = [count]
    return gone, (start, end, count)
