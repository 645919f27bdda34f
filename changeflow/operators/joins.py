"""Joins whose result is an update stream rather than a final table.

Two inputs interleave in arrival order ``(ts, side, seq)``: at equal times
the left (or table) side comes first. Offsets of different inputs are not
comparable, so they only break ties within one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import asof_join
from .intervals import near_join
from .running import previous_value


def interval_outer_join_changes(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                                right_ts: str, within_seconds: float, left_id: str | None = None,
                                right_id: str | None = None) -> DataFrame:
    """Changes form of a full outer interval join.

    Every pair is emitted once, when its later record arrives. A record
    that finds no partner among the records that arrived before it is
    emitted at once as unmatched, even if a partner arrives later; ``kind``
    tells ``pair``, ``left_only`` and ``right_only`` apart. ``left_id`` and
    ``right_id`` are accepted for existing callers; records need no ids.
    """
    d = int(within_seconds * 1_000_000)
    # Each record looks back. A right record arrived before a left one when its
    # time is earlier (at equal times the left side is first).
    on_left = near_join(left, right, keys, left_ts, right_ts, before=d, after=-1, how="left")
    on_right = near_join(right, left, keys, right_ts, left_ts, before=d, after=0, how="left")
    on_left = on_left.withColumn("kind", F.when(F.col(right_ts).isNull(), "left_only").otherwise("pair"))
    on_right = on_right.withColumn("kind", F.when(F.col(left_ts).isNull(), "right_only").otherwise("pair"))
    return on_left.unionByName(on_right)


def table_join_changes(left: DataFrame, right: DataFrame, keys: Sequence[str], left_values: Sequence[str],
                       right_values: Sequence[str], ts: str = "ts", seq: str = "offset",
                       deleted: str = "deleted") -> DataFrame:
    """Changes form of an inner join of two changelog tables on their key.

    Every change on either side looks up the other side as of that moment.
    While both sides are live, each change emits the joined row; a change
    that ends a match emits a tombstone (``deleted`` true, values null).
    Changes that neither make nor end a match emit nothing. Output columns:
    keys, ``ts``, ``side`` (0 left, 1 right), ``seq``, the values and ``deleted``.
    """
    keys = list(keys)
    lv, rv = list(left_values), list(right_values)
    lt = left.select(*keys, ts, seq, deleted, *lv)
    rt = right.select(*keys, ts, seq, deleted, *rv)
    # A left change sees right versions strictly before its time; a right
    # change sees left versions up to and including its time.
    from_left = asof_join(lt, rt, keys, rv, how="left", ts=ts, seq=seq, strict=True, found="_other")
    from_right = asof_join(rt, lt, keys, lv, how="left", ts=ts, seq=seq, strict=False, found="_other")
    both = (from_left.withColumn("side", F.lit(0))
            .unionByName(from_right.withColumn("side", F.lit(1))))
    both = both.withColumn("_live", ~F.col(deleted) & F.col("_other"))
    both = previous_value(both.withColumn("_lv", F.struct("_live")), keys, [ts, "side", seq], "_lv", "_prev",
                          bucket=F.floor(F.unix_micros(F.col(ts)) / 3_600_000_000))
    was_live = F.coalesce(F.col("_prev._live"), F.lit(False))
    emitted = both.where(F.col("_live") | was_live)
    vals = [F.when(F.col("_live"), F.col(c)).alias(c) for c in lv + rv]
    return emitted.select(*keys, ts, "side", seq, *vals, (~F.col("_live")).alias("deleted"))


def wait_join(events: DataFrame, table: DataFrame, key: str, values: Sequence[str], max_wait_seconds: float,
              ts: str = "ts", seq: str = "offset", deleted: str = "deleted") -> DataFrame:
    """Left join that waits a bounded time for a table row that arrives late.

    An event takes the live table version as of its time. Failing that, it
    takes the key's next live table row if that row comes before the key's
    next event and within ``max_wait`` of the event; otherwise nulls. At
    equal times a table row precedes an event. Adds ``values`` and a
    boolean ``matched``.
    """
    values = list(values)
    tcols = table.select(key, ts, seq, deleted, *values)
    now = asof_join(events, tcols, [key], values, how="left", ts=ts, seq=seq, found="_hit")
    live = tcols.where(~F.col(deleted)).withColumn("_tts", F.col(ts))
    later = {v: "_next_" + v for v in values}
    nxt = asof_join(now, live, [key], values + ["_tts"], how="left", ts=ts, seq=seq, forward=True, rename=later)
    # The key's next event in (ts, seq) order is the previous one when time
    # and sequence run backwards.
    rev = nxt.withColumn("_nt", -F.unix_micros(ts)).withColumn("_ns", -F.col(seq))
    rev = previous_value(rev, [key], ["_nt", "_ns"], ts, "_next_event_ts",
                         bucket=F.floor(F.col("_nt") / 3_600_000_000))
    wait = F.expr(f"INTERVAL {int(max_wait_seconds * 1_000_000)} MICROSECONDS")
    late_ok = (F.col("_tts").isNotNull() & (F.col("_tts") <= F.col(ts) + wait)
               & (F.col("_next_event_ts").isNull() | (F.col("_tts") <= F.col("_next_event_ts"))))
    out = [F.col(c) for c in events.columns]
    out += [F.when(F.col("_hit"), F.col(v)).when(late_ok, F.col(later[v])).alias(v) for v in values]
    out.append((F.col("_hit") | F.coalesce(late_ok, F.lit(False))).alias("matched"))
    return rev.select(*out)
