"""Time windows: tumbling, hopping, lateness against stream time, retention.

Windows are epoch-aligned and end-exclusive. Counting in a window is a
grouped hash aggregate on (key, window), so partial counts are combined in
each map task before the shuffle; a hot key costs one partial row per task
and window, not one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import offset_block, running_aggregate


def _dur(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def tumbling_window(ts: str | Column, seconds: int) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, _dur(seconds))


def tumbling_agg(df: DataFrame, keys: Sequence[str], seconds: int, aggs: Sequence[Column],
                 ts: str = "ts") -> DataFrame:
    """Aggregates per key and tumbling window, with ``window_start`` / ``window_end`` columns."""
    grouped = df.groupBy(*keys, tumbling_window(ts, seconds).alias("_w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "_w")]
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), *rest)


def tumbling_counts(df: DataFrame, keys: Sequence[str], seconds: int, out: str = "count",
                    ts: str = "ts") -> DataFrame:
    return tumbling_agg(df, keys, seconds, [F.count(F.lit(1)).alias(out)], ts=ts)


def hopping_counts(df: DataFrame, keys: Sequence[str], size_seconds: int, step_seconds: int,
                   out: str = "count", ts: str = "ts") -> DataFrame:
    """Counts per key in windows of ``size`` starting every ``step``.

    Each row falls in ``size / step`` windows; Spark expands it into those
    windows inside the scan stage, and the partial aggregate folds the copies
    before the shuffle.
    """
    grouped = (df.groupBy(*keys, F.window(F.col(ts), _dur(size_seconds), _dur(step_seconds)).alias("_w"))
               .agg(F.count(F.lit(1)).alias(out)))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), out)


def with_stream_time(df: DataFrame, out: str = "stream_ts", ts: str = "ts", offset: str = "offset",
                     shard_bits: int = 40, block_bits: int = 16) -> DataFrame:
    """Add the stream time at each row: the greatest ``ts`` seen so far in its shard.

    A shard is ``offset >> shard_bits``; within it offsets rise with arrival.
    Stream time is a running maximum in offset order, computed as a
    two-level scan over offset blocks, so a shard (or a single-shard feed)
    is not processed by one task.
    """
    shard = F.shiftright(F.col(offset), shard_bits).alias("_shard")
    with_shard = df.withColumn("_shard", shard)
    run = running_aggregate(with_shard, ["_shard"], [offset], ts, out, agg="max",
                            bucket=offset_block(offset, block_bits))
    return run.drop("_shard")


def late_rows(df: DataFrame, window_seconds: int, grace_seconds: int, ts: str = "ts",
              offset: str = "offset") -> DataFrame:
    """Mark each row late or not: its window has closed, grace included, by stream time.

    Adds ``window_end``, ``stream_ts`` and ``is_late``; a row is late when
    ``window_end + grace <= stream_ts``.
    """
    timed = with_stream_time(df, "stream_ts", ts=ts, offset=offset)
    w_end = tumbling_window(ts, window_seconds).end
    return (timed.withColumn("window_end", w_end)
            .withColumn("is_late", (F.col("window_end") + F.expr(f"INTERVAL {int(grace_seconds)} SECONDS"))
                        <= F.col("stream_ts")))


def retained(df: DataFrame, stream_time: Column, retention_seconds: int, window_end: str = "window_end") -> DataFrame:
    """Keep windowed rows whose end lies within the retention period of stream time."""
    return df.where(F.col(window_end) > stream_time - F.expr(f"INTERVAL {int(retention_seconds)} SECONDS"))
