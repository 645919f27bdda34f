"""Interval joins: pairs of same-key records whose times lie within a distance.

An equi-join on the key alone would compare every pair of a hot key's
records. Here time is cut into buckets ten times as wide as the distance.
A left record lies in its own bucket; a right record is listed in each
bucket that may hold a partner, which is one bucket for most. So the join key is
(key, bucket), every pair is produced exactly once, from the left record's
bucket, and few rows are copied. As each left record meets all of its
partners in one bucket, outer and anti joins need no second pass. Adaptive
execution can still split a hot (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_P = "_ivl_"
#: Width of a bucket in distances. Wider buckets copy fewer rows and compare more of them.
_DISTANCES = 10


def _micros(col: str):
    return F.unix_micros(F.col(col))


def near_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
              before: int, after: int, how: str = "inner") -> DataFrame:
    """Join rows with equal ``keys`` and ``left_ts - before <= right_ts <= left_ts + after``, in microseconds.

    ``how`` is ``inner``, ``left`` or ``left_anti``. Output has the key columns
    once, then the other columns of both sides (``left_anti``: of the left side).
    """
    keys = list(keys)
    width = max(_DISTANCES * max(before, after), 1)
    lb = left.withColumn(_P + "b", F.floor(_micros(left_ts) / width))
    rk = {k: _P + "r_" + k for k in keys}
    r_b = F.explode(F.sequence(F.floor((_micros(right_ts) - after) / width), F.floor((_micros(right_ts) + before) / width)))
    rb = right.select(*[F.col(c).alias(rk.get(c, c)) for c in right.columns], r_b.alias(_P + "rb"))
    on = F.col(_P + "b") == F.col(_P + "rb")
    for k in keys:
        on = on & (F.col(k) == F.col(rk[k]))
    on = on & (_micros(right_ts) >= _micros(left_ts) - before) & (_micros(right_ts) <= _micros(left_ts) + after)
    others_r = [c for c in right.columns if c not in keys and how != "left_anti"]
    return lb.join(rb, on=on, how=how).select(*left.columns, *others_r)


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                  within_seconds: float, how: str = "inner") -> DataFrame:
    """Pairs with equal ``keys`` and ``|right_ts - left_ts| <= within`` (both ends inclusive).

    Output has the key columns once, then the other columns of both sides.
    """
    d = int(within_seconds * 1_000_000)
    return near_join(left, right, keys, left_ts, right_ts, d, d, how)


def interval_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                        within_seconds: float, left_id: str | None = None, right_id: str | None = None) -> DataFrame:
    """Final form of a full outer interval join.

    All pairs, plus each left record that has no partner (right columns
    null) and each right record that has none (left columns null). Copies of
    a record are all kept. ``left_id`` and ``right_id`` are accepted for
    existing callers; records need no ids.
    """
    pairs_and_lone_left = interval_join(left, right, keys, left_ts, right_ts, within_seconds, "left")
    lone_right = interval_join(right, left.select(*keys, left_ts), keys, right_ts, left_ts, within_seconds, "left_anti")
    return pairs_and_lone_left.unionByName(lone_right, allowMissingColumns=True)
