"""Changelog tables: the latest value per key, with tombstones.

A changelog holds key columns, value columns, an order (``ts`` then
``offset``) and a ``deleted`` flag. The table it describes holds, per key,
the row with the greatest order, unless that row is a tombstone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import hour_bucket, previous_value, running_aggregate


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "offset"),
                   deleted: str | None = "deleted", keep_deleted: bool = False) -> DataFrame:
    """Last row per key by ``order``; tombstoned keys are removed.

    Written as ``max_by`` in a hash aggregate, so partial aggregation runs
    before the shuffle and a hot key collapses to one row per map task. The
    tombstone filter must come after the choice: filtering first would bring
    an older live value back.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), _order_struct(order)).alias("_last"))
              .select(*keys, "_last.*"))
    if deleted and not keep_deleted:
        picked = picked.where(~F.col(deleted))
    return picked


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "offset")) -> DataFrame:
    """First row per key by ``order``, as a partially aggregated ``min_by``."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), _order_struct(order)).alias("_first"))
            .select(*keys, "_first.*"))


def table_filter_changelog(df: DataFrame, predicate: Column, values: Sequence[str],
                           deleted: str = "deleted") -> DataFrame:
    """Filter a table as a changelog: a row that fails becomes a tombstone.

    Dropping failing rows instead would leave the key's older value live.
    """
    keep = F.coalesce(predicate, F.lit(False)) & ~F.col(deleted)
    out = df
    for v in values:
        out = out.withColumn(v, F.when(keep, F.col(v)))
    return out.withColumn(deleted, ~keep)


def regroup_sum_changes(df: DataFrame, key: str, group: str, value: Column | str | None = None,
                        order: Sequence[str] = ("ts", "offset"), deleted: str = "deleted", out: str = "total",
                        bucket: Column | None = None, emit_unchanged: bool = False) -> DataFrame:
    """Update stream of a table regrouped and summed, with retraction.

    Each change of a key takes the key's previous contribution out of the
    group it was in (none after a tombstone or a null group) and adds the
    new contribution to its new group. Both moves are signed rows tagged
    with the change's ``order``; a running sum per group of the signed rows
    is the group's total after the change. A group that empties reports 0.
    With no ``value`` every key contributes 1, which counts keys per group.
    Changes that leave both group and value as they were emit nothing,
    unless ``emit_unchanged`` (then their rows repeat the unchanged total).

    The previous-contribution lookup and the running sum are both two-level
    scans, so neither a key with many versions nor a group holding most keys
    puts its rows into a single task.
    """
    order = list(order)
    val = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    live = ~F.col(deleted)
    rows = df.select(*order, key, F.when(live, F.col(group)).alias("_g"), F.when(live, val).alias("_x"))
    rows = _previous_group(rows, key, order, bucket)
    changed = ~(F.col("_prev").eqNullSafe(F.col("_g")) & F.col("_prevx").eqNullSafe(F.col("_x")))
    moves = rows if emit_unchanged else rows.where(changed)
    signed = (moves.select(*order, F.col("_prev").alias("_grp"), (-F.col("_prevx")).alias("_d"), F.lit(0).alias("_side"))
              .unionByName(moves.select(*order, F.col("_g").alias("_grp"), F.col("_x").alias("_d"), F.lit(1).alias("_side")))
              .where(F.col("_grp").isNotNull()))
    summed = running_aggregate(signed, ["_grp"], [*order, "_side"], F.coalesce(F.col("_d"), F.lit(0)), out,
                               agg="sum", bucket=bucket if bucket is not None else hour_bucket(order[0]), peers=False)
    return summed.select(*order, F.col("_grp").alias(group), F.col(out), "_side")


def regroup_count_changes(df: DataFrame, key: str, group: str, order: Sequence[str] = ("ts", "offset"),
                          deleted: str = "deleted", out: str = "users",
                          bucket: Column | None = None) -> DataFrame:
    """Update stream of keys counted per group (a retracting count): a move emits both groups' new counts."""
    changes = regroup_sum_changes(df, key, group, None, order, deleted, out, bucket)
    return changes.withColumn(out, F.col(out).cast("long"))


def _previous_group(rows: DataFrame, key: str, order: list[str], bucket: Column | None) -> DataFrame:
    # previous_value needs a non-null marker to tell "no previous row" from
    # "previous row had no group", so group and value travel inside a struct.
    wrapped = rows.withColumn("_gs", F.struct(F.col("_g").alias("g"), F.col("_x").alias("x")))
    b = bucket if bucket is not None else hour_bucket(order[0])
    prev = previous_value(wrapped, [key], order, "_gs", "_pgs", bucket=b)
    return (prev.withColumn("_prev", F.col("_pgs.g")).withColumn("_prevx", F.col("_pgs.x"))
            .drop("_gs", "_pgs"))
