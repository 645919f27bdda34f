"""As-of joins of an event feed against a changelog table.

An event sees the table as it was at the event's time: the version of its
key with the greatest ``(ts, seq)`` among versions with ``ts <=`` the event's
``ts`` (a version at the same instant applies). A tombstone version hides the
key. A plain join on the final snapshot is wrong as soon as a key changes
or is deleted between events.

Plan, chosen so that neither a hot event key nor a key with very many
table versions lands in one task:

1. Time is cut into buckets. Versions become validity intervals
   ``[ts, next_ts)``; a version is a candidate for the bucket it starts in,
   where only the next version of the same bucket can end it (a window per
   (key, bucket), so a key with very many versions is split by time).
2. For every (key, bucket) that holds events, the version open at the
   bucket's start is the last version of the key's latest earlier bucket
   with versions, ended by the first version of the following such bucket.
   Both come from one pass per key over per-(key, bucket) summaries (a
   partial aggregate) and bucket markers: at most two rows per bucket of
   time, never the events or all the versions.
3. Events are equi-joined to candidates on (key, bucket) with the interval
   as an extra condition; exactly one candidate can match. This is an
   ordinary shuffle join: adaptive execution turns it into a broadcast when
   the candidates are small at run time and splits a hot (key, bucket)
   partition of the event side when they are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_P = "_asof_"


def _time_micros(col: str, forward: bool):
    t = F.unix_micros(F.col(col))
    return -t if forward else t


def asof_join(events: DataFrame, table: DataFrame, keys: Sequence[str], values: Sequence[str],
              how: str = "left", ts: str = "ts", seq: str = "offset",
              table_ts: str | None = None, table_seq: str | None = None,
              deleted: str | None = "deleted", bucket_seconds: int = 3600,
              forward: bool = False, strict: bool = False,
              found: str | None = None, rename: dict | None = None) -> DataFrame:
    """Attach to every event the table version in effect at its time.

    ``keys`` name columns present in both inputs. ``values`` are table columns
    to attach (renamed through ``rename``). With ``how="left"`` every event is
    kept and a miss, or a tombstone, gives nulls; with ``"inner"`` such events
    are dropped. ``found`` names an optional boolean column that is true when
    a live version was attached.

    ``forward=True`` looks the other way: the first version strictly after the
    event (ties broken by the smaller ``seq``). ``strict=True`` on a backward
    join ignores versions at the event's own instant.
    """
    keys = list(keys)
    values = list(values)
    rename = rename or {}
    table_ts = table_ts or ts
    table_seq = table_seq or seq
    bucket = bucket_seconds * 1_000_000
    # In forward mode time and sequence are negated, which turns "first after"
    # into "last before, strictly" on the negated axis.
    strict = strict or forward
    seq_sign = -1 if forward else 1
    kc = [_P + "k" + str(i) for i in range(len(keys))]

    versions = table.select(
        *[F.col(k).alias(c) for k, c in zip(keys, kc)],
        _time_micros(table_ts, forward).alias(_P + "t"),
        (F.col(table_seq) * seq_sign).alias(_P + "s"),
        (F.col(deleted) if deleted else F.lit(False)).alias(_P + "del"),
        *[F.col(v).alias(_P + "v" + str(i)) for i, v in enumerate(values)])
    for c in kc:
        versions = versions.where(F.col(c).isNotNull())
    # A version covers [t, next) (or (t, next] when strict); it is a candidate
    # for the bucket holding the first event time it can cover.
    first_covered = F.col(_P + "t") + (1 if strict else 0)
    versions = versions.withColumn(_P + "b", F.floor(first_covered / bucket))
    # Inside its own bucket a version only needs the next version of that
    # bucket: a later version starts in a later bucket, beyond every event
    # this candidate can meet. The window is per (key, bucket), so a key with
    # very many versions is split by time.
    in_bucket = Window.partitionBy(*kc, _P + "b").orderBy(_P + "t", _P + "s")
    versions = versions.withColumn(_P + "next", F.lead(_P + "t").over(in_bucket))

    ev = events.withColumn(_P + "et", _time_micros(ts, forward))
    ev = ev.withColumn(_P + "eb", F.floor(F.col(_P + "et") / bucket))

    payload = [_P + "t", _P + "next", _P + "del"] + [_P + "v" + str(i) for i in range(len(values))]
    # Per (key, bucket): the first version time and the last version, as a
    # partial aggregate.
    summary = (versions.groupBy(*kc, _P + "b")
               .agg(F.min(_P + "t").alias(_P + "first"),
                    F.max_by(F.struct(*payload), F.struct(_P + "t", _P + "s")).alias(_P + "ver"))
               .select(*kc, F.col(_P + "b").alias(_P + "at"), F.lit(1).alias(_P + "kind"), _P + "first", _P + "ver"))
    markers = ev.select(*[F.col(k).alias(c) for k, c in zip(keys, kc)], _P + "eb")
    for c in kc:
        markers = markers.where(F.col(c).isNotNull())
    markers = markers.distinct().select(
        *kc, F.col(_P + "eb").alias(_P + "at"), F.lit(0).alias(_P + "kind"),
        F.lit(None).cast("long").alias(_P + "first"),
        F.lit(None).cast(summary.schema[_P + "ver"].dataType).alias(_P + "ver"))
    # One pass per key over bucket summaries and markers (at most two rows per
    # bucket of time). Backwards: the next bucket's first version time closes
    # the last version of each bucket. Forwards, with markers before the
    # summary of their own bucket: the version open when a bucket starts.
    later = (Window.partitionBy(*kc).orderBy(F.col(_P + "at").desc(), F.col(_P + "kind").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (Window.partitionBy(*kc).orderBy(_P + "at", _P + "kind")
               .rowsBetween(Window.unboundedPreceding, -1))
    closed = F.struct(*[(F.col(_P + "nextfirst") if c == _P + "next" else F.col(_P + "ver." + c)).alias(c)
                        for c in payload])
    opening = (summary.unionByName(markers)
               .withColumn(_P + "nextfirst", F.last(_P + "first", ignorenulls=True).over(later))
               .withColumn(_P + "closed", F.when(F.col(_P + "kind") == 1, closed))
               .withColumn(_P + "open", F.last(_P + "closed", ignorenulls=True).over(earlier))
               .where((F.col(_P + "kind") == 0) & F.col(_P + "open").isNotNull())
               .select(*kc, F.col(_P + "at").alias(_P + "b"),
                       *[F.col(_P + "open." + c).alias(c) for c in payload]))
    candidates = versions.select(*kc, _P + "b", *payload).unionByName(opening)

    cond = [F.col(k) == F.col(c) for k, c in zip(keys, kc)]
    cond.append(F.col(_P + "eb") == F.col(_P + "b"))
    if strict:
        cond.append(F.col(_P + "t") < F.col(_P + "et"))
        cond.append(F.col(_P + "next").isNull() | (F.col(_P + "et") <= F.col(_P + "next")))
    else:
        cond.append(F.col(_P + "t") <= F.col(_P + "et"))
        cond.append(F.col(_P + "next").isNull() | (F.col(_P + "et") < F.col(_P + "next")))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    joined = ev.join(candidates, on=on, how="left")
    live = F.col(_P + "t").isNotNull() & ~F.col(_P + "del")
    if how == "inner":
        joined = joined.where(live)
    elif how != "left":
        raise ValueError("how must be 'left' or 'inner'")
    out_cols = [F.col(c) for c in events.columns]
    for i, v in enumerate(values):
        out_cols.append(F.when(live, F.col(_P + "v" + str(i))).alias(rename.get(v, v)))
    if found:
        out_cols.append(F.coalesce(live, F.lit(False)).alias(found))
    return joined.select(*out_cols)
