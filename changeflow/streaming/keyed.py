"""Streaming operators with per-key state and event-time timers.

Each runs as ``groupBy(key).applyInPandasWithState``: the key's state lives
in the state store of the checkpoint, so it survives restarts, and an
event-time timeout fires once the watermark passes the time the operator
asked for. Within a micro-batch a key's rows are applied in
``(ts, side, offset)`` order; across micro-batches in arrival order. Rows
behind the watermark count like any other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType, TimestampType

from .. import shipping


CLOCK = "_clock"


def _with_clock(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Let event time drive the timers without dropping late rows; times become microseconds.

    Spark drops a row whose watermarked column is behind the watermark. Here a
    copy of each row moves the watermark and is then removed, and the row
    itself has a null in that column. Pandas would see timestamps in the
    session's time zone, where an hour can repeat, so it gets numbers.
    """
    ticks = F.explode(F.array(F.col(ts), F.lit(None).cast("timestamp")))
    clocked = df.withColumn(CLOCK, ticks).withWatermark(CLOCK, delay).where(F.col(CLOCK).isNull())
    times = [f.name for f in df.schema if isinstance(f.dataType, TimestampType)]
    return clocked.withColumns({c: F.unix_micros(c) for c in times})


def _numbered(schema: StructType) -> str:
    """The schema with a number of microseconds for each timestamp."""
    return ", ".join(f"`{f.name}` {'long' if isinstance(f.dataType, TimestampType) else f.dataType.simpleString()}"
                     for f in schema)


def _with_times(df: DataFrame, schema: StructType) -> DataFrame:
    """Turn the microseconds of ``_numbered`` back into timestamps."""
    times = [f.name for f in schema if isinstance(f.dataType, TimestampType)]
    return df.withColumns({c: F.timestamp_micros(c) for c in times})


def _set_timer(state, millis: int) -> None:
    """Ask for a timeout at ``millis``, or as soon as possible if the watermark has passed that."""
    state.setTimeoutTimestamp(max(millis, state.getCurrentWatermarkMs() + 1))


def _sorted_rows(batches, order):
    frames = [b for b in batches if len(b)]
    if not frames:
        return None
    return pd.concat(frames).sort_values(order, kind="mergesort")


def dedup_stream(events: DataFrame, id_col: str, duration_seconds: float, ts: str = "ts",
                 seq: str = "offset", watermark: str | None = None) -> DataFrame:
    """Drop an event when the previous event with its id, kept or dropped, is at most half the period before it.

    State per id: the time of its latest event. Each repeat moves that time
    forward, so a steady stream of repeats stays suppressed. The state of an
    id is dropped once the watermark passes its last event by half the
    period. Events with a null id are always kept. Output has the input
    columns.
    """
    shipping.ensure()
    half = int(duration_seconds * 1_000_000 / 2)
    cols = events.columns
    marked = _with_clock(events.where(F.col(id_col).isNotNull()), ts, watermark or f"{int(duration_seconds)} seconds")

    def step(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        rows = _sorted_rows(batches, [ts, seq])
        if rows is None:
            return
        last = state.get[0] if state.exists else None
        keep = []
        for r in rows.itertuples(index=False):
            t = getattr(r, ts)
            if last is None or t - last > half:
                keep.append(r)
            last = t if last is None else max(last, t)
        state.update((int(last),))
        _set_timer(state, int(last + half) // 1000 + 1)
        if keep:
            yield pd.DataFrame(keep, columns=list(rows.columns))[cols]

    kept = marked.groupBy(id_col).applyInPandasWithState(
        step, _numbered(events.schema), "last long", "append", GroupStateTimeout.EventTimeTimeout)
    return _with_times(kept, events.schema).unionByName(events.where(F.col(id_col).isNull()))


def wait_join_stream(events: DataFrame, table: DataFrame, key: str, values: list[str], max_wait_seconds: float,
                     ts: str = "ts", seq: str = "offset", deleted: str = "deleted",
                     watermark: str = "0 seconds") -> DataFrame:
    """Streaming left join that waits a bounded time for a late table row.

    An event with a live table value for its key is emitted at once. Else it
    is held (one per key): a live table row within ``max_wait`` of it
    completes it; a newer event for the key flushes it with nulls; and when
    the watermark passes its time plus ``max_wait`` it is emitted with
    nulls. Output: the event columns, ``values`` and ``matched``.
    """
    shipping.ensure()
    wait = int(max_wait_seconds * 1_000_000)
    ev_cols = events.columns
    value_types = {v: table.schema[v].dataType for v in values}
    out_fields = StructType([*events.schema, *(table.schema[v] for v in values)])
    state_schema = (f"_live boolean, {_numbered(StructType([table.schema[v] for v in values]))}, "
                    "_last_seq long, _has_pending boolean, _pending string")
    tagged = (events.select(*[F.col(c) for c in ev_cols], *[F.lit(None).cast(value_types[v]).alias("_t_" + v) for v in values],
                            F.lit(False).alias("_del"), F.lit(1).alias("_side"))
              .unionByName(table.select(F.col(key), F.col(ts), F.col(seq),
                                        *[F.col(v).alias("_t_" + v) for v in values],
                                        F.col(deleted).alias("_del"), F.lit(0).alias("_side")),
                           allowMissingColumns=True))
    tagged = _with_clock(tagged.where(F.col(key).isNotNull()), ts, watermark)

    def emit(event: dict, vals: dict | None) -> dict:
        row = {c: event[c] for c in ev_cols}
        for v in values:
            row[v] = None if vals is None else vals[v]
        row["matched"] = vals is not None
        return row

    def step(k, batches, state):
        import json

        if state.exists:
            saved = state.get
            live = bool(saved[0])
            table_vals = {v: saved[1 + i] for i, v in enumerate(values)}
            last_seq = saved[-3]
            pending = json.loads(saved[-1]) if saved[-2] else None
        else:
            live, table_vals, pending, last_seq = False, {v: None for v in values}, None, None
        out = []
        if state.hasTimedOut:
            # Only the wait is over: the table row stays for later events.
            if pending is not None:
                out.append(emit(pending, None))
            state.update((live, *[table_vals[v] for v in values], last_seq, False, None))
            if out:
                yield pd.DataFrame(out)
            return
        rows = _sorted_rows(batches, [ts, "_side", seq])
        if rows is None:
            return
        for r in rows.to_dict("records"):
            t = r[ts]
            if r["_side"] == 0:
                live = not bool(r["_del"])
                table_vals = {v: r["_t_" + v] for v in values}
                if pending is not None and live and t <= pending[ts] + wait:
                    out.append(emit(pending, table_vals))
                    pending = None
                continue
            # A redelivered copy of the event just handled is skipped.
            if last_seq is not None and int(r[seq]) == last_seq:
                continue
            last_seq = int(r[seq])
            if pending is not None:
                out.append(emit(pending, None))
                pending = None
            if live:
                out.append(emit(r, table_vals))
            else:
                pending = {c: r[c].item() if hasattr(r[c], "item") else r[c] for c in ev_cols}
        state.update((live, *[table_vals[v] for v in values], last_seq, pending is not None,
                      json.dumps(pending) if pending is not None else None))
        if pending is not None:
            _set_timer(state, (pending[ts] + wait) // 1000 + 1)
        if out:
            yield pd.DataFrame(out)

    keyed = tagged.groupBy(key).applyInPandasWithState(
        step, _numbered(out_fields) + ", matched boolean", state_schema, "append", GroupStateTimeout.EventTimeTimeout)
    # Events without a key can never match: they pass straight through.
    keyless = events.where(F.col(key).isNull()).select(
        *ev_cols, *[F.lit(None).cast(value_types[v]).alias(v) for v in values], F.lit(False).alias("matched"))
    return _with_times(keyed, out_fields).unionByName(keyless)


def session_changes_stream(events: DataFrame, key: str, gap_seconds: float, ts: str = "ts",
                           seq: str = "offset", watermark: str | None = None) -> DataFrame:
    """Session update stream in arrival order, with each key's open sessions in state.

    Every event emits its new or grown session; sessions it merges with are
    retracted first (``deleted`` true). Sessions the watermark has passed by
    more than the gap leave the state; an event later than that starts a
    session of its own, so ``watermark`` should cover the usual delays.
    """
    import json

    from ..operators.sessions import insert_event

    shipping.ensure()
    gap = int(gap_seconds * 1_000_000)
    out_schema = f"`{seq}` long, `{key}` string, session_start long, session_end long, plays long, deleted boolean"

    def step(k, batches, state):
        starts, ends, counts = (json.loads(state.get[0]) if state.exists else ([], [], []))
        if state.hasTimedOut:
            state.remove()
            return
        rows = _sorted_rows(batches, [seq])
        if rows is None:
            return
        out = []
        for r in rows.to_dict("records"):
            gone, (s, e, c) = insert_event(starts, ends, counts, int(r[ts]), gap)
            out += [{seq: r[seq], key: k[0], "session_start": a, "session_end": b,
                     "plays": None, "deleted": True} for a, b in gone]
            out.append({seq: r[seq], key: k[0], "session_start": s, "session_end": e,
                        "plays": c, "deleted": False})
        # Sessions that ended more than a gap before the watermark can no
        # longer merge with anything; drop them so a user who never stops
        # does not grow the state without bound.
        mark = state.getCurrentWatermarkMs()
        if mark and mark > 0:
            keep = [i for i, e in enumerate(ends) if e + gap >= mark * 1000]
            starts, ends, counts = [starts[i] for i in keep], [ends[i] for i in keep], [counts[i] for i in keep]
        if ends:
            state.update((json.dumps([starts, ends, counts]),))
            _set_timer(state, (ends[-1] + gap) // 1000 + 1)
        else:
            state.remove()
        yield pd.DataFrame(out)

    marked = _with_clock(events.select(key, ts, seq).where(F.col(key).isNotNull()), ts,
                         watermark or f"{int(gap_seconds)} seconds")
    changes = marked.groupBy(key).applyInPandasWithState(
        step, out_schema, "sessions string", "append", GroupStateTimeout.EventTimeTimeout)
    return changes.withColumns({c: F.timestamp_micros(c) for c in ("session_start", "session_end")})
