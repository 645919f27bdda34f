"""Follow several feeds at once in one order that no batch boundary changes.

Feeds arrive in micro-batches of any cut, so a page view may be read before a
profile that came earlier. Here every row gets a time: its ``ts``, or, if it
is more than ``delay_seconds`` late, the time its shard had reached by then less
that delay. A row waits until every shard of every feed has got past that time,
since nothing that is still to come can then belong before it. With no delay
rows are taken in order of arrival; with one that covers the usual lateness,
in order of ``ts``.

What waits, how far each shard has got and what the job itself remembers is
written to the ledger together with the results of the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.running import offset_block, running_aggregate
from .ledger import Changes, Ledger

CLOCKS = "feed string, shard long, latest long, last long"
SHARD_BITS = 40
#: Called with the rows to handle, the ledger and the time (microseconds) before which nothing more can come.
Step = Callable[[DataFrame, Ledger, int | None], Changes]


def _tagged(feeds: dict[str, DataFrame]) -> DataFrame:
    rows = [df.select(F.lit(name).alias("feed"), "offset", "ts", F.struct(*df.columns).alias(name)) for name, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def rows_of(rows: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed with their own columns, ``ts`` being the time at which they count."""
    return rows.where(F.col("feed") == feed).select(f"{feed}.*", "at").withColumn("ts", F.timestamp_micros("at")).drop("at")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def _timed(batch: DataFrame, clocks: DataFrame, delay: int) -> DataFrame:
    """Rows not read before, once each, with the time ``at`` which they count."""
    shard = F.shiftright("offset", SHARD_BITS)
    fresh = batch.withColumn("shard", shard).join(F.broadcast(clocks), ["feed", "shard"], "left")  # one row a shard
    fresh = fresh.where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).dropDuplicates(["feed", "offset"])
    fresh = running_aggregate(fresh.withColumn("own", F.unix_micros("ts")), ["feed", "shard"], ["offset"], "own", "reached", agg="max", bucket=offset_block())
    reached = F.greatest("reached", "latest")
    return fresh.withColumn("reached", reached).withColumn("at", F.greatest("own", F.col("reached") - delay)).drop("ts", "own", "latest", "last")


def follow(feeds: dict[str, DataFrame], step: Step, root: str, checkpoint: str, keys: dict[str, Sequence[str]],
           shards: dict[str, int] | None = None, delay_seconds: int = 0, available_now: bool = True,
           interval: str = "10 seconds") -> StreamingQuery:
    """Run ``step`` over the rows of streaming ``feeds`` as their turn comes, and write what it returns to the ledger at ``root``.

    Each feed has ``offset``, whose upper bits name a shard and which rises with
    arrival in it, and ``ts``. Rows with one offset are one record, even if
    read in different batches. ``shards`` says how many shards a feed has (one,
    if not given); nothing is handled before each has been heard of.
    """
    expected, delay = sum((shards or {}).get(name, 1) for name in feeds), delay_seconds * 1_000_000

    def run(batch: DataFrame, batch_id: int) -> None:
        ledger = Ledger(batch.sparkSession, root, keys)
        if batch_id in ledger.attempts:
            return
        clocks = ledger.note("clocks", CLOCKS)
        fresh = cached = _timed(batch, clocks, delay).persist()
        seen = fresh.groupBy("feed", "shard").agg(F.max("reached").alias("latest"), F.max("offset").alias("last"))
        now = clocks.unionByName(seen).groupBy("feed", "shard").agg(F.max("latest").alias("latest"), F.max("last").alias("last")).collect()
        until = min(r.latest for r in now) - delay if len(now) >= expected else None
        fresh = fresh.drop("shard", "reached")
        waiting = ledger.note("waiting", _ddl(fresh.schema)).unionByName(fresh)
        due = F.col("at") < F.lit(until) if until is not None else F.lit(False)
        changes = step(waiting.where(due), ledger, until)
        changes.notes |= {"waiting": waiting.where(~due), "clocks": batch.sparkSession.createDataFrame(now, CLOCKS)}
        ledger.commit(batch_id, changes)
        for frame in (cached, *changes.cached):
            frame.unpersist()

    writer = _tagged(feeds).writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": interval})).start()


def outcome(spark: SparkSession, root: str, keys: dict[str, Sequence[str]], feeds: dict[str, StructType], step: Step, complete: bool = False) -> tuple[Ledger, Changes]:
    """The ledger at ``root``, and what the rows still waiting would add if nothing else came.

    Only with ``complete`` are these worked out; they are never written. ``feeds``
    has the schemas that ``follow`` was given.
    """
    ledger = Ledger(spark, root, keys)
    if not complete:
        return ledger, Changes()
    empty = _tagged({name: spark.createDataFrame([], schema) for name, schema in feeds.items()}).drop("ts").withColumn("at", F.lit(0).cast("long"))
    return ledger, step(ledger.note("waiting", _ddl(empty.schema)), ledger, None)
