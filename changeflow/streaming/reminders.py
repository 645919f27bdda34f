"""Payment reminders as a stream with one timer an order.

The state of an order lives in Spark's state store until the order is paid,
fails or is reminded. ``waiting_orders`` reads it there, from the checkpoint of
a stopped query, so the orders still waiting need no table of their own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import shipping
from ..plans.reminders import WAIT_HOURS
from ..sources.tables import read_stream
from .keyed import _set_timer, _with_clock

REMINDER = "order_id string, customer_id long, value double, due_at timestamp"
#: Times are in microseconds. ``settled`` is the earliest payment or failure seen; an order is closed once reminded or settled in time.
STATE = "ts long, offset long, customer_id long, value double, settled long, closed boolean"


def _step(wait: int, grace: int):
    def step(key, batches, state):
        ts, offset, customer, value, settled, closed = state.get if state.exists else (None, None, None, None, None, False)
        if state.hasTimedOut:
            if ts is not None and not closed and value > 0 and (settled is None or settled > ts + wait):
                yield pd.DataFrame({"order_id": [key[0]], "customer_id": pd.array([customer], "Int64"), "value": [value], "due_at": [ts + wait]})
            state.remove()
            return
        for batch in batches:
            for r in batch.itertuples(index=False):
                if r.kind == "CREATED":
                    if ts is None or (r.ts, r.offset) < (ts, offset):
                        ts, offset, value = int(r.ts), int(r.offset), float(r.value)
                        customer = None if pd.isna(r.customer_id) else int(r.customer_id)
                else:
                    settled = int(r.ts) if settled is None else min(settled, int(r.ts))
        # What is settled waits for its order as long as an order waits for that.
        state.update((ts, offset, customer, value, settled, ts is not None and (value <= 0 or (settled is not None and settled <= ts + wait))))
        _set_timer(state, ((ts if ts is not None else settled + grace) + wait) // 1000 + 1)
    return step


def payment_reminders_stream(spark: SparkSession, orders_source: str, payments_source: str, out_path: str, checkpoint: str,
                             wait_hours: int = WAIT_HOURS, delay: str = "1 hour", available_now: bool = True,
                             interval: str = "1 minute") -> StreamingQuery:
    """Append a reminder for each order that nobody paid in time, once, when event time has passed its wait by ``delay``.

    ``delay`` should cover how late records come. A payment later than that takes no reminder back.
    """
    shipping.ensure()
    orders, payments = read_stream(spark, orders_source, "shop_orders"), read_stream(spark, payments_source, "payments")
    value = F.when(F.col("state") == "CREATED", F.col("quantity") * F.col("price"))
    rows = orders.where("state in ('CREATED', 'FAILED')").select("order_id", "ts", "offset", "customer_id", value.alias("value"), F.col("state").alias("kind"))
    rows = rows.unionByName(payments.select("order_id", "ts", "offset", F.lit("PAID").alias("kind")), allowMissingColumns=True)
    wait = wait_hours * 3_600_000_000
    sent = _with_clock(rows, "ts", delay).groupBy("order_id").applyInPandasWithState(
        _step(wait, wait), REMINDER.replace("timestamp", "long"), STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = (sent.withColumn("due_at", F.timestamp_micros("due_at")).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": interval})).start()


def waiting_orders(spark: SparkSession, checkpoint: str, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Orders whose wait is not over, from the state of a stopped ``payment_reminders_stream``."""
    state = spark.read.format("statestore").load(checkpoint).select("key.order_id", "value.groupState.*")
    return state.where("ts is not null and not closed").select(
        "order_id", "customer_id", "value", F.timestamp_micros(F.col("ts") + wait_hours * 3_600_000_000).alias("due_at"))
