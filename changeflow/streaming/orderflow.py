"""The shop's order flow as a running service.

It follows the order log, stock levels, payments and customers, and keeps
four outputs up to date, which every micro-batch changes together:

- ``validations``: the verdicts of all three checks on each created order;
- ``decided``: decided orders, as rows to put back on the order log;
- ``outbox``: a notification for each order and payment within a minute of it;
- ``orders``: the current state of every created order.

Records count in order of ``ts`` as long as they are at most ``delay_seconds``
late, and on arrival if later. Then the outputs equal the batch jobs in ``plans.shop``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.asof import asof_join
from ..operators.changelog import first_per_key, latest_per_key
from ..operators.intervals import interval_join
from ..plans.shop import FAIL, PASS, decide, judge_details, judge_value
from ..sources.schemas import TABLES
from ..sources.tables import read_stream
from .inorder import follow, outcome, rows_of
from .ledger import Changes, Ledger
from .live import judge_stock

FEEDS = {name: TABLES[name] for name in ("shop_orders", "stock_updates", "payments", "shop_customers")}
KEYS = {"orders": ["order_id"], "sessions": ["customer_id"], "customers": ["customer_id"], "levels": ["product"], "reserved": ["product"]}
DETAILS = ["customer_id", "product", "quantity", "price"]
ORDERS = "order_id string, state string, customer_id long, product string, quantity int, price double, fails long, best long, ts timestamp, passes long"
SESSIONS = "customer_id long, ts timestamp, value decimal(28,10)"
CUSTOMERS = "customer_id long, ts timestamp, offset long, deleted boolean, email string, level string"
TO_NOTIFY = "order_id string, ts timestamp, customer_id long, email string, level string"
PAID = "order_id string, pay_ts timestamp, payment_id string, amount double, ccy string"
NOTIFY_SECONDS = 60


def _decisions(created: DataFrame, verdicts: DataFrame, ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """Orders that the verdicts change, and those among them whose state is a new one."""
    before = ledger.table("orders", ORDERS).join(created, "order_id", "left_semi")
    counts = verdicts.select("order_id", "ts", (F.col("result") == PASS).cast("long").alias("passes"), (F.col("result") == FAIL).cast("long").alias("fails"))
    judged = decide(counts.unionByName(before.select("order_id", "ts", "passes", "fails")))
    first = first_per_key(created.select("order_id", "ts", "offset", *DETAILS), ["order_id"])
    old = before.select("order_id", F.struct(*DETAILS).alias("given"), F.col("state").alias("was"), F.col("best").alias("best_before"))
    rows = first.drop("ts", "offset").join(judged, "order_id").join(old, "order_id", "left")
    best = F.greatest("best", "best_before")  # a session before the last one may hold the three passes
    state = F.when(F.col("fails") > 0, "FAILED").when(best >= 3, "VALIDATED").otherwise("CREATED")
    given = [F.when(F.col("given").isNotNull(), F.col(f"given.{c}")).otherwise(F.col(c)).alias(c) for c in DETAILS]
    rows = rows.select("order_id", state.alias("state"), *given, "fails", best.alias("best"), "ts", "passes", "was")
    return rows.drop("was"), rows.where("state <> 'CREATED' and not state <=> was").select("order_id", "state", *DETAILS, "ts")


def _notifications(created: DataFrame, rows: DataFrame, ledger: Ledger, until: int | None) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """New notifications, the customers after these rows, and the orders and payments that may still find a partner."""
    news = rows_of(rows, "shop_customers").select("customer_id", "ts", "offset", "deleted", "email", "level")
    customers = ledger.table("customers", CUSTOMERS).unionByName(news)
    orders = asof_join(created.select("order_id", "ts", "offset", "customer_id"), customers, ["customer_id"], ["email", "level"], how="inner").drop("offset")
    paid = rows_of(rows, "payments").select("order_id", F.col("ts").alias("pay_ts"), "payment_id", "amount", "ccy")
    orders = orders.withColumn("new", F.lit(True)).unionByName(ledger.note("to_notify", TO_NOTIFY).withColumn("new", F.lit(False)))
    paid = paid.withColumn("paid_now", F.lit(True)).unionByName(ledger.note("paid", PAID).withColumn("paid_now", F.lit(False)))
    pairs = interval_join(orders, paid, ["order_id"], "ts", "pay_ts", NOTIFY_SECONDS).where("new or paid_now")
    open_since = F.timestamp_micros(F.lit((until or 0) - NOTIFY_SECONDS * 1_000_000))
    notes = {"to_notify": orders.where(F.col("ts") >= open_since).drop("new"), "paid": paid.where(F.col("pay_ts") >= open_since).drop("paid_now")}
    return (pairs.select("order_id", "payment_id", "customer_id", "email", "level", "amount", "ccy"),
            {"customers": latest_per_key(news, ["customer_id"], keep_deleted=True)}, notes)


def _advance(rows: DataFrame, ledger: Ledger, until: int | None) -> Changes:
    created = rows_of(rows, "shop_orders").where("state = 'CREATED'")
    value = judge_value(created, ledger.table("sessions", SESSIONS))
    stock, stock_tables = judge_stock(created.where("product is not null"), rows_of(rows, "stock_updates"), ledger)
    columns = ["offset", "ts", "order_id", "check_type", "result"]
    verdicts = judge_details(created).select(*columns).unionByName(value.select(*columns)).unionByName(
        stock.withColumn("check_type", F.lit("INVENTORY_CHECK")).select(*columns)).persist()
    spent = latest_per_key(value.select("customer_id", "ts", "offset", F.col("spent").alias("value")), ["customer_id"], deleted=None).drop("offset")
    orders, decided = _decisions(created, verdicts, ledger)
    sent, customers, notes = _notifications(created, rows, ledger, until)
    return Changes(feeds={"validations": verdicts, "decided": decided, "outbox": sent},
                   tables={"orders": orders, "sessions": spent, **customers, **stock_tables}, notes=notes, cached=[stock, verdicts])


def order_flow_stream(spark: SparkSession, sources: dict[str, str], root: str, checkpoint: str, shards: dict[str, int] | None = None,
                      delay_seconds: int = 3600, available_now: bool = True, interval: str = "1 second",
                      max_files: int | None = None) -> StreamingQuery:
    """Check, decide and notify as orders come in; ``sources`` has a folder for each feed of ``FEEDS``."""
    feeds = {name: read_stream(spark, sources[name], name, max_files) for name in FEEDS}
    return follow(feeds, _advance, root, checkpoint, KEYS, shards, delay_seconds, available_now, interval)


def order_flow_outputs(spark: SparkSession, root: str, complete: bool = False) -> dict[str, DataFrame]:
    """The four outputs so far; with ``complete`` also what records still waiting would add if nothing else came."""
    ledger, rest = outcome(spark, root, KEYS, FEEDS, _advance, complete)
    found = {name: ledger.feed(name).drop("batch_id") for name in ("validations", "decided", "outbox")}
    orders = ledger.table("orders", ORDERS)
    if complete:
        found = {name: rows.unionByName(rest.feeds[name]) for name, rows in found.items()}
        orders = orders.join(rest.tables["orders"], "order_id", "left_anti").unionByName(rest.tables["orders"])
    return {**found, "orders": orders.select("order_id", "state", *DETAILS)}
