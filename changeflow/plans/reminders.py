"""Reminders for orders that stay unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..operators.changelog import first_per_key
from ._io import table

WAIT_HOURS = 24


def with_email(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the address that the order's customer has when the order falls due."""
    return asof_join(orders, customers, ["customer_id"], ["email"], ts="due_at", table_ts="ts")


def payment_reminders(spark: SparkSession, base_dir: str, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Orders not paid and not failed within ``wait_hours``: reminded once that time has passed, waiting before."""
    log, payments = table(spark, base_dir, "shop_orders"), table(spark, base_dir, "payments")
    created = log.where("state = 'CREATED'").select("order_id", "ts", "offset", "customer_id", (F.col("quantity") * F.col("price")).alias("value"))
    orders = first_per_key(created, ["order_id"]).where("value > 0").withColumn("due_at", F.col("ts") + F.expr(f"INTERVAL {int(wait_hours)} HOURS"))
    settled = payments.select("order_id", "ts").unionByName(log.where("state = 'FAILED'").select("order_id", "ts"))
    settled = settled.groupBy("order_id").agg(F.min("ts").alias("settled_at"))
    left = orders.join(settled, "order_id", "left").where("settled_at is null or settled_at > due_at")
    now = log.select("ts").unionByName(payments.select("ts")).agg(F.max("ts")).scalar()
    status = F.when(F.col("due_at") <= now, "REMINDED").otherwise("WAITING")
    return with_email(left, table(spark, base_dir, "shop_customers")).select("order_id", "customer_id", "email", "value", "due_at", status.alias("status"))


PAYMENT_REMINDERS_SQL = """
WITH o AS (SELECT order_id, customer_id, quantity * price AS value, ts + INTERVAL 24 hour AS due_at FROM shop_orders WHERE state = 'CREATED'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, "offset") = 1),
s AS (SELECT order_id, min(ts) AS settled_at FROM (SELECT order_id, ts FROM payments UNION ALL SELECT order_id, ts FROM shop_orders WHERE state = 'FAILED')
      GROUP BY order_id),
l AS (SELECT o.* FROM o LEFT JOIN s USING (order_id) WHERE value > 0 AND (settled_at IS NULL OR settled_at > due_at)),
e AS (SELECT l.*, c.email, c.deleted FROM l LEFT JOIN shop_customers c ON c.customer_id = l.customer_id AND c.ts <= l.due_at
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.ts DESC NULLS LAST, c."offset" DESC NULLS LAST) = 1),
n AS (SELECT greatest((SELECT max(ts) FROM shop_orders), (SELECT max(ts) FROM payments)) AS now)
SELECT order_id, customer_id, CASE WHEN NOT deleted THEN email END AS email, value, due_at,
       CASE WHEN due_at <= now THEN 'REMINDED' ELSE 'WAITING' END AS status
FROM e, n
"""
