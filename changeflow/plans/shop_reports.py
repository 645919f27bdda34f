"""Reports on the shop: sales with all subtotals, and what was missed while products were sold out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..operators.changelog import first_per_key
from ..operators.running import previous_value
from ._io import table
from .shop import MONEY, ORDER_WORKFLOW_SQL, created_orders, order_workflow

ANY, NONE = "ALL", "UNKNOWN"


def shop_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated orders, their customers and value by day, supplier and customer level, with every subtotal (``ALL``)."""
    valid = order_workflow(spark, base_dir).where("state = 'VALIDATED'").select("order_id", "customer_id", "product", (F.col("quantity") * F.col("price")).cast(MONEY).alias("value"))
    placed = first_per_key(created_orders(spark, base_dir).select("order_id", "ts", "offset"), ["order_id"])
    levels = table(spark, base_dir, "shop_customers").select("customer_id", "ts", "offset", "deleted", "level")
    orders = asof_join(valid.join(placed, "order_id"), levels, ["customer_id"], ["level"])
    orders = orders.join(table(spark, base_dir, "products").select("product", "supplier_name"), "product", "left")
    orders = orders.select(F.date_format("ts", "yyyy-MM-dd").alias("day"), F.coalesce("supplier_name", F.lit(NONE)).alias("supplier_name"),
                           F.coalesce("level", F.lit(NONE)).alias("level"), "customer_id", "value")
    parts = ["day", "supplier_name", "level"]
    sums = orders.cube(*parts).agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"), F.sum("value").cast("double").alias("value"))
    return sums.fillna(ANY, parts)


SHOP_SALES_REPORT_SQL = f"""
WITH w AS (SELECT order_id, customer_id, product, (quantity * price)::DECIMAL(28,10) AS value FROM ({ORDER_WORKFLOW_SQL}) WHERE state = 'VALIDATED'),
t AS (SELECT order_id, ts FROM shop_orders WHERE state = 'CREATED' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, "offset") = 1),
o AS (SELECT w.*, t.ts, c.level, c.deleted FROM w JOIN t USING (order_id) LEFT JOIN shop_customers c ON c.customer_id = w.customer_id AND c.ts <= t.ts
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.ts DESC NULLS LAST, c."offset" DESC NULLS LAST) = 1),
r AS (SELECT strftime(o.ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, coalesce(p.supplier_name, 'UNKNOWN') AS supplier_name,
             coalesce(CASE WHEN NOT o.deleted THEN o.level END, 'UNKNOWN') AS level, customer_id, value FROM o LEFT JOIN products p USING (product))
SELECT coalesce(day, 'ALL') AS day, coalesce(supplier_name, 'ALL') AS supplier_name, coalesce(level, 'ALL') AS level,
       count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers, sum(value)::DOUBLE AS value
FROM r GROUP BY CUBE (day, supplier_name, level) HAVING count(*) > 0
"""


def stock_outs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a product was sold out, with the orders and value missed in each.

    A period's ends are the rows at which the level turns; both neighbours
    are found by two-level scans, so a product updated all the time is split by hour.
    """
    levels = table(spark, base_dir, "stock_updates").groupBy("product", "ts").agg(F.max_by("stock", "offset").alias("stock"))
    turns = previous_value(levels.select("product", "ts", (F.col("stock") <= 0).alias("out")), ["product"], ["ts"], "out", "was")
    turns = turns.where(F.col("out") != F.coalesce("was", F.lit(False))).select("product", "ts", "out", (-F.unix_micros("ts")).alias("back"))
    # The next turn is the previous one when time runs backwards.
    periods = previous_value(turns, ["product"], ["back"], "ts", "sold_out_to", bucket=F.floor(F.col("back") / 3_600_000_000)).where("out")
    orders = created_orders(spark, base_dir).where("quantity > 0 and price >= 0").select("offset", "ts", "product", (F.col("quantity") * F.col("price")).cast(MONEY).alias("value"))
    known = turns.select("product", "ts", F.lit(0).alias("offset"), "out", F.col("ts").alias("sold_out_from"))
    missed = asof_join(orders, known, ["product"], ["out", "sold_out_from"], how="inner", deleted=None).where("out")
    missed = missed.groupBy("product", "sold_out_from").agg(F.count(F.lit(1)).alias("missed_orders"), F.sum("value").cast("double").alias("missed_value"))
    suppliers = table(spark, base_dir, "products").select("product", "supplier_name")
    return (periods.withColumnRenamed("ts", "sold_out_from").join(missed, ["product", "sold_out_from"], "left").join(suppliers, "product", "left")
            .select("product", "supplier_name", "sold_out_from", "sold_out_to", F.coalesce("missed_orders", F.lit(0)).alias("missed_orders"),
                    F.coalesce("missed_value", F.lit(0.0)).alias("missed_value")))


STOCK_OUTS_SQL = """
WITH l AS (SELECT product, ts, stock <= 0 AS is_out FROM stock_updates QUALIFY row_number() OVER (PARTITION BY product, ts ORDER BY "offset" DESC) = 1),
t AS (SELECT * FROM (SELECT *, lag(is_out) OVER (PARTITION BY product ORDER BY ts) AS was FROM l) WHERE is_out <> coalesce(was, false)),
p AS (SELECT * FROM (SELECT product, is_out, ts AS f, lead(ts) OVER (PARTITION BY product ORDER BY ts) AS t FROM t) WHERE is_out),
o AS (SELECT DISTINCT "offset", ts, product, (quantity * price)::DECIMAL(28,10) AS value FROM shop_orders WHERE state = 'CREATED' AND quantity > 0 AND price >= 0)
SELECT p.product, any_value(s.supplier_name) AS supplier_name, p.f AS sold_out_from, any_value(p.t) AS sold_out_to,
       count(o."offset")::BIGINT AS missed_orders, coalesce(sum(o.value)::DOUBLE, 0) AS missed_value
FROM p LEFT JOIN products s USING (product) LEFT JOIN o ON o.product = p.product AND o.ts >= p.f AND (p.t IS NULL OR o.ts < p.t)
GROUP BY p.product, p.f
"""
