"""The order workflow of a small shop: checks, verdicts, enrichment and reports.

Orders arrive on an order log (``shop_orders``); copies of one record share
its ``offset`` and count once. A new order has state ``CREATED``. Three
checks judge it (order details, fraud, inventory), and their verdicts are
combined into the order's final state. Customers (``shop_customers``) and
stock levels (``stock_updates``) are changelogs read as of the order's time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.time import zoned_business_day
from ..operators.asof import asof_join
from ..operators.changelog import first_per_key, latest_per_key, regroup_sum_changes
from ..operators.fold import ordered_fold
from ..operators.intervals import interval_join
from ..operators.joins import wait_join
from ..operators.lookup import lookup_join
from ..operators.running import previous_value, running_aggregate
from ..operators.sessions import assign_sessions, sessions
from ..operators.windows import with_stream_time
from ._io import one_record_per_offset, table

PASS, FAIL = "PASS", "FAIL"
FRAUD_LIMIT = 2000.0
FRAUD_GAP_SECONDS = 3600
VERDICT_GAP_SECONDS = 300


def created_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """``CREATED`` rows of the order log, one per record."""
    orders = table(spark, base_dir, "shop_orders").where(F.col("state") == "CREATED")
    return one_record_per_offset(orders)


def _customers(spark, base_dir) -> DataFrame:
    return table(spark, base_dir, "shop_customers")


# Values are added as decimals, so a sum at a limit does not depend on rounding.
MONEY = "decimal(28,10)"


def _order_value() -> F.Column:
    return F.col("quantity") * F.col("price")


# ---------------------------------------------------------------- checks

def _details_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return judge_details(created_orders(spark, base_dir))


def judge_details(orders: DataFrame) -> DataFrame:
    ok = (F.col("customer_id").isNotNull() & F.col("product").isNotNull()
          & (F.col("quantity") >= 0) & (F.col("price") >= 0))
    return orders.select("offset", "ts", "order_id", F.lit("ORDER_DETAILS_CHECK").alias("check_type"),
                         F.when(ok, PASS).otherwise(FAIL).alias("result"))


def order_details_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """PASS when customer and product are set and quantity and price are not negative."""
    return _details_verdicts(spark, base_dir).drop("ts")


ORDER_DETAILS_CHECK_SQL = """
SELECT DISTINCT "offset", order_id, 'ORDER_DETAILS_CHECK' AS check_type,
  CASE WHEN customer_id IS NOT NULL AND product IS NOT NULL AND quantity >= 0 AND price >= 0
       THEN 'PASS' ELSE 'FAIL' END AS result
FROM shop_orders WHERE state = 'CREATED'
"""


def fraud_check(spark: SparkSession, base_dir: str, limit: float = FRAUD_LIMIT,
                gap_seconds: int = FRAUD_GAP_SECONDS) -> DataFrame:
    """FAIL an order when its customer's running value in the current session reaches ``limit``.

    Sessions per customer have a one-hour inactivity gap. The running total
    includes the order itself and every earlier order of the session,
    failed ones too. Sessions, session assignment and the running sum are
    all two-level, so one very active customer is split by time bucket.
    """
    return _fraud_verdicts(spark, base_dir, limit, gap_seconds).drop("ts", "spent")


def _fraud_verdicts(spark: SparkSession, base_dir: str, limit: float = FRAUD_LIMIT,
                    gap_seconds: int = FRAUD_GAP_SECONDS) -> DataFrame:
    """Fraud verdicts with the time of the judged order row."""
    return judge_value(created_orders(spark, base_dir), limit=limit, gap_seconds=gap_seconds)


def judge_value(orders: DataFrame, before: DataFrame | None = None, limit: float = FRAUD_LIMIT,
                gap_seconds: int = FRAUD_GAP_SECONDS) -> DataFrame:
    """Fraud verdicts on order rows.

    ``before`` (customer_id, ts, value) holds each customer's last order time
    and the value of the session it belongs to. ``spent`` is the exact total.
    """
    orders = (orders.where(F.col("customer_id").isNotNull())
              .select("offset", "ts", "order_id", "customer_id", _order_value().cast(MONEY).alias("value")))
    if before is not None:  # stands for the session's earlier orders and is dropped at the end
        earlier = before.join(orders, "customer_id", "left_semi").withColumn("offset", F.lit(-1).cast("long"))
        orders = orders.unionByName(earlier, allowMissingColumns=True)
    sess = sessions(orders.select("customer_id", "ts"), ["customer_id"], gap_seconds)
    placed = assign_sessions(orders, sess, ["customer_id"])
    run = running_aggregate(placed, ["customer_id", "session_start"], ["ts", "offset"], "value", "total",
                            agg="sum", peers=False)
    return run.where("offset >= 0").select("offset", "order_id", "customer_id", F.col("total").cast("double").alias("total"),
                      F.lit("FRAUD_CHECK").alias("check_type"),
                      F.when(F.col("total") >= limit, FAIL).otherwise(PASS).alias("result"), "ts",
                      F.col("total").cast(MONEY).alias("spent"))


FRAUD_CHECK_SQL = """
WITH o AS (SELECT DISTINCT "offset", ts, order_id, customer_id, (quantity * price)::DECIMAL(28,10) AS value
           FROM shop_orders WHERE state = 'CREATED' AND customer_id IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts, "offset") AS pts FROM o),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > INTERVAL 1 hour THEN 1 ELSE 0 END)
                 OVER (PARTITION BY customer_id ORDER BY ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g),
r AS (SELECT *, sum(value) OVER (PARTITION BY customer_id, sid ORDER BY ts, "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM s)
SELECT "offset", order_id, customer_id, total::DOUBLE AS total, 'FRAUD_CHECK' AS check_type,
       CASE WHEN total >= 2000 THEN 'FAIL' ELSE 'PASS' END AS result
FROM r
"""

INVENTORY_SCHEMA = StructType([
    StructField("offset", LongType()), StructField("ts", TimestampType()), StructField("order_id", StringType()),
    StructField("product", StringType()), StructField("stock", IntegerType()),
    StructField("quantity", IntegerType()), StructField("reserved_before", LongType()),
    StructField("result", StringType())])


def _reserve_step(state, row):
    if row["opening"]:
        return [row["quantity"]], []
    reserved = state[0]
    ok = row["stock"] - reserved - row["quantity"] >= 0
    out = {"offset": row["offset"], "ts": row["ts"], "order_id": row["order_id"], "product": row["product"],
           "stock": row["stock"], "quantity": row["quantity"], "reserved_before": reserved,
           "result": PASS if ok else FAIL}
    if ok:
        state[0] = reserved + row["quantity"]
    return state, [out]


def inventory_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory verdicts with the order quantity (see ``inventory_check``)."""
    orders = (created_orders(spark, base_dir).where(F.col("product").isNotNull())
              .select("offset", "ts", "order_id", "product", "quantity"))
    return reserve(orders, table(spark, base_dir, "stock_updates"))


def reserve(orders: DataFrame, stock: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Judge and reserve each order in turn against its product's level at the order's ``ts``.

    ``before`` (product, reserved) holds what earlier orders reserved.
    """
    stock = stock.select("product", "ts", "offset", "stock")
    with_stock = asof_join(orders, stock, ["product"], ["stock"], how="inner", deleted=None)
    rows = with_stock.select("offset", "ts", "order_id", "product", F.col("quantity").cast("long").alias("quantity"), "stock", F.lit(False).alias("opening"))
    if before is not None:  # an opening row has no time, and nulls sort first
        opening = before.join(orders, "product", "left_semi").select("product", F.col("reserved").alias("quantity"), F.lit(True).alias("opening"))
        rows = rows.unionByName(opening, allowMissingColumns=True).fillna(0, ["offset", "stock"])
    # Reservations depend on which earlier orders passed, so each product's
    # orders are folded in (ts, offset) order; products run in parallel.
    return ordered_fold(rows, ["product"], ["ts", "offset"], lambda: [0], _reserve_step, INVENTORY_SCHEMA)


def inventory_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """PASS and reserve when stock at order time minus reservations covers the quantity.

    Stock is the product's level as of the order (no stock row: no verdict).
    Reservations start at 0 per product and are never released; a failed
    order reserves nothing.
    """
    return as_inventory_check(inventory_verdicts(spark, base_dir))


def as_inventory_check(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("offset", "order_id", "product", "stock", "reserved_before",
                           F.lit("INVENTORY_CHECK").alias("check_type"), "result")


def sale_inventory_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inventory check of a busy sale, each order judged once, when it arrives.

    Orders and stock levels are taken at their stream time, the greatest
    ``ts`` that had arrived in their shard. A late order is judged against
    what is reserved by then, and a late level replaces the one before it.
    """
    def as_arrived(name: str) -> DataFrame:
        return with_stream_time(table(spark, base_dir, name)).drop("ts").withColumnRenamed("stream_ts", "ts")

    orders = as_arrived("sale_orders").where((F.col("state") == "CREATED") & F.col("product").isNotNull())
    orders = one_record_per_offset(orders).select("offset", "ts", "order_id", "product", "quantity")
    return as_inventory_check(reserve(orders, as_arrived("sale_stock")))


def inventory_reservations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final reserved quantity and verdict counts per product after the inventory check."""
    v = inventory_verdicts(spark, base_dir)
    return v.groupBy("product").agg(
        F.coalesce(F.sum(F.when(F.col("result") == PASS, F.col("quantity"))), F.lit(0)).cast("long").alias("reserved"),
        F.count_if(F.col("result") == PASS).alias("passed"),
        F.count_if(F.col("result") == FAIL).alias("failed"))


# ---------------------------------------------------------------- verdicts

def all_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three checks' verdicts, each at the time of the order row it judged."""
    cols = ["offset", "ts", "order_id", "check_type", "result"]
    inventory = inventory_verdicts(spark, base_dir).withColumn("check_type", F.lit("INVENTORY_CHECK"))
    return (_details_verdicts(spark, base_dir).select(*cols)
            .unionByName(_fraud_verdicts(spark, base_dir).select(*cols))
            .unionByName(inventory.select(*cols)))


def _decided(spark, base_dir, gap_seconds: int = VERDICT_GAP_SECONDS) -> DataFrame:
    counts = all_verdicts(spark, base_dir).select("order_id", "ts", (F.col("result") == PASS).cast("long").alias("passes"),
                                                  (F.col("result") == FAIL).cast("long").alias("fails"))
    return decide(counts, gap_seconds).select("order_id", "state").where(F.col("state").isNotNull())


def decide(counts: DataFrame, gap_seconds: int = VERDICT_GAP_SECONDS) -> DataFrame:
    """State of each order from ``counts`` (order_id, ts, passes, fails) of verdicts, null if undecided.

    Also returns ``fails``, ``best`` (most passes in a session) and the end
    and passes of the last session (``ts``, ``passes``).
    """
    sess = sessions(counts, ["order_id"], gap_seconds, aggs=[("passes", F.sum("passes"), "sum"), ("fails", F.sum("fails"), "sum")])
    last = F.max(F.struct(F.col("session_end").alias("ts"), "passes"))
    per_order = sess.groupBy("order_id").agg(F.max("passes").alias("best"), F.sum("fails").alias("fails"), last.alias("last"))
    state = F.when(F.col("fails") > 0, "FAILED").when(F.col("best") >= 3, "VALIDATED")
    return per_order.select("order_id", state.alias("state"), "fails", "best", "last.*")


def _first_created(spark, base_dir) -> DataFrame:
    orders = created_orders(spark, base_dir).select("order_id", "ts", "offset", "customer_id", "product",
                                                    "quantity", "price")
    return first_per_key(orders, ["order_id"]).drop("ts", "offset")


def order_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final verdict per order: any FAIL fails it; three passes in one 5-minute session validate it."""
    decided = _decided(spark, base_dir)
    return decided.join(_first_created(spark, base_dir), on="order_id", how="inner").select(
        "order_id", "state", "customer_id", "product", "quantity", "price")


def order_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every created order with its decided state, or CREATED when undecided."""
    decided = _decided(spark, base_dir)
    first = _first_created(spark, base_dir)
    return first.join(decided, on="order_id", how="left").select(
        "order_id", F.coalesce(F.col("state"), F.lit("CREATED")).alias("state"),
        "customer_id", "product", "quantity", "price")


def order_status(spark: SparkSession, base_dir: str, states: Iterable[str] | None = None) -> DataFrame:
    """Current state of every order (last row by (ts, offset)), optionally only in ``states``."""
    orders = table(spark, base_dir, "shop_orders")
    latest = latest_per_key(orders, ["order_id"], deleted=None)
    if states is not None:
        latest = latest.where(F.col("state").isin(list(states)))
    return latest.select("order_id", "state", "customer_id", "product", "quantity", "price", "ts", "offset")


ORDER_STATUS_SQL = """
SELECT order_id, state, customer_id, product, quantity, price, ts, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, "offset" DESC) AS rn FROM shop_orders)
WHERE rn = 1
"""


# ---------------------------------------------------------------- enrichment

def _customer_asof(spark, base_dir, orders: DataFrame, values, how: str) -> DataFrame:
    customers = _customers(spark, base_dir).select("customer_id", "ts", "offset", "deleted", *values)
    return asof_join(orders, customers, ["customer_id"], list(values), how=how)


def order_notifications(spark: SparkSession, base_dir: str, within_seconds: int = 60) -> DataFrame:
    """Created orders paired with payments within a minute, with the customer live at order time."""
    orders = created_orders(spark, base_dir).select("offset", "ts", "order_id", "customer_id")
    with_customer = _customer_asof(spark, base_dir, orders, ["email", "level"], how="inner")
    payments = table(spark, base_dir, "payments").select(
        "order_id", "payment_id", F.col("ts").alias("pay_ts"), "amount", "ccy")
    pairs = interval_join(with_customer, payments, ["order_id"], "ts", "pay_ts", within_seconds)
    return pairs.select("order_id", "payment_id", "customer_id", "email", "level", "amount", "ccy")


def order_routing_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each created order routed to its customer's level (bronze when unset)."""
    orders = (created_orders(spark, base_dir).where(F.col("customer_id").isNotNull())
              .select("offset", "ts", "order_id", "customer_id"))
    routed = _customer_asof(spark, base_dir, orders, ["level"], how="inner")
    return routed.select("offset", "order_id", "customer_id",
                         F.coalesce(F.col("level"), F.lit("bronze")).alias("destination"))


def write_order_routes(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write each routed order to the output of its destination (one folder per level)."""
    from ..streaming.sinks import write_routed

    write_routed(order_routing_by_level(spark, base_dir), out_path, "destination")


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created orders with customer (as of the order) and product as nested records."""
    orders = created_orders(spark, base_dir).select("offset", "ts", "order_id", "customer_id", "product",
                                                    "quantity", "price")
    fields = ["first_name", "last_name", "email", "level"]
    with_customer = _customer_asof(spark, base_dir, orders, fields, how="inner")
    products = table(spark, base_dir, "products").select(
        F.col("product").alias("_p"), F.struct("product", "name", "description", "supplier_name").alias("product_rec"))
    both = lookup_join(with_customer, products, with_customer["product"] == products["_p"], how="inner")
    return both.select("offset", "order_id", F.struct(*fields).alias("customer"),
                       F.col("product_rec").alias("product"), "quantity", "price")


def enrich_purchases_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created orders with the customer live at order time; others dropped."""
    orders = created_orders(spark, base_dir).select("offset", "ts", "order_id", "customer_id")
    out = _customer_asof(spark, base_dir, orders, ["first_name", "last_name", "email"], how="inner")
    return out.select("offset", "order_id", "customer_id", "first_name", "last_name", "email")


def enrich_purchases_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created orders with the customer live at order time, or null details."""
    orders = created_orders(spark, base_dir).select("offset", "ts", "order_id", "customer_id")
    out = _customer_asof(spark, base_dir, orders, ["first_name", "last_name", "email"], how="left")
    return out.select("offset", "order_id", "customer_id", "first_name", "last_name", "email")


def orders_wait_for_customer(spark: SparkSession, base_dir: str, max_wait_seconds: float = 5.0) -> DataFrame:
    """Left join of created orders to customers that waits a bounded time for a late customer row.

    An order with a live customer as of its time takes it. Otherwise it takes
    the customer's next live row if that row comes before the customer's
    next created order and within ``max_wait`` of the order; failing that,
    null. At equal times a customer row precedes an order.
    """
    orders = created_orders(spark, base_dir).select("offset", "ts", "order_id", "customer_id")
    customers = _customers(spark, base_dir).select("customer_id", "ts", "offset", "deleted", "email")
    joined = wait_join(orders, customers, "customer_id", ["email"], max_wait_seconds)
    return joined.select("offset", "order_id", "customer_id", "email")


def orders_with_products_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created orders with the catalog name and supplier of their product, null when unknown."""
    orders = created_orders(spark, base_dir).select("offset", "order_id", "product")
    products = table(spark, base_dir, "products").select(F.col("product").alias("_p"), "name", "supplier_name")
    joined = lookup_join(orders, products, orders["product"] == products["_p"], how="left")
    return joined.select("offset", "order_id", "product", "name", "supplier_name")


ORDERS_WITH_PRODUCTS_LEFT_SQL = """
SELECT o."offset", o.order_id, o.product, p.name, p.supplier_name
FROM (SELECT DISTINCT "offset", order_id, product FROM shop_orders WHERE state = 'CREATED') o
LEFT JOIN products p ON o.product = p.product
"""


def first_payment_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """First payment per order id by (ts, offset), unknown orders included."""
    payments = table(spark, base_dir, "payments").select("order_id", "ts", "offset", "payment_id", "amount", "ccy")
    return first_per_key(payments, ["order_id"]).select("order_id", "payment_id", "amount", "ccy", "ts")


FIRST_PAYMENT_PER_ORDER_SQL = """
SELECT order_id, payment_id, amount, ccy, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, "offset") AS rn FROM payments) WHERE rn = 1
"""


def stock_by_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current total stock and product count per supplier (catalog products only)."""
    stock = latest_per_key(table(spark, base_dir, "stock_updates"), ["product"], deleted=None)
    products = table(spark, base_dir, "products").select("product", "supplier_name")
    joined = stock.join(products, on="product", how="inner")
    return joined.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("products"),
                                               F.sum("stock").cast("long").alias("stock"))


STOCK_BY_SUPPLIER_SQL = """
WITH s AS (SELECT product, stock FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY ts DESC, "offset" DESC) AS rn FROM stock_updates)
  WHERE rn = 1)
SELECT p.supplier_name, count(*)::BIGINT AS products, sum(s.stock)::BIGINT AS stock
FROM s JOIN products p ON s.product = p.product GROUP BY p.supplier_name
"""


def stock_by_supplier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update stream of supplier stock totals: each update retracts the product's old level.

    The stock table is regrouped by supplier and summed with retraction: an
    update takes the product's old level out of its supplier's total and
    adds the new one, giving the supplier total after it.
    """
    updates = table(spark, base_dir, "stock_updates").select("product", "ts", "offset", "stock")
    products = table(spark, base_dir, "products").select("product", "supplier_name")
    updates = updates.join(products, on="product", how="inner").withColumn("deleted", F.lit(False))
    changes = regroup_sum_changes(updates, "product", "supplier_name", "stock", out="stock_total",
                                  emit_unchanged=True)
    levels = updates.select("offset", "product", F.col("stock").alias("level"))
    return (changes.where(F.col("_side") == 1).join(levels, on="offset", how="inner")
            .select("offset", "ts", "product", "supplier_name", "level",
                    F.col("stock_total").cast("long").alias("stock")))


STOCK_BY_SUPPLIER_CHANGES_SQL = """
WITH u AS (SELECT s.*, p.supplier_name,
                  stock - coalesce(lag(stock) OVER (PARTITION BY s.product ORDER BY ts, "offset"), 0) AS d
           FROM stock_updates s JOIN products p ON s.product = p.product)
SELECT "offset", ts, product, supplier_name, stock AS level,
       sum(d) OVER (PARTITION BY supplier_name ORDER BY ts, "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS stock
FROM u
"""


def daily_order_value_zoned(spark: SparkSession, base_dir: str, zone: str = "Europe/Paris",
                            start_hour: int = 18) -> DataFrame:
    """Created order count and value per local business day starting at ``start_hour`` in ``zone``."""
    orders = created_orders(spark, base_dir).select("ts", _order_value().alias("value"))
    start, end = zoned_business_day("ts", zone, start_hour)
    return (orders.groupBy(start.alias("window_start"), end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value")))


DAILY_ORDER_VALUE_ZONED_SQL = """
WITH o AS (SELECT DISTINCT "offset", ts, quantity * price AS value FROM shop_orders WHERE state = 'CREATED'),
l AS (SELECT *, timezone('Europe/Paris', ts) AS lt FROM o),
d AS (SELECT *, CASE WHEN hour(lt) < 18 THEN CAST(lt AS DATE) - 1 ELSE CAST(lt AS DATE) END AS bd FROM l)
SELECT timezone('Europe/Paris', bd + INTERVAL 18 hour) AS window_start,
       timezone('Europe/Paris', bd + 1 + INTERVAL 18 hour) AS window_end,
       count(*)::BIGINT AS orders, sum(value) AS value
FROM d GROUP BY 1, 2
"""


def payment_reconciliation(spark: SparkSession, base_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Orders classified PAID, UNPAID, UNDERPAID or OVERPAID; payments for unknown orders listed.

    Amounts are summed as decimals so the classification does not depend on
    the order in which floating-point amounts happen to be added.
    """
    money = "decimal(38,10)"
    first = _first_created(spark, base_dir).select("order_id", (F.col("quantity") * F.col("price")).alias("order_value"))
    paid = (table(spark, base_dir, "payments").groupBy("order_id")
            .agg(F.sum(F.col("amount").cast(money)).alias("_paid"), F.count(F.lit(1)).alias("payments")))
    joined = first.join(paid, on="order_id", how="full_outer")
    diff = F.col("_paid") - F.col("order_value").cast(money)
    status = (F.when(F.col("order_value").isNull() & F.col("_paid").isNotNull(), "UNKNOWN_ORDER")
              .when(F.col("_paid").isNull(), "UNPAID")
              .when(F.abs(diff) <= F.lit(tolerance), "PAID")
              .when(diff < 0, "UNDERPAID").otherwise("OVERPAID"))
    return joined.select("order_id", "order_value",
                         F.coalesce(F.col("_paid").cast("double"), F.lit(0.0)).alias("paid"),
                         F.coalesce(F.col("payments"), F.lit(0)).cast("long").alias("payments"),
                         status.alias("status"))


PAYMENT_RECONCILIATION_SQL = """
WITH f AS (SELECT order_id, quantity * price AS order_value FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, "offset") AS rn
  FROM shop_orders WHERE state = 'CREATED') WHERE rn = 1),
p AS (SELECT order_id, sum(amount::DECIMAL(38,10)) AS paid, count(*)::BIGINT AS payments FROM payments GROUP BY order_id)
SELECT coalesce(f.order_id, p.order_id) AS order_id, f.order_value, coalesce(p.paid::DOUBLE, 0.0) AS paid,
       coalesce(p.payments, 0)::BIGINT AS payments,
       CASE WHEN f.order_id IS NULL THEN 'UNKNOWN_ORDER'
            WHEN p.paid IS NULL THEN 'UNPAID'
            WHEN abs(p.paid - f.order_value::DECIMAL(38,10)) <= 0.005 THEN 'PAID'
            WHEN p.paid < f.order_value::DECIMAL(38,10) THEN 'UNDERPAID' ELSE 'OVERPAID' END AS status
FROM f FULL OUTER JOIN p ON f.order_id = p.order_id
"""


def customer_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created orders and their value per customer, with the customer's current level."""
    orders = created_orders(spark, base_dir).where(F.col("customer_id").isNotNull())
    agg = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"),
                                            F.sum(_order_value().cast(MONEY)).cast("double").alias("value"))
    levels = latest_per_key(_customers(spark, base_dir), ["customer_id"]).select("customer_id", "level")
    return agg.join(levels, on="customer_id", how="left").select("customer_id", "orders", "value", "level")


CUSTOMER_ORDER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT "offset", order_id, customer_id, (quantity * price)::DECIMAL(28,10) AS value
           FROM shop_orders WHERE state = 'CREATED' AND customer_id IS NOT NULL),
c AS (SELECT customer_id, level FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, "offset" DESC) AS rn FROM shop_customers)
  WHERE rn = 1 AND NOT deleted)
SELECT o.customer_id, count(DISTINCT order_id)::BIGINT AS orders, sum(value)::DOUBLE AS value, any_value(c.level) AS level
FROM o LEFT JOIN c ON o.customer_id = c.customer_id GROUP BY o.customer_id
"""


def split_orders_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order log split into branches by ordered predicates; the first match wins, no match drops."""
    orders = one_record_per_offset(table(spark, base_dir, "shop_orders"))
    branch = (F.when(F.col("customer_id").isNull() | F.col("product").isNull(), "incomplete")
              .when((F.col("quantity") < 0) | (F.col("price") < 0), "invalid")
              .when(F.col("state") == "CREATED", "created"))
    return orders.select("offset", "order_id", branch.alias("branch")).where(F.col("branch").isNotNull())


SPLIT_ORDERS_BY_STATE_SQL = """
SELECT * FROM (SELECT DISTINCT "offset", order_id,
  CASE WHEN customer_id IS NULL OR product IS NULL THEN 'incomplete'
       WHEN quantity < 0 OR price < 0 THEN 'invalid'
       WHEN state = 'CREATED' THEN 'created' END AS branch FROM shop_orders) WHERE branch IS NOT NULL
"""

def write_order_branches(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write each branch of the split order log to its own output folder."""
    from ..streaming.sinks import write_routed

    write_routed(split_orders_by_state(spark, base_dir), out_path, "branch")


_CREATED_SQL = 'SELECT DISTINCT * FROM shop_orders WHERE state = \'CREATED\''


def _asof_customer_sql(select: str, where: str = "TRUE", join: str = "JOIN") -> str:
    return f"""
WITH o AS ({_CREATED_SQL}),
m AS (SELECT o.*, c.first_name, c.last_name, c.email, c.level, c.deleted, c.ts AS cts,
             row_number() OVER (PARTITION BY o."offset" ORDER BY c.ts DESC NULLS LAST, c."offset" DESC NULLS LAST) AS rn
      FROM o {join} shop_customers c ON c.customer_id = o.customer_id AND c.ts <= o.ts)
SELECT {select} FROM m WHERE rn = 1 AND ({where})
"""


ENRICH_PURCHASES_INNER_SQL = _asof_customer_sql(
    '"offset", order_id, customer_id, first_name, last_name, email', "NOT deleted")

ENRICH_PURCHASES_LEFT_SQL = _asof_customer_sql(
    '"offset", order_id, customer_id, CASE WHEN deleted = false THEN first_name END AS first_name, '
    'CASE WHEN deleted = false THEN last_name END AS last_name, CASE WHEN deleted = false THEN email END AS email',
    join="LEFT JOIN")

ORDER_ROUTING_BY_LEVEL_SQL = _asof_customer_sql(
    "\"offset\", order_id, customer_id, coalesce(level, 'bronze') AS destination",
    "NOT deleted AND customer_id IS NOT NULL")

ORDER_NOTIFICATIONS_SQL = f"""
WITH e AS ({_asof_customer_sql('order_id, customer_id, email, level, ts', 'NOT deleted')})
SELECT e.order_id, p.payment_id, e.customer_id, e.email, e.level, p.amount, p.ccy
FROM e JOIN payments p ON p.order_id = e.order_id
 AND p.ts BETWEEN e.ts - INTERVAL 1 minute AND e.ts + INTERVAL 1 minute
"""

ENRICH_ORDERS_SQL = f"""
WITH e AS ({_asof_customer_sql('*', 'NOT deleted')})
SELECT e."offset", e.order_id,
       {{'first_name': e.first_name, 'last_name': e.last_name, 'email': e.email, 'level': e.level}} AS customer,
       {{'product': p.product, 'name': p.name, 'description': p.description, 'supplier_name': p.supplier_name}} AS product,
       e.quantity, e.price
FROM e JOIN products p ON e.product = p.product
"""

# Inventory in SQL needs recursion: each product's orders are visited in
# (ts, offset) order carrying the reserved quantity.
_INVENTORY_STEPS_SQL = """
WITH RECURSIVE o0 AS (SELECT DISTINCT "offset", ts, order_id, product, quantity FROM shop_orders
                      WHERE state = 'CREATED' AND product IS NOT NULL),
m AS (SELECT o0.*, s.stock,
             row_number() OVER (PARTITION BY o0."offset" ORDER BY s.ts DESC, s."offset" DESC) AS rn
      FROM o0 JOIN stock_updates s ON s.product = o0.product AND s.ts <= o0.ts),
o AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY ts, "offset") AS i FROM m WHERE rn = 1),
r AS (
  SELECT product, i, "offset", order_id, stock, quantity, 0::BIGINT AS reserved_before,
         CASE WHEN stock - quantity >= 0 THEN 'PASS' ELSE 'FAIL' END AS result,
         CASE WHEN stock - quantity >= 0 THEN quantity ELSE 0 END::BIGINT AS reserved_after
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.product, o.i, o."offset", o.order_id, o.stock, o.quantity, r.reserved_after,
         CASE WHEN o.stock - r.reserved_after - o.quantity >= 0 THEN 'PASS' ELSE 'FAIL' END,
         (r.reserved_after + CASE WHEN o.stock - r.reserved_after - o.quantity >= 0 THEN o.quantity ELSE 0 END)::BIGINT
  FROM r JOIN o ON o.product = r.product AND o.i = r.i + 1)
SELECT * FROM r
"""

INVENTORY_CHECK_SQL = f"""
SELECT "offset", order_id, product, stock, reserved_before, 'INVENTORY_CHECK' AS check_type, result
FROM ({_INVENTORY_STEPS_SQL})
"""

INVENTORY_RESERVATIONS_SQL = f"""
SELECT product, coalesce(sum(CASE WHEN result = 'PASS' THEN quantity END), 0)::BIGINT AS reserved,
       count(*) FILTER (WHERE result = 'PASS')::BIGINT AS passed,
       count(*) FILTER (WHERE result = 'FAIL')::BIGINT AS failed
FROM ({_INVENTORY_STEPS_SQL}) GROUP BY product
"""

_DECIDED_SQL = f"""
WITH v AS (
  SELECT order_id, result FROM ({ORDER_DETAILS_CHECK_SQL})
  UNION ALL SELECT order_id, result FROM ({FRAUD_CHECK_SQL})
  UNION ALL SELECT order_id, result FROM ({INVENTORY_CHECK_SQL})),
vt AS (SELECT v.order_id, v.result, c.ts, row_number() OVER () AS rid FROM v JOIN (SELECT DISTINCT order_id, ts FROM shop_orders
                                                      WHERE state = 'CREATED') c ON c.order_id = v.order_id),
g AS (SELECT *, lag(ts) OVER (PARTITION BY order_id ORDER BY ts, rid) AS pts FROM vt),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > INTERVAL 5 minute THEN 1 ELSE 0 END)
                 OVER (PARTITION BY order_id ORDER BY ts, rid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
ps AS (SELECT order_id, sid, count(*) FILTER (WHERE result = 'PASS') AS passes,
              count(*) FILTER (WHERE result = 'FAIL') AS fails FROM s GROUP BY order_id, sid),
d AS (SELECT order_id, CASE WHEN sum(fails) > 0 THEN 'FAILED' WHEN max(passes) >= 3 THEN 'VALIDATED' END AS state
      FROM ps GROUP BY order_id),
f AS (SELECT order_id, customer_id, product, quantity, price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts, "offset") AS rn
  FROM shop_orders WHERE state = 'CREATED') WHERE rn = 1)
"""

ORDER_VERDICT_SQL = _DECIDED_SQL + """
SELECT d.order_id, d.state, f.customer_id, f.product, f.quantity, f.price
FROM d JOIN f ON d.order_id = f.order_id WHERE d.state IS NOT NULL
"""

ORDER_WORKFLOW_SQL = _DECIDED_SQL + """
SELECT f.order_id, coalesce(d.state, 'CREATED') AS state, f.customer_id, f.product, f.quantity, f.price
FROM f LEFT JOIN d ON d.order_id = f.order_id
"""

ORDERS_WAIT_FOR_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT "offset", ts, order_id, customer_id FROM shop_orders WHERE state = 'CREATED'),
now AS (SELECT "offset", email, deleted FROM (
  SELECT o."offset", c.email, c.deleted,
         row_number() OVER (PARTITION BY o."offset" ORDER BY c.ts DESC, c."offset" DESC) AS rn
  FROM o JOIN shop_customers c ON c.customer_id = o.customer_id AND c.ts <= o.ts) WHERE rn = 1),
nxt AS (SELECT "offset", email AS next_email, cts FROM (
  SELECT o."offset", c.email, c.ts AS cts,
         row_number() OVER (PARTITION BY o."offset" ORDER BY c.ts, c."offset") AS rn
  FROM o JOIN shop_customers c ON c.customer_id = o.customer_id AND c.ts > o.ts AND NOT c.deleted) WHERE rn = 1),
nord AS (SELECT "offset", lead(ts) OVER (PARTITION BY customer_id ORDER BY ts, "offset") AS next_order_ts
         FROM o WHERE customer_id IS NOT NULL)
SELECT o."offset", o.order_id, o.customer_id,
       CASE WHEN now.deleted = false THEN now.email
            WHEN nxt.cts IS NOT NULL AND nxt.cts <= o.ts + INTERVAL 5 second
                 AND (nord.next_order_ts IS NULL OR nxt.cts <= nord.next_order_ts) THEN nxt.next_email END AS email
FROM o LEFT JOIN now ON now."offset" = o."offset" LEFT JOIN nxt ON nxt."offset" = o."offset"
       LEFT JOIN nord ON nord."offset" = o."offset"
"""

SALE_INVENTORY_CHECK_SQL = f"""
WITH shop_orders AS (SELECT * REPLACE (max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset") AS ts) FROM sale_orders),
stock_updates AS (SELECT * REPLACE (max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset") AS ts) FROM sale_stock)
SELECT * FROM ({INVENTORY_CHECK_SQL})
"""


def shop_order_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per created order: its state, the verdicts on it, the checks that failed it and its notifications."""
    failed = F.when(F.col("result") == FAIL, F.col("check_type"))
    judged = all_verdicts(spark, base_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("verdicts"), F.array_sort(F.collect_set(failed)).alias("failed_checks"))
    sent = order_notifications(spark, base_dir).groupBy("order_id").agg(F.count(F.lit(1)).alias("notifications"))
    orders = order_workflow(spark, base_dir).select("order_id", "state")
    return orders.join(judged, "order_id", "left").join(sent, "order_id", "left").select(
        "order_id", "state", "verdicts", "failed_checks", F.coalesce("notifications", F.lit(0)).alias("notifications"))


SHOP_ORDER_TRAIL_SQL = f"""
WITH v AS (SELECT order_id, check_type, result FROM ({ORDER_DETAILS_CHECK_SQL})
           UNION ALL SELECT order_id, check_type, result FROM ({FRAUD_CHECK_SQL})
           UNION ALL SELECT order_id, check_type, result FROM ({INVENTORY_CHECK_SQL})),
j AS (SELECT order_id, count(*)::BIGINT AS verdicts,
             coalesce(list_sort(list(DISTINCT check_type) FILTER (WHERE result = 'FAIL')), []) AS failed_checks
      FROM v GROUP BY order_id),
n AS (SELECT order_id, count(*)::BIGINT AS notifications FROM ({ORDER_NOTIFICATIONS_SQL}) GROUP BY order_id)
SELECT w.order_id, w.state, verdicts, failed_checks, coalesce(notifications, 0) AS notifications
FROM ({ORDER_WORKFLOW_SQL}) w LEFT JOIN j USING (order_id) LEFT JOIN n USING (order_id)
"""
