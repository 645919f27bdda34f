"""Explicit schemas of the feeds, changelogs and catalogs.

Every reader passes one of these, so nothing is inferred and a drifting
file fails loudly instead of changing types under a running job.
"""

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


PAGE_VIEWS = _schema(("offset", LongType()), ("ts", TimestampType()), ("view_id", StringType()),
                     ("user_name", StringType()), ("page", StringType()),
                     ("industry", StringType()), ("flags", StringType()))

USER_CLICKS = _schema(("offset", LongType()), ("ts", TimestampType()),
                      ("user_name", StringType()), ("clicks", LongType()))

USER_PROFILES = _schema(("offset", LongType()), ("ts", TimestampType()),
                        ("user_name", StringType()), ("region", StringType()),
                        ("experience", StringType()), ("deleted", BooleanType()))

TEXT_LINES = _schema(("offset", LongType()), ("ts", TimestampType()), ("line", StringType()))

PLAY_EVENTS = _schema(("offset", LongType()), ("ts", TimestampType()),
                      ("user_name", StringType()), ("song_id", LongType()),
                      ("duration_ms", LongType()))

SONGS = _schema(("song_id", LongType()), ("album", StringType()), ("artist", StringType()),
                ("name", StringType()), ("genre", StringType()))

PRODUCTS = _schema(("product", StringType()), ("name", StringType()),
                   ("description", StringType()), ("supplier_name", StringType()))

SHOP_CUSTOMERS = _schema(("offset", LongType()), ("ts", TimestampType()),
                         ("customer_id", LongType()), ("first_name", StringType()),
                         ("last_name", StringType()), ("email", StringType()),
                         ("address", StringType()), ("level", StringType()),
                         ("deleted", BooleanType()))

SHOP_ORDERS = _schema(("offset", LongType()), ("ts", TimestampType()), ("order_id", StringType()),
                      ("customer_id", LongType()), ("state", StringType()),
                      ("product", StringType()), ("quantity", IntegerType()),
                      ("price", DoubleType()))

PAYMENTS = _schema(("offset", LongType()), ("ts", TimestampType()), ("payment_id", StringType()),
                   ("order_id", StringType()), ("ccy", StringType()), ("amount", DoubleType()))

STOCK_UPDATES = _schema(("offset", LongType()), ("ts", TimestampType()),
                        ("product", StringType()), ("stock", IntegerType()))

RAW_RECORDS = _schema(("offset", LongType()), ("ts", TimestampType()), ("topic", StringType()),
                      ("key", BinaryType()), ("value", BinaryType()))

SALE_ORDERS = _schema(("offset", LongType()), ("ts", TimestampType()), ("order_id", StringType()),
                      ("state", StringType()), ("product", StringType()), ("quantity", IntegerType()))

TABLES = {
    "page_views": PAGE_VIEWS,
    "user_clicks": USER_CLICKS,
    "user_profiles": USER_PROFILES,
    "text_lines": TEXT_LINES,
    "play_events": PLAY_EVENTS,
    "songs": SONGS,
    "products": PRODUCTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "payments": PAYMENTS,
    "stock_updates": STOCK_UPDATES,
    "raw_records": RAW_RECORDS,
    "sale_orders": SALE_ORDERS,
    "sale_stock": STOCK_UPDATES,
}
