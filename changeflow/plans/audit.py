"""Jobs over all feeds at once: what was lost or late, and erasing users who asked for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import latest_per_key
from ..operators.running import offset_block, running_aggregate
from ..sources.records import utf8
from ..sources.tables import table_path
from ._io import table

FEEDS = ("page_views", "user_clicks", "user_profiles", "text_lines", "play_events", "shop_customers", "shop_orders", "payments",
         "stock_updates", "raw_records", "sale_orders", "sale_stock")


def feed_audit(spark: SparkSession, base_dir: str, shard_bits: int = 40) -> DataFrame:
    """Lost, repeated and late records of every feed, by shard.

    All feeds are one table of positions and times here, so their columns are
    never read, and a long shard is scanned in blocks of offsets.
    """
    rows = reduce(DataFrame.unionByName, (table(spark, base_dir, f).select(F.lit(f).alias("feed"), "offset", "ts") for f in FEEDS))
    records = rows.groupBy("feed", F.shiftright("offset", shard_bits).alias("shard"), "offset").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
    timed = running_aggregate(records, ["feed", "shard"], ["offset"], "ts", "reached", agg="max", bucket=offset_block())
    behind = (F.unix_micros("reached") - F.unix_micros("ts")) / 1_000_000
    count = F.count(F.lit(1))
    return timed.groupBy("feed", "shard").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), count.alias("records"), (F.sum("n") - count).alias("repeats"),
        (F.max("offset") - F.min("offset") + 1 - count).alias("missing"), F.count_if(behind > 0).alias("late"), F.max(behind).alias("max_delay"))


FEED_AUDIT_SQL = "WITH r AS (" + " UNION ALL ".join(f"""SELECT '{f}' AS feed, "offset", ts FROM {f}""" for f in FEEDS) + """),
d AS (SELECT feed, "offset" >> 40 AS shard, "offset", min(ts) AS ts, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT *, max(ts) OVER (PARTITION BY feed, shard ORDER BY "offset") AS reached FROM d)
SELECT feed, shard, min("offset") AS first_offset, max("offset") AS last_offset, count(*)::BIGINT AS records, (sum(n) - count(*))::BIGINT AS repeats,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing, count(*) FILTER (WHERE ts < reached)::BIGINT AS late,
       max(epoch_us(reached) - epoch_us(ts)) / 1000000.0::DOUBLE AS max_delay
FROM t GROUP BY feed, shard
"""


def _named_users() -> dict[str, tuple[Column, Column]]:
    """By table: the user that a row names, and what the row's feed is called."""
    text = utf8("value")
    json = F.try_parse_json(text)
    wiki = F.when(F.schema_of_variant(json).startswith("OBJECT"), F.try_variant_get(json, "$.user", "string"))
    raw = F.when(F.col("topic") == "colour-votes", F.substring_index(text, ",", 1)).when(F.col("topic") == "wiki-feed", wiki)
    own = {name: (F.col("user_name"), F.lit(name)) for name in ("user_profiles", "page_views", "user_clicks", "play_events")}
    return {**own, "raw_records": (raw, F.col("topic"))}


def forgotten_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose profile is deleted."""
    return latest_per_key(table(spark, base_dir, "user_profiles"), ["user_name"], keep_deleted=True).where("deleted").select("user_name")


def forget_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records of each feed name a user who deleted their profile. ``write_without_forgotten`` removes them."""
    named = [table(spark, base_dir, name).select(user.alias("user_name"), feed.alias("feed")) for name, (user, feed) in _named_users().items()]
    counts = reduce(DataFrame.unionByName, named).groupBy("user_name", "feed").agg(F.count(F.lit(1)).alias("removed"))
    return counts.join(forgotten_users(spark, base_dir), "user_name", "left_semi")


def write_without_forgotten(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the tables that name users anew, without those who deleted their profile; all other rows stay as they are."""
    gone = forgotten_users(spark, base_dir).select(F.col("user_name").alias("_gone"))
    for name, (user, _) in _named_users().items():
        rows = table(spark, base_dir, name)
        rows.withColumn("_user", user).join(gone, F.col("_user") == F.col("_gone"), "left_anti").select(rows.columns).write.parquet(table_path(out_dir, name))


FORGET_USERS_SQL = """
WITH gone AS (SELECT user_name FROM (SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY ts DESC, "offset" DESC) = 1) WHERE deleted),
raw AS (SELECT topic, decode(value) AS t FROM raw_records WHERE topic IN ('colour-votes', 'wiki-feed')),
n AS (SELECT user_name, 'user_profiles' AS feed FROM user_profiles UNION ALL SELECT user_name, 'page_views' FROM page_views
      UNION ALL SELECT user_name, 'user_clicks' FROM user_clicks UNION ALL SELECT user_name, 'play_events' FROM play_events
      UNION ALL SELECT split_part(t, ',', 1), topic FROM raw WHERE topic = 'colour-votes'
      UNION ALL SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.user') END, topic FROM raw WHERE topic = 'wiki-feed')
SELECT user_name, feed, count(*)::BIGINT AS removed FROM n WHERE user_name IN (SELECT user_name FROM gone) GROUP BY ALL
"""
