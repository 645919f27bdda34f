"""Jobs that judge every record once, when it arrives, whatever the batches.

Each follows its feeds in order of arrival (``inorder``) and writes to a ledger.
Their results equal the batch jobs of the same purpose in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.asof import asof_join
from ..operators.changelog import latest_per_key
from ..plans.music import EARLIER, chart_changes, daily_listening, ranked_by_region, region_play_changes
from ..plans.shop import as_inventory_check, reserve
from ..sources.schemas import TABLES
from ..sources.tables import read_stream
from .inorder import follow, outcome, rows_of
from .ledger import Changes, Ledger

# ---------------------------------------------------------------- page views with the viewer's profile

PROFILES = "user_name string, ts timestamp, offset long, region string, experience string, deleted boolean"
VIEW_FEEDS = {"views": TABLES["page_views"], "profiles": TABLES["user_profiles"]}
VIEW_KEYS = {"known": ["user_name"]}


def _enrich_views(rows: DataFrame, ledger: Ledger, until: int | None) -> Changes:
    views, news = rows_of(rows, "views"), rows_of(rows, "profiles")
    news = news.select("user_name", "ts", "offset", "region", "experience", "deleted")
    known = ledger.table("known", PROFILES).join(views, "user_name", "left_semi").unionByName(news)
    given = rows.where("feed = 'views'").select("views.*", F.timestamp_micros("at").alias("at"))
    found = asof_join(given, known, ["user_name"], ["region", "experience"], ts="at", table_ts="ts")
    return Changes(feeds={"views": found.select("offset", "ts", "user_name", "page", "region", "experience")},
                   tables={"known": latest_per_key(news, ["user_name"], keep_deleted=True)})


def live_view_regions_stream(spark: SparkSession, views_source: str, profiles_source: str, root: str, checkpoint: str,
                             shards: dict[str, int] | None = None, available_now: bool = True, interval: str = "10 seconds",
                             max_files: int | None = None) -> StreamingQuery:
    """Enrich the page-view feed with the profile known when a view arrives; each view comes out once.

    ``shards`` counts the shards of ``views`` and ``profiles``.
    """
    feeds = {"views": read_stream(spark, views_source, "page_views", max_files), "profiles": read_stream(spark, profiles_source, "user_profiles", max_files)}
    return follow(feeds, _enrich_views, root, checkpoint, VIEW_KEYS, shards, available_now=available_now, interval=interval)


def live_view_regions(spark: SparkSession, root: str, complete: bool = False) -> DataFrame:
    """The views enriched so far; with ``complete`` also those still waiting, as if nothing else came."""
    ledger, rest = outcome(spark, root, VIEW_KEYS, VIEW_FEEDS, _enrich_views, complete)
    done = ledger.feed("views").drop("batch_id")
    return done.unionByName(rest.feeds["views"]) if complete else done


# ---------------------------------------------------------------- reservations during a sale

LEVELS = "product string, ts timestamp, offset long, stock int"
RESERVED = "product string, reserved long"
SALE_FEEDS = {"orders": TABLES["sale_orders"], "stock": TABLES["sale_stock"]}
SALE_KEYS = {"levels": ["product"], "reserved": ["product"]}


def judge_stock(orders: DataFrame, news: DataFrame, ledger: Ledger) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Inventory verdicts on ``orders`` given what the ledger remembers, and the stock levels and reservations after them."""
    news = news.select("product", "ts", "offset", "stock")
    before = ledger.table("reserved", RESERVED)
    levels = ledger.table("levels", LEVELS).unionByName(news)
    judged = reserve(orders.select("offset", "ts", "order_id", "product", "quantity"), levels, before).persist()
    more = judged.where("result = 'PASS'").groupBy("product").agg(F.sum("quantity").alias("more"))
    after = more.join(before, "product", "left").select("product", (F.coalesce("reserved", F.lit(0)) + F.col("more")).alias("reserved"))
    return judged, {"levels": latest_per_key(news, ["product"], deleted=None), "reserved": after}


def _judge_sale(rows: DataFrame, ledger: Ledger, until: int | None) -> Changes:
    orders = rows_of(rows, "orders").where("state = 'CREATED' and product is not null")
    judged, tables = judge_stock(orders, rows_of(rows, "stock"), ledger)
    return Changes(feeds={"verdicts": as_inventory_check(judged)}, tables=tables, cached=[judged])


def sale_inventory_stream(spark: SparkSession, orders_source: str, stock_source: str, root: str, checkpoint: str,
                          shards: dict[str, int] | None = None, available_now: bool = True, interval: str = "1 second",
                          max_files: int | None = None) -> StreamingQuery:
    """Judge and reserve each created order of a sale once, in order of arrival.

    ``shards`` counts the shards of ``orders`` and ``stock``.
    """
    feeds = {"orders": read_stream(spark, orders_source, "sale_orders", max_files), "stock": read_stream(spark, stock_source, "sale_stock", max_files)}
    return follow(feeds, _judge_sale, root, checkpoint, SALE_KEYS, shards, available_now=available_now, interval=interval)


def sale_inventory_verdicts(spark: SparkSession, root: str, complete: bool = False) -> DataFrame:
    """The verdicts so far; with ``complete`` also those on orders still waiting, as if nothing else came."""
    ledger, rest = outcome(spark, root, SALE_KEYS, SALE_FEEDS, _judge_sale, complete)
    done = ledger.feed("verdicts").drop("batch_id")
    return done.unionByName(rest.feeds["verdicts"]) if complete else done


# ---------------------------------------------------------------- changes of the music charts

PLAYS = "song_id long, genre string, plays long"
CHART_FEEDS = {"plays": TABLES["play_events"]}
CHART_KEYS = {"counts": ["song_id"]}


def _follow_charts(songs: DataFrame):
    genres = songs.select("song_id", F.lower("genre").alias("genre"))

    def step(rows: DataFrame, ledger: Ledger, until: int | None) -> Changes:
        plays = rows_of(rows, "plays").where("duration_ms >= 30000").join(genres, "song_id").select("offset", "ts", "song_id", "genre")
        before = ledger.table("counts", PLAYS)
        more = plays.groupBy("song_id", "genre").agg(F.count("*").alias("more"))
        after = more.join(before.drop("genre"), "song_id", "left").select("song_id", "genre", (F.coalesce("plays", F.lit(0)) + F.col("more")).alias("plays"))
        return Changes(feeds={"changes": chart_changes(plays, before)}, tables={"counts": after})

    return step


def music_chart_changes_stream(spark: SparkSession, plays_source: str, songs: DataFrame, root: str, checkpoint: str,
                               shards: dict[str, int] | None = None, available_now: bool = True, interval: str = "10 seconds",
                               max_files: int | None = None) -> StreamingQuery:
    """Append every change of a genre's top five to a feed; songs off the charts keep their counts.

    ``songs`` is the catalog; ``shards`` counts the shards of ``plays``.
    """
    feeds = {"plays": read_stream(spark, plays_source, "play_events", max_files)}
    return follow(feeds, _follow_charts(songs), root, checkpoint, CHART_KEYS, shards, available_now=available_now, interval=interval)


def music_chart_changes(spark: SparkSession, root: str, songs: DataFrame, complete: bool = False) -> DataFrame:
    """The changes so far; with ``complete`` also those by plays still waiting, as if nothing else came."""
    ledger, rest = outcome(spark, root, CHART_KEYS, CHART_FEEDS, _follow_charts(songs), complete)
    done = ledger.feed("changes").drop("batch_id")
    return done.unionByName(rest.feeds["changes"]) if complete else done


# ---------------------------------------------------------------- charts by the listeners' region

HEARD = "user_name string, song_id long, n long"
HOMES = "user_name string, region string"
REGION_FEEDS = {"plays": TABLES["play_events"], "profiles": TABLES["user_profiles"]}
REGION_KEYS = {"heard": ["user_name", "song_id"], "homes": ["user_name"]}


def _follow_regions(songs: DataFrame):
    def step(rows: DataFrame, ledger: Ledger, until: int | None) -> Changes:
        plays = rows_of(rows, "plays").where("duration_ms >= 30000").join(songs, "song_id", "left_semi")
        heard, regions = daily_listening(plays, rows_of(rows, "profiles"))
        earlier = F.to_date(F.lit(EARLIER)).alias("day")
        before, homes = ledger.table("heard", HEARD), ledger.table("homes", HOMES)
        moving = before.join(regions, "user_name", "left_semi").select("user_name", "song_id", earlier, "n")
        changes = region_play_changes(heard.unionByName(moving), regions.unionByName(homes.select("user_name", earlier, "region")))
        more = heard.groupBy("user_name", "song_id").agg(F.sum("n").alias("more"))
        after = more.join(before, ["user_name", "song_id"], "left").select("user_name", "song_id", (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n"))
        last = plays.select(F.to_date("ts").alias("day")).distinct()
        return Changes(feeds={"moves": changes, "days": last},
                       tables={"heard": after, "homes": regions.groupBy("user_name").agg(F.max_by("region", "day").alias("region"))})

    return step


def region_charts_stream(spark: SparkSession, plays_source: str, profiles_source: str, songs: DataFrame, root: str, checkpoint: str,
                         shards: dict[str, int] | None = None, delay_seconds: int = 3600, available_now: bool = True,
                         interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Keep plays per region and song up to date; a listener who moves takes all earlier plays along.

    Counts of songs off the charts are kept too, so a song can come back when
    another falls. Rows more than ``delay_seconds`` late count on arrival.
    """
    feeds = {"plays": read_stream(spark, plays_source, "play_events", max_files), "profiles": read_stream(spark, profiles_source, "user_profiles", max_files)}
    return follow(feeds, _follow_regions(songs), root, checkpoint, REGION_KEYS, shards, delay_seconds, available_now, interval)


def region_charts(spark: SparkSession, root: str, songs: DataFrame, complete: bool = False) -> DataFrame:
    """The daily charts so far; with ``complete`` also counting rows still waiting, as if nothing else came."""
    ledger, rest = outcome(spark, root, REGION_KEYS, REGION_FEEDS, _follow_regions(songs), complete)
    moves, days = ledger.feed("moves").drop("batch_id"), ledger.feed("days").drop("batch_id")
    if complete:
        moves, days = moves.unionByName(rest.feeds["moves"]), days.unionByName(rest.feeds["days"])
    return ranked_by_region(moves, days.agg(F.max("day")).scalar(), songs)
