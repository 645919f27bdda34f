"""Streams that judge records on arrival: any cut into batches, restarts and crashes give the batch jobs' rows."""

import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changeflow.plans import clicks, music, shop
from changeflow.streaming import live, orderflow
from changeflow.streaming.ledger import Ledger


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


class Feed:
    """A table that arrives in files of random size, in order of offset."""

    def __init__(self, spark, base, name, files, seed):
        self.folder = tempfile.mkdtemp(prefix="changeflow-feed-")
        table = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        ends = table.approxQuantile("offset", sorted(random.Random(seed).random() for _ in range(files - 1)), 0.001)
        self.cuts = [float("-inf"), *ends, float("inf")]
        self.table = table

    def deliver(self, *parts):
        for k in parts:
            rows = self.table.where((F.col("offset") > self.cuts[k]) & (F.col("offset") <= self.cuts[k + 1]))
            rows.coalesce(1).write.mode("append").parquet(self.folder)
        return self.folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_view_regions_for_any_cut(spark, base):
    views, profiles = Feed(spark, base, "page_views", 4, 1), Feed(spark, base, "user_profiles", 4, 11)
    work = tempfile.mkdtemp(prefix="changeflow-live-")
    for parts in ((0, 1), (2, 3)):  # the second run goes on where the first stopped
        live.live_view_regions_stream(spark, views.deliver(*parts), profiles.deliver(*parts), f"{work}/out", f"{work}/checkpoint", max_files=1).awaitTermination()
    assert rows(live.live_view_regions(spark, f"{work}/out", complete=True)) == rows(clicks.live_view_regions(spark, base))
    assert 0 < live.live_view_regions(spark, f"{work}/out").count()


def test_sale_inventory_for_any_cut(spark, base):
    orders, stock = Feed(spark, base, "sale_orders", 4, 3), Feed(spark, base, "sale_stock", 4, 4)
    shards = {name: feed.table.select(F.shiftright("offset", 40)).distinct().count() for name, feed in (("orders", orders), ("stock", stock))}
    work = tempfile.mkdtemp(prefix="changeflow-sale-")
    for parts in ((0, 1, 2), (3,)):
        live.sale_inventory_stream(spark, orders.deliver(*parts), stock.deliver(*parts), f"{work}/out", f"{work}/checkpoint", shards, max_files=1).awaitTermination()
    assert rows(live.sale_inventory_verdicts(spark, f"{work}/out", complete=True)) == rows(shop.sale_inventory_check(spark, base))


def test_chart_changes_for_any_cut(spark, base):
    plays, songs = Feed(spark, base, "play_events", 4, 5), spark.read.parquet(os.path.join(base, "songs.parquet"))
    work = tempfile.mkdtemp(prefix="changeflow-charts-")
    for parts in ((0, 1), (2, 3)):
        live.music_chart_changes_stream(spark, plays.deliver(*parts), songs, f"{work}/out", f"{work}/checkpoint", max_files=1).awaitTermination()
    assert rows(live.music_chart_changes(spark, f"{work}/out", songs, complete=True)) == rows(music.music_chart_changes(spark, base))


def test_region_charts_when_listeners_move(spark, base):
    plays, profiles = Feed(spark, base, "play_events", 3, 6), Feed(spark, base, "user_profiles", 3, 7)
    songs = spark.read.parquet(os.path.join(base, "songs.parquet"))
    work = tempfile.mkdtemp(prefix="changeflow-regions-")
    for parts in ((0, 1), (2,)):
        live.region_charts_stream(spark, plays.deliver(*parts), profiles.deliver(*parts), songs, f"{work}/out", f"{work}/checkpoint",
                                  delay_seconds=4 * 86400, max_files=1).awaitTermination()
    assert rows(live.region_charts(spark, f"{work}/out", songs, complete=True)) == rows(music.region_song_charts(spark, base))


def test_order_flow_survives_a_crash_between_two_outputs(spark, base, monkeypatch):
    feeds = {name: Feed(spark, base, name, 3, k) for k, name in enumerate(orderflow.FEEDS)}
    work = tempfile.mkdtemp(prefix="changeflow-orders-")
    folder, crashes = Ledger._folder, [1]

    def failing(self, name, batch_id, attempt):
        if name == "outbox" and batch_id == 1 and crashes:
            crashes.pop()
            raise OSError("the disk is gone")
        return folder(self, name, batch_id, attempt)

    monkeypatch.setattr(Ledger, "_folder", failing)

    def run():
        sources = {name: feed.folder for name, feed in feeds.items()}
        orderflow.order_flow_stream(spark, sources, f"{work}/out", f"{work}/checkpoint", delay_seconds=30 * 86400, max_files=1).awaitTermination()

    for feed in feeds.values():
        feed.deliver(0, 1)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    for feed in feeds.values():
        feed.deliver(2)
    run()
    found = orderflow.order_flow_outputs(spark, f"{work}/out", complete=True)
    assert rows(found["orders"]) == rows(shop.order_workflow(spark, base))
    assert rows(found["outbox"]) == rows(shop.order_notifications(spark, base))
    assert rows(found["validations"]) == rows(shop.all_verdicts(spark, base))
    decided = shop.order_verdict(spark, base)
    assert rows(found["decided"].drop("ts")) == rows(decided)
