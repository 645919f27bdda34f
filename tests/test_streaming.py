"""Streaming forms equal the batch jobs, across micro-batches and a stop and restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changeflow.compare import same_rows, spark_rows
from changeflow.plans import records, shop, words
from changeflow.sources.schemas import TABLES
from changeflow.streaming import jobs


def _split_feed(spark, data_root, table, parts=3):
    """Copy a table into a batch folder and a stream source folder holding it in ``parts`` files."""
    src = os.path.join(data_root, "sf0.001", f"{table}.parquet")
    df = spark.read.schema(TABLES[table]).parquet(src)
    stream_dir = tempfile.mkdtemp(prefix="changeflow-stream-")
    chunks = [df.where(F.col("offset") % parts == i) for i in range(parts)]
    return df, stream_dir, chunks


def _add(chunk, stream_dir, i):
    chunk.coalesce(1).write.parquet(os.path.join(stream_dir, f"part-{i}"))


def _drain(query):
    if isinstance(query, tuple):
        for q in query:
            q.awaitTermination()
    else:
        query.awaitTermination()


def test_word_count_survives_restart(spark, data_root):
    _, stream_dir, chunks = _split_feed(spark, data_root, "text_lines")
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    src = os.path.join(stream_dir, "in")
    os.makedirs(src)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(stream_dir, f"stage-{i}"))
        os.rename(os.path.join(stream_dir, f"stage-{i}"), os.path.join(src, f"stage-{i}"))
        # A fresh query on the same checkpoint each time: a stop and restart.
        _drain(jobs.word_count_stream(spark, os.path.join(src, "*"), table, ckpt))
    got = spark_rows(jobs.word_count_table(spark, table))
    want = spark_rows(words.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert same_rows(got, want)


def test_bank_balance_stream_equals_batch(spark, data_root):
    _, stream_dir, chunks = _split_feed(spark, data_root, "raw_records", parts=2)
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    src = os.path.join(stream_dir, "in")
    os.makedirs(src)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(stream_dir, f"stage-{i}"))
        os.rename(os.path.join(stream_dir, f"stage-{i}"), os.path.join(src, f"stage-{i}"))
        _drain(jobs.bank_balance_stream(spark, os.path.join(src, "*"), os.path.join(out, "table"),
                                        os.path.join(out, "rejects"), os.path.join(out, "ckpt")))
    got = spark_rows(jobs.bank_balance_table(spark, os.path.join(out, "table")))
    base = os.path.join(data_root, "sf0.001")
    assert same_rows(got, spark_rows(records.bank_balance(spark, base)))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert same_rows(spark_rows(rejects.select("offset")), spark_rows(records.bank_rejects(spark, base).select("offset")))


def test_changelog_stream_counts_in_arrival_order(spark, data_root):
    df, stream_dir, _ = _split_feed(spark, data_root, "text_lines")
    # Arrival in time order, in two files split at the median offset.
    mid = df.approxQuantile("offset", [0.5], 0.0)[0]
    src = os.path.join(stream_dir, "in")
    os.makedirs(src)
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    for i, part in enumerate([df.where(F.col("offset") <= mid), df.where(F.col("offset") > mid)]):
        part.coalesce(1).write.parquet(os.path.join(stream_dir, f"stage-{i}"))
        os.rename(os.path.join(stream_dir, f"stage-{i}"), os.path.join(src, f"stage-{i}"))
        _drain(jobs.word_count_changelog_stream(spark, os.path.join(src, "*"), os.path.join(out, "log"),
                                                os.path.join(out, "ckpt")))
    got = spark.read.parquet(os.path.join(out, "log"))
    per_word = got.groupBy("word").agg(F.max("count").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_word.where(F.col("m") != F.col("n")).count() == 0
    totals = words.word_count(spark, os.path.join(data_root, "sf0.001"))
    assert same_rows(spark_rows(per_word.select("word", F.col("m").alias("count"))), spark_rows(totals))


def _as_stream_source(spark, data_root, table):
    folder = tempfile.mkdtemp(prefix="changeflow-src-")
    src = os.path.join(data_root, "sf0.001", f"{table}.parquet")
    spark.read.schema(TABLES[table]).parquet(src).coalesce(1).write.parquet(os.path.join(folder, "in"))
    return os.path.join(folder, "in")


def test_verdict_feed_equals_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    source = _as_stream_source(spark, data_root, "shop_orders")
    _drain(jobs.order_details_verdict_stream(spark, source, os.path.join(out, "verdicts"), os.path.join(out, "ck")))
    got = jobs.order_details_verdict_table(spark, os.path.join(out, "verdicts"))
    assert same_rows(spark_rows(got), spark_rows(shop.order_details_check(spark, base)))


def test_late_orders_get_their_verdict_after_a_restart(spark):
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    source, verdicts = os.path.join(out, "orders"), os.path.join(out, "verdicts")
    day = dt.datetime(2026, 4, 2, 12)
    batches = [[(1, day, "a", 5, "CREATED", "P", 1, 1.0), (2, day, "b", None, "CREATED", "P", 1, 1.0)],
               [(3, day - dt.timedelta(days=2), "late", 5, "CREATED", "P", 1, 1.0), (1, day, "a", 5, "CREATED", "P", 1, 1.0)]]
    for rows in batches:
        spark.createDataFrame(rows, TABLES["shop_orders"]).coalesce(1).write.mode("append").parquet(source)
        _drain(jobs.order_details_verdict_stream(spark, source, verdicts, os.path.join(out, "ck")))
    # an attempt that was never completed must not show
    spark.createDataFrame([(9, "half", "ORDER_DETAILS_CHECK", "PASS")], jobs.order_details_verdict_table(spark, verdicts).schema).write.parquet(
        os.path.join(verdicts, "batch_id=1", "attempt=a0"))
    got = jobs.order_details_verdict_table(spark, verdicts).orderBy("offset").collect()
    assert [(r["offset"], r["result"]) for r in got] == [(1, "PASS"), (2, "FAIL"), (3, "PASS")]


def test_hourly_plays_emits_only_closed_windows(spark, data_root):
    out = tempfile.mkdtemp(prefix="changeflow-out-")
    source = _as_stream_source(spark, data_root, "play_events")
    _drain(jobs.hourly_plays_stream(spark, source, os.path.join(out, "plays"), os.path.join(out, "ck")))
    got = spark.read.parquet(os.path.join(out, "plays"))
    # One file is one micro-batch, so nothing is late inside it; the windows
    # that closed once the watermark (max ts - 30 min) moved are emitted whole.
    plays = spark.read.parquet(source)
    mark = plays.select(F.max("ts") - F.expr("INTERVAL 30 MINUTES")).first()[0]
    want = (plays.groupBy("song_id", F.window("ts", "1 hour").alias("w")).count()
            .where(F.col("w.end") <= F.lit(mark))
            .select("song_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col("count").alias("plays")))
    assert same_rows(spark_rows(got), spark_rows(want))


def test_reprocess_gives_identical_runs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="changeflow-runs-")
    source = _as_stream_source(spark, data_root, "text_lines")
    first = spark_rows(jobs.reprocess_first_word_count(spark, source, root, "run-1"))
    second = spark_rows(jobs.reprocess_first_word_count(spark, source, root, "run-2"))
    assert same_rows(first, second)
    assert same_rows(first, spark_rows(words.reprocess_first_word_count(spark, base)))


def test_inventory_stream_keeps_reservations_across_restart(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    orders = spark.read.schema(TABLES["shop_orders"]).parquet(os.path.join(base, "shop_orders.parquet"))
    stock = spark.read.schema(TABLES["stock_updates"]).parquet(os.path.join(base, "stock_updates.parquet"))
    cut = orders.approxQuantile("offset", [0.5], 0.0)[0]
    cut_ts = orders.where(F.col("offset") <= cut).agg(F.max("ts")).first()[0]
    root = tempfile.mkdtemp(prefix="changeflow-inv-")
    o_src, s_src = os.path.join(root, "orders"), os.path.join(root, "stock")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    # Two deliveries split at one instant, so arrival order agrees with event time.
    for i, (o_part, s_part) in enumerate([(orders.where(F.col("ts") <= F.lit(cut_ts)), stock.where(F.col("ts") <= F.lit(cut_ts))),
                                          (orders.where(F.col("ts") > F.lit(cut_ts)), stock.where(F.col("ts") > F.lit(cut_ts)))]):
        o_part.coalesce(1).write.parquet(os.path.join(o_src, f"part-{i}"))
        s_part.coalesce(1).write.parquet(os.path.join(s_src, f"part-{i}"))
        _drain(jobs.inventory_check_stream(spark, os.path.join(o_src, "*"), os.path.join(s_src, "*"), out, ckpt))
    got = spark.read.parquet(out)
    assert same_rows(spark_rows(got), spark_rows(shop.inventory_check(spark, base)))


def test_keyed_dedup_and_wait_join_streams(spark, data_root):
    from changeflow.plans import pageviews
    from changeflow.streaming.keyed import dedup_stream, wait_join_stream

    base = os.path.join(data_root, "sf0.001")
    views_src = _as_stream_source(spark, data_root, "page_views")
    out = tempfile.mkdtemp(prefix="changeflow-keyed-")
    views = spark.readStream.schema(TABLES["page_views"]).parquet(views_src)
    q = (dedup_stream(views, "view_id", 600).writeStream.format("parquet")
         .option("path", os.path.join(out, "dedup")).option("checkpointLocation", os.path.join(out, "ck1"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "dedup"))
    assert same_rows(spark_rows(got), spark_rows(pageviews.dedup_page_views(spark, base)))

    orders_src = _as_stream_source(spark, data_root, "shop_orders")
    cust_src = _as_stream_source(spark, data_root, "shop_customers")
    orders = (spark.readStream.schema(TABLES["shop_orders"]).parquet(orders_src)
              .where(F.col("state") == "CREATED").select("offset", "ts", "order_id", "customer_id"))
    customers = spark.readStream.schema(TABLES["shop_customers"]).parquet(cust_src)
    joined = wait_join_stream(orders, customers, "customer_id", ["email"], 5.0)
    q = (joined.writeStream.format("parquet").option("path", os.path.join(out, "wait"))
         .option("checkpointLocation", os.path.join(out, "ck2")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "wait")).select("offset", "order_id", "customer_id", "email")
    want = shop.orders_wait_for_customer(spark, base)
    # Orders still waiting when the input ends are not emitted yet; compare the rest.
    last = spark.read.parquet(orders_src).agg(F.max("ts")).first()[0]
    settled = spark.read.parquet(orders_src).where(F.col("ts") < F.lit(last) - F.expr("INTERVAL 5 SECONDS")).select("offset")
    want = want.join(settled.distinct(), "offset", "left_semi")
    got = got.join(settled.distinct(), "offset", "left_semi")
    assert same_rows(spark_rows(got), spark_rows(want))


def test_session_changes_stream_equals_fold(spark, data_root):
    from changeflow.plans import music
    from changeflow.streaming.keyed import session_changes_stream

    base = os.path.join(data_root, "sf0.001")
    src = _as_stream_source(spark, data_root, "play_events")
    out = tempfile.mkdtemp(prefix="changeflow-sess-")
    plays = spark.readStream.schema(TABLES["play_events"]).parquet(src)
    q = (session_changes_stream(plays, "user_name", 1800).writeStream.format("parquet")
         .option("path", os.path.join(out, "s")).option("checkpointLocation", os.path.join(out, "ck"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "s"))
    assert same_rows(spark_rows(got), spark_rows(music.play_session_changes(spark, base)))


def test_windowed_streams_equal_batch(spark, data_root):
    from changeflow.plans import clicks
    from changeflow.streaming.sinks import read_published

    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="changeflow-win-")
    lines_src = _as_stream_source(spark, data_root, "text_lines")
    _drain(jobs.word_count_windowed_stream(spark, lines_src, os.path.join(out, "words"), os.path.join(out, "ck1")))
    got = read_published(spark, os.path.join(out, "words"), ["word", "window_start"])
    assert same_rows(spark_rows(got.select("word", "window_start", "window_end", "count")),
                     spark_rows(words.word_count_windowed(spark, base)))
    clicks_src = _as_stream_source(spark, data_root, "user_clicks")
    _drain(jobs.click_anomalies_stream(spark, clicks_src, os.path.join(out, "anomalies"), os.path.join(out, "ck2")))
    got = read_published(spark, os.path.join(out, "anomalies"), ["user_name", "window_start"])
    assert same_rows(spark_rows(got.select("user_name", "window_start", "window_end", "count")),
                     spark_rows(clicks.click_anomalies(spark, base)))


def test_keyed_streams_survive_restart(spark, data_root):
    from changeflow.plans import pageviews
    from changeflow.streaming.keyed import dedup_stream, wait_join_stream

    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="changeflow-keyed-restart-")
    tabs = {t: spark.read.schema(TABLES[t]).parquet(os.path.join(base, f"{t}.parquet"))
            for t in ("page_views", "shop_orders", "shop_customers")}
    cut = tabs["shop_orders"].approxQuantile("offset", [0.5], 0.0)[0]
    cut_ts = tabs["shop_orders"].where(F.col("offset") <= cut).agg(F.max("ts")).first()[0]
    parts = [F.col("ts") <= F.lit(cut_ts), F.col("ts") > F.lit(cut_ts)]
    for i, cond in enumerate(parts):
        for t, df in tabs.items():
            df.where(cond).coalesce(1).write.parquet(os.path.join(root, t, f"part-{i}"))
        views = spark.readStream.schema(TABLES["page_views"]).parquet(os.path.join(root, "page_views", "*"))
        _drain(dedup_stream(views, "view_id", 600).writeStream.format("parquet")
               .option("path", os.path.join(root, "out-dedup")).option("checkpointLocation", os.path.join(root, "ck1"))
               .trigger(availableNow=True).start())
        orders = (spark.readStream.schema(TABLES["shop_orders"]).parquet(os.path.join(root, "shop_orders", "*"))
                  .where(F.col("state") == "CREATED").select("offset", "ts", "order_id", "customer_id"))
        customers = spark.readStream.schema(TABLES["shop_customers"]).parquet(os.path.join(root, "shop_customers", "*"))
        _drain(wait_join_stream(orders, customers, "customer_id", ["email"], 5.0).writeStream.format("parquet")
               .option("path", os.path.join(root, "out-wait")).option("checkpointLocation", os.path.join(root, "ck2"))
               .trigger(availableNow=True).start())
    dedup = spark.read.parquet(os.path.join(root, "out-dedup"))
    assert same_rows(spark_rows(dedup), spark_rows(pageviews.dedup_page_views(spark, base)))
    waited = spark.read.parquet(os.path.join(root, "out-wait")).select("offset", "order_id", "customer_id", "email")
    assert same_rows(spark_rows(waited), spark_rows(shop.orders_wait_for_customer(spark, base)))


def test_session_changes_stream_survives_restart(spark, data_root):
    from changeflow.plans import music
    from changeflow.streaming.keyed import session_changes_stream

    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="changeflow-sess-restart-")
    plays = spark.read.schema(TABLES["play_events"]).parquet(os.path.join(base, "play_events.parquet"))
    cut = plays.approxQuantile("offset", [0.5], 0.0)[0]
    # Deliveries split by offset, so arrival order is offset order, as the batch fold assumes.
    for i, cond in enumerate([F.col("offset") <= cut, F.col("offset") > cut]):
        plays.where(cond).coalesce(1).write.parquet(os.path.join(root, "in", f"part-{i}"))
        src = spark.readStream.schema(TABLES["play_events"]).parquet(os.path.join(root, "in", "*"))
        # A watermark far behind keeps every session open across the restart.
        _drain(session_changes_stream(src, "user_name", 1800, watermark="30 days").writeStream.format("parquet")
               .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "ck"))
               .trigger(availableNow=True).start())
    got = spark.read.parquet(os.path.join(root, "out"))
    assert same_rows(spark_rows(got), spark_rows(music.play_session_changes(spark, base)))


def test_music_chart_stream_ranks_published_counts(spark, data_root):
    from changeflow.plans import music

    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="changeflow-chart-")
    plays = spark.read.schema(TABLES["play_events"]).parquet(os.path.join(base, "play_events.parquet"))
    songs = spark.read.schema(TABLES["songs"]).parquet(os.path.join(base, "songs.parquet"))
    cut = plays.approxQuantile("offset", [0.5], 0.0)[0]
    for i, cond in enumerate([F.col("offset") <= cut, F.col("offset") > cut]):
        plays.where(cond).coalesce(1).write.parquet(os.path.join(root, "in", f"part-{i}"))
        _drain(jobs.music_chart_stream(spark, os.path.join(root, "in", "*"), songs, os.path.join(root, "counts"),
                                       os.path.join(root, "charts"), os.path.join(root, "ck")))
    got = jobs.current_chart(spark, os.path.join(root, "charts"))
    assert same_rows(spark_rows(got), spark_rows(music.music_chart_by_genre(spark, base)))


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def _deliver(spark, folder, schema, rows, i):
    """Write made-up rows, their times given in seconds, as one delivery."""
    df = spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_seconds("ts"))
    df.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_late_rows_count_after_restarts_in_any_zone(spark, new_york):
    from changeflow.streaming.keyed import dedup_stream, session_changes_stream, wait_join_stream

    root = tempfile.mkdtemp(prefix="changeflow-late-")
    order, customer = "offset long, ts long, customer_id long", "offset long, ts long, customer_id long, email string, deleted boolean"
    deliveries = [
        ([(1, 1000, 1), (2, 1001, 2)], [(1, 900, 1, "one@example.org", False)]),
        ([(3, 90_000, 1)], []),
        # Customer 2 comes after the wait. Orders 4 and 5 are a day late; nobody knows customer 3.
        ([(4, 1002, 1), (5, 1003, 3)], [(2, 90_001, 2, "two@example.org", False)]),
        ([(6, 180_000, 1)], []),
        ([(7, 180_001, 2)], []),
    ]
    for i, (orders, customers) in enumerate(deliveries):
        _deliver(spark, f"{root}/orders", order, orders, i)
        _deliver(spark, f"{root}/customers", customer, customers, i)
        events = spark.readStream.schema(order.replace("ts long", "ts timestamp")).parquet(f"{root}/orders/*")
        table = spark.readStream.schema(customer.replace("ts long", "ts timestamp")).parquet(f"{root}/customers/*")
        for name, result in {"wait": wait_join_stream(events, table, "customer_id", ["email"], 5.0),
                             "dedup": dedup_stream(events, "offset", 600),
                             "sessions": session_changes_stream(events.withColumn("customer_id", F.col("customer_id").cast("string")),
                                                                "customer_id", 1800)}.items():
            _drain(result.writeStream.format("parquet").option("path", f"{root}/{name}")
                   .option("checkpointLocation", f"{root}/{name}-checkpoint").trigger(availableNow=True).start())
    times = {o[0]: o[1] for orders, _ in deliveries for o in orders}
    got = spark.read.parquet(f"{root}/wait").select("offset", "email", F.unix_seconds("ts")).collect()
    emails = {1: "one@example.org", 2: None, 3: "one@example.org", 4: "one@example.org", 5: None, 6: "one@example.org",
              7: "two@example.org"}
    assert sorted(map(tuple, got)) == [(k, e, times[k]) for k, e in emails.items()]
    got = spark.read.parquet(f"{root}/dedup").select("offset", F.unix_seconds("ts")).collect()
    assert sorted(map(tuple, got)) == sorted(times.items())
    got = spark.read.parquet(f"{root}/sessions").where("not deleted").select("offset", F.unix_seconds("session_end")).collect()
    assert sorted(map(tuple, got)) == sorted(times.items())
