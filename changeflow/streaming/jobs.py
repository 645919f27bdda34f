"""Long-running forms of the jobs, as Structured Streaming queries with checkpoints.

Each function starts a query over a folder of Parquet files holding rows of
one of the feeds and returns the ``StreamingQuery``. A restart with the same
checkpoint folder resumes where the last committed micro-batch ended: input
positions and outputs are committed together, so nothing is lost or
repeated. Pass ``available_now=True`` to process what is there and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import shipping
from ..functions.text import mask_ipv4, words
from ..operators.sketch import SketchShape, item_cells
from ..sources import records as rec
from ..sources.tables import read_stream
from .sinks import publish_batch, read_changes, read_published, table_publisher


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def word_count_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """All-time word counts from a line feed, published as a table keyed by word.

    Counting state lives in the checkpoint; each micro-batch publishes the
    words whose count changed (update mode).
    """
    lines = read_stream(spark, source, "text_lines")
    counts = (lines.select(F.explode(words("line")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(table_publisher(table_path)))
    return _trigger(writer, available_now, interval).start()


def word_count_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current word-count table published by ``word_count_stream``."""
    return read_published(spark, table_path, ["word"])


def song_sketch_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str, shape: SketchShape = SketchShape(),
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep a Count-Min sketch of the plays per song, published as a table of cells.

    The sketch never has more than ``width * depth`` cells, however many songs
    there are. It goes on after a restart, and sketches of several feeds can be
    merged with ``merge_sketches``.
    """
    plays = read_stream(spark, source, "play_events").select("song_id")
    cells = item_cells(plays, "song_id", shape).groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count"))
    writer = (cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(table_publisher(table_path)))
    return _trigger(writer, available_now, interval).start()


def song_sketch(spark: SparkSession, table_path: str) -> DataFrame:
    """The current sketch of ``song_sketch_stream``, to be read with ``operators.sketch.estimate``."""
    return read_published(spark, table_path, ["row", "cell"])


def _count_step(key, batches, state):
    """Keyed state per word: its count so far; numbers this batch's occurrences after it."""
    import pandas as pd

    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["ts", "offset", "position"], kind="mergesort")
    before = state.get[0] if state.exists else 0
    n = len(rows)
    state.update((before + n,))
    yield pd.DataFrame({"offset": rows["offset"].to_numpy(), "position": rows["position"].to_numpy(),
                        "word": key[0], "count": before + pd.RangeIndex(1, n + 1).to_numpy()})


def word_count_changelog_stream(spark: SparkSession, source: str, changelog_path: str, checkpoint: str,
                                available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append the running count of a word at every occurrence to a changelog output.

    Each word's count so far is keyed state in the checkpoint's state store.
    A micro-batch numbers its occurrences of the word in (ts, offset,
    position) order after that count; across micro-batches occurrences are
    counted in arrival order. The file sink commits rows and input
    positions together, so a restart neither repeats nor loses an update.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    shipping.ensure()
    lines = read_stream(spark, source, "text_lines")
    toks = lines.select("offset", "ts", F.posexplode(words("line")).alias("position", "word"))
    counted = toks.groupBy("word").applyInPandasWithState(
        _count_step, "offset long, position int, word string, count long", "count long", "append",
        GroupStateTimeout.NoTimeout)
    writer = (counted.writeStream.format("parquet").option("path", changelog_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def anonymized_feed_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Write upper-cased, address-masked lines to an output feed (exactly once, file sink)."""
    lines = read_stream(spark, source, "text_lines")
    masked = lines.select("offset", mask_ipv4(F.upper("line")).alias("line"))
    writer = masked.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def bank_balance_stream(spark: SparkSession, source: str, table_path: str, rejects_path: str, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """Per-account count, balance and latest time, published as a table, exactly once across restarts.

    Two queries share the source: the balances (a stateful update-mode
    aggregate whose state lives in the checkpoint, published per batch) and
    the rejects feed (a file sink). Each has its own checkpoint under
    ``checkpoint``, so a restart resumes both without losing or repeating a
    transaction.
    """
    raw = read_stream(spark, source, "raw_records")
    good, bad = rec.decode_bank_transactions(raw)
    balances = good.groupBy("account").agg(F.count(F.lit(1)).alias("count"),
                                           F.sum("amount").cast("long").alias("balance"),
                                           F.max("time").alias("latest"))
    w1 = (balances.writeStream.outputMode("update").option("checkpointLocation", checkpoint.rstrip("/") + "/balances")
          .foreachBatch(table_publisher(table_path)))
    w2 = (bad.writeStream.format("parquet").option("path", rejects_path)
          .option("checkpointLocation", checkpoint.rstrip("/") + "/rejects"))
    return _trigger(w1, available_now, interval).start(), _trigger(w2, available_now, interval).start()


def bank_balance_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current balances published by ``bank_balance_stream``."""
    return read_published(spark, table_path, ["account"])


def order_details_verdict_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                                 available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Publish order-details verdicts of created orders as a table keyed by ``offset``.

    A verdict depends on its order alone, so no state is kept and an order
    counts however late it arrives. A copy of an order publishes the same
    verdict under the same key. Read it with ``order_details_verdict_table``.
    """
    orders = read_stream(spark, source, "shop_orders").where(F.col("state") == "CREATED")
    ok = (F.col("customer_id").isNotNull() & F.col("product").isNotNull()
          & (F.col("quantity") >= 0) & (F.col("price") >= 0))
    verdicts = orders.select("offset", "order_id", F.lit("ORDER_DETAILS_CHECK").alias("check_type"),
                             F.when(ok, "PASS").otherwise("FAIL").alias("result"))
    writer = (verdicts.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(table_publisher(out_path, lambda batch, _: batch.dropDuplicates(["offset"]))))
    return _trigger(writer, available_now, interval).start()


def order_details_verdict_table(spark: SparkSession, out_path: str) -> DataFrame:
    """One verdict per order row published by ``order_details_verdict_stream``."""
    return read_published(spark, out_path, ["offset"])


def hourly_plays_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        grace: str = "30 minutes", available_now: bool = True,
                        interval: str = "10 seconds") -> StreamingQuery:
    """Final per-song plays per hour, each window emitted once after it closes.

    The watermark trails the greatest event time by the grace period;
    append mode emits a window only when the watermark passes its end, and
    plays arriving after that are dropped. Closed windows leave the state.
    """
    plays = read_stream(spark, source, "play_events")
    counts = (plays.withWatermark("ts", grace)
              .groupBy("song_id", F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("plays"))
              .select("song_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays"))
    writer = (counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def reprocess_first_word_count(spark: SparkSession, source: str, run_root: str, run_name: str) -> DataFrame:
    """Recount lines by their first field from the start of the feed, in a fresh run.

    Reprocessing never touches an earlier run: each run gets its own
    checkpoint and output under ``run_root/run_name``, starts from the
    beginning of the feed and stops when it is drained. Returns the run's
    published table.
    """
    from ..functions.text import first_field

    base = run_root.rstrip("/") + "/" + run_name
    lines = read_stream(spark, source, "text_lines").where(F.col("line").isNotNull())
    counts = lines.groupBy(first_field("line", " ").alias("first_word")).agg(F.count(F.lit(1)).alias("lines"))
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", base + "/checkpoint")
         .foreachBatch(table_publisher(base + "/table")).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_published(spark, base + "/table", ["first_word"])


INVENTORY_VERDICT_SCHEMA = ("offset long, order_id string, product string, stock int, reserved_before long, "
                            "check_type string, result string")
INVENTORY_STATE_SCHEMA = "stock int, has_stock boolean, reserved long"


def _inventory_state_fn(key, batches, state):
    """Keyed state per product: the stock level and the reserved quantity.

    Within a micro-batch, stock updates and orders are applied in
    (ts, side, offset) order with stock first at equal times; across
    micro-batches, in arrival order.
    """
    import pandas as pd

    if state.exists:
        stock, has_stock, reserved = state.get
    else:
        stock, has_stock, reserved = None, False, 0
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values(["ts", "side", "offset"], kind="mergesort")
    out = []
    for r in rows.itertuples(index=False):
        if r.side == 0:
            stock, has_stock = int(r.stock), True
            continue
        if not has_stock:
            continue
        qty = int(r.quantity)
        ok = stock - reserved - qty >= 0
        out.append((int(r.offset), r.order_id, r.product, stock, reserved, "INVENTORY_CHECK",
                    "PASS" if ok else "FAIL"))
        if ok:
            reserved += qty
    state.update((stock, has_stock, reserved))
    if out:
        yield pd.DataFrame(out, columns=["offset", "order_id", "product", "stock", "reserved_before",
                                         "check_type", "result"])


def inventory_check_stream(spark: SparkSession, orders_source: str, stock_source: str, out_path: str,
                           checkpoint: str, available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Inventory verdicts as a stream with per-product reservations kept in the checkpoint.

    Orders and stock updates are one tagged stream grouped by product; each
    product's state (stock level and reservations) lives in the state store,
    so a restart resumes with the same reservations. The offsets of judged
    orders stay in the state store too: a copy is never judged again, and no
    order is dropped for being late.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    shipping.ensure()
    orders = (read_stream(spark, orders_source, "shop_orders")
              .where((F.col("state") == "CREATED") & F.col("product").isNotNull())
              .dropDuplicates(["offset"])
              .select("offset", "ts", "order_id", "product", "quantity", F.lit(1).alias("side")))
    stock = (read_stream(spark, stock_source, "stock_updates")
             .select("offset", "ts", "product", "stock", F.lit(0).alias("side")))
    tagged = orders.unionByName(stock, allowMissingColumns=True)
    verdicts = tagged.groupBy("product").applyInPandasWithState(
        _inventory_state_fn, INVENTORY_VERDICT_SCHEMA, INVENTORY_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    writer = verdicts.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def word_count_windowed_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                               retention: str | None = None, available_now: bool = True,
                               interval: str = "10 seconds") -> StreamingQuery:
    """Word counts per one-minute window, published as a table keyed by (word, window_start).

    A late line counts in the window of its own time. With ``retention``,
    windows that far behind the latest event time leave the state and are no
    longer updated; without it, no line comes too late.
    """
    lines = read_stream(spark, source, "text_lines")
    if retention:
        lines = lines.withWatermark("ts", retention)
    counts = (lines.select("ts", F.explode(words("line")).alias("word"))
              .groupBy("word", F.window("ts", "1 minute").alias("w")).agg(F.count(F.lit(1)).alias("count"))
              .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(table_publisher(table_path)))
    return _trigger(writer, available_now, interval).start()


def click_anomalies_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           threshold: int = 3, retention: str | None = None, available_now: bool = True,
                           interval: str = "1 second") -> StreamingQuery:
    """Users with at least ``threshold`` click records in a one-minute window, as a published table.

    Each micro-batch publishes the (user, window) counts that changed and
    reached the threshold; a count only grows, so once published a window
    stays in the table with its latest count. ``retention`` is as in
    ``word_count_windowed_stream``.
    """
    clicks = read_stream(spark, source, "user_clicks")
    if retention:
        clicks = clicks.withWatermark("ts", retention)
    counts = (clicks.groupBy("user_name", F.window("ts", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") >= threshold)
              .select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(table_publisher(table_path)))
    return _trigger(writer, available_now, interval).start()


def music_chart_stream(spark: SparkSession, source: str, songs: DataFrame, counts_path: str, charts_path: str,
                       checkpoint: str, k: int = 5, available_now: bool = True,
                       interval: str = "1 second") -> StreamingQuery:
    """Chartable play counts per song, and after every micro-batch the top ``k`` per genre.

    Plays of at least 30 seconds are joined to the static song catalog
    (a stream-static join), counted per song in update mode and published.
    A streaming query cannot rank, so each micro-batch ranks the published
    counts and writes the chart snapshot under its batch id; the newest
    snapshot is the current chart.
    """
    plays = read_stream(spark, source, "play_events").where(F.col("duration_ms") >= 30_000)
    catalog = songs.select("song_id", "artist", "album", "name", F.lower("genre").alias("genre"))
    counts = (plays.join(catalog, on="song_id", how="inner")
              .groupBy("song_id", "artist", "album", "name", "genre").agg(F.count(F.lit(1)).alias("plays")))

    def run(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, counts_path)
        current = read_published(batch.sparkSession, counts_path, ["song_id"])
        w = Window.partitionBy("genre").orderBy(F.col("plays").desc(), F.col("song_id").asc())
        chart = (current.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("genre", F.col("rank").cast("int").alias("rank"), "song_id", "artist", "album", "name",
                         "plays"))
        publish_batch(chart, batch_id, charts_path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(run)
    return _trigger(writer, available_now, interval).start()


def current_chart(spark: SparkSession, charts_path: str) -> DataFrame:
    """The newest chart snapshot written by ``music_chart_stream``."""
    snapshots = read_changes(spark, charts_path)
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == newest).drop("batch_id")
