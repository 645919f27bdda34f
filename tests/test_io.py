"""Sources and sinks: Kafka record mapping, JSON feeds, pass-through, taps and routed outputs."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from changeflow.compare import same_rows, spark_rows
from changeflow.plans import pageviews, shop
from changeflow.sources import kafka
from changeflow.sources.files import read_json_feed, write_json_feed
from changeflow.sources.schemas import PAGE_VIEWS
from changeflow.streaming.passthrough import pass_through, tap


def test_kafka_options_and_positions(spark):
    opts = kafka.reader_options("broker:9092", ["numbers", "wiki-feed"], starting={"numbers": {0: 5, 3: 0}},
                                security={"kafka.security.protocol": "SSL", "kafka.ssl.truststore.location": "/x"})
    assert opts["subscribe"] == "numbers,wiki-feed"
    assert json.loads(opts["startingOffsets"]) == {"numbers": {"0": 5, "3": 0}}
    assert opts["kafka.ssl.truststore.location"] == "/x"
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(b"k", b"v", "numbers", 3, 7, t)],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    rec = kafka.as_raw_records(rows).first()
    assert rec["offset"] >> 40 == 3 and rec["offset"] & ((1 << 40) - 1) == 7
    out = kafka.as_kafka_records(spark.createDataFrame([("a", 1)], "name string, amount int"), "name", ["name", "amount"])
    assert json.loads(out.first()["value"]) == {"name": "a", "amount": 1}


def test_json_feed_round_trip_with_rejects(spark):
    folder = tempfile.mkdtemp(prefix="changeflow-json-")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    write_json_feed(df, os.path.join(folder, "ok"))
    with open(os.path.join(folder, "ok", "bad.json"), "w") as fh:
        fh.write('{"id": 3, "na\n')  # a deliberately broken line, made up for the test
    good, bad = read_json_feed(spark, os.path.join(folder, "ok"), df.schema)
    assert same_rows(spark_rows(good), spark_rows(df))
    assert bad.count() == 1


def test_pass_through_copies_unchanged(spark, data_root):
    src = tempfile.mkdtemp(prefix="changeflow-src-")
    views = spark.read.parquet(os.path.join(data_root, "sf0.001", "page_views.parquet"))
    views.write.mode("overwrite").parquet(os.path.join(src, "in"))
    out = tempfile.mkdtemp(prefix="changeflow-copy-")
    q = pass_through(spark, "parquet", os.path.join(src, "in"), PAGE_VIEWS, "parquet", os.path.join(out, "copy"),
                     os.path.join(out, "ckpt"))
    q.awaitTermination()
    copied = spark.read.parquet(os.path.join(out, "copy"))
    assert same_rows(spark_rows(copied), spark_rows(views))
    observed, obs = tap(copied, "copy", ("flags",))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == views.count()
    assert obs.get["null_flags"] == views.where(F.col("flags").isNull()).count()


def test_routed_outputs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="changeflow-routes-")
    shop.write_order_routes(spark, base, os.path.join(out, "routes"))
    shop.write_order_branches(spark, base, os.path.join(out, "branches"))
    routes = spark.read.parquet(os.path.join(out, "routes"))
    assert same_rows(spark_rows(routes.select("offset", "order_id", "customer_id", "destination")),
                     spark_rows(shop.order_routing_by_level(spark, base)))
    dirs = {d for d in os.listdir(os.path.join(out, "branches")) if d.startswith("branch=")}
    assert dirs <= {"branch=incomplete", "branch=invalid", "branch=created"} and dirs


def test_archive_passes_options(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    views = spark.read.schema(PAGE_VIEWS).parquet(os.path.join(base, "page_views.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="changeflow-avro-"), "archive")
    back = pageviews.page_view_archive_roundtrip(spark, views, path, options={"compression": "snappy"})
    assert same_rows(spark_rows(back), spark_rows(views))


def test_wiki_edits_avro_with_rejects(spark, data_root):
    from changeflow.plans import records
    from changeflow.sources.files import read_avro

    base = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="changeflow-wiki-")
    schema = records.write_wiki_edits(spark, base, os.path.join(out, "edits"), os.path.join(out, "rejects"))
    back = read_avro(spark, os.path.join(out, "edits"), schema)
    assert same_rows(spark_rows(back), spark_rows(records.wiki_json_to_avro(spark, base)))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    total = spark.read.parquet(os.path.join(base, "raw_records.parquet")).where(F.col("topic") == "wiki-feed").count()
    assert back.count() + rejects.count() == total


def test_command_line_lists_and_runs(spark, data_root, capsys):
    from changeflow.__main__ import jobs, main

    registry = jobs()
    assert "clicks_per_region" in registry and "order_workflow" in registry
    main(["list"])
    assert "clicks_per_region:" in capsys.readouterr().out
