"""Reminders come once, by event time, and waiting orders are read from the stopped query's state."""

import os
import tempfile

from changeflow.plans.reminders import payment_reminders
from changeflow.streaming.reminders import payment_reminders_stream, waiting_orders


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_equals_job(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="changeflow-reminders-")
    log, payments = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("shop_orders", "payments"))
    half = log.approxQuantile("offset", [0.5], 0.0)[0]
    payments.coalesce(1).write.parquet(f"{work}/payments")
    for condition in (f"offset <= {half}", f"offset > {half}"):  # the second run goes on where the first stopped
        log.where(condition).coalesce(1).write.mode("append").parquet(f"{work}/orders")
        payment_reminders_stream(spark, f"{work}/orders", f"{work}/payments", f"{work}/sent", f"{work}/checkpoint", delay="2 days").awaitTermination()
    sent = spark.read.parquet(f"{work}/sent")
    columns = ["order_id", "customer_id", "value", "due_at"]
    want = payment_reminders(spark, base)
    assert want.where("status = 'WAITING'").count() > 0
    found = rows(sent.select(columns)) + rows(waiting_orders(spark, f"{work}/checkpoint").select(columns))
    assert sorted(found, key=repr) == rows(want.select(columns))
    assert 0 < sent.count() < len(found)
