"""Sinks for streaming results: published tables, feeds and routed outputs.

A *published table* is a folder of changelog partitions, one per micro-batch
(``batch_id=N``). Each micro-batch of an update-mode query writes the new
values of the keys it changed; the current table is the last row per key by
batch. Every write attempt of a batch goes to a new folder of its own
(``batch_id=N/attempt=<id>``) and nothing is ever overwritten or deleted. A
batch replayed after a failure writes the same rows again under another
attempt. A complete attempt is then named in ``<table>_commits``; readers take
exactly one attempt per batch from there and never see a half-written one. Together
with the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
ATTEMPT = "attempt"


COMMITS = f"{BATCH} long, {ATTEMPT} string"


def batch_partition(path: str, batch_id: int, attempt: str) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}")


def commits_path(path: str) -> str:
    return path.rstrip("/") + "_commits"


def publish_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's updates to a new attempt folder of its batch partition."""
    attempt = f"a{uuid.uuid4().hex}"  # a leading letter keeps it a string when partitions are inferred
    batch.write.mode("errorifexists").parquet(batch_partition(path, batch_id, attempt))
    done = batch.sparkSession.createDataFrame([(batch_id, attempt)], COMMITS)
    done.coalesce(1).write.mode("append").parquet(commits_path(path))


def _one_attempt_per_batch(changes: DataFrame, path: str) -> DataFrame:
    """Keep the rows of one committed attempt per batch (the smallest attempt id)."""
    commits = changes.sparkSession.read.schema(COMMITS).parquet(commits_path(path))
    chosen = commits.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return changes.join(chosen, on=[BATCH, ATTEMPT], how="left_semi").drop(ATTEMPT)


def table_publisher(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that publishes every micro-batch to ``path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        publish_batch(out, batch_id, path)

    return run


def read_published(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a published table: the last update per key across batches."""
    changes = _one_attempt_per_batch(spark.read.parquet(path), path)
    rest = [c for c in changes.columns if c not in (*keys, BATCH)]
    return (changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.col(BATCH)).alias("_row"))
            .select(*keys, "_row.*"))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every published update with the batch that produced it."""
    return _one_attempt_per_batch(spark.read.parquet(path), path)


def write_routed(df: DataFrame, path: str, route: str, mode: str = "append") -> None:
    """Write each route's rows to its own output folder (``<path>/<route>=<value>``)."""
    df.write.mode(mode).partitionBy(route).parquet(path)
