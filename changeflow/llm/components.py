"""Connected components of a link table."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.session import scratch_path

STARS = "node long, root long"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back, which ends its lineage."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _contract(batches):
    """Replace the links that one task holds by stars with the same components."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > 1 << 20:
            yield _stars(parent, top)
            parent.clear()
    yield _stars(parent, top)


def _stars(parent: dict[int, int], top) -> pa.RecordBatch:
    found = [(x, top(x)) for x in parent]
    found = [p for p in found if p[0] != p[1]]
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in found], pa.int64()), pa.array([p[1] for p in found], pa.int64())], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node but the roots.

    ``links`` has two long columns. Each round hangs the neighbours of a node
    below the least of them, first the greater ones, then the others; rounds
    grow with the logarithm of the longest chain. A node with very many links
    is first reduced to a minimum on each task. Null ends are ignored.
    """
    shipping.ensure()
    a, b = (F.col(c) for c in links.columns)
    links = links.select(a.cast("long").alias("node"), b.cast("long").alias("root")).where("node <> root")
    stars, seen = save(links.mapInArrow(_contract, STARS), "stars"), None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node > root")
        stars = save(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38, 0)"))).first()
        if now == seen:
            return stars
        seen = now
