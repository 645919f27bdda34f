"""Exact search for the vectors with the greatest inner product, by KD-trees.

The vectors are dealt into shards, each with a tree of its own: every node
splits its vectors at the median of the widest dimension and keeps their tight
bounding box. No vector of a box scores above the sum over the dimensions of
max(q * low, q * high), so the boxes are opened best first, until that bound
falls below the k-th score found. Queries come in blocks. Each first searches
one shard; the k-th score found there goes along to all others and closes most
of their boxes unopened.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow import shipping

LEAF, SHARD_ROWS, BLOCK_ROWS = 256, 8192, 4096
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree over integer vectors; ``ids`` break ties."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.nodes = ids[order], []
        self.vectors = vectors[order]
        self._grow(np.arange(len(ids)))
        self.low = np.array([n[0] for n in self.nodes])
        self.high = np.array([n[1] for n in self.nodes])

    def _grow(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(0), own.max(0)
        me = len(self.nodes)
        self.nodes.append([low, high, rows, None])
        widest = int(np.argmax(high - low))
        if len(rows) > LEAF and high[widest] > low[widest]:
            half = len(rows) // 2
            order = np.argpartition(own[:, widest], half)
            self.nodes[me][2] = None
            self.nodes[me][3] = (self._grow(np.sort(rows[order[:half]])), self._grow(np.sort(rows[order[half:]])))
        return me

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of all vectors but ``own`` that score ``floor`` at least: ids and scores."""
        bound = np.maximum(query * self.low, query * self.high).sum(1)
        queue, ids, scores = [(-bound[0], 0)], np.zeros(0, np.int64), np.zeros(0)
        while queue and -queue[0][0] >= floor:
            _, node = heapq.heappop(queue)
            _, _, rows, below = self.nodes[node]
            if below:
                for n in below:
                    if bound[n] >= floor:
                        heapq.heappush(queue, (-bound[n], n))
                continue
            score = self.vectors[rows] @ query
            good = (score >= floor) & (self.ids[rows] != own)
            ids, scores = np.concatenate([ids, self.ids[rows[good]]]), np.concatenate([scores, score[good]])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                floor = max(floor, scores[-1])
        return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Whole numbers as doubles, which are exact for products below 2**53; greater ones stay Python integers."""
    rows = column.combine_chunks()
    flat = rows.flatten().to_numpy()
    flat = flat.reshape(len(rows), -1) if len(rows) else flat.reshape(0, 1)
    exact = not flat.size or float(np.abs(flat).max()) ** 2 * flat.shape[1] < 2**53
    return flat.astype(np.float64) if exact else flat.astype(object)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` vectors with the greatest inner product, without itself.

    Both tables have ``id`` (long) and ``vector`` (array of long, of one length
    without nulls); other columns play no part. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. Queries find
    fewer than ``k`` where there are no more. Rows without an id or vector are
    left out. Repeated ids count as vectors of their own, but none of a query's id is found by it.
    """
    shipping.ensure()
    whole = lambda df: df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<bigint>").alias("vector")).where("id is not null and vector is not null")
    vectors, queries = whole(vectors), whole(queries)
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
    queries = queries.withColumn("home", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)).cast("int"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if rows.num_rows and asked.num_rows:
            tree = Tree(rows["id"].to_numpy(), _matrix(rows["vector"]))
            found = []
            for own, query, floor in zip(asked["id"].to_pylist(), _matrix(asked["vector"]), asked["floor"].to_pylist(), strict=True):
                ids, scores = tree.search(query, own, k, -math.inf if floor is None else floor)
                found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
            out = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
        return pa.table(out, names=["query_id", "vec_id", "score"])

    def against(rows: DataFrame, asked: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, FOUND)

    every_block = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = against(every_block, queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long")))
    # with k vectors found, none below the least of them can be among the best
    floors = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = queries.join(floors.withColumnRenamed("query_id", "id"), "id", "left")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    found = home.unionByName(against(every_block, asked))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth of ``embeddings``, in steps of 1/64."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0"), 20)
