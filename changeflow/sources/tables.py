"""Reading the feeds and tables of a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).
Readers always pass the explicit schema, so column pruning and filter
pushdown reach the Parquet scan and types never depend on the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def replay_from(feed: DataFrame, shard: int | None = None, start_offset: int | None = None,
                shard_bits: int = 40) -> DataFrame:
    """Read a feed from a position onward, inclusive, or from its beginning.

    With no shard the whole feed is returned. Otherwise only the rows of
    that shard (``offset >> shard_bits``) at or after ``start_offset``; the
    offset filter is a plain range predicate, so it reaches the Parquet scan
    as a pushed filter and skips row groups by their statistics.
    """
    from pyspark.sql import functions as F

    if shard is None:
        return feed
    lo = (shard << shard_bits) if start_offset is None else max(start_offset, shard << shard_bits)
    hi = (shard + 1) << shard_bits
    return feed.where((F.col("offset") >= F.lit(lo)) & (F.col("offset") < F.lit(hi)))
