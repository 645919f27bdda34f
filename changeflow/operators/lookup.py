"""Lookups against dimension tables and queries on published result tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join a feed to a dimension.

    Spark picks the join from the bytes it measures: a dimension below its
    broadcast threshold is copied to every task, a greater one is shuffled.
    """
    return df.join(dim, on=on if not isinstance(on, (list, tuple)) else list(on), how=how)


def keys_frame(spark: SparkSession, values: Iterable, name: str, kind: str) -> DataFrame:
    """A one-column DataFrame of query keys, de-duplicated."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}").distinct()


def state_range(table: DataFrame, key: str, low, high) -> DataFrame:
    """Rows whose key lies in [low, high], both ends inclusive."""
    return table.where((F.col(key) >= F.lit(low)) & (F.col(key) <= F.lit(high)))
