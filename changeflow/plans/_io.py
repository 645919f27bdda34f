"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def one_record_per_offset(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies: rows equal in ``offset`` are one record.

    A hash aggregate (``dropDuplicates`` on the offset) with map-side
    combine, so many copies of one record never meet in one task.
    """
    return df.dropDuplicates(["offset"])
