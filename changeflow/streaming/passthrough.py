"""Copying a feed unchanged from one place to another, and watching it on the way."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def pass_through(spark: SparkSession, source_format: str, source_path: str | None, schema: StructType | None,
                 sink_format: str, sink_path: str | None, checkpoint: str,
                 source_options: Mapping[str, str] | None = None, sink_options: Mapping[str, str] | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Stream records from a source to a sink unchanged, exactly once with the file sink.

    Options such as transport-security settings are passed through to the
    source and the sink as given.
    """
    reader = spark.readStream.format(source_format).options(**(source_options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.load(source_path) if source_path else reader.load()
    writer = (rows.writeStream.format(sink_format).options(**(sink_options or {}))
              .option("checkpointLocation", checkpoint))
    if sink_path:
        writer = writer.option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def tap(df: DataFrame, name: str, null_columns: tuple[str, ...] = ()) -> tuple[DataFrame, Observation]:
    """Attach running metrics to a DataFrame without a second pass.

    Returns the observed DataFrame and an ``Observation`` whose ``get`` holds
    the row count and null counts of ``null_columns`` once an action ran.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in null_columns]
    return df.observe(obs, *metrics), obs
