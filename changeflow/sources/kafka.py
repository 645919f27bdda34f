"""Kafka topics as feeds: reader and writer options and the mapping to raw records.

Spark's Kafka source yields ``key, value, topic, partition, offset,
timestamp``. A feed row needs one arrival position that is unique across
partitions and rises with arrival inside a partition: ``(partition << 40) |
offset``, so the shard of a row (``offset >> 40``) is its partition.
Transport-security settings (``kafka.security.protocol``, ``kafka.ssl.*``,
``kafka.sasl.*``) are passed through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BITS = 40


def reader_options(servers: str, topics: Sequence[str], starting: str | Mapping = "earliest",
                   security: Mapping[str, str] | None = None, max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``spark.read/readStream.format("kafka")``.

    ``starting`` is ``"earliest"`` (from the beginning), ``"latest"``, or a
    mapping ``{topic: {partition: offset}}`` to start at given offsets,
    inclusive.
    """
    import json

    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics)}
    if isinstance(starting, Mapping):
        opts["startingOffsets"] = json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in starting.items()})
    else:
        opts["startingOffsets"] = starting
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(security or {})
    return opts


def writer_options(servers: str, topic: str | None = None, security: Mapping[str, str] | None = None) -> dict:
    """Options for ``write/writeStream.format("kafka")``; without a topic, rows carry a ``topic`` column."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    opts.update(security or {})
    return opts


def as_raw_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows as raw records: ``offset, ts, topic, key, value``."""
    position = F.shiftleft(F.col("partition").cast("long"), SHARD_BITS).bitwiseOR(F.col("offset"))
    return kafka_rows.select(position.alias("offset"), F.col("timestamp").alias("ts"), "topic", "key", "value")


def read_records(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    """Read topics as raw records (needs the Spark Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return as_raw_records(reader.format("kafka").options(**options).load())


def as_kafka_records(df: DataFrame, key: str | None, value_cols: Sequence[str], topic: str | None = None) -> DataFrame:
    """Rows as Kafka records: the key as UTF-8 text and the value as a JSON object of ``value_cols``."""
    cols = [F.to_json(F.struct(*value_cols)).alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    if topic:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols)
