"""File formats for feeds and tables: Avro record archives, headerless CSV, JSON.

Every reader takes an explicit schema. Readers of untrusted text split
their input into accepted rows and rejected rows (with the record position)
instead of failing or silently dropping.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, IntegerType, LongType, StringType,
                               StructType, TimestampType)

# The Avro data source, addressed by class so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    LongType: "long",
    IntegerType: "int",
    DoubleType: "double",
    BooleanType: "boolean",
    StringType: "string",
}


def _avro_type(kind: DataType):
    if isinstance(kind, TimestampType):
        return {"type": "long", "logicalType": "timestamp-micros"}
    for cls, name in _AVRO_TYPES.items():
        if isinstance(kind, cls):
            return name
    raise TypeError(f"no Avro mapping for {kind}")


def avro_record_schema(schema: StructType, name: str, namespace: str = "changeflow",
                       required: tuple[str, ...] = ()) -> str:
    """Avro record schema for a Spark schema; columns not in ``required`` are ``null`` unions."""
    fields = []
    for f in schema.fields:
        t = _avro_type(f.dataType)
        if f.name in required:
            fields.append({"name": f.name, "type": t})
        else:
            fields.append({"name": f.name, "type": ["null", t], "default": None})
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


def write_avro(df: DataFrame, path: str, record_schema: str, mode: str = "errorifexists",
               options: dict | None = None) -> None:
    """Write record files with an explicit Avro schema.

    ``options`` are passed through unchanged (for example transport-security
    settings of a remote file system).
    """
    writer = df.write.format(AVRO_FORMAT).option("avroSchema", record_schema).mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, record_schema: str, options: dict | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT).option("avroSchema", record_schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Read headerless delimited text with a fixed schema; returns (rows, rejects).

    A line whose fields do not parse into the schema, or that leaves a
    ``required`` column empty, is a reject. Rejects keep the raw line (null
    when the parser could not keep it) and the first column as far as it
    parsed, so a bad line neither stops the job nor vanishes. Text columns are
    never null: an empty field is an empty string, quoted or not. A quote
    inside a quoted field is doubled.
    """
    corrupt = "_corrupt_record"
    full = StructType(list(schema.fields)).add(corrupt, StringType())
    raw = (spark.read.schema(full).option("header", "false").option("sep", sep)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt)
           .option("emptyValue", "").option("escape", '"').option("enforceSchema", "true")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    ok = F.col(corrupt).isNull()
    for name in required:
        ok = ok & F.col(name).isNotNull()
    texts = {f.name: F.coalesce(F.col(f"`{f.name}`"), F.lit("")) for f in schema.fields if isinstance(f.dataType, StringType)}
    good = raw.where(ok).drop(corrupt).withColumns(texts)
    # The first column stays in the rejects' projection: Spark does not scan
    # raw text for the corrupt-record column alone.
    bad = raw.where(~ok).select(F.col(corrupt).alias("line"), F.col(schema.fields[0].name))
    return good, bad


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write headerless delimited text, quoting fields that hold the separator or a quote."""
    (df.write.mode(mode).option("header", "false").option("sep", sep).option("quoteAll", "false")
     .option("emptyValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_json_feed(spark: SparkSession, path: str, schema: StructType,
                   stream: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read newline-delimited JSON records with an explicit schema; returns (rows, rejects).

    Each line is read as text; lines that are not a JSON object go to the
    rejects as ``line``, the rest are parsed with ``from_json`` into the
    schema. Works the same on a stream.
    """
    lines = (spark.readStream if stream else spark.read).text(path)
    checked = lines.withColumn("_v", F.try_parse_json(F.col("value")))
    is_obj = F.coalesce(F.upper(F.schema_of_variant(F.col("_v"))).startswith("OBJECT"), F.lit(False))
    good = checked.where(is_obj).select(F.from_json(F.col("value"), schema).alias("_r")).select("_r.*")
    bad = checked.where(~is_obj).select(F.col("value").alias("line"))
    return good, bad


def write_json_feed(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as newline-delimited JSON records."""
    df.write.mode(mode).json(path)
