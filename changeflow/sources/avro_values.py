"""Avro records as the values of a feed, each read by the schema that wrote it.

A value starts with a zero byte and the four-byte id of its writer's schema, as
schema registries lay it down, and then has the record in Avro's binary form.
Spark's own ``from_avro`` is not part of every installation and takes one writer's
schema for a whole column. This module reads and writes flat records of
nullable texts, which covers changelogs of contact data and the like.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import shipping


def record_fields(schema: str) -> dict[str, str | None]:
    """The fields of an Avro record schema with their defaults; all must be texts that may be null."""
    fields = {}
    for f in json.loads(schema)["fields"]:
        if sorted(f["type"]) != ["null", "string"]:
            raise ValueError(f"field {f['name']} is not a text that may be null")
        fields[f["name"]] = (f["type"].index("string"), f.get("default"))
    return fields


def _length(n: int) -> bytes:
    n, out = n << 1, b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def encode(record: dict, schema_id: int, fields: dict) -> bytes:
    out = b"\0" + schema_id.to_bytes(4, "big")
    for name, (text_at, _) in fields.items():
        text = record[name]
        if text is None:
            out += _length(1 - text_at)
        else:
            text = text.encode()
            out += _length(text_at) + _length(len(text)) + text
    return out


def _number(value: bytes, at: int) -> tuple[int, int]:
    n = shift = 0
    while True:
        byte = value[at]
        n, at, shift = n | (byte & 127) << shift, at + 1, shift + 7
        if byte < 128:
            return (n >> 1) ^ -(n & 1), at


def decode(value: bytes, writers: dict[int, dict]) -> dict | None:
    """The fields of a value as written, or None if it is broken."""
    fields = writers.get(int.from_bytes(value[1:5], "big")) if value[:1] == b"\0" and len(value) > 4 else None
    if fields is None:
        return None
    at, record = 5, {}
    try:
        for name, (text_at, _) in fields.items():
            branch, at = _number(value, at)
            size, at = _number(value, at) if branch == text_at else (-1, at)
            if branch not in (0, 1) or (branch == text_at and not 0 <= size <= len(value) - at):
                return None
            record[name] = value[at:at + size].decode() if size >= 0 else None
            at += max(size, 0)
    except (IndexError, UnicodeDecodeError):
        return None
    return record if at == len(value) else None


def _types(df: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])


def encode_values(df: DataFrame, schema_id: str, schemas: dict[int, str], out: str = "value") -> DataFrame:
    """Replace the record's columns by one binary value, in the schema that column ``schema_id`` names; a null there gives a null value."""
    shipping.ensure()
    writers = {k: record_fields(s) for k, s in schemas.items()}
    texts = list(dict.fromkeys(name for fields in writers.values() for name in fields))
    stay = [c for c in df.columns if c not in (*texts, schema_id)]

    def run(batches):
        for batch in batches:
            rows = batch.select([schema_id, *texts]).to_pylist()
            values = [None if r[schema_id] is None else encode(r, r[schema_id], writers[r[schema_id]]) for r in rows]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in stay), pa.array(values, pa.binary())], [*stay, out])

    return df.mapInArrow(run, _types(df.select(*stay), f"`{out}` binary"))


def decode_values(feed: DataFrame, schemas: dict[int, str], current: int, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Read binary values in the schema ``current``; returns (rows, rejects).

    Fields that the writer's schema lacks get the default of the current one,
    fields that only the writer has are left out. ``deleted`` marks null values.
    Broken values and values of an unknown schema go to the rejects, with all columns of the feed.
    """
    shipping.ensure()
    writers = {k: record_fields(s) for k, s in schemas.items()}
    wanted = {name: default for name, (_, default) in writers[current].items()}
    record = pa.struct([(n, pa.string()) for n in wanted])

    def run(batches):
        for batch in batches:
            found = [None if v is None else decode(v, writers) for v in batch[value].to_pylist()]
            found = [None if r is None else {n: r.get(n, default) for n, default in wanted.items()} for r in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, record)], [*batch.schema.names, "_record"])

    decoded = feed.mapInArrow(run, _types(feed, f"_record struct<{', '.join(f'`{n}`: string' for n in wanted)}>"))
    broken = F.col("_record").isNull() & F.col(value).isNotNull()
    rows = decoded.where(~broken).select(*(c for c in feed.columns if c != value), "_record.*", F.col(value).isNull().alias("deleted"))
    return rows, decoded.where(broken).drop("_record")
