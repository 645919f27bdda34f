"""Decoders for raw key/value records (``raw_records``), with quarantine.

Each decoder returns ``(accepted, rejected)``. Rejected rows keep their
``offset`` and raw value, so nothing undecodable stops a job or disappears.
JSON values are parsed into Spark's semi-structured variant type, which
keeps the JSON type of every field (number, text, boolean, null) and lets
the decoders apply typed rules without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import be_int64, utf8

# An ISO-8601 instant: date, 'T', time with optional fraction, then Z or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"

# Colours that count as a valid vote, as stored after lower-casing.
VALID_COLOURS = ("green", "blue", "red")


def topic(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("topic") == F.lit(name))


def _json_kind(v: Column) -> Column:
    """Upper-case variant type name of a JSON value (OBJECT, STRING, BIGINT, DECIMAL, BOOLEAN, ...)."""
    return F.upper(F.regexp_extract(F.schema_of_variant(v), r"^([A-Za-z]+)", 1))


def decode_numbers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """8-byte big-endian signed integers as ``(offset, ts, n)``; other values are rejected."""
    rows = topic(records, "numbers").select("offset", "ts", "value", be_int64("value").alias("n"))
    good = rows.where(F.col("n").isNotNull()).select("offset", "ts", "n")
    bad = rows.where(F.col("n").isNull()).select("offset", "value")
    return good, bad


def decode_colour_votes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user,colour`` votes as ``(offset, ts, user, colour)``, both lower-cased, no trimming.

    Trailing empty fields are dropped before counting fields; a value with
    no comma or with fewer than two fields left is rejected. Extra fields
    are ignored. Colour validity is left to the caller.
    """
    rows = topic(records, "colour-votes").select("offset", "ts", "value", utf8("value").alias("text"))
    fields = F.split(F.regexp_replace(F.col("text"), r",+\z", ""), ",", -1)
    ok = F.col("text").contains(",") & (F.size(fields) >= 2)
    parsed = rows.withColumn("_f", fields).withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = parsed.where("_ok").select("offset", "ts", F.lower(F.col("_f")[0]).alias("user"),
                                      F.lower(F.col("_f")[1]).alias("colour"))
    bad = parsed.where(~F.col("_ok")).select("offset", "value")
    return good, bad


def decode_bank_transactions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bank transactions as ``(offset, account, amount, time)``.

    The account is the record key. A key that is not UTF-8, a value that is
    not a JSON object, and one whose ``time`` is not an ISO-8601 instant that
    exists are rejected. ``amount`` counts
    as: an integer as is, a fractional number truncated toward zero, text
    holding an integer parsed, anything else (null, absent, other text, a
    number beyond 64 bits) 0.
    """
    rows = topic(records, "bank-transactions").select(
        "offset", "key", "value", F.try_parse_json(utf8("value")).alias("_j"))
    is_obj = F.coalesce(_json_kind(F.col("_j")) == "OBJECT", F.lit(False))
    time_text = F.try_variant_get(F.col("_j"), "$.time", "string")
    time = F.when(time_text.rlike(ISO_INSTANT), F.try_to_timestamp(time_text))
    key_ok = F.col("key").isNull() | utf8("key").isNotNull()
    amount_v = F.try_variant_get(F.col("_j"), "$.amount", "variant")
    kind = _json_kind(amount_v)
    amount = (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(amount_v, "$", "long"))
              .when(kind.isin("DECIMAL", "DOUBLE", "FLOAT"),
                    F.coalesce(F.try_variant_get(amount_v, "$", "decimal(38,10)").try_cast("long"),
                               F.try_variant_get(amount_v, "$", "double").try_cast("long")))
              .when(kind == "STRING", F.try_variant_get(amount_v, "$", "string").try_cast("long")))
    parsed = rows.withColumn("_ok", is_obj & time.isNotNull() & key_ok)
    good = parsed.where("_ok").select(
        "offset", utf8("key").alias("account"), F.coalesce(amount, F.lit(0)).cast("long").alias("amount"),
        time.alias("time"))
    bad = parsed.where(~F.col("_ok")).select("offset", "value")
    return good, bad


def decode_wiki_edits(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wiki edits as ``(offset, user, is_new, content)``.

    Rejected: values that are not a JSON object and objects whose ``user``
    or ``is_new`` is absent or null. ``is_new`` may be a JSON boolean or text;
    text counts as true only when it reads ``true`` after trimming.
    """
    rows = topic(records, "wiki-feed").select("offset", "value", F.try_parse_json(utf8("value")).alias("_j"))
    is_obj = F.coalesce(_json_kind(F.col("_j")) == "OBJECT", F.lit(False))
    user_v = F.try_variant_get(F.col("_j"), "$.user", "variant")
    new_v = F.try_variant_get(F.col("_j"), "$.is_new", "variant")
    present = (user_v.isNotNull() & ~F.is_variant_null(user_v) & new_v.isNotNull() & ~F.is_variant_null(new_v))
    is_new = (F.when(_json_kind(new_v) == "BOOLEAN", F.try_variant_get(new_v, "$", "boolean"))
              .when(_json_kind(new_v) == "STRING",
                    F.try_variant_get(new_v, "$", "string").rlike(r"\A[\x00-\x20]*true[\x00-\x20]*\z"))
              .otherwise(F.lit(False)))
    parsed = rows.withColumn("_ok", is_obj & F.coalesce(present, F.lit(False)))
    good = parsed.where("_ok").select(
        "offset", F.try_variant_get(user_v, "$", "string").alias("user"), is_new.alias("is_new"),
        F.try_variant_get(F.col("_j"), "$.content", "string").alias("content"))
    bad = parsed.where(~F.col("_ok")).select("offset", "value")
    return good, bad
