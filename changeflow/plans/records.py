"""Jobs over raw key/value record topics: numbers, colour votes, bank transactions, wiki edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import latest_per_key
from ..operators.running import running_aggregate
from ..sources import records as rec
from ._io import table


def _records(spark, base_dir) -> DataFrame:
    return table(spark, base_dir, "raw_records")


def decode_number_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded numbers doubled; undecodable records go to ``number_rejects``."""
    good, _ = rec.decode_numbers(_records(spark, base_dir))
    return good.select("offset", (F.col("n") * 2).alias("value"))


def number_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number records that are not exactly 8 bytes, with their offset."""
    return rec.decode_numbers(_records(spark, base_dir))[1]


DECODE_NUMBER_RECORDS_SQL = """
SELECT "offset", 2 * (CASE WHEN get_bit(value::BIT, 0) = 1
                           THEN (('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616)
                           ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END)::BIGINT AS value
FROM raw_records WHERE topic = 'numbers' AND octet_length(value) = 8
"""


def _odd(spark, base_dir) -> DataFrame:
    good, _ = rec.decode_numbers(_records(spark, base_dir))
    return good.where(F.col("n") % 2 != 0)


def sum_odd_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global sum and count of the odd numbers (negative odd numbers included)."""
    return _odd(spark, base_dir).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
                                     F.count(F.lit(1)).alias("numbers"))


_NUMBERS_SQL = """
WITH nums AS (SELECT "offset", ts, (CASE WHEN get_bit(value::BIT, 0) = 1
                           THEN (('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616)
                           ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END)::BIGINT AS n
              FROM raw_records WHERE topic = 'numbers' AND octet_length(value) = 8)
"""

SUM_ODD_NUMBERS_SQL = _NUMBERS_SQL + """
SELECT coalesce(sum(n), 0)::BIGINT AS total, count(*)::BIGINT AS numbers FROM nums WHERE n % 2 <> 0
"""


def sum_odd_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running global sum of odd numbers in (ts, offset) order, one row per odd number.

    A global running sum has no key to spread over tasks; the two-level
    scan spreads it over hourly buckets instead.
    """
    run = running_aggregate(_odd(spark, base_dir), [], ["ts", "offset"], "n", "total", agg="sum", peers=False)
    return run.select("offset", F.col("total").cast("long").alias("total"))


SUM_ODD_RUNNING_SQL = _NUMBERS_SQL + """
SELECT "offset", sum(n) OVER (ORDER BY ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM nums WHERE n % 2 <> 0
"""


def favourite_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per favourite colour; each user's latest valid vote counts."""
    votes, _ = rec.decode_colour_votes(_records(spark, base_dir))
    valid = votes.where(F.col("colour").isin(*rec.VALID_COLOURS))
    choice = latest_per_key(valid, ["user"], deleted=None)
    return choice.groupBy("colour").agg(F.count(F.lit(1)).alias("users"))


def favourite_colour_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update stream of users per colour as valid votes arrive in (ts, offset) order.

    A vote that changes a user's colour emits the old colour's new count
    (0 when it empties) and then the new colour's; a vote for the colour the
    user already has emits nothing, and invalid votes change nothing.
    """
    from ..operators.changelog import regroup_count_changes

    votes, _ = rec.decode_colour_votes(_records(spark, base_dir))
    valid = votes.where(F.col("colour").isin(*rec.VALID_COLOURS)).withColumn("deleted", F.lit(False))
    changes = regroup_count_changes(valid, key="user", group="colour", out="users")
    return changes.select("offset", "colour", "users")


FAVOURITE_COLOUR_CHANGES_SQL = """
WITH v AS (SELECT "offset", ts, decode(value) AS t FROM raw_records WHERE topic = 'colour-votes'),
f AS (SELECT *, string_split(regexp_replace(t, ',+$', ''), ',') AS fs FROM v WHERE contains(t, ',')),
ok AS (SELECT "offset", ts, lower(fs[1]) AS u, lower(fs[2]) AS colour FROM f
       WHERE len(fs) >= 2 AND lower(fs[2]) IN ('green', 'blue', 'red')),
r AS (SELECT *, lag(colour) OVER (PARTITION BY u ORDER BY ts, "offset") AS pc FROM ok),
mv AS (SELECT * FROM r WHERE colour IS DISTINCT FROM pc),
s AS (SELECT "offset", ts, 0 AS side, pc AS colour, -1 AS d FROM mv WHERE pc IS NOT NULL
      UNION ALL SELECT "offset", ts, 1 AS side, colour, 1 AS d FROM mv)
SELECT "offset", colour, sum(d) OVER (PARTITION BY colour ORDER BY ts, "offset", side
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS users
FROM s
"""


def colour_vote_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.decode_colour_votes(_records(spark, base_dir))[1]


FAVOURITE_COLOUR_SQL = """
WITH v AS (SELECT "offset", ts, decode(value) AS t FROM raw_records WHERE topic = 'colour-votes'),
f AS (SELECT *, string_split(regexp_replace(t, ',+$', ''), ',') AS fs FROM v WHERE contains(t, ',')),
ok AS (SELECT "offset", ts, lower(fs[1]) AS u, lower(fs[2]) AS colour FROM f WHERE len(fs) >= 2),
c AS (SELECT u, colour FROM (
  SELECT *, row_number() OVER (PARTITION BY u ORDER BY ts DESC, "offset" DESC) AS rn
  FROM ok WHERE colour IN ('green', 'blue', 'red')) WHERE rn = 1)
SELECT colour, count(*)::BIGINT AS users FROM c GROUP BY colour
"""


def bank_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: transactions, 64-bit balance and latest transaction time."""
    good, _ = rec.decode_bank_transactions(_records(spark, base_dir))
    return good.groupBy("account").agg(F.count(F.lit(1)).alias("count"),
                                       F.sum("amount").cast("long").alias("balance"),
                                       F.max("time").alias("latest"))


def bank_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.decode_bank_transactions(_records(spark, base_dir))[1]


def wiki_json_to_avro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed wiki edits (offset, user, is_new, content) from the JSON feed; bad records are rejected."""
    good, _ = rec.decode_wiki_edits(_records(spark, base_dir))
    return good


def wiki_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rec.decode_wiki_edits(_records(spark, base_dir))[1]


def write_wiki_edits(spark: SparkSession, base_dir: str, out_path: str, rejects_path: str) -> str:
    """Write the typed wiki edits as Avro records with an explicit schema, rejects beside them.

    Returns the Avro record schema used, which readers pass back to
    ``sources.files.read_avro``.
    """
    from ..sources.files import avro_record_schema, write_avro
    from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

    edit = StructType([StructField("offset", LongType()), StructField("user", StringType()),
                       StructField("is_new", BooleanType()), StructField("content", StringType())])
    schema = avro_record_schema(edit, "WikiFeed", required=("offset", "user", "is_new"))
    good, bad = rec.decode_wiki_edits(_records(spark, base_dir))
    write_avro(good.select(*edit.fieldNames()), out_path, schema)
    bad.write.parquet(rejects_path)
    return schema


def new_edits_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """New-page edits per user in the converted wiki feed."""
    edits = wiki_json_to_avro(spark, base_dir)
    return edits.where(F.col("is_new")).groupBy("user").agg(F.count(F.lit(1)).alias("edits"))


BANK_BALANCE_SQL = r"""
WITH b AS (SELECT "offset", decode(key) AS account, decode(value) AS t FROM raw_records WHERE topic = 'bank-transactions'),
j AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS js FROM b),
ok AS (SELECT account, json_extract_string(js, '$.time') AS tm, json_type(js, '$.amount') AS atype,
              json_extract_string(js, '$.amount') AS av
       FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
        AND coalesce(regexp_matches(json_extract_string(js, '$.time'),
              '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$'), false))
SELECT account, count(*)::BIGINT AS count,
       sum(coalesce(CASE WHEN atype IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN av::BIGINT
                         WHEN atype = 'DOUBLE' THEN trunc(av::DOUBLE)::BIGINT
                         WHEN atype = 'VARCHAR' THEN TRY_CAST(av AS BIGINT) END, 0))::BIGINT AS balance,
       max(tm::TIMESTAMPTZ) AS latest
FROM ok GROUP BY account
"""

WIKI_JSON_TO_AVRO_SQL = r"""
WITH w AS (SELECT "offset", decode(value) AS t FROM raw_records WHERE topic = 'wiki-feed'),
j AS (SELECT "offset", CASE WHEN t IS NOT NULL AND json_valid(t) THEN t::JSON END AS js FROM w),
ok AS (SELECT * FROM j WHERE js IS NOT NULL AND json_type(js) = 'OBJECT'
        AND coalesce(json_type(js, '$.user'), 'NULL') <> 'NULL'
        AND coalesce(json_type(js, '$.is_new'), 'NULL') <> 'NULL')
SELECT "offset", json_extract_string(js, '$.user') AS "user",
       CASE WHEN json_type(js, '$.is_new') = 'BOOLEAN' THEN json_extract_string(js, '$.is_new') = 'true'
            WHEN json_type(js, '$.is_new') = 'VARCHAR' THEN regexp_matches(json_extract_string(js, '$.is_new'), '^[\x00-\x20]*true[\x00-\x20]*$')
            ELSE false END AS is_new,
       json_extract_string(js, '$.content') AS content
FROM ok
"""

NEW_EDITS_PER_USER_SQL = f"""
SELECT "user", count(*)::BIGINT AS edits FROM ({WIKI_JSON_TO_AVRO_SQL}) WHERE is_new GROUP BY "user"
"""
