"""Word counts and other jobs over the free-text line feed (``text_lines``).

Words are the lower-cased runs of Unicode letters, combining marks,
decimal digits and underscores; everything else separates them. Every line
is processed whole, however long.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import first_field, mask_ipv4, words
from ..functions.time import epoch_millis_text
from ..operators.lookup import state_range
from ..operators.running import running_aggregate
from ..operators.sketch import SketchShape, running_estimates
from ..operators.windows import retained, tumbling_counts
from ..sources.tables import replay_from
from ._io import table

WINDOW_SECONDS = 60

# Token rule in DuckDB terms, used by the SQL statements below.
_TOKENS_SQL = r"""
WITH s AS (
  SELECT "offset", ts,
         list_filter(regexp_split_to_array(lower(line), '[^\p{L}\p{M}\p{Nd}_]+'), lambda x: x <> '') AS ws
  FROM text_lines WHERE line IS NOT NULL),
t0 AS (SELECT "offset", ts, p AS position, ws[p + 1] AS word FROM s, unnest(range(len(ws))) u(p)),
-- Unicode lower-casing turns a word-final capital sigma into the final form.
t AS (SELECT "offset", ts, position, regexp_replace(word, '(\p{L})σ$', '\1ς') AS word FROM t0)
"""


def tokens(lines: DataFrame, keep=("offset", "ts")) -> DataFrame:
    """One row per word occurrence: the kept columns, ``position`` and ``word``."""
    return lines.select(*keep, F.posexplode(words("line")).alias("position", "word"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count of every word in the line feed."""
    lines = table(spark, base_dir, "text_lines").select("line")
    return (lines.select(F.explode(words("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word"


def word_count_windowed(spark: SparkSession, base_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Word counts per one-minute tumbling window of event time."""
    lines = table(spark, base_dir, "text_lines").select("ts", "line")
    toks = lines.select("ts", F.explode(words("line")).alias("word"))
    return tumbling_counts(toks, ["word"], window_seconds, out="count")


WORD_COUNT_WINDOWED_SQL = _TOKENS_SQL + """
SELECT word, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(ts) // 60000000) * 60 + 60) AS window_end, count(*)::BIGINT AS count
FROM t GROUP BY 1, 2, 3
"""


def word_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of a word at each of its occurrences, in feed order.

    Occurrences are ordered by the line's (ts, offset) and the word's
    position in the line. The running count is a two-level scan, so a very
    common word is spread over its hourly buckets instead of one task.
    """
    lines = table(spark, base_dir, "text_lines").select("offset", "ts", "line")
    toks = tokens(lines)
    run = running_aggregate(toks, ["word"], ["ts", "offset", "position"], F.lit(1), "count",
                            agg="count", peers=False)
    return run.select("offset", F.col("position").cast("int").alias("position"), "word",
                      F.col("count").cast("long").alias("count"))


WORD_COUNT_CHANGELOG_SQL = _TOKENS_SQL + """
SELECT "offset", position::INTEGER AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY ts, "offset", position)::BIGINT AS count
FROM t
"""


def reprocess_first_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines counted by their first space-separated field (case and other spaces kept)."""
    lines = table(spark, base_dir, "text_lines").select("line").where(F.col("line").isNotNull())
    return (lines.groupBy(first_field("line", " ").alias("first_word"))
            .agg(F.count(F.lit(1)).alias("lines")))


REPROCESS_FIRST_WORD_COUNT_SQL = """
SELECT CASE WHEN strpos(line, ' ') = 0 THEN line ELSE substr(line, 1, strpos(line, ' ') - 1) END AS first_word,
       count(*)::BIGINT AS lines
FROM text_lines WHERE line IS NOT NULL GROUP BY 1
"""


def anonymize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-case each line and mask the last number of every IPv4-shaped address."""
    lines = table(spark, base_dir, "text_lines").select("offset", "line")
    return lines.select("offset", mask_ipv4(F.upper("line")).alias("line"))


# Full Unicode upper-casing maps the sharp s to "SS".
ANONYMIZE_TEXT_SQL = r"""
SELECT "offset", regexp_replace(upper(replace(line, 'ß', 'ss')), '([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)[0-9]{1,3}', '\1XXX', 'g') AS line
FROM text_lines
"""

LOOKUP_WORDS = ("qui", "STRASSE", "Zan", "kafka", "qui")


def word_count_lookup(spark: SparkSession, base_dir: str, query_words: Iterable[str] = LOOKUP_WORDS) -> DataFrame:
    """Current all-time count of the given words; unknown words come back with found=false.

    The query words form a small DataFrame joined to the count table, so a
    long list is as cheap as a short one.
    """
    counts = word_count(spark, base_dir)
    asked = (spark.createDataFrame([(w,) for w in query_words], "word string")
             .select(F.lower("word").alias("word")).distinct())
    joined = asked.join(counts, on="word", how="left")
    return joined.select("word", F.col("count").isNotNull().alias("found"), "count")


WORD_COUNT_LOOKUP_SQL = WORD_COUNT_SQL.replace(
    "SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word",
    """, c AS (SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word),
q AS (SELECT DISTINCT lower(w) AS word FROM (VALUES ('qui'), ('STRASSE'), ('Zan'), ('kafka'), ('qui')) v(w))
SELECT q.word, c.count IS NOT NULL AS found, c.count FROM q LEFT JOIN c ON q.word = c.word""")


def word_count_range(spark: SparkSession, base_dir: str, low: str = "a", high: str = "f") -> DataFrame:
    """Words of the word-count table between ``low`` and ``high`` inclusive, in code-point order."""
    return state_range(word_count(spark, base_dir), "word", low, high)


WORD_COUNT_RANGE_SQL = WORD_COUNT_SQL.replace(
    "GROUP BY word", "GROUP BY word HAVING word >= 'a' AND word <= 'f'")

FETCH_WORD = "qui"
FETCH_FROM = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)
FETCH_TO = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def word_window_fetch(spark: SparkSession, base_dir: str, word: str = FETCH_WORD,
                      start: dt.datetime = FETCH_FROM, end: dt.datetime = FETCH_TO) -> DataFrame:
    """One word's one-minute window counts with window starts in [start, end], labelled word@start-millis."""
    counts = word_count_windowed(spark, base_dir)
    w = F.lower(F.lit(word))
    hit = counts.where((F.col("word") == w) & F.col("window_start").between(F.lit(start), F.lit(end)))
    return hit.select(F.concat(F.col("word"), F.lit("@"), epoch_millis_text("window_start")).alias("label"),
                      "window_start", "count")


WORD_WINDOW_FETCH_SQL = """
SELECT word || '@' || CAST(epoch_us(window_start) // 1000 AS VARCHAR) AS label, window_start, count
FROM ({windowed}) WHERE word = lower('qui')
  AND window_start BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-04 12:00:00+00'
""".format(windowed=WORD_COUNT_WINDOWED_SQL)


def recent_word_windows(spark: SparkSession, base_dir: str, retention_seconds: int = 3600) -> DataFrame:
    """Windowed word counts still retained: windows ending within the retention of stream time.

    Stream time is the greatest ts of the feed, evaluated once as a scalar
    subquery and used as a filter bound.
    """
    counts = word_count_windowed(spark, base_dir)
    stream = table(spark, base_dir, "text_lines").select(F.max("ts")).scalar()
    return retained(counts, stream, retention_seconds)


RECENT_WORD_WINDOWS_SQL = """
SELECT w.* FROM ({windowed}) w, (SELECT max(ts) AS st FROM text_lines) s
WHERE w.window_end > s.st - INTERVAL 1 hour
""".format(windowed=WORD_COUNT_WINDOWED_SQL)


def replay_from_offset(spark: SparkSession, base_dir: str, shard: int | None = 0,
                       start_offset: int | None = 1000) -> DataFrame:
    """The line feed from a position onward (inclusive), or whole when no shard is given."""
    lines = table(spark, base_dir, "text_lines").select("offset", "ts", "line")
    return replay_from(lines, shard, start_offset).orderBy("offset")


REPLAY_FROM_OFFSET_SQL = """
SELECT "offset", ts, line FROM text_lines WHERE ("offset" >> 40) = 0 AND "offset" >= 1000 ORDER BY "offset"
"""


def running_word_estimates(spark: SparkSession, base_dir: str, eps: float = 0.001,
                           delta: float = 1e-10) -> DataFrame:
    """Per word occurrence, its Count-Min estimate of the word's occurrences so far."""
    lines = table(spark, base_dir, "text_lines").select("offset", "ts", "line")
    toks = tokens(lines)
    est = running_estimates(toks, "word", ["ts", "offset", "position"], SketchShape(eps, delta))
    return est.select("offset", F.col("position").cast("int").alias("position"), "word", "estimate")
