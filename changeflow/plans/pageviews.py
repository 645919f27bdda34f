"""Page views: article charts, de-duplication, sessions, joins with clicks, lateness, archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_millis_text
from ..operators.asof import asof_join
from ..operators.changelog import first_per_key, latest_per_key
from ..operators.intervals import interval_join, interval_outer_join
from ..operators.joins import interval_outer_join_changes, table_join_changes
from ..operators.running import previous_value
from ..operators.sessions import sessions
from ..operators.sketch import SketchShape, build_sketch, estimate, heavy_hitters
from ..operators.windows import late_rows, tumbling_counts
from ..session import scratch_path
from ..sources.files import avro_record_schema, read_avro, write_avro
from ..sources.schemas import PAGE_VIEWS
from ._io import one_record_per_offset, table

TOP_PAGES = 100


def top_articles(spark: SparkSession, base_dir: str, k: int = TOP_PAGES) -> DataFrame:
    """Top ``k`` article pages by views per industry and hour.

    Articles are views whose flags contain ``ARTICLE`` (case-sensitive).
    Ranking uses ``row_number() <= k``, which Spark plans with a per-task
    group limit before the shuffle, so no window holds more than ``k`` rows
    per task and group.
    """
    views = table(spark, base_dir, "page_views").select("ts", "industry", "page", "flags")
    articles = views.where(F.col("flags").contains("ARTICLE"))
    counts = tumbling_counts(articles, ["industry", "page"], 3600, out="views")
    w = Window.partitionBy("industry", "window_start").orderBy(F.col("views").desc(), F.col("page").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("industry", "window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                         "page", "views")


TOP_ARTICLES_SQL = """
SELECT industry, window_start, window_end, rank::INTEGER AS rank, page, views FROM (
  SELECT *, row_number() OVER (PARTITION BY industry, window_start ORDER BY views DESC, page) AS rank FROM (
    SELECT industry, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start,
           to_timestamp((epoch_us(ts) // 3600000000) * 3600 + 3600) AS window_end, page, count(*)::BIGINT AS views
    FROM page_views WHERE contains(flags, 'ARTICLE') GROUP BY ALL))
WHERE rank <= 100
"""


def top_articles_text(spark: SparkSession, base_dir: str, k: int = TOP_PAGES) -> DataFrame:
    """Per industry and hour, the top article pages as one text, each page followed by a newline."""
    return ranked_pages_text(top_articles(spark, base_dir, k))


TOP_ARTICLES_TEXT_SQL = f"""
SELECT industry, window_start, window_end, string_agg(page, chr(10) ORDER BY rank) || chr(10) AS pages
FROM ({TOP_ARTICLES_SQL}) GROUP BY ALL
"""


def ranked_pages_text(ranked: DataFrame) -> DataFrame:
    """The ranked pages of each industry and window as one text, each page followed by a newline.

    A group holds at most the chart size, so collecting it is bounded.
    """
    grouped = ranked.groupBy("industry", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", "page"))).alias("_r"))
    text = F.concat(F.array_join(F.transform("_r", lambda x: x["page"]), "\n"), F.lit("\n"))
    return grouped.select("industry", "window_start", "window_end", text.alias("pages"))


def dedup_page_views(spark: SparkSession, base_dir: str, duration_seconds: int = 600) -> DataFrame:
    """Drop repeated view events whose id was seen within half the period before them.

    A row is kept when it is the first of its ``view_id`` or comes more than
    ``duration / 2`` after the previous row of that id, kept or not, so every
    repeat extends the suppression. The previous row is found with a
    two-level scan, so one id delivered very many times is still split.
    """
    views = table(spark, base_dir, "page_views")
    with_prev = previous_value(views, ["view_id"], ["ts", "offset"], "ts", "_prev_ts")
    half = F.expr(f"INTERVAL {duration_seconds * 1_000_000 // 2} MICROSECONDS")
    keep = F.col("view_id").isNull() | F.col("_prev_ts").isNull() | (F.col("ts") > F.col("_prev_ts") + half)
    return with_prev.where(keep).select(*PAGE_VIEWS.fieldNames())


DEDUP_PAGE_VIEWS_SQL = """
SELECT "offset", ts, view_id, user_name, page, industry, flags FROM (
  SELECT *, lag(ts) OVER (PARTITION BY view_id ORDER BY ts, "offset") AS pts FROM page_views)
WHERE view_id IS NULL OR pts IS NULL OR ts > pts + INTERVAL 300 second
"""


def heavy_hitter_pages(spark: SparkSession, base_dir: str, share: float = 0.01, eps: float = 0.001,
                       delta: float = 1e-10) -> DataFrame:
    """Pages whose Count-Min estimate is at least ``share`` of all views."""
    views = table(spark, base_dir, "page_views").select("page")
    shape = SketchShape(eps, delta)
    sketch = build_sketch(views, "page", shape)
    total = views.select(F.count(F.lit(1))).scalar()
    est = estimate(views, "page", sketch, shape)
    return heavy_hitters(est, total, share).select("page", "estimate")


def _views_and_clicks(spark, base_dir):
    views = table(spark, base_dir, "page_views").select(
        "user_name", F.col("offset").alias("view_offset"), F.col("ts").alias("view_ts"), "page")
    clicks = table(spark, base_dir, "user_clicks").select(
        "user_name", F.col("offset").alias("click_offset"), F.col("ts").alias("click_ts"), "clicks")
    return views, clicks


def views_clicks_interval_join(spark: SparkSession, base_dir: str, within_seconds: int = 5) -> DataFrame:
    """Every view paired with each of the same user's clicks within five seconds either way."""
    views, clicks = _views_and_clicks(spark, base_dir)
    pairs = interval_join(views, clicks, ["user_name"], "view_ts", "click_ts", within_seconds)
    return pairs.select("user_name", "view_offset", "click_offset", "view_ts", "click_ts", "page", "clicks")


VIEWS_CLICKS_INTERVAL_JOIN_SQL = """
SELECT v.user_name, v."offset" AS view_offset, c."offset" AS click_offset, v.ts AS view_ts, c.ts AS click_ts,
       v.page, c.clicks
FROM page_views v JOIN user_clicks c ON v.user_name = c.user_name
 AND c.ts BETWEEN v.ts - INTERVAL 5 second AND v.ts + INTERVAL 5 second
"""


def views_clicks_outer_join(spark: SparkSession, base_dir: str, within_seconds: int = 5) -> DataFrame:
    """Full outer five-second join of views and clicks per user (final form)."""
    views, clicks = _views_and_clicks(spark, base_dir)
    out = interval_outer_join(views, clicks, ["user_name"], "view_ts", "click_ts", within_seconds)
    return out.select("user_name", "view_offset", "click_offset", "view_ts", "click_ts")


VIEWS_CLICKS_OUTER_JOIN_SQL = """
WITH p AS (
  SELECT v.user_name, v."offset" AS view_offset, c."offset" AS click_offset, v.ts AS view_ts, c.ts AS click_ts
  FROM page_views v JOIN user_clicks c ON v.user_name = c.user_name
   AND c.ts BETWEEN v.ts - INTERVAL 5 second AND v.ts + INTERVAL 5 second)
SELECT * FROM p
UNION ALL
SELECT user_name, "offset", NULL, ts, NULL FROM page_views v
 WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.view_offset = v."offset")
UNION ALL
SELECT user_name, NULL, "offset", NULL, ts FROM user_clicks c
 WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.click_offset = c."offset")
"""


def views_clicks_outer_join_changes(spark: SparkSession, base_dir: str, within_seconds: int = 5) -> DataFrame:
    """Changes form of the five-second outer join: unmatched views and clicks are emitted on arrival.

    Arrival is (ts, side, offset) with views first at equal times. A record
    with no partner among earlier arrivals is emitted at once as unmatched;
    each pair is emitted when its later record arrives.
    """
    views, clicks = _views_and_clicks(spark, base_dir)
    out = interval_outer_join_changes(views, clicks, ["user_name"], "view_ts", "click_ts", within_seconds)
    return out.select("user_name", "view_offset", "click_offset", "view_ts", "click_ts", "kind")


VIEWS_CLICKS_OUTER_JOIN_CHANGES_SQL = """
WITH p AS (
  SELECT v.user_name, v."offset" AS view_offset, c."offset" AS click_offset, v.ts AS view_ts, c.ts AS click_ts
  FROM page_views v JOIN user_clicks c ON v.user_name = c.user_name
   AND c.ts BETWEEN v.ts - INTERVAL 5 second AND v.ts + INTERVAL 5 second)
SELECT *, 'pair' AS kind FROM p
UNION ALL
SELECT user_name, "offset", NULL, ts, NULL, 'left_only' FROM page_views v
 WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.view_offset = v."offset" AND p.click_ts < p.view_ts)
UNION ALL
SELECT user_name, NULL, "offset", NULL, ts, 'right_only' FROM user_clicks c
 WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.click_offset = c."offset" AND p.view_ts <= p.click_ts)
"""


def profile_login_table_join_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update stream of the region / last-seen join: re-emitted on a change of either side.

    The last-seen table takes each page view as an update of its user's
    last-seen time. A change that ends a match (profile deleted) emits a
    tombstone. Label as in ``profile_login_table_join``.
    """
    profiles = table(spark, base_dir, "user_profiles").select("user_name", "ts", "offset", "deleted", "region")
    seen = (table(spark, base_dir, "page_views")
            .select("user_name", "ts", "offset", F.lit(False).alias("deleted"), F.col("ts").alias("last_seen")))
    changes = table_join_changes(profiles, seen, ["user_name"], ["region"], ["last_seen"])
    label = F.concat(F.col("region"), F.lit("/"), epoch_millis_text("last_seen"))
    return changes.select("user_name", "ts", "side", "offset", "region", "last_seen", label.alias("label"), "deleted")


PROFILE_LOGIN_TABLE_JOIN_CHANGES_SQL = """
WITH l AS (SELECT user_name, ts, "offset", deleted, region FROM user_profiles),
r AS (SELECT user_name, ts, "offset" FROM page_views),
fl AS (SELECT l.user_name, l.ts, 0 AS side, l."offset", l.region, l.deleted,
              (SELECT max(r.ts) FROM r WHERE r.user_name = l.user_name AND r.ts < l.ts) AS last_seen
       FROM l),
fr0 AS (SELECT r.user_name, r.ts, 1 AS side, r."offset", r.ts AS last_seen, x.region, x.deleted AS ldel,
               row_number() OVER (PARTITION BY r."offset" ORDER BY x.ts DESC NULLS LAST, x."offset" DESC NULLS LAST) AS rn
        FROM r LEFT JOIN l x ON x.user_name = r.user_name AND x.ts <= r.ts),
u AS (SELECT user_name, ts, side, "offset", region, last_seen, (NOT deleted AND last_seen IS NOT NULL) AS live FROM fl
      UNION ALL
      SELECT user_name, ts, side, "offset", region, last_seen, coalesce(NOT ldel, false) AS live FROM fr0 WHERE rn = 1),
p AS (SELECT *, lag(live) OVER (PARTITION BY user_name ORDER BY ts, side, "offset") AS pl FROM u)
SELECT user_name, ts, side, "offset", CASE WHEN live THEN region END AS region,
       CASE WHEN live THEN last_seen END AS last_seen,
       CASE WHEN live THEN region || '/' || (epoch_us(last_seen) // 1000) END AS label, NOT live AS deleted
FROM p WHERE live OR coalesce(pl, false)
"""


def profile_login_table_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current region joined with the last time each user was seen, labelled region/last-seen-millis."""
    profiles = table(spark, base_dir, "user_profiles")
    regions = latest_per_key(profiles, ["user_name"]).select("user_name", "region")
    seen = table(spark, base_dir, "page_views").groupBy("user_name").agg(F.max("ts").alias("last_seen"))
    joined = regions.join(seen, on="user_name", how="inner")
    label = F.concat(F.col("region"), F.lit("/"), epoch_millis_text("last_seen"))
    return joined.select("user_name", "region", "last_seen", label.alias("label"))


PROFILE_LOGIN_TABLE_JOIN_SQL = """
WITH r AS (SELECT user_name, region FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts DESC, "offset" DESC) AS rn FROM user_profiles)
  WHERE rn = 1 AND NOT deleted),
s AS (SELECT user_name, max(ts) AS last_seen FROM page_views GROUP BY user_name)
SELECT r.user_name, r.region, s.last_seen, r.region || '/' || (epoch_us(s.last_seen) // 1000) AS label
FROM r JOIN s ON r.user_name = s.user_name
"""


def page_view_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Browsing sessions per user with a 30-minute inactivity gap."""
    views = table(spark, base_dir, "page_views").select("user_name", "ts")
    return sessions(views, ["user_name"], gap_seconds).select(
        "user_name", "session_start", "session_end", F.col("events").alias("views"))


def late_page_views(spark: SparkSession, base_dir: str, grace_seconds: int = 1800) -> DataFrame:
    """Views that arrived after their hourly window closed (grace included), with the stream time then."""
    views = table(spark, base_dir, "page_views").select("offset", "ts", "user_name")
    marked = late_rows(views, 3600, grace_seconds)
    return marked.where(F.col("is_late")).select("offset", "ts", "user_name", "window_end", "stream_ts")


def page_view_archive_roundtrip(spark: SparkSession, views: DataFrame, path: str,
                                options: dict | None = None) -> DataFrame:
    """Archive page views as Avro records with an explicit schema and read them back.

    ``flags`` is a nullable union; the other columns are written as required
    fields when the data promises them. ``options`` (transport security and
    the like) are passed to the writer and reader unchanged.
    """
    schema = avro_record_schema(PAGE_VIEWS, "PageView")
    write_avro(views.select(*PAGE_VIEWS.fieldNames()), path, schema, options=options)
    return read_avro(spark, path, schema, options=options)


def page_view_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the page-view feed into an Avro archive under the shared checkpoint folder and read it back."""
    import uuid

    views = table(spark, base_dir, "page_views")
    path = scratch_path(spark, f"page-view-archive-{uuid.uuid4().hex}")
    return page_view_archive_roundtrip(spark, views, path)


PAGE_VIEW_ARCHIVE_SQL = 'SELECT "offset", ts, view_id, user_name, page, industry, flags FROM page_views'


def first_view_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's first page view by (ts, offset)."""
    views = table(spark, base_dir, "page_views").select("user_name", "offset", "ts", "page")
    return first_per_key(views, ["user_name"]).select("user_name", "offset", "ts", "page")


FIRST_VIEW_PER_USER_SQL = """
SELECT user_name, "offset", ts, page FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts, "offset") AS rn FROM page_views) WHERE rn = 1
"""

PAGE_VIEW_SESSIONS_SQL = """
WITH o AS (SELECT user_name, ts, lag(ts) OVER (PARTITION BY user_name ORDER BY ts, "offset") AS pts,
                  "offset" FROM page_views),
n AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > INTERVAL 30 minute THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_name ORDER BY ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS views
FROM n GROUP BY user_name, sid
"""

LATE_PAGE_VIEWS_SQL = """
SELECT "offset", ts, user_name, window_end, stream_ts FROM (
  SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600 + 3600) AS window_end,
         max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ts
  FROM page_views)
WHERE window_end + INTERVAL 30 minute <= stream_ts
"""


def site_visits(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits, built from page views and clicks together.

    A visit ends after more than ``gap_seconds`` without either. It carries
    its activity, its first and last page and the user's region at its start.
    Views sent again and copies of click records count once.
    """
    views = first_per_key(table(spark, base_dir, "page_views").select("view_id", "user_name", "ts", "offset", "page"),
                          ["view_id"])
    views = views.select("user_name", "ts", F.struct("ts", "offset", "page").alias("view"), F.lit(0).alias("clicks"))
    clicks = one_record_per_offset(table(spark, base_dir, "user_clicks")).select("user_name", "ts", "clicks")
    visits = sessions(views.unionByName(clicks, allowMissingColumns=True), ["user_name"], gap_seconds, aggs=[
        ("views", F.count("view"), "sum"), ("clicks", F.sum(F.coalesce("clicks", F.lit(0))), "sum"),
        ("entry", F.min("view"), "min"), ("exit", F.max("view"), "max")])
    placed = asof_join(visits, table(spark, base_dir, "user_profiles"), ["user_name"], ["region"],
                       ts="session_start", table_ts="ts")
    return placed.select("user_name", F.col("session_start").alias("visit_start"), F.col("session_end").alias("visit_end"),
                         "views", "clicks", F.col("entry.page").alias("entry_page"), F.col("exit.page").alias("exit_page"),
                         F.coalesce("region", F.lit("UNKNOWN")).alias("region"))


SITE_VISITS_SQL = """
WITH a AS (
  SELECT user_name, ts, "offset", page, 1 AS view, 0 AS clicks FROM page_views
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY ts, "offset") = 1
  UNION ALL
  SELECT user_name, ts, NULL, NULL, 0, coalesce(clicks, 0) FROM (SELECT DISTINCT * FROM user_clicks)),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_name ORDER BY ts) AS pts FROM a),
n AS (SELECT *, sum(CASE WHEN ts - pts <= INTERVAL 30 minute THEN 0 ELSE 1 END)
                  OVER (PARTITION BY user_name ORDER BY ts) AS visit FROM o),
s AS (SELECT user_name, min(ts) AS visit_start, max(ts) AS visit_end, sum(view)::BIGINT AS views,
             sum(clicks)::BIGINT AS clicks,
             first(page ORDER BY ts, "offset") FILTER (WHERE view = 1) AS entry_page,
             last(page ORDER BY ts, "offset") FILTER (WHERE view = 1) AS exit_page
      FROM n GROUP BY user_name, visit)
SELECT s.*, coalesce(CASE WHEN NOT p.deleted THEN p.region END, 'UNKNOWN') AS region
FROM s LEFT JOIN user_profiles p ON p.user_name = s.user_name AND p.ts <= s.visit_start
QUALIFY row_number() OVER (PARTITION BY s.user_name, s.visit_start
                           ORDER BY p.ts DESC NULLS LAST, p."offset" DESC NULLS LAST) = 1
"""

REACH_SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%


def daily_viewers(views: DataFrame) -> DataFrame:
    """Per industry and UTC day, the number of views and a mergeable sketch of who viewed."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")).alias("day")
    return views.groupBy("industry", day).agg(
        F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("user_name", F.lit(REACH_SKETCH_BITS)).alias("viewers"))


def reach(summaries: DataFrame) -> DataFrame:
    """Distinct viewers of each day and of all days so far, from stored daily summaries.

    A day may have several summaries, such as one for views that came late;
    they are merged. Only summaries are read, never events.
    """
    daily = summaries.groupBy("industry", "day").agg(
        F.sum("views").alias("views"), F.hll_union_agg("viewers").alias("viewers"))
    so_far = Window.partitionBy("industry").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("industry", "day", "views", F.hll_sketch_estimate("viewers").alias("viewers"),
                        F.hll_sketch_estimate(F.hll_union_agg("viewers").over(so_far)).alias("viewers_to_date"))


def industry_reach(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Estimated distinct viewers per industry, for each day and for all days so far.

    Adds the daily summaries of the views in ``base_dir`` to ``store``
    (default: a new folder in the shared scratch space) and answers from all
    that is stored there.
    """
    import uuid

    store = store or scratch_path(spark, f"daily-viewers-{uuid.uuid4().hex}")
    daily_viewers(table(spark, base_dir, "page_views")).write.mode("append").parquet(store)
    return reach(spark.read.parquet(store))
