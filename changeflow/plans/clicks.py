"""User clicks, page views and the user profile changelog.

The profile changelog (``user_profiles``) is a table keyed by user: the
last row by ``(ts, offset)`` wins and a tombstone removes the user. Clicks
and views are enriched with the region the user had *when the event
happened*, through an as-of join, never with today's profile.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..operators.changelog import latest_per_key, regroup_count_changes, table_filter_changelog
from ..operators.running import previous_value, running_aggregate
from ..operators.windows import hopping_counts, tumbling_counts, with_stream_time
from ._io import table

UNKNOWN = "UNKNOWN"


def _region_at_event(spark, base_dir, events: DataFrame, how: str = "left") -> DataFrame:
    profiles = table(spark, base_dir, "user_profiles").select("user_name", "ts", "offset", "region", "deleted")
    return asof_join(events, profiles, ["user_name"], ["region"], how=how)


def clicks_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total clicks per region the clicking user had at click time.

    Clicks whose user has no live profile at that moment count as UNKNOWN.
    Redelivered click rows count every time they appear.
    """
    clicks = table(spark, base_dir, "user_clicks").select("ts", "offset", "user_name", "clicks")
    enriched = _region_at_event(spark, base_dir, clicks)
    return (enriched.groupBy(F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region"))
            .agg(F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks")))


CLICKS_PER_REGION_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM user_clicks),
m AS (
  SELECT c.rid, c.clicks, p.region, p.deleted,
         row_number() OVER (PARTITION BY c.rid ORDER BY p.ts DESC NULLS LAST, p."offset" DESC NULLS LAST) AS rn
  FROM c LEFT JOIN user_profiles p ON p.user_name = c.user_name AND p.ts <= c.ts)
SELECT CASE WHEN deleted = false AND region IS NOT NULL THEN region ELSE 'UNKNOWN' END AS region,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM m WHERE rn = 1 GROUP BY 1
"""


def clicks_with_region_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with its user's region as of the click; clicks without a live profile drop."""
    clicks = table(spark, base_dir, "user_clicks").select("offset", "ts", "user_name", "clicks")
    return _region_at_event(spark, base_dir, clicks, how="inner").select(
        "offset", "ts", "user_name", "clicks", "region")


CLICKS_WITH_REGION_ASOF_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM user_clicks),
m AS (
  SELECT c.rid, c."offset", c.ts, c.user_name, c.clicks, p.region, p.deleted, p.ts AS pts,
         row_number() OVER (PARTITION BY c.rid ORDER BY p.ts DESC, p."offset" DESC) AS rn
  FROM c JOIN user_profiles p ON p.user_name = c.user_name AND p.ts <= c.ts)
SELECT "offset", ts, user_name, clicks, region FROM m WHERE rn = 1 AND NOT deleted
"""


def latest_user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per user: last row wins, a tombstone removes the user."""
    profiles = table(spark, base_dir, "user_profiles")
    return latest_per_key(profiles, ["user_name"]).select("user_name", "region", "experience", "ts", "offset")


LATEST_USER_PROFILES_SQL = """
SELECT user_name, region, experience, ts, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts DESC, "offset" DESC) AS rn
  FROM user_profiles) WHERE rn = 1 AND NOT deleted
"""


def users_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of users per region from the current profiles."""
    current = latest_user_profiles(spark, base_dir)
    return (current.where(F.col("region").isNotNull())
            .groupBy("region").agg(F.count(F.lit(1)).alias("users")))


USERS_PER_REGION_SQL = f"""
SELECT region, count(*)::BIGINT AS users FROM ({LATEST_USER_PROFILES_SQL}) WHERE region IS NOT NULL GROUP BY region
"""


def large_regions(spark: SparkSession, base_dir: str, min_users: int = 2) -> DataFrame:
    """Regions that currently have at least ``min_users`` users."""
    return users_per_region(spark, base_dir).where(F.col("users") >= min_users)


LARGE_REGIONS_SQL = f"SELECT * FROM ({USERS_PER_REGION_SQL}) WHERE users >= 2"


def users_per_region_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update stream of the users-per-region count as profiles change.

    A row that moves a user from region a to region b emits a's new count
    and then b's; a region that empties reports 0.
    """
    profiles = table(spark, base_dir, "user_profiles").select("ts", "offset", "user_name", "region", "deleted")
    changes = regroup_count_changes(profiles, key="user_name", group="region", out="users")
    return changes.select("offset", "region", "users")


USERS_PER_REGION_CHANGES_SQL = """
WITH r AS (
  SELECT "offset", ts, user_name, CASE WHEN deleted THEN NULL ELSE region END AS g,
         lag(CASE WHEN deleted THEN NULL ELSE region END) OVER (PARTITION BY user_name ORDER BY ts, "offset") AS pg
  FROM user_profiles),
mv AS (SELECT * FROM r WHERE g IS DISTINCT FROM pg),
s AS (
  SELECT "offset", ts, 0 AS side, pg AS region, -1 AS d FROM mv WHERE pg IS NOT NULL
  UNION ALL
  SELECT "offset", ts, 1 AS side, g AS region, 1 AS d FROM mv WHERE g IS NOT NULL)
SELECT "offset", region, sum(d) OVER (PARTITION BY region ORDER BY ts, "offset", side
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS users
FROM s
"""


def profile_changelog_filter(spark: SparkSession, base_dir: str,
                             regions: Iterable[str] = ("europe",)) -> DataFrame:
    """The profile changelog filtered to ``regions``; failing rows become tombstones."""
    profiles = table(spark, base_dir, "user_profiles").select("offset", "ts", "user_name", "region", "deleted")
    keep = F.col("region").isin(list(regions))
    return table_filter_changelog(profiles, keep, ["region"]).select("offset", "ts", "user_name", "region", "deleted")


PROFILE_CHANGELOG_FILTER_SQL = """
SELECT "offset", ts, user_name,
       CASE WHEN NOT deleted AND region IN ('europe') THEN region END AS region,
       NOT (NOT deleted AND coalesce(region IN ('europe'), false)) AS deleted
FROM user_profiles
"""


def max_clicks_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest single clicks value per user; users with only nulls are absent."""
    clicks = table(spark, base_dir, "user_clicks")
    return (clicks.where(F.col("clicks").isNotNull())
            .groupBy("user_name").agg(F.max("clicks").alias("max_clicks")))


MAX_CLICKS_PER_USER_SQL = """
SELECT user_name, max(clicks) AS max_clicks FROM user_clicks WHERE clicks IS NOT NULL GROUP BY user_name
"""


def running_clicks_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click record, the user's running total of clicks including it.

    Copies of a record are peers in the order, so each copy adds to the total
    and all of them report the same value; one row per record is kept.
    """
    clicks = table(spark, base_dir, "user_clicks").select("offset", "ts", "user_name", "clicks")
    run = running_aggregate(clicks, ["user_name"], ["ts", "offset"], F.coalesce(F.col("clicks"), F.lit(0)),
                            "total", agg="sum", one_per_peer_group=True)
    return run.select("offset", "user_name", F.col("total").cast("long").alias("total"))


RUNNING_CLICKS_PER_USER_SQL = """
SELECT DISTINCT "offset", user_name,
  sum(coalesce(clicks, 0)) OVER (PARTITION BY user_name ORDER BY ts, "offset"
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM user_clicks
"""


def click_anomalies(spark: SparkSession, base_dir: str, threshold: int = 3,
                    window_seconds: int = 60) -> DataFrame:
    """Users with at least ``threshold`` click records in a one-minute tumbling window."""
    clicks = table(spark, base_dir, "user_clicks").select("user_name", "ts")
    counts = tumbling_counts(clicks, ["user_name"], window_seconds, out="count")
    return counts.where(F.col("count") >= threshold)


CLICK_ANOMALIES_SQL = """
SELECT user_name, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(ts) // 60000000) * 60 + 60) AS window_end, count(*)::BIGINT AS count
FROM user_clicks GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""


def page_views_per_region(spark: SparkSession, base_dir: str, size_seconds: int = 300,
                          step_seconds: int = 60) -> DataFrame:
    """Page views per viewer region (as of the view) in 5-minute windows every minute."""
    views = table(spark, base_dir, "page_views").select("ts", "offset", "user_name")
    enriched = _region_at_event(spark, base_dir, views)
    enriched = enriched.select("ts", F.coalesce(F.col("region"), F.lit(UNKNOWN)).alias("region"))
    return hopping_counts(enriched, ["region"], size_seconds, step_seconds, out="views")


PAGE_VIEWS_PER_REGION_SQL = """
WITH v AS (SELECT *, row_number() OVER () AS rid FROM page_views),
m AS (
  SELECT v.rid, v.ts, p.region, p.deleted,
         row_number() OVER (PARTITION BY v.rid ORDER BY p.ts DESC NULLS LAST, p."offset" DESC NULLS LAST) AS rn
  FROM v LEFT JOIN user_profiles p ON p.user_name = v.user_name AND p.ts <= v.ts),
e AS (SELECT ts, CASE WHEN deleted = false AND region IS NOT NULL THEN region ELSE 'UNKNOWN' END AS region
      FROM m WHERE rn = 1),
w AS (SELECT region, to_timestamp((epoch_us(ts) // 60000000) * 60 - k * 60) AS window_start
      FROM e, range(0, 5) t(k))
SELECT region, window_start, window_start + INTERVAL 5 minute AS window_end, count(*)::BIGINT AS views
FROM w GROUP BY 1, 2
"""


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per period in which a user's profile stayed the same.

    A period opens at the row that brings new values and ends, exclusively,
    at the user's next row that changes or deletes them; ``valid_to`` is null
    while it is open. Both neighbours of a row are found with two-level
    scans, so a user with very many versions is split by time.
    """
    state = F.struct("deleted", F.when(~F.col("deleted"), F.struct("region", "experience")).alias("profile"))
    versions = (table(spark, base_dir, "user_profiles").withColumn("state", state)
                .groupBy("user_name", "ts").agg(F.max_by("state", "offset").alias("state")))
    changes = (previous_value(versions, ["user_name"], ["ts"], "state", "before")
               .where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
               .withColumn("back", -F.unix_micros("ts")))
    # The next change is the previous one when time runs backwards.
    periods = previous_value(changes, ["user_name"], ["back"], "ts", "valid_to",
                             bucket=F.floor(F.col("back") / 3_600_000_000))
    return periods.where(~F.col("state.deleted")).select(
        "user_name", "state.profile.region", "state.profile.experience", F.col("ts").alias("valid_from"), "valid_to")


PROFILE_HISTORY_SQL = """
WITH v AS (SELECT * FROM user_profiles
           QUALIFY row_number() OVER (PARTITION BY user_name, ts ORDER BY "offset" DESC) = 1),
n AS (SELECT *, lag(deleted) OVER w AS was_deleted, lag(region) OVER w AS old_region, lag(experience) OVER w AS old_experience
      FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts)),
c AS (SELECT * FROM n WHERE deleted IS DISTINCT FROM was_deleted OR (NOT deleted AND
        (region IS DISTINCT FROM old_region OR experience IS DISTINCT FROM old_experience))),
p AS (SELECT *, lead(ts) OVER (PARTITION BY user_name ORDER BY ts) AS valid_to FROM c)
SELECT user_name, region, experience, ts AS valid_from, valid_to FROM p WHERE NOT deleted
"""


def live_view_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page view with the viewer's profile as known when the view arrived.

    Both feeds are read by stream time, the greatest ``ts`` that had arrived
    in the row's shard. A late profile version therefore counts from its
    arrival, and a late view gets the profile known by then.
    """
    views = with_stream_time(table(spark, base_dir, "page_views").select("offset", "ts", "user_name", "page"))
    profiles = with_stream_time(table(spark, base_dir, "user_profiles"))
    known = asof_join(views, profiles, ["user_name"], ["region", "experience"], ts="stream_ts")
    return known.select("offset", "ts", "user_name", "page", "region", "experience")


LIVE_VIEW_REGIONS_SQL = """
WITH v AS (SELECT *, max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset") AS stream_ts FROM page_views),
p AS (SELECT *, max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset") AS stream_ts FROM user_profiles),
r AS (SELECT *, row_number() OVER () AS rid FROM v),
m AS (SELECT r."offset", r.ts, r.user_name, r.page, p.region, p.experience, p.deleted
      FROM r LEFT JOIN p ON p.user_name = r.user_name AND p.stream_ts <= r.stream_ts
      QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY p.stream_ts DESC NULLS LAST, p."offset" DESC NULLS LAST) = 1)
SELECT "offset", ts, user_name, page, CASE WHEN NOT deleted THEN region END AS region,
       CASE WHEN NOT deleted THEN experience END AS experience
FROM m
"""
