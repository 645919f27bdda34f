"""Music plays: charts, listening sessions, sketches and late-play handling.

A play counts toward the charts when it lasted at least 30 seconds. Songs
come from the ``songs`` catalog; plays of songs missing from it drop out of
anything that needs song details.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.time import epoch_millis_text
from ..operators.asof import asof_join
from ..operators.fold import ordered_fold
from ..operators.lookup import keys_frame, lookup_join
from ..operators.rankings import top_k_by_day
from ..operators.running import hour_bucket, previous_value, running_aggregate
from ..operators.sessions import insert_event, sessions
from ..operators.sketch import SketchShape, build_sketch, estimate, heavy_hitters
from ..operators.windows import late_rows, tumbling_counts, with_stream_time
from ._io import table

CHART_MIN_MS = 30_000
CHART_SIZE = 5
SESSION_GAP_SECONDS = 30 * 60


def _chartable(spark, base_dir) -> DataFrame:
    plays = table(spark, base_dir, "play_events")
    return plays.where(F.col("duration_ms") >= CHART_MIN_MS)


def song_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chartable plays per catalog song: song_id, artist, album, name, genre, plays."""
    counts = _chartable(spark, base_dir).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    songs = table(spark, base_dir, "songs")
    return lookup_join(counts, songs, ["song_id"], how="inner")


def music_chart_by_genre(spark: SparkSession, base_dir: str, k: int = CHART_SIZE) -> DataFrame:
    """Top ``k`` songs per lower-cased genre by chartable plays (ties by song id)."""
    per_song = song_plays(spark, base_dir).withColumn("genre", F.lower("genre"))
    w = Window.partitionBy("genre").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = per_song.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "song_id", "artist", "album",
                         "name", "plays")


_SONG_PLAYS_SQL = """
SELECT s.song_id, s.artist, s.album, s.name, s.genre, count(*)::BIGINT AS plays
FROM play_events p JOIN songs s ON p.song_id = s.song_id
WHERE p.duration_ms >= 30000 GROUP BY ALL
"""

MUSIC_CHART_BY_GENRE_SQL = f"""
SELECT genre, rank::INTEGER AS rank, song_id, artist, album, name, plays FROM (
  SELECT lower(genre) AS genre, song_id, artist, album, name, plays,
         row_number() OVER (PARTITION BY lower(genre) ORDER BY plays DESC, song_id) AS rank
  FROM ({_SONG_PLAYS_SQL})) WHERE rank <= 5
"""


def music_chart_overall(spark: SparkSession, base_dir: str, k: int = CHART_SIZE) -> DataFrame:
    """Top ``k`` songs overall by chartable plays (ties by song id).

    ``orderBy().limit(k)`` plans as a top-k that keeps ``k`` rows per task;
    only those ``k`` rows are then numbered.
    """
    top = song_plays(spark, base_dir).orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    w = Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "song_id", "artist", "album",
                      "name", "plays")


MUSIC_CHART_OVERALL_SQL = f"""
SELECT rank::INTEGER AS rank, song_id, artist, album, name, plays FROM (
  SELECT *, row_number() OVER (ORDER BY plays DESC, song_id) AS rank FROM ({_SONG_PLAYS_SQL})) WHERE rank <= 5
"""

LOOKUP_SONGS = (1, 2, 3, 10, 10, 999_999)


def song_play_lookup(spark: SparkSession, base_dir: str, song_ids: Iterable[int] = LOOKUP_SONGS) -> DataFrame:
    """Catalog details and chartable plays of the listed songs (ids not in the catalog give no row)."""
    asked = keys_frame(spark, song_ids, "song_id", "long")
    songs = table(spark, base_dir, "songs").join(asked, on="song_id", how="left_semi")
    counts = (_chartable(spark, base_dir).join(asked, on="song_id", how="left_semi")
              .groupBy("song_id").agg(F.count(F.lit(1)).alias("plays")))
    joined = songs.join(counts, on="song_id", how="left")
    return joined.select("song_id", "artist", "album", "name", "genre",
                         F.coalesce(F.col("plays"), F.lit(0)).cast("long").alias("plays"))


SONG_PLAY_LOOKUP_SQL = """
SELECT s.song_id, s.artist, s.album, s.name, s.genre,
       (SELECT count(*) FROM play_events p WHERE p.song_id = s.song_id AND p.duration_ms >= 30000)::BIGINT AS plays
FROM songs s WHERE s.song_id IN (1, 2, 3, 10, 999999)
"""


def play_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Listening sessions per user (30-minute gap), labelled ``user@start->end`` in epoch millis."""
    plays = table(spark, base_dir, "play_events").select("user_name", "ts")
    sess = sessions(plays, ["user_name"], gap_seconds)
    label = F.concat(F.col("user_name"), F.lit("@"), epoch_millis_text("session_start"), F.lit("->"),
                     epoch_millis_text("session_end"))
    return sess.select("user_name", "session_start", "session_end", F.col("events").alias("plays"),
                       label.alias("label"))


def _sessions_sql(source: str, key: str, gap: str, count_name: str) -> str:
    return f"""
WITH r AS (SELECT {key}, ts, row_number() OVER () AS rid FROM {source}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY {key} ORDER BY ts, rid) AS pts FROM r),
n AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > INTERVAL {gap} THEN 1 ELSE 0 END)
                  OVER (PARTITION BY {key} ORDER BY ts, rid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT {key}, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS {count_name}
FROM n GROUP BY {key}, sid
"""


PLAY_SESSIONS_SQL = f"""
SELECT user_name, session_start, session_end, plays,
       user_name || '@' || (epoch_us(session_start) // 1000) || '->' || (epoch_us(session_end) // 1000) AS label
FROM ({_sessions_sql('play_events', 'user_name', '30 minute', 'plays')})
"""

FETCH_USER = "kiosk"


def user_sessions_fetch(spark: SparkSession, base_dir: str, user_name: str | None = None) -> DataFrame:
    """One user's current listening sessions (same rows as ``play_sessions``).

    The filter on the user is applied to the plays before sessions are
    built, so only that user's rows are read past the scan.
    """
    plays = table(spark, base_dir, "play_events").select("user_name", "ts")
    if user_name is None:
        # Default: the user with the most plays, found by a partial aggregate.
        top = plays.groupBy("user_name").count().orderBy(F.col("count").desc(), "user_name").limit(1)
        plays = plays.join(top.select("user_name"), on="user_name", how="left_semi")
    else:
        plays = plays.where(F.col("user_name") == F.lit(user_name))
    sess = sessions(plays, ["user_name"], SESSION_GAP_SECONDS)
    label = F.concat(F.col("user_name"), F.lit("@"), epoch_millis_text("session_start"), F.lit("->"),
                     epoch_millis_text("session_end"))
    return sess.select("user_name", "session_start", "session_end", F.col("events").alias("plays"),
                       label.alias("label"))


USER_SESSIONS_FETCH_SQL = f"""
SELECT * FROM ({PLAY_SESSIONS_SQL}) WHERE user_name = (
  SELECT user_name FROM play_events GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1)
"""


def hourly_plays_final(spark: SparkSession, base_dir: str, grace_seconds: int = 30 * 60) -> DataFrame:
    """Final plays per song and hour; plays arriving after window end + grace are dropped.

    Lateness is judged against stream time (the greatest ts seen so far in
    the play's shard, in arrival order), so each window's count is final.
    """
    plays = table(spark, base_dir, "play_events").select("offset", "ts", "song_id")
    marked = late_rows(plays, 3600, grace_seconds)
    kept = marked.where(~F.col("is_late")).select("song_id", "ts")
    return tumbling_counts(kept, ["song_id"], 3600, out="plays")


def _late_sql(source: str, grace: str = "30 minute") -> str:
    return f"""
WITH st AS (
  SELECT *, max(ts) OVER (PARTITION BY ("offset" >> 40) ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ts,
         to_timestamp((epoch_us(ts) // 3600000000) * 3600 + 3600) AS window_end
  FROM {source})
SELECT *, window_end + INTERVAL {grace} <= stream_ts AS is_late FROM st
"""


HOURLY_PLAYS_FINAL_SQL = f"""
SELECT song_id, window_end - INTERVAL 1 hour AS window_start, window_end, count(*)::BIGINT AS plays
FROM ({_late_sql('play_events')}) WHERE NOT is_late GROUP BY ALL
"""


def song_play_sketch(spark: SparkSession, base_dir: str, eps: float = 0.001, delta: float = 1e-10) -> DataFrame:
    """Count-Min estimate of plays per song over every play, with the exact item total."""
    plays = table(spark, base_dir, "play_events").select("song_id")
    shape = SketchShape(eps, delta)
    sketch = build_sketch(plays, "song_id", shape)
    total = plays.select(F.count(F.lit(1))).scalar()
    return estimate(plays, "song_id", sketch, shape).select("song_id", "estimate", total.alias("total"))


def heavy_hitter_songs(spark: SparkSession, base_dir: str, share: float = 0.01, eps: float = 0.001,
                       delta: float = 1e-10) -> DataFrame:
    """Songs whose Count-Min estimate is at least ``share`` of all plays."""
    est = song_play_sketch(spark, base_dir, eps, delta)
    return heavy_hitters(est, F.col("total"), share).select("song_id", "estimate")


def genre_plays_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chartable plays per listener region (as of the play) and lower-cased genre."""
    plays = _chartable(spark, base_dir).select("ts", "offset", "user_name", "song_id")
    genres = table(spark, base_dir, "songs").select("song_id", F.lower("genre").alias("genre"))
    plays = lookup_join(plays, genres, ["song_id"], how="inner")
    profiles = table(spark, base_dir, "user_profiles").select("user_name", "ts", "offset", "region", "deleted")
    enriched = asof_join(plays, profiles, ["user_name"], ["region"], how="left")
    return (enriched.groupBy(F.coalesce(F.col("region"), F.lit("UNKNOWN")).alias("region"), "genre")
            .agg(F.count(F.lit(1)).alias("plays")))


GENRE_PLAYS_BY_REGION_SQL = """
WITH p AS (SELECT pe.*, lower(s.genre) AS genre, row_number() OVER () AS rid
           FROM play_events pe JOIN songs s ON pe.song_id = s.song_id WHERE pe.duration_ms >= 30000),
m AS (SELECT p.rid, p.genre, u.region, u.deleted,
             row_number() OVER (PARTITION BY p.rid ORDER BY u.ts DESC NULLS LAST, u."offset" DESC NULLS LAST) AS rn
      FROM p LEFT JOIN user_profiles u ON u.user_name = p.user_name AND u.ts <= p.ts)
SELECT CASE WHEN deleted = false AND region IS NOT NULL THEN region ELSE 'UNKNOWN' END AS region, genre,
       count(*)::BIGINT AS plays
FROM m WHERE rn = 1 GROUP BY 1, 2
"""

SESSION_CHANGE_SCHEMA = StructType([
    StructField("offset", LongType()), StructField("user_name", StringType()),
    StructField("session_start", TimestampType()), StructField("session_end", TimestampType()),
    StructField("plays", LongType()), StructField("deleted", BooleanType())])


def _session_change_step(gap):
    def step(state, row):
        gone, (start, end, count) = insert_event(*state, row["ts"], gap)
        out = [{"offset": row["offset"], "user_name": row["user_name"], "session_start": s, "session_end": e,
                "plays": None, "deleted": True} for s, e in gone]
        out.append({"offset": row["offset"], "user_name": row["user_name"], "session_start": start,
                    "session_end": end, "plays": count, "deleted": False})
        return state, out
    return step


def play_session_changes(spark: SparkSession, base_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Session update stream in arrival order: each play emits its new or grown session.

    A play that lands within the gap of earlier sessions merges with them:
    each merged session is retracted (deleted=true) before the merged
    session is emitted. Arrival order decides what was known when, so this
    runs as an ordered fold per user (sessions of one user only are held).
    """
    import pandas as pd

    plays = table(spark, base_dir, "play_events").select("offset", "user_name", "ts")
    gap = pd.Timedelta(seconds=gap_seconds)
    return ordered_fold(plays, ["user_name"], ["offset"], lambda: ([], [], []),
                        _session_change_step(gap), SESSION_CHANGE_SCHEMA)


def load_song_catalog_from(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the song catalog from headerless comma-separated text with the fixed song schema.

    Returns ``(songs, rejects)``: lines that do not parse, or have no song id,
    go to the rejects with their raw text. Empty albums stay empty strings.
    """
    from ..sources.files import read_delimited
    from ..sources.schemas import SONGS

    songs, rejects = read_delimited(spark, path, SONGS, sep=",", required=("song_id",))
    return songs.select(*SONGS.fieldNames()), rejects


def next_songs(spark: SparkSession, base_dir: str, k: int = 5, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For each song, the ``k`` songs that listeners most often play right after it.

    Only chartable plays of catalog songs count. A play leads on to the
    user's next one when that starts within the gap and is another song.
    """
    songs = table(spark, base_dir, "songs").select("song_id", "artist", "name")
    plays = _chartable(spark, base_dir).join(songs, on="song_id", how="left_semi").select(
        "user_name", "ts", "offset", "song_id", F.struct("ts", "song_id").alias("play"))
    steps = previous_value(plays, ["user_name"], ["ts", "offset"], "play", "before").where(
        (F.col("before.song_id") != F.col("song_id"))
        & (F.col("ts") <= F.col("before.ts") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")))
    counts = (steps.groupBy(F.col("before.song_id").alias("song_id"), F.col("song_id").alias("next_song_id"))
              .agg(F.count(F.lit(1)).alias("transitions")))
    w = Window.partitionBy("song_id").orderBy(F.col("transitions").desc(), F.col("next_song_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return lookup_join(top, songs.withColumnRenamed("song_id", "next_song_id"), ["next_song_id"], how="inner").select(
        "song_id", F.col("rank").cast("int").alias("rank"), "next_song_id", "artist", "name", "transitions")


NEXT_SONGS_SQL = """
WITH p AS (SELECT user_name, ts, "offset", song_id FROM play_events
           WHERE duration_ms >= 30000 AND song_id IN (SELECT song_id FROM songs)),
n AS (SELECT song_id, ts, lead(song_id) OVER w AS next_song_id, lead(ts) OVER w AS next_ts
      FROM p WINDOW w AS (PARTITION BY user_name ORDER BY ts, "offset")),
c AS (SELECT song_id, next_song_id, count(*)::BIGINT AS transitions FROM n
      WHERE next_song_id <> song_id AND next_ts - ts <= INTERVAL 30 minute GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id)::INTEGER AS rank FROM c)
SELECT r.song_id, rank, next_song_id, artist, name, transitions FROM r JOIN songs s ON s.song_id = next_song_id WHERE rank <= 5
"""


def _enter(chart: dict, song: int, plays: int, k: int) -> tuple[bool, int | None]:
    """Put a song's new count into the chart: is it in now, and which song did it push out?"""
    chart[song] = plays
    if len(chart) <= k:
        return True, None
    last = min(chart, key=lambda s: (chart[s], -s))
    del chart[last]
    return last != song, last if last != song else None


def music_chart_changes(spark: SparkSession, base_dir: str, k: int = CHART_SIZE, block_seconds: int = 3600) -> DataFrame:
    """Update stream of each genre's top ``k`` songs as chartable plays arrive.

    A play whose song is in the chart afterwards emits that song's count; a
    song that it pushes out is retracted (``deleted`` true).

    A popular genre is split by time. Counts only grow, so a song can enter a
    chart only by being played, and of the songs played in a block only the
    ``k`` with the highest counts can be in the chart at its end. One pass
    over those few rows gives the chart at the start of every block, and the
    plays of each block are then followed on their own.
    """
    genres = table(spark, base_dir, "songs").select("song_id", F.lower("genre").alias("genre"))
    timed = with_stream_time(table(spark, base_dir, "play_events").select("offset", "ts", "song_id", "duration_ms"))
    plays = lookup_join(timed.where(F.col("duration_ms") >= CHART_MIN_MS), genres, ["song_id"], how="inner")
    return chart_changes(plays.select("offset", F.col("stream_ts").alias("ts"), "song_id", "genre"), None, k, block_seconds)


def chart_changes(plays: DataFrame, before: DataFrame | None, k: int = CHART_SIZE, block_seconds: int = 3600) -> DataFrame:
    """Changes of each genre's top ``k`` by ``plays`` (offset, ts, song_id, genre), in order of (ts, offset).

    ``before`` (song_id, genre, plays) holds the counts of earlier plays.
    """
    block = hour_bucket("ts", block_seconds)
    counted = running_aggregate(plays, ["song_id"], ["ts", "offset"], F.lit(1), "plays", agg="count", bucket=block, peers=False)
    if before is not None:
        counted = counted.join(before.select("song_id", F.col("plays").alias("earlier")), "song_id", "left")
        counted = counted.withColumn("plays", F.col("plays") + F.coalesce("earlier", F.lit(0))).drop("earlier")
    counted = counted.withColumn("block", block)

    best = Window.partitionBy("genre", "block").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    leaders = counted.groupBy("genre", "block", "song_id").agg(F.max("plays").alias("plays"))
    if before is not None:  # as a block before all others
        leaders = leaders.unionByName(before.select("genre", F.lit(-1 << 40).alias("block"), "song_id", "plays"))
    leaders = (leaders.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))

    def open_block(chart, row):
        out = []
        if row["rank"] == 1:
            out = [{"genre": row["genre"], "block": row["block"], "song_id": s, "plays": n} for s, n in chart.items()]
        _enter(chart, row["song_id"], row["plays"], k)
        return chart, out

    opening = ordered_fold(leaders, ["genre"], ["block", "rank"], dict, open_block,
                           "genre string, block long, song_id long, plays long")

    def follow(chart, row):
        song, plays = row["song_id"], row["plays"]
        if row["opening"]:
            chart[song] = plays
            return chart, []
        inside, gone = _enter(chart, song, plays, k)
        change = {"offset": row["offset"], "genre": row["genre"]}
        out = [change | {"song_id": song, "plays": plays, "deleted": False}] if inside else []
        if gone is not None:
            out.append(change | {"song_id": gone, "plays": None, "deleted": True})
        return chart, out

    # An opening row has no time, and nulls sort first.
    rows = counted.withColumn("opening", F.lit(False)).unionByName(
        opening.withColumn("opening", F.lit(True)), allowMissingColumns=True)
    rows = rows.select("genre", "block", F.unix_micros("ts").alias("at"),
                       F.coalesce("offset", F.lit(-1)).alias("offset"), "song_id", "plays", "opening")
    return ordered_fold(rows, ["genre", "block"], ["at", "offset"], dict, follow,
                        "offset long, genre string, song_id long, plays long, deleted boolean")


#: The day of all that is known before the rows at hand.
EARLIER = "1000-01-01"


def region_play_changes(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """How plays per region and song change by day, as signed ``n`` by (day, region, song_id).

    ``plays`` has user_name, song_id, day and n. ``versions`` has the region
    that a user_name has at the end of each day on which it was set. A play
    counts for its listener's region, and all of a listener's plays go along
    when the region changes. Rows dated ``EARLIER`` are known from before: they
    are moved, but not counted again.
    """
    start = F.to_date(F.lit(EARLIER))
    unset = versions.groupBy("user_name").agg(F.min("day").alias("day")).where(F.col("day") > start)
    versions = versions.unionByName(unset.select("user_name", start.alias("day"), F.lit("UNKNOWN").alias("region")))
    line = Window.partitionBy("user_name").orderBy("day")  # at most one row a day
    homes = versions.withColumn("was", F.lag("region").over(line)).where(F.col("was").isNull() | (F.col("was") != F.col("region")))
    homes = homes.select("user_name", F.col("day").alias("since"), F.lead("day").over(line).alias("until"), "region")
    rows = plays.join(homes, "user_name", "left").where(F.col("until").isNull() | (F.col("until") > F.col("day")))
    region, since = F.coalesce("region", F.lit("UNKNOWN")), F.greatest("since", "day")
    gone = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("n")))
    both = F.filter(F.array(F.struct(since.alias("day"), "n"), gone), lambda c: c["day"] > start)
    changes = rows.select(region.alias("region"), "song_id", F.inline(both))
    return changes.groupBy("day", "region", "song_id").agg(F.sum("n").alias("n")).where("n <> 0")


def daily_listening(plays: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plays per user, song and day, and each user's region at the end of each day that brings a profile."""
    day = F.to_date("ts").alias("day")
    heard = plays.groupBy("user_name", "song_id", day).agg(F.count(F.lit(1)).alias("n"))
    region = F.coalesce(F.when(~F.col("deleted"), F.col("region")), F.lit("UNKNOWN"))
    last = F.max_by(region, F.struct("ts", "offset")).alias("region")
    return heard, profiles.groupBy("user_name", day).agg(last)


def region_song_charts(spark: SparkSession, base_dir: str, k: int = CHART_SIZE) -> DataFrame:
    """The ``k`` most played songs of each region at the end of each day, by where their listeners live then."""
    songs = table(spark, base_dir, "songs").select("song_id", "artist", "name")
    plays = _chartable(spark, base_dir).join(songs, "song_id", "left_semi")
    heard, regions = daily_listening(plays, table(spark, base_dir, "user_profiles"))
    return ranked_by_region(region_play_changes(heard, regions), plays.agg(F.max(F.to_date("ts"))).scalar(), songs, k)


def ranked_by_region(changes: DataFrame, last_day: Column, songs: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    top = top_k_by_day(changes, "region", "song_id", last_day, k, out="plays")
    return lookup_join(top, songs.select("song_id", "artist", "name"), ["song_id"], how="inner").select(
        "day", "region", F.col("rank").cast("int").alias("rank"), "song_id", "artist", "name", "plays")


REGION_SONG_CHARTS_SQL = """
WITH p AS (SELECT user_name, song_id, ts FROM play_events WHERE duration_ms >= 30000 AND song_id IN (SELECT song_id FROM songs)),
d AS (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 day))::DATE AS day FROM p),
r AS (SELECT d.day, u.user_name, CASE WHEN u.deleted THEN NULL ELSE u.region END AS region
      FROM d JOIN user_profiles u ON u.ts < d.day + INTERVAL 1 day
      QUALIFY row_number() OVER (PARTITION BY d.day, u.user_name ORDER BY u.ts DESC, u."offset" DESC) = 1),
c AS (SELECT d.day, coalesce(r.region, 'UNKNOWN') AS region, p.song_id, count(*)::BIGINT AS plays
      FROM d JOIN p ON p.ts < d.day + INTERVAL 1 day LEFT JOIN r ON r.day = d.day AND r.user_name = p.user_name GROUP BY ALL)
SELECT day, region, rank::INTEGER AS rank, song_id, artist, name, plays
FROM (SELECT *, row_number() OVER (PARTITION BY day, region ORDER BY plays DESC, song_id) AS rank FROM c) JOIN songs USING (song_id)
WHERE rank <= 5
"""


def listener_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """By start day and days since: how many listeners started, and how many of them played again that day.

    A listener's days are gathered first, one at most for each day of the feed.
    """
    plays = table(spark, base_dir, "play_events")
    last = plays.agg(F.max(F.to_date("ts"))).scalar()
    listeners = plays.groupBy("user_name").agg(F.collect_set(F.to_date("ts")).alias("days")).withColumn("start_day", F.array_min("days"))
    starts = listeners.groupBy("start_day").agg(F.count(F.lit(1)).alias("listeners"))
    grid = starts.select("start_day", "listeners", F.explode(F.sequence(F.lit(0), F.datediff(last, "start_day"))).alias("day_number"))
    back = listeners.select("start_day", F.explode("days").alias("day")).groupBy("start_day", F.datediff("day", "start_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active"))
    active = F.coalesce("active", F.lit(0))
    return grid.join(back, ["start_day", "day_number"], "left").select("start_day", "day_number", "listeners", active.alias("active"), (active / F.col("listeners")).alias("share"))


LISTENER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, ts::DATE AS day FROM play_events),
s AS (SELECT user_name, min(day) AS start_day FROM d GROUP BY user_name),
n AS (SELECT start_day, count(*)::BIGINT AS listeners FROM s GROUP BY start_day),
g AS (SELECT start_day, listeners, unnest(range(0, 1 + (SELECT max(day) FROM d) - start_day))::INTEGER AS day_number FROM n),
a AS (SELECT start_day, day - start_day AS day_number, count(*)::BIGINT AS active FROM d JOIN s USING (user_name) GROUP BY ALL)
SELECT start_day, g.day_number, listeners, coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / listeners AS share
FROM g LEFT JOIN a USING (start_day, day_number)
"""
