"""Chart updates against a play-by-play recount, and estimated reach against exact counts."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from changeflow.operators.windows import with_stream_time
from changeflow.plans import music, pageviews
from changeflow.plans._io import table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _recount(plays, k):
    counts, out = defaultdict(lambda: defaultdict(int)), []
    for r in plays:
        songs = counts[r["genre"]]

        def chart():
            return set(sorted(songs, key=lambda s: (-songs[s], s))[:k])

        before = chart()
        songs[r["song_id"]] += 1
        after = chart()
        if r["song_id"] in after:
            out.append((r["offset"], r["genre"], r["song_id"], songs[r["song_id"]], False))
        out += [(r["offset"], r["genre"], s, None, True) for s in before - after]
    return out


def test_chart_changes_follow_every_play(spark, base):
    plays = with_stream_time(table(spark, base, "play_events")).where("duration_ms >= 30000")
    genres = table(spark, base, "songs").select("song_id", F.lower("genre").alias("genre"))
    want = _recount(plays.join(genres, "song_id").orderBy("stream_ts", "offset").collect(), 5)
    got = [tuple(r) for r in music.music_chart_changes(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_reach_is_close_and_survives_late_summaries(spark, base, tmp_path):
    views = table(spark, base, "page_views").select("industry", F.to_date("ts").alias("day"), "user_name").collect()
    rows = pageviews.industry_reach(spark, base).collect()
    assert {(r["industry"], r["day"]) for r in rows} == {(v["industry"], v["day"]) for v in views}
    for r in rows:
        day = [v["user_name"] for v in views if (v["industry"], v["day"]) == (r["industry"], r["day"])]
        so_far = {v["user_name"] for v in views if v["industry"] == r["industry"] and v["day"] <= r["day"]}
        assert r["views"] == len(day)
        assert abs(r["viewers"] - len(set(day))) <= max(1, 0.05 * len(set(day)))
        assert abs(r["viewers_to_date"] - len(so_far)) <= max(1, 0.05 * len(so_far))
    # Summaries of two halves of the feed, stored one after the other, give the same answer.
    feed = table(spark, base, "page_views")
    for part in (0, 1):
        half = feed.where(F.pmod(F.xxhash64("offset"), F.lit(2)) == part)
        pageviews.daily_viewers(half).write.mode("append").parquet(str(tmp_path / "store"))
    again = pageviews.reach(spark.read.parquet(str(tmp_path / "store"))).collect()
    assert {tuple(r)[:3] for r in again} == {tuple(r)[:3] for r in rows}
