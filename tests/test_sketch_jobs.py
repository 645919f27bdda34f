"""Sketch-based jobs against exact counts computed from the same tables."""

import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.plans import music, pageviews, words
from changeflow.operators.sketch import estimate
from changeflow.plans._io import table
from changeflow.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_running_word_estimates_within_bound(spark, base):
    est = words.running_word_estimates(spark, base)
    exact = words.word_count_changelog(spark, base)
    w = Window.orderBy("ts", "offset", "position")
    seen = (words.tokens(table(spark, base, "text_lines").select("offset", "ts", "line"))
            .withColumn("n", F.row_number().over(w)).select("offset", "position", "n"))
    rows = est.join(exact, ["offset", "position", "word"]).join(seen, ["offset", "position"]).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["count"] <= r["estimate"] <= r["count"] + math.ceil(0.001 * r["n"])


def test_song_sketch_and_heavy_hitters(spark, base):
    plays = table(spark, base, "play_events")
    n = plays.count()
    exact = {r["song_id"]: r["count"] for r in plays.groupBy("song_id").count().collect()}
    est = {r["song_id"]: (r["estimate"], r["total"]) for r in music.song_play_sketch(spark, base).collect()}
    assert set(est) == set(exact)
    for song, (e, total) in est.items():
        assert total == n
        assert exact[song] <= e <= exact[song] + math.ceil(0.001 * n)
    heavy = {r["song_id"] for r in music.heavy_hitter_songs(spark, base).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= heavy
    assert all(exact[s] >= 0.009 * n for s in heavy)


def test_stored_song_sketch_survives_a_restart(spark, data_root):
    base, work = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="changeflow-sketch-")
    plays = table(spark, base, "play_events")
    for part in ("offset % 3 = 0", "offset % 3 <> 0"):
        plays.where(part).write.mode("append").parquet(f"{work}/plays")
        jobs.song_sketch_stream(spark, f"{work}/plays", f"{work}/sketch", f"{work}/checkpoint").awaitTermination()
    found = estimate(plays, "song_id", jobs.song_sketch(spark, f"{work}/sketch")).collect()
    assert {tuple(r) for r in found} == {(r["song_id"], r["estimate"]) for r in music.song_play_sketch(spark, base).collect()}


def test_heavy_hitter_pages(spark, base):
    views = table(spark, base, "page_views")
    n = views.count()
    exact = {r["page"]: r["count"] for r in views.groupBy("page").count().collect()}
    got = {r["page"]: r["estimate"] for r in pageviews.heavy_hitter_pages(spark, base).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    for page, e in got.items():
        assert exact[page] >= 0.009 * n
        assert exact[page] <= e <= exact[page] + math.ceil(0.001 * n)


def test_play_session_changes_law(spark, base):
    changes = music.play_session_changes(spark, base)
    # A session row survives unless a later row of the same user retracts that same session.
    live = changes.where(~F.col("deleted")).alias("a")
    dead = changes.where(F.col("deleted")).alias("d")
    cond = ((F.col("a.user_name") == F.col("d.user_name")) & (F.col("a.session_start") == F.col("d.session_start"))
            & (F.col("a.session_end") == F.col("d.session_end")) & (F.col("d.offset") > F.col("a.offset")))
    survivors = live.join(dead, cond, "left_anti").select("user_name", "session_start", "session_end", "plays")
    want = music.play_sessions(spark, base).select("user_name", "session_start", "session_end", "plays")
    assert survivors.exceptAll(want).count() == 0 and want.exceptAll(survivors).count() == 0
