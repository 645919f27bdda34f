"""Small hand-built inputs with known answers, one per behaviour the jobs promise.

All names, texts and values below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeflow.plans import clicks, music, pageviews, records, shop, words

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def at(seconds=0.0, minutes=0.0, hours=0.0):
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes, hours=hours)


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


def rows(df, *cols):
    got = [tuple(_utc(r[c]) for c in cols) for r in df.collect()]
    return sorted(got, key=lambda t: tuple((0, 0) if x is None else (1, x) for x in t))


def test_clicks_per_region_uses_region_at_click_time(spark, tables):
    # One user clicks in the north, moves south and clicks again; the other stays.
    profiles = [(1, at(10), "u-move", "north", None, False), (2, at(10), "u-stay", "north", None, False),
                (3, at(50), "u-move", "south", None, False)]
    click_rows = [(10, at(20), "u-move", 3), (11, at(50), "u-move", 500), (12, at(60), "u-stay", 20), (13, at(49), "u-move", 1)]
    folder = tables(user_profiles=profiles, user_clicks=click_rows)
    got = rows(clicks.clicks_per_region(spark, folder), "region", "clicks")
    assert got == [("north", 24), ("south", 500)]


def test_asof_sees_tombstone_and_misses(spark, tables):
    profiles = [(1, at(0), "ann", "asia", None, False), (2, at(10), "ann", None, None, True),
                (3, at(20), "ann", "europe", None, False), (4, at(5), "bo", "africa", None, False)]
    click_rows = [(10, at(1), "ann", 1), (11, at(15), "ann", 2), (12, at(20), "ann", 4),
                  (13, at(1), "bo", 8), (14, at(1), "cy", 16), (14, at(1), "cy", 16)]
    folder = tables(user_profiles=profiles, user_clicks=click_rows)
    got = rows(clicks.clicks_per_region(spark, folder), "region", "clicks")
    # ann@15 sees the tombstone, bo@1 precedes his profile, cy never has one (counted twice).
    assert got == [("UNKNOWN", 2 + 8 + 32), ("asia", 1), ("europe", 4)]
    inner = rows(clicks.clicks_with_region_asof(spark, folder), "offset", "region")
    assert inner == [(10, "asia"), (12, "europe")]


def test_users_per_region_retracts_moves(spark, tables):
    profiles = [(1, at(1), "alice", "asia", None, False), (2, at(2), "bob", "europe", None, False),
                (3, at(3), "alice", "europe", None, False), (4, at(4), "bob", "asia", None, False)]
    folder = tables(user_profiles=profiles)
    assert rows(clicks.users_per_region(spark, folder), "region", "users") == [("asia", 1), ("europe", 1)]
    changes = rows(clicks.users_per_region_changes(spark, folder), "offset", "region", "users")
    assert changes == [(1, "asia", 1), (2, "europe", 1), (3, "asia", 0), (3, "europe", 2),
                       (4, "asia", 1), (4, "europe", 1)]


def test_running_sum_of_odd_numbers(spark, tables):
    raw = [(i, at(i), "numbers", None, i.to_bytes(8, "big", signed=True)) for i in range(1, 11)]
    raw.append((50, at(50), "numbers", None, b"corrupt"))
    raw.append((51, at(51), "numbers", None, (-3).to_bytes(8, "big", signed=True)))
    folder = tables(raw_records=raw)
    got = rows(records.sum_odd_running(spark, folder), "offset", "total")
    assert [t for _, t in got] == [1, 4, 9, 16, 25, 22]
    assert rows(records.sum_odd_numbers(spark, folder), "total", "numbers") == [(22, 6)]
    doubled = rows(records.decode_number_records(spark, folder), "offset", "value")
    assert (51, -6) in doubled and len(doubled) == 11
    assert rows(records.number_rejects(spark, folder), "offset") == [(50,)]


def test_word_count_unicode(spark, tables):
    lines = [(1, at(1), "Otter, heron"), (2, at(2), "An OTTER swims"),
             (3, at(3), "otter!"), (4, at(4), "Выдра и рыба"),
             (5, at(5), None), (6, at(6), "  ...  "), (7, at(7), "ΟΔΟΣ über_alles 42")]
    folder = tables(text_lines=lines)
    counts = dict(rows(words.word_count(spark, folder), "word", "count"))
    assert counts["otter"] == 3 and counts["heron"] == 1 and counts["выдра"] == 1
    assert counts["οδος"] == 1 and counts["über_alles"] == 1 and counts["42"] == 1
    assert sum(counts.values()) == 2 + 3 + 1 + 3 + 3
    changes = rows(words.word_count_changelog(spark, folder), "offset", "position", "word", "count")
    assert [c for o, p, w, c in changes if w == "otter"] == [1, 2, 3]


def test_anonymize_masks_last_octet(spark, tables):
    lines = [(1, at(1), "from 203.0.113.7;"), (2, at(2), "198.51.100.20 up"),
             (3, at(3), "700.8.9.10 or 203.0.113.2468"), (4, at(4), None)]
    folder = tables(text_lines=lines)
    got = dict(rows(words.anonymize_text(spark, folder), "offset", "line"))
    assert got == {1: "FROM 203.0.113.XXX;", 2: "198.51.100.XXX UP", 3: "700.8.9.XXX OR 203.0.113.XXX8", 4: None}


def test_first_word_counts(spark, tables):
    lines = [(1, at(1), "north gate open"), (2, at(2), "south gate"), (3, at(3), "north"),
             (4, at(4), " gate"), (5, at(5), "North gate")]
    folder = tables(text_lines=lines)
    got = rows(words.reprocess_first_word_count(spark, folder), "first_word", "lines")
    assert got == [("", 1), ("North", 1), ("north", 2), ("south", 1)]


def test_dedup_extends_suppression(spark, tables):
    views = [(i, at(minutes=m), "A", "u", "/p", "eng", None) for i, m in enumerate([0, 4, 8, 13, 19])]
    views += [(10, at(1), "B", "u", "/p", "eng", None), (11, at(2), "B", "u", "/p", "eng", None)]
    folder = tables(page_views=views)
    kept = rows(pageviews.dedup_page_views(spark, folder), "offset")
    assert kept == [(0,), (4,), (10,)]


def test_sessions_and_session_changes(spark, tables):
    gap = dt.timedelta(minutes=30)
    plays = [(0, T0, "u", 1, 60000), (1, T0 + gap + dt.timedelta(milliseconds=1), "u", 1, 60000),
             (2, T0 + dt.timedelta(minutes=15), "u", 1, 60000)]
    folder = tables(play_events=plays)
    sess = rows(music.play_sessions(spark, folder), "session_start", "session_end", "plays")
    assert sess == [(T0, T0 + gap + dt.timedelta(milliseconds=1), 3)]
    changes = music.play_session_changes(spark, folder).orderBy("offset", F.col("deleted").desc()).collect()
    assert [(r["offset"], r["plays"], r["deleted"]) for r in changes] == [
        (0, 1, False), (1, 1, False), (2, None, True), (2, None, True), (2, 3, False)]


def test_session_gap_is_inclusive(spark, tables):
    views = [(0, T0, "v0", "u", "/a", "eng", None), (1, at(minutes=30), "v1", "u", "/a", "eng", None),
             (2, at(minutes=60, seconds=0.000001), "v2", "u", "/a", "eng", None)]
    folder = tables(page_views=views)
    got = rows(pageviews.page_view_sessions(spark, folder), "session_start", "views")
    assert got == [(T0, 2), (at(minutes=60, seconds=0.000001), 1)]


def _order(offset, oid, cust, product, qty, price, ts, state="CREATED"):
    return (offset, ts, oid, cust, state, product, qty, price)


def test_inventory_reserves_only_on_pass(spark, tables):
    stock = [(0, at(-100), "JUMPERS", 5)]
    orders = [_order(1, "a", 1, "JUMPERS", 4, 1.0, at(1)), _order(2, "b", 1, "JUMPERS", 3, 1.0, at(2)),
              _order(3, "c", 1, "JUMPERS", 1, 1.0, at(3)), _order(3, "c", 1, "JUMPERS", 1, 1.0, at(3)),
              _order(4, "d", 1, "SOCKS", 1, 1.0, at(4))]
    folder = tables(stock_updates=stock, shop_orders=orders)
    got = rows(shop.inventory_check(spark, folder), "offset", "reserved_before", "result")
    assert got == [(1, 0, "PASS"), (2, 4, "FAIL"), (3, 4, "PASS")]
    res = rows(shop.inventory_reservations(spark, folder), "product", "reserved", "passed", "failed")
    assert res == [("JUMPERS", 5, 2, 1)]


def test_fraud_running_session_total(spark, tables):
    # Customer 8 reaches the limit exactly, by amounts that doubles cannot hold; customer 9 stays a cent below.
    data = [(8, 1, 1999.7), (9, 1, 1999.7), (8, 1, 0.1), (9, 1, 0.29), (8, 2, 0.1), (8, 1, 0.0)]
    orders = [_order(i, f"o{i}", c, "JUMPERS", q, float(p), at(minutes=i)) for i, (c, q, p) in enumerate(data)]
    folder = tables(shop_orders=orders)
    got = rows(shop.fraud_check(spark, folder), "offset", "result")
    assert [r for _, r in got] == ["PASS", "PASS", "PASS", "PASS", "FAIL", "FAIL"]


def test_order_workflow_combines_checks(spark, tables):
    stock = [(0, at(-100), "JUMPERS", 1)]
    orders = [_order(1, "ok", 7, "JUMPERS", 1, 10.0, at(1)), _order(2, "late", 7, "JUMPERS", 1, 10.0, at(2)),
              _order(3, "bad", 7, "JUMPERS", -1, 10.0, at(3)), _order(4, "ok", 7, "JUMPERS", 1, 10.0, at(9), "SHIPPED")]
    folder = tables(stock_updates=stock, shop_orders=orders)
    got = rows(shop.order_workflow(spark, folder), "order_id", "state")
    assert got == [("bad", "FAILED"), ("late", "FAILED"), ("ok", "VALIDATED")]
    assert rows(shop.order_status(spark, folder), "order_id", "state") == [
        ("bad", "CREATED"), ("late", "CREATED"), ("ok", "SHIPPED")]


def test_wait_join_waits_for_late_customer(spark, tables):
    def cust(offset, ts, cid, email, deleted=False):
        return (offset, ts, cid, "f", "l", None if deleted else email, None, None, deleted)

    customers = [cust(0, at(-1), 1, "one@x.example"), cust(1, at(3), 2, "two@x.example"),
                 cust(2, at(30), 3, "three@x.example"), cust(3, at(2), 4, "four@x.example")]
    orders = [_order(10, "a", 1, "P", 1, 1.0, at(0)), _order(11, "b", 2, "P", 1, 1.0, at(0)),
              _order(12, "c", 3, "P", 1, 1.0, at(0)), _order(13, "d", 4, "P", 1, 1.0, at(0)),
              _order(14, "e", 4, "P", 1, 1.0, at(1)), _order(15, "f", None, "P", 1, 1.0, at(0))]
    folder = tables(shop_customers=customers, shop_orders=orders)
    got = dict(rows(shop.orders_wait_for_customer(spark, folder), "order_id", "email"))
    # b waits 3 s for its customer; c would wait 30 s; d is flushed by the newer order e.
    assert got == {"a": "one@x.example", "b": "two@x.example", "c": None, "d": None,
                   "e": "four@x.example", "f": None}


def test_music_charts_rank_and_break_ties(spark, tables):
    songs = [(i, f"album{i}", f"artist{i}", f"song{i}", "Punk" if i <= 6 else ("Hip Hop" if i <= 11 else "Pop"))
             for i in range(1, 13)]
    plays, off = [], 0
    for start in (1, 7):
        for k, n in enumerate([6, 5, 4, 3, 2, 1]):
            for _ in range(n):
                plays.append((off, at(off), "u", start + k, 60000))
                off += 1
    plays.append((off, at(off), "u", 99, 60000))
    plays.append((off + 1, at(off + 1), "u", 6, 29999))
    folder = tables(songs=songs, play_events=plays)
    by_genre = rows(music.music_chart_by_genre(spark, folder), "genre", "rank", "song_id")
    assert [s for g, _, s in by_genre if g == "punk"] == [1, 2, 3, 4, 5]
    assert [s for g, _, s in by_genre if g == "hip hop"] == [7, 8, 9, 10, 11]
    overall = rows(music.music_chart_overall(spark, folder), "rank", "song_id")
    assert [s for _, s in overall] == [1, 7, 2, 8, 3]


def test_zoned_business_day_spans_clock_change(spark, tables):
    # Paris moves to summer time on 2019-03-31; the day starting 18:00 on 03-30 lasts 23 hours.
    t = lambda s: dt.datetime.fromisoformat(s)
    orders = [_order(1, "a", 1, "P", 1, 1.0, t("2019-03-30T16:30:00+00:00")),
              _order(2, "b", 1, "P", 2, 1.0, t("2019-03-30T17:30:00+00:00")),
              _order(3, "c", 1, "P", 7, 1.0, t("2019-03-31T15:59:00+00:00"))]
    folder = tables(shop_orders=orders)
    got = rows(shop.daily_order_value_zoned(spark, folder), "window_start", "window_end", "orders", "value")
    assert got == [(t("2019-03-29T17:00:00+00:00"), t("2019-03-30T17:00:00+00:00"), 1, 1.0),
                   (t("2019-03-30T17:00:00+00:00"), t("2019-03-31T16:00:00+00:00"), 2, 9.0)]


def test_late_rows_by_stream_time(spark, tables):
    mins = [(1, 16 * 60 + 29), (2, 16 * 60 + 30), (3, 18 * 60 + 1), (4, 16 * 60 + 31), (5, 18 * 60 + 31),
            (6, 16 * 60 + 35)]
    base = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    plays = [(o, base + dt.timedelta(minutes=m), "u", 1, 1000) for o, m in mins]
    folder = tables(play_events=plays)
    got = rows(music.hourly_plays_final(spark, folder), "window_start", "plays")
    # Stream time reaches 18:01 before the 16:31 and 16:35 plays arrive; the
    # 16:00 window closed at 17:30, so both are dropped.
    assert got == [(base + dt.timedelta(hours=16), 2), (base + dt.timedelta(hours=18), 2)]


def test_outer_interval_join_keeps_lonely_rows(spark, tables):
    views = [(1, at(0), "v1", "ann", "/car", "eng", None), (2, at(1), "v2", "ann", "/news", "eng", None),
             (3, at(100), "v3", "ann", "/gadget", "eng", None)]
    click_rows = [(10, at(3), "ann", 1), (10, at(3), "ann", 1), (11, at(50), "ann", 2)]
    folder = tables(page_views=views, user_clicks=click_rows)
    got = rows(pageviews.views_clicks_outer_join(spark, folder), "view_offset", "click_offset")
    assert got == [(None, 11), (1, 10), (1, 10), (2, 10), (2, 10), (3, None)]


def _steps(df, name):
    return str(df._jdf.queryExecution().optimizedPlan()).count(name)


def test_interval_join_lists_only_clicks_in_several_buckets(spark, tables):
    folder = tables(page_views=[(1, at(0), "v1", "ann", "/car", "eng", None)], user_clicks=[(10, at(3), "ann", 1)])
    plan = str(pageviews.views_clicks_interval_join(spark, folder)._jdf.queryExecution().optimizedPlan())
    copied = [part.split("Relation", 1)[1].split("]")[0] for part in plan.split("Generate ")[1:]]
    assert len(copied) == 1 and "clicks#" in copied[0]


def test_outer_interval_join_meets_each_side_once(spark, tables):
    folder = tables(page_views=[(1, at(0), "v1", "ann", "/car", "eng", None)], user_clicks=[(10, at(3), "ann", 1)])
    final = pageviews.views_clicks_outer_join(spark, folder)
    assert (_steps(final, "Join "), _steps(final, "Aggregate ")) == (2, 0)


def test_outer_interval_join_changes_meet_each_side_once(spark, tables):
    folder = tables(page_views=[(1, at(0), "v1", "ann", "/car", "eng", None)], user_clicks=[(10, at(3), "ann", 1)])
    changes = pageviews.views_clicks_outer_join_changes(spark, folder)
    assert (_steps(changes, "Join "), _steps(changes, "Aggregate ")) == (2, 0)


def test_favourite_colour_keeps_last_valid_vote(spark, tables):
    votes = [b"alice,red", b"bob,green", b"alice,pink", b"carol,", b"dave", b"Bob,BLUE", b"eve,blue,extra", b",red", b"\xff,red"]
    raw = [(i, at(i), "colour-votes", None, v) for i, v in enumerate(votes)]
    folder = tables(raw_records=raw)
    got = rows(records.favourite_colour(spark, folder), "colour", "users")
    assert got == [("blue", 2), ("red", 2)]
    assert rows(records.colour_vote_rejects(spark, folder), "offset") == [(3,), (4,), (8,)]


def test_bank_balance_amount_rules(spark, tables):
    # Made-up accounts and transactions, including malformed ones.
    values = [b'{"name":"a","amount":10,"time":"2026-03-01T00:00:00Z"}',
              b'{"name":"a","amount":-2.9,"time":"2026-03-01T00:00:05Z"}',
              b'{"name":"a","amount":"7","time":"2026-03-01T00:00:06Z"}',
              b'{"name":"a","amount":"seven","time":"2026-03-01T00:00:07Z"}',
              b'{"name":"a","amount":null,"time":"2026-03-01T00:00:08Z"}',
              b'{"name":"a","amount":5}',
              b'{"name":"a","amount":5,"time":"yesterday"}',
              b'{"name":"a","amo',
              b'{"name":"a","amount":9007199254740993,"time":"2026-03-01T00:00:01Z"}',
              b'{"name":"a","amount":1e30,"time":"2026-03-01T00:00:02Z"}',
              b'{"name":"a","amount":5,"time":"2026-13-45T00:00:00Z"}',
              b'\xff\xfe']
    raw = [(i, at(i), "bank-transactions", b"a", v) for i, v in enumerate(values)]
    folder = tables(raw_records=raw)
    got = records.bank_balance(spark, folder).collect()
    assert [(r["account"], r["count"], r["balance"]) for r in got] == [("a", 7, 15 + 9007199254740993)]
    assert _utc(got[0]["latest"]) == dt.datetime(2026, 3, 1, 0, 0, 8, tzinfo=dt.timezone.utc)
    assert rows(records.bank_rejects(spark, folder), "offset") == [(5,), (6,), (7,), (10,), (11,)]


def test_wiki_text_booleans(spark, tables):
    values = [b'{"user":"donna","is_new":true,"content":"x"}', b'{"user":"donna","is_new":" true "}',
              b'{"user":"becca","is_new":"yes"}', b'{"user":"becca","is_new":"false","content":null}',
              b'{"user":7,"is_new":"true"}', b'{"is_new":true}', b'{"user":"z"}', b"<html/>", b"\xc3("]
    raw = [(i, at(i), "wiki-feed", None, v) for i, v in enumerate(values)]
    folder = tables(raw_records=raw)
    got = rows(records.wiki_json_to_avro(spark, folder), "offset", "user", "is_new")
    assert got == [(0, "donna", True), (1, "donna", True), (2, "becca", False), (3, "becca", False), (4, "7", True)]
    assert rows(records.new_edits_per_user(spark, folder), "user", "edits") == [("7", 1), ("donna", 2)]


def test_stock_by_supplier_changes_retracts_old_level(spark, tables):
    stock = [(0, at(0), "A", 5), (1, at(1), "B", 7), (2, at(2), "A", 5), (3, at(3), "A", 2), (4, at(4), "C", 1)]
    products = [("A", "a", None, "north"), ("B", "b", None, "north"), ("C", "c", None, "south")]
    folder = tables(stock_updates=stock, products=products)
    got = rows(shop.stock_by_supplier_changes(spark, folder), "offset", "supplier_name", "stock")
    assert got == [(0, "north", 5), (1, "north", 12), (2, "north", 12), (3, "north", 9), (4, "south", 1)]
    assert rows(shop.stock_by_supplier(spark, folder), "supplier_name", "products", "stock") == [
        ("north", 2, 9), ("south", 1, 1)]


def test_stream_time_is_per_shard(spark, tables):
    shard = 1 << 40
    # Shard 1 runs two hours ahead; its rows must not make shard 0's rows late.
    views = [(0, at(minutes=0), "a", "u", "/p", "eng", None), (1, at(minutes=5), "b", "u", "/p", "eng", None),
             (shard, at(hours=3), "c", "u", "/p", "eng", None),
             (2, at(minutes=10), "d", "u", "/p", "eng", None),
             (shard + 1, at(minutes=1), "e", "u", "/p", "eng", None),
             (3, at(hours=2), "f", "u", "/p", "eng", None), (4, at(minutes=20), "g", "u", "/p", "eng", None)]
    folder = tables(page_views=views)
    got = rows(pageviews.late_page_views(spark, folder), "offset", "stream_ts")
    assert got == [(4, at(hours=2)), (shard + 1, at(hours=3))]
