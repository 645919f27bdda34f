"""Erasing users leaves nothing that names them and every other row as it was."""

import tempfile
from collections import Counter

from changeflow.plans import audit
from changeflow.sources.tables import read_table


def test_erasing_users(spark, data_root):
    base, out = f"{data_root}/odd", tempfile.mkdtemp(prefix="changeflow-erased-")
    audit.write_without_forgotten(spark, base, out)
    removed = Counter()
    for r in audit.forget_users(spark, base).collect():
        removed[r.feed if r.feed not in ("colour-votes", "wiki-feed") else "raw_records"] += r.removed
    assert removed["user_profiles"] and removed["raw_records"]
    assert audit.forget_users(spark, out).count() == 0
    for name in ("user_profiles", "page_views", "user_clicks", "play_events", "raw_records"):
        before, after = read_table(spark, base, name), read_table(spark, out, name)
        assert before.count() - after.count() == removed[name]
        assert after.exceptAll(before).count() == 0
