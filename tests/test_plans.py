"""Physical plans: pruning and pushdown reach the scan, no pairwise products, no Python in native jobs."""

import inspect
import os

import pytest

from changeflow.plans import clicks, music, pageviews, records, shop, words

MODULES = [clicks, words, music, shop, pageviews, records]
# Jobs whose per-key logic is sequential and runs as an ordered Python fold.
FOLDED = {"play_session_changes", "inventory_check", "inventory_reservations", "inventory_verdicts", "all_verdicts",
          "order_verdict", "order_workflow", "shop_order_trail", "sale_inventory_check", "music_chart_changes"}
NEEDS_FILES = {"page_view_archive", "industry_reach"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn).parameters
            params = list(sig)
            optional_rest = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if params[:2] == ["spark", "base_dir"] and optional_rest and name not in NEEDS_FILES:
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("fn", list(_jobs()))
def test_no_pairwise_products_and_python_only_in_folds(spark, data_root, fn):
    text = plan_text(fn(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    if fn.__name__ not in FOLDED:
        assert "PythonUDF" not in text and "MapInPandas" not in text and "BatchEvalPython" not in text


def test_projection_reaches_scan(spark, data_root):
    df = words.word_count(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<line:string>" in text


def test_offset_filter_is_pushed(spark, data_root):
    df = words.replay_from_offset(spark, os.path.join(data_root, "sf0.001"), shard=0, start_offset=10)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,10)" in text


def test_top_k_is_limited_before_shuffle(spark, data_root):
    text = plan_text(pageviews.top_articles(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in text


def _windows(text):
    return [line for line in text.splitlines() if "Window [" in line and "windowspecdefinition" in line]


def test_running_scan_windows_are_bucketed(spark, data_root):
    text = plan_text(clicks.running_clicks_per_user(spark, os.path.join(data_root, "sf0.001")))
    windows = _windows(text)
    assert windows
    # Every window over the click rows is partitioned by key and bucket; the only
    # key-wide window runs over the small per-bucket totals.
    assert all("_run_b" in w for w in windows)


def test_asof_join_never_windows_over_events(spark, data_root):
    text = plan_text(clicks.clicks_per_region(spark, os.path.join(data_root, "sf0.001")))
    for w in _windows(text):
        assert "_asof_b" in w or "_asof_at" in w, w
    assert "clicks" not in "".join(_windows(text))


def test_sessions_are_built_per_bucket(spark, data_root):
    text = plan_text(music.play_sessions(spark, os.path.join(data_root, "sf0.001")))
    merging = [line for line in text.splitlines() if "MergingSessions" in line]
    assert merging and all("_ses_b" in line for line in merging)
