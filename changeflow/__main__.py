"""Command line: list the ready-made jobs or run one of them into Parquet.

    python -m changeflow list
    python -m changeflow run clicks_per_region /data/feeds /out/clicks_per_region [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect

from .plans import clicks, music, pageviews, records, shop, words

MODULES = (clicks, words, music, shop, pageviews, records)


def jobs() -> dict:
    """Every plan function that takes (spark, base_dir) and has defaults for the rest."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters
            names = list(params)
            if names[:2] == ["spark", "base_dir"] and all(
                    params[p].default is not inspect.Parameter.empty for p in names[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="changeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None, help="Spark master; omit to use the submitting environment's")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    from .session import DEFAULT_CONF, build_session

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"changeflow-{args.job}")
        for key, value in DEFAULT_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    registry[args.job](spark, args.data_dir).write.parquet(args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
