"""Command line: run a layer job or print a report over a data set folder.

    python -m hydrolake ingest --source FILES --bronze DIR --ledger DIR
    python -m hydrolake archive --source FILES --root DATA --out DIR
    python -m hydrolake silver --root DATA [--out DIR]
    python -m hydrolake gold --root DATA [--radius 5.0] [--out DIR] [--silver SILVER_DIR]
    python -m hydrolake show NAME --root DATA [--rows 20]

NAME is a function of (spark, root) in hydrolake.plans.{bronze,silver,gold,reports,analytics,eda,surveys,history}
or hydrolake.streaming.{observations,landing}, e.g. `show monthly_counts`.
"""

from __future__ import annotations

import argparse
import importlib

from hydrolake.session import build_session

MODULES = ["hydrolake.plans.bronze", "hydrolake.plans.silver", "hydrolake.plans.gold",
           "hydrolake.plans.reports", "hydrolake.plans.analytics", "hydrolake.plans.eda",
           "hydrolake.plans.surveys", "hydrolake.plans.history",
           "hydrolake.streaming.observations", "hydrolake.streaming.landing", "hydrolake.sources.tables"]


def find(name: str):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job or report named {name!r}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="hydrolake")
    sub = p.add_subparsers(dest="cmd", required=True)
    i = sub.add_parser("ingest", help="land new and changed raw files and record them")
    for name, text in (("--source", "folder of the raw files"), ("--bronze", "folder to land them in"),
                       ("--ledger", "table of landed files, created at first use")):
        i.add_argument(name, required=True, help=text)
    c = sub.add_parser("archive", help="build all layers from a folder of raw CSV files and count each file's records")
    c.add_argument("--source", required=True, help="folder of the raw files, one subfolder for each feed")
    s = sub.add_parser("silver", help="validate raw data and write the Silver layer")
    g = sub.add_parser("gold", help="build and write the Gold layer")
    g.add_argument("--radius", type=float, default=5.0, help="density window radius in km")
    g.add_argument("--silver", default=None, help="Silver output folder to build from")
    r = sub.add_parser("show", help="print a report or table")
    r.add_argument("name")
    r.add_argument("--rows", type=int, default=20)
    for q in (c, s, g, r):
        q.add_argument("--root", required=True, help="folder of the stored tables")
    for q in (i, c, s, g, r):
        q.add_argument("--master", default="local[*]")
    for q in (c, s, g):
        q.add_argument("--out", default=None, help="output folder (default: a new run folder)")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    from hydrolake.plans import archive, bronze, gold, silver
    if a.cmd == "ingest":
        counts = bronze.ingest_files(spark, a.source, a.bronze, a.ledger)
        print(counts)
        if counts["failed"]:
            raise SystemExit(1)
    elif a.cmd == "archive":
        archive.files_to_gold(spark, a.source, a.root, a.out).show(1000, truncate=False)
    elif a.cmd == "silver":
        silver.silver_validation_run(spark, a.root, a.out).show(truncate=False)
    elif a.cmd == "gold":
        gold.gold_serving_run(spark, a.root, a.radius, a.out, a.silver).show(truncate=False)
    else:
        find(a.name)(spark, a.root).show(a.rows, truncate=False)


if __name__ == "__main__":
    main()
