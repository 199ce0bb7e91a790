"""Run one batch job over a folder of tables and write its result as Parquet.

    python -m weft JOB TABLES OUTPUT [--master local[8]] [--list]

JOB is the name of a function in ``weft.plans`` (for example ``search`` or ``tf_idf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from weft.plans import crawl, extraction, freshness, indexing, loading, reports, search
from weft.session import build_session

MODULES = (extraction, loading, indexing, search, crawl, freshness, reports)


def jobs() -> dict:
    """Every public ``(spark, tables) -> DataFrame`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m weft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:24} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a known JOB, TABLES and OUTPUT (see --list)")
    spark = build_session(args.master, app_name=f"weft-{args.job}")
    available[args.job](spark, args.tables).write.mode("error").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
