"""Run a named job over a folder of landed logs.

    python -m keyledger list
    python -m keyledger run NAME --data DIR [--out DIR] [--show N] [--explain]

The result is written as parquet to a new folder ``--out``, shown, or its
physical plan printed.
"""

from __future__ import annotations

import argparse
import sys

from keyledger.catalog import catalogue
from keyledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="keyledger")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("name")
    r.add_argument("--data", required=True, help="folder holding the landed logs")
    r.add_argument("--out", help="write the result to this new folder as parquet")
    r.add_argument("--show", type=int, default=0, help="print this many rows")
    r.add_argument("--explain", action="store_true", help="print the formatted plan")
    r.add_argument("--master", default=None)
    a = p.parse_args(argv)
    jobs = catalogue()
    if a.cmd == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {doc}")
        return 0
    if a.name not in jobs:
        print(f"unknown job {a.name}", file=sys.stderr)
        return 2
    spark = build_session(a.master)
    df = jobs[a.name](spark, a.data)
    if a.explain:
        df.explain("formatted")
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    if a.show:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
