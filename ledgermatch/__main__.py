"""Command line: run one report over a folder of ledger tables.

    python -m ledgermatch REPORT ROOT [--out PATH] [--show N] [--master URL] [--driver-memory 8g]

With ``--out`` the report is written there as Parquet (replacing what was there);
otherwise its first rows are printed.  ``python -m ledgermatch --list`` prints the
report names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgermatch import queries
from ledgermatch.session import build_session


def report_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgermatch", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding txn_log.parquet, settlements.parquet, ...")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    parser.add_argument("--driver-memory", help="driver memory, e.g. 8g (local mode runs everything there)")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return 0
    if args.report not in report_names() or not args.root:
        parser.error(f"unknown report {args.report!r} or missing ROOT; see --list")
    spark = build_session(master=args.master, driver_memory=args.driver_memory)
    df = getattr(queries, args.report)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
