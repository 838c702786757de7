"""Command line: run the crash report or a single query.

    python -m crashlens report --out OUT_ROOT --parquet DATA_DIR
    python -m crashlens report --out OUT_ROOT --csv persons=P.csv units=U.csv damages=D.csv \
        charges=C.csv restrictions=R.csv endorsements=E.csv
    python -m crashlens query NAME --parquet DATA_DIR [--show N]
    python -m crashlens explain NAME --parquet DATA_DIR
    python -m crashlens list

The report writes one CSV folder per analysis under OUT_ROOT and prints how
many rows each holds. A query prints its first rows; explain prints its
physical plan (scans with their pushed filters and read columns, exchanges,
joins, aggregates) without computing the answer (jobs that save files, such
as the CSV round trip, still write them to build their plan). Pass --master to run
locally; on a cluster, submit with spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import sys

from crashlens import jobs
from crashlens.plans import report
from crashlens.session import build_session
from crashlens.sources import csv_files, folders
from crashlens.sources.tables import CrashTables


def _parse_mapping(pairs: list[str]) -> dict[str, str]:
    mapping = {}
    for pair in pairs:
        name, sep, path = pair.partition("=")
        if not sep:
            raise SystemExit(f"expected name=path, got {pair!r}")
        mapping[name] = path
    return mapping


def query_names() -> list[str]:
    """Names of the jobs in ``crashlens.jobs`` that take (spark, data_dir)."""
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run and save the ten crash analyses")
    rep.add_argument("--out", required=True, help="output root; one folder per answer")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--parquet", help="folder holding <table>.parquet extracts")
    rep.add_argument("--replace", action="store_true", help="replace the answer folders of an earlier run")
    source.add_argument("--csv", nargs="+", metavar="NAME=PATH", help="header CSV extracts by short name")
    rep.add_argument(
        "--single-line", action="store_true", help="no value of the CSV extracts spans lines; large files are then read by many tasks"
    )

    one = sub.add_parser("query", help="run one query and print its first rows")
    one.add_argument("name")
    one.add_argument("--parquet", required=True, help="folder holding <table>.parquet extracts")
    one.add_argument("--show", type=int, default=20)

    plan = sub.add_parser("explain", help="print a query's physical plan")
    plan.add_argument("name")
    plan.add_argument("--parquet", required=True, help="folder holding <table>.parquet extracts")

    sub.add_parser("list", help="print the names of the queries")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "report":
        if args.parquet:
            tables = CrashTables.from_folder(spark, args.parquet)
        else:
            tables = csv_files.load_crash_csvs(spark, _parse_mapping(args.csv), multi_line=not args.single_line)
        taken = [
            name for name in report.ANALYSES
            if folders.path_exists(spark, report.answer_path(args.out, name))
        ]
        if taken and not args.replace:
            raise SystemExit(
                f"{args.out} already holds answers ({', '.join(taken)}); choose a new output root or pass --replace"
            )
        report.crash_report_batch(spark, tables, args.out, replace=args.replace).show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name!r}")
        df = job(spark, args.parquet)
        if args.command == "explain":
            df.explain("formatted")
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
