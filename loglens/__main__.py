"""Command line: run a loglens job with spark-submit or plain Python.

    spark-submit --py-files loglens.zip loglens/__main__.py report-suite --logs LOGS --out OUT
    python -m loglens query ranked_error_bins --data /data/tables --show 20

``report-suite`` reads a folder of text log files once and writes the four
report folders, on request split by date; every report setting is an option.  ``query`` runs one query function of ``loglens.plans`` over a
folder of tables and shows or writes its result.
"""

from __future__ import annotations

import argparse
import importlib
from dataclasses import fields

from pyspark.sql import SparkSession

from loglens.settings import ReportDefaults

# Query functions by name: module of loglens.plans (or loglens.streaming) and function.
QUERY_MODULES = (
    "loglens.plans.reports",
    "loglens.plans.instances",
    "loglens.plans.rollups",
    "loglens.plans.files",
    "loglens.plans.sequences",
    "loglens.plans.timeline",
    "loglens.plans.incidents",
    "loglens.plans.text_index",
    "loglens.plans.parsed",
    "loglens.plans.ingest",
    "loglens.plans.saved",
    "loglens.plans.emitter",
    "loglens.plans.models",
    "loglens.streaming.deliveries",
)


def find_query(name: str):
    for module_name in QUERY_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens")
    sub = parser.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("report-suite", help="all four reports from one read of a log folder")
    suite.add_argument("--logs", required=True, help="folder of text log files")
    suite.add_argument("--out", required=True, help="output root for the report folders")
    for field in fields(ReportDefaults):
        suite.add_argument(f"--{field.name.replace('_', '-')}", default=field.default, help=f"default: {field.default}".replace("%", "%%"))
    suite.add_argument("--by-date", action="store_true", help="one set of reports for each date in the file names")
    suite.add_argument("--on-bad-clock", choices=("skip", "fail"), default="skip", help="what lines without a valid minute do to the minute reports")
    query = sub.add_parser("query", help="run one query over a folder of tables")
    query.add_argument("name")
    query.add_argument("--data", required=True, help="folder holding app_log.parquet, log_files.parquet, ...")
    query.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    query.add_argument("--write", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loglens {args.command}").getOrCreate()
    if args.command == "report-suite":
        from loglens.plans.suite import write_report_suite
        from loglens.sources.logs import read_logs

        settings = ReportDefaults(**{field.name: getattr(args, field.name) for field in fields(ReportDefaults)})
        lines = read_logs(spark, args.logs, with_file=args.by_date)
        folders = write_report_suite(spark, lines, args.out, settings, args.by_date, args.on_bad_clock)
        for name, path in folders.items():
            print(f"{name}\t{path}")
        return
    result = find_query(args.name)(spark, args.data)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
