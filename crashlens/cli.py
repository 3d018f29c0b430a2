"""Command line for the crash report batch, for ``spark-submit`` or ``python -m crashlens``.

    spark-submit crashlens/cli.py load-csv --output /data/crashes \\
        crash_units=/raw/Units.csv crash_persons=/raw/Primary_Person.csv ...
    spark-submit crashlens/cli.py reports --tables /data/crashes --output /reports
    spark-submit crashlens/cli.py resume --tables /data/crashes --output /reports
    spark-submit crashlens/cli.py reports --tables /data/crashes --report-path 1=/out/males ... --report-path 10=/out/speed

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory and the
checkpoint directory are whatever ``spark-submit`` or the cluster configuration sets.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crashlens import schemas


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description="Crash report batch on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load-csv", help="load headed CSV extracts into typed Parquet tables")
    load.add_argument("--output", required=True, help="folder to hold <table>.parquet")
    load.add_argument("--single-line", action="store_true",
                      help="no value spans lines, so large files can be split across tasks")
    load.add_argument("extracts", nargs="+", metavar="TABLE=PATH", help=f"tables: {', '.join(schemas.TABLE_NAMES)}")
    for name, text in (("reports", "compute and store the ten reports"), ("resume", "finish a stopped batch")):
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        where = cmd.add_mutually_exclusive_group(required=True)
        where.add_argument("--output", help="root folder for result_1 ... result_10")
        where.add_argument("--report-path", action="append", metavar="ID=PATH",
                           help="folder of one report; give all ten")
    return parser


def parse_report_paths(pairs: Sequence[str]) -> dict[int, str]:
    """``ID=PATH`` arguments for all ten reports as a mapping."""
    from crashlens.plans.batch import REPORTS

    out = {}
    for pair in pairs:
        ident, sep, path = pair.partition("=")
        if not sep or not ident.isdigit() or int(ident) not in REPORTS:
            raise SystemExit(f"expected ID=PATH with ID from 1 to {len(REPORTS)}: {pair}")
        out[int(ident)] = path
    if set(out) != set(REPORTS):
        raise SystemExit(f"give a path for every report: missing {sorted(set(REPORTS) - set(out))}")
    return out


def parse_extracts(pairs: Sequence[str]) -> dict[str, str]:
    """``TABLE=PATH`` arguments as a mapping; table names must be known."""
    out = {}
    for pair in pairs:
        name, sep, path = pair.partition("=")
        if not sep or name not in schemas.TABLE_NAMES:
            raise SystemExit(f"expected TABLE=PATH with TABLE one of {', '.join(schemas.TABLE_NAMES)}: {pair}")
        out[name] = path
    return out


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    from crashlens.plans import batch
    from crashlens.sources.csv import load_crash_tables

    args = build_parser().parse_args(list(argv))
    if args.command == "load-csv":
        loaded = load_crash_tables(spark, parse_extracts(args.extracts), args.output, multi_line=not args.single_line)
        loaded.show(truncate=False)
        return
    output = args.output if args.output else parse_report_paths(args.report_path)
    if args.command == "reports":
        batch.run_crash_reports(spark, args.tables, output).orderBy("report_id").show()
    else:
        batch.resume_crash_reports(spark, args.tables, output).orderBy("report_id").show()
    batch.report_answers(spark, output).orderBy("report_id").show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    main()
