"""Command-line entry to the jobs, for ``spark-submit`` or ``python -m keytally``.

    python -m keytally word-count-tab   --input IN[,IN...] --output OUT
    python -m keytally word-count-space --input IN[,IN...] --output OUT [--report REPORT]
    python -m keytally count-first-column --db DB --table T --output OUT [--report REPORT]
    python -m keytally count-to-table --db DB --source S --target T [--column age] [--overwrite]
    python -m keytally pipe-files --input IN[,IN...] --output OUT (--command C | --script S)
        [--arg A ...] [--env NAME=VALUE ...] [--parallelism N]

The two table jobs open the stored catalog (metastore) that Spark is configured with.
An argument that starts with a dash is given as ``--arg=-n``.  Any error prints a message and ends with exit status 1.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keytally")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word-count-tab", "word-count-space"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="comma-separated folders, files or globs")
        s.add_argument("--output", required=True)
        if name == "word-count-space":
            s.add_argument("--report")
    s = sub.add_parser("count-first-column")
    s.add_argument("--db", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--report")
    s = sub.add_parser("count-to-table")
    s.add_argument("--db", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--column", default="age")
    s.add_argument("--overwrite", action="store_true")
    s = sub.add_parser("pipe-files")
    s.add_argument("--input", required=True, help="comma-separated folders, files or globs")
    s.add_argument("--output", required=True)
    what = s.add_mutually_exclusive_group(required=True)
    what.add_argument("--command")
    what.add_argument("--script")
    s.add_argument("--arg", action="append", default=[])
    s.add_argument("--env", action="append", default=[], help="NAME=VALUE; a bare name gets an empty value")
    s.add_argument("--parallelism", type=int)
    return p


def environment(entries: list[str]) -> dict[str, str]:
    """``NAME=VALUE`` entries, trimmed and split at the first ``=``."""
    return {name: value for name, _, value in (entry.strip().partition("=") for entry in entries)}


def session_builder(job: str) -> SparkSession.Builder:
    """Session settings of a job: jobs over tables see the stored catalog."""
    builder = SparkSession.Builder().appName(f"keytally {job}")
    return builder.enableHiveSupport() if job in ("count-first-column", "count-to-table") else builder


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    """Run the job ``argv`` names; raises on any error."""
    from keytally.plans import frequency, userfn, wordcount

    args = _parser().parse_args(argv)
    spark = spark or session_builder(args.job).getOrCreate()
    if args.job == "word-count-tab":
        wordcount.word_count_tab_files(spark, args.input, args.output)
    elif args.job == "word-count-space":
        wordcount.word_count_space_files(spark, args.input, args.output, report=args.report)
    elif args.job == "count-first-column":
        frequency.count_first_column_job(spark, args.db, args.table, args.output, report=args.report)
    elif args.job == "pipe-files":
        userfn.pipe_files(
            spark, args.input, args.output, args.command, args.script, args.arg, environment(args.env), args.parallelism
        )
    else:
        frequency.count_to_table_job(spark, args.db, args.source, args.target, args.column, args.overwrite)


def main(argv: list[str] | None = None) -> int:
    try:
        run(sys.argv[1:] if argv is None else argv)
    except SystemExit:
        raise
    except Exception as e:
        print(f"keytally: {type(e).__name__}: {e}", file=sys.stderr)
        return 1
    return 0
