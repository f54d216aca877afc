"""Command line: run the batch job (and any questions) over a folder of tables.

    python -m panelspark --tables /data/clubs --out /data/out [--questions ranking_table,rater_stats]
        [--format parquet|csv] [--repair] [--master local[8]]
    python -m panelspark --exports DIR --log FILE --sheet FILE --raters PARQUET --out /data/out
    python -m panelspark --messy DIR --out DIR

Writes ``processed`` (ordered by meeting date), ``unmatched`` and ``combined``
(partitioned by rater) under ``--out``, then one folder per question; ``--repair`` counts the ratings of messy
export files too.  The second form starts from CSV files and writes CSV, the third turns a folder of messy export files into
clean ones.  Every output is overwritten, so a rerun after a stop replaces it.
"""

from __future__ import annotations

import argparse
import sys

from panelspark.plans import batch, jobs
from panelspark.plans.from_csv import process_from_csv
from panelspark.session import build_session
from panelspark.sources.repair import clean_export_folder


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelspark", description="Panel-ratings batch job and questions")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet files")
    source.add_argument("--exports", help="folder of export CSV files")
    source.add_argument("--messy", help="folder of messy export files to write again as CSV")
    parser.add_argument("--log", help="meeting log CSV, with --exports")
    parser.add_argument("--sheet", help="rating sheet CSV, with --exports")
    parser.add_argument("--raters", help="rater registry as parquet, with --exports")
    parser.add_argument("--repair", action="store_true", help="include raters whose export is in export_text only")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--questions", default="", help="comma-separated job names from panelspark.plans.jobs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    return parser


def run(spark, argv: list[str]) -> None:
    """Run the batch job and the questions named in ``argv`` on an existing session."""
    args = _parser().parse_args(argv)
    if args.messy:
        clean_export_folder(spark, args.messy, args.out)
        return
    if args.exports:
        if not (args.log and args.sheet and args.raters):
            raise SystemExit("--exports needs --log, --sheet and --raters")
        process_from_csv(spark, args.exports, args.log, args.sheet, spark.read.parquet(args.raters), args.out)
        return
    result = jobs.completed_result(spark, args.tables) if args.repair else jobs.batch_result(spark, args.tables)
    batch.write_outputs(result, args.out, args.format)
    for name in [q for q in args.questions.split(",") if q]:
        job = getattr(jobs, name, None)
        if job is None or name.startswith("_"):
            raise SystemExit(f"unknown question: {name}")
        batch.save(job(spark, args.tables), f"{args.out.rstrip('/')}/{name}", args.format)


def main(argv: list[str] | None = None) -> None:
    args, _ = _parser().parse_known_args(argv)
    spark = build_session(args.master, "panelspark")
    try:
        run(spark, argv if argv is not None else sys.argv[1:])
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
