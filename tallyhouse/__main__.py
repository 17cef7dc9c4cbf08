"""Command line: run a job or a load with spark-submit.

    spark-submit --py-files tallyhouse.zip -m tallyhouse job daily_store_sales RAW OUT
    python -m tallyhouse explain daily_store_sales RAW
    python -m tallyhouse load-sales RAW TABLE [--since 20240101]
    python -m tallyhouse refresh-sales-day RAW TABLE 2024-06-15
    python -m tallyhouse refresh-sales-changed RAW TABLE "2024-06-15 00:00:00"
    python -m tallyhouse load-scores RAW TABLE [--merge-partner-variants]
    python -m tallyhouse refresh-scores RAW TABLE "2024-06-15 00:00:00"

``RAW`` is the folder of raw tables (one Parquet dataset per table). Job
results are written as Parquet to ``OUT``; nothing is collected to the
driver.
"""

from __future__ import annotations

import argparse
import importlib

from tallyhouse.session import build_session

JOB_MODULES = ["sales", "sales_quality", "sales_reports", "feedback", "employees", "approx",
               "baskets", "models", "kitchen", "level_shifts"]


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"tallyhouse.plans.{module_name}")
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="run a job and write its result")
    job.add_argument("name")
    job.add_argument("source_dir")
    job.add_argument("output")
    job.add_argument("--fact", help="read the loaded sales fact table here (sales reports)")
    job.add_argument("--mode", default="errorifexists",
                     help="write mode for OUT (errorifexists, overwrite, append)")
    explain = commands.add_parser("explain", help="print a job's formatted physical plan")
    explain.add_argument("name")
    explain.add_argument("source_dir")
    explain.add_argument("--fact", help="read the loaded sales fact table here (sales reports)")
    sales = commands.add_parser("load-sales", help="upsert the sales fact since a cutoff")
    sales.add_argument("source_dir")
    sales.add_argument("table")
    sales.add_argument("--since", default="20240101")
    day = commands.add_parser("refresh-sales-day", help="refresh the day before run_date")
    day.add_argument("source_dir")
    day.add_argument("table")
    day.add_argument("run_date")
    changed = commands.add_parser("refresh-sales-changed",
                                  help="re-derive the days of checks changed since a time")
    changed.add_argument("source_dir")
    changed.add_argument("table")
    changed.add_argument("updated_since")
    landed = commands.add_parser("refresh-scores",
                                 help="recompute the months that received feedback since a time")
    landed.add_argument("source_dir")
    landed.add_argument("table")
    landed.add_argument("received_since")
    scores = commands.add_parser("load-scores", help="upsert the partner scores")
    scores.add_argument("source_dir")
    scores.add_argument("table")
    scores.add_argument("--merge-partner-variants", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        options = {"fact_path": args.fact} if args.fact else {}
        result = find_job(args.name)(spark, args.source_dir, **options)
        result.write.mode(args.mode).parquet(args.output)
    elif args.command == "explain":
        options = {"fact_path": args.fact} if args.fact else {}
        find_job(args.name)(spark, args.source_dir, **options).explain("formatted")
    elif args.command == "load-sales":
        from tallyhouse.plans.loads import sales_fact_table
        from tallyhouse.plans.sales import sales_fact_from
        from tallyhouse.sources import SourceTables
        batch = sales_fact_from(SourceTables(spark, args.source_dir), args.since)
        sales_fact_table(spark, args.table).upsert(batch)
    elif args.command == "refresh-sales-day":
        from tallyhouse.plans.loads import refresh_sales_day
        refresh_sales_day(spark, args.table, args.source_dir, args.run_date)
    elif args.command == "refresh-sales-changed":
        from tallyhouse.plans.loads import refresh_sales_updated_since
        refresh_sales_updated_since(spark, args.table, args.source_dir, args.updated_since)
    elif args.command == "refresh-scores":
        from tallyhouse.plans.loads import refresh_partner_scores
        refresh_partner_scores(spark, args.table, args.source_dir, args.received_since)
    elif args.command == "load-scores":
        from tallyhouse.plans.feedback import partner_scores
        from tallyhouse.plans.loads import partner_scores_table
        from tallyhouse.sources import SourceTables
        batch = partner_scores(SourceTables(spark, args.source_dir).feedback,
                               merge_partner_variants=args.merge_partner_variants)
        partner_scores_table(spark, args.table).upsert(batch)
    spark.stop()


if __name__ == "__main__":
    main()
