"""Command line for the main jobs: ``python -m filingmap <job> [options]`` (or via spark-submit).

Jobs:
  daily        roll up one landed day file into the fact store
  backfill     roll up every file day of the log table into the fact store
  incremental  process newly landed log files into the fact store (checkpointed)
  land         unpack downloaded daily archives into gzip CSV day folders
  report       print a company's country totals and top cities as JSON records
  search       print the directory companies matching a keyword
"""

from __future__ import annotations

import argparse
import json
import sys

from filingmap.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="filingmap", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["daily", "backfill", "incremental", "land", "report", "search"])
    parser.add_argument("--tables", required=True, help="folder holding the <name>.parquet tables")
    parser.add_argument("--fact", help="fact store folder (daily, backfill, incremental)")
    parser.add_argument("--log-file", help="the day's landed logYYYYMMDD.csv.gz (daily)")
    parser.add_argument("--landed", help="folder of landed log files (incremental)")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (incremental)")
    parser.add_argument("--archives", help="folder of downloaded .zip archives (land)")
    parser.add_argument("--out", help="output folder (land)")
    parser.add_argument("--day", help="YYYY-MM-DD (daily)")
    parser.add_argument("--cik")
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--keyword")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"filingmap-{args.job}")
    from filingmap.plans import reports, rollup
    from filingmap.sources.tables import Tables

    tables = Tables(spark, args.tables)
    if args.job == "daily":
        rows = rollup.run_daily_rollup(spark, args.log_file, args.day, tables.geo_blocks,
                                       tables.geo_locations, args.fact)
        print(json.dumps({"day": args.day, "rows": rows.count()}))
    elif args.job == "backfill":
        fact = rollup.backfill_rollup(spark, args.tables, fact_path=args.fact)
        print(json.dumps({"rows": fact.count()}))
    elif args.job == "incremental":
        from filingmap.sources.logfiles import read_log_files
        from filingmap.streaming import rollup as incremental
        fact = incremental.incremental_rollup(spark, args.landed, lambda: read_log_files(spark, args.landed),
                                              tables.geo_blocks, tables.geo_locations, args.fact, args.checkpoint,
                                              landed_format="csv")
        print(json.dumps({"rows": fact.count()}))
    elif args.job == "land":
        from filingmap.streaming import landing
        archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                    .option("recursiveFileLookup", True).load(args.archives)
                    .withColumnRenamed("modificationTime", "modification_time"))
        landing.land_archive_batch(spark, archives, f"{args.out}/log_files", f"{args.out}/archive_report")
        bad = spark.read.parquet(f"{args.out}/archive_report").where("NOT readable").select("path")
        print(json.dumps({"unreadable": [r[0] for r in bad.collect()]}))
    elif args.job == "report":
        from filingmap.operators import reports as report_ops
        one = reports.company_report(spark, args.tables, args.cik, args.start, args.end)
        for row in report_ops.report_json(one).select("record").collect():
            print(row[0])
    elif args.job == "search":
        for row in reports.company_search(spark, args.tables, args.keyword).toLocalIterator():
            print(json.dumps({"cik": row["cik"], "name": row["name"]}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
