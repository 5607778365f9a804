"""Command-line entry for the lake jobs, for spark-submit or a scheduler.

    python -m platelake build --staging s3a://b/staging --lake s3a://b/lake
    spark-submit --py-files platelake.zip platelake/__main__.py build --staging ... --lake ...

Session settings (master, memory, ``spark.checkpoint.dir``, the RocksDB state
store for streams) come from spark-submit as usual; the session zone is set
to UTC because event times are UTC.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from platelake.operators import lookup


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="platelake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("land", help="land raw log files into the raw-zone table")
    s.add_argument("--logs", required=True)
    s.add_argument("--raw", required=True)

    s = sub.add_parser("stage", help="parse log files into nested staging Parquet")
    s.add_argument("--logs", required=True)
    s.add_argument("--staging", required=True)
    s.add_argument("--quarantine", required=True)

    s = sub.add_parser("build", help="build the six lake tables from staging")
    s.add_argument("--staging", required=True)
    s.add_argument("--lake", required=True)

    s = sub.add_parser("refresh", help="merge a batch of frames, rebuilding only the days it touches")
    s.add_argument("--staging", required=True)
    s.add_argument("--batch", required=True, help="Parquet folder of new frames")
    s.add_argument("--lake", required=True)
    s.add_argument("--load-id", required=True)

    s = sub.add_parser("validate", help="write the schema / row / integrity report")
    s.add_argument("--lake", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("migrate", help="repair a lake that the historical job wrote")
    s.add_argument("--lake", required=True)

    s = sub.add_parser("share", help="publish a copy of the lake with pseudonyms instead of plate texts")
    s.add_argument("--lake", required=True)
    s.add_argument("--shared", required=True)
    s.add_argument("--secret-file", required=True, help="local file with the secret; settings and arguments end up in logs")

    s = sub.add_parser("dashboard", help="replace the dashboard's table")
    s.add_argument("--staging", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("register", help="register the lake tables in a catalog database")
    s.add_argument("--lake", required=True)
    s.add_argument("--database", required=True)

    s = sub.add_parser("lookup", help="show the rows of one lake table that match a filter, as JSON records")
    s.add_argument("--lake", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--filters", help='JSON object of column values, such as {"countryName": "France"}')
    s.add_argument("--limit", default=str(lookup.DEFAULT_LIMIT))
    s.add_argument("--csv", help="folder to write the rows to as CSV instead of showing them")

    s = sub.add_parser("report", help="write the daily quality report of a lake")
    s.add_argument("--lake", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("serve", help="replay a lookup request log against the lake")
    s.add_argument("--requests", required=True, help="Parquet request log (request_id, body, ...)")
    s.add_argument("--lake", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("stream-logs", help="stage log files as they arrive")
    s.add_argument("--logs", required=True)
    s.add_argument("--staging", required=True)
    s.add_argument("--quarantine", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files", type=int, default=None)

    s = sub.add_parser("stream-lake", help="keep the lake tables current as staged frames arrive")
    s.add_argument("--staging", required=True)
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files", type=int, default=None)
    return p


def run(argv: list[str], spark: SparkSession) -> None:
    from platelake.operators import quality as q
    from platelake.operators import traffic
    from platelake.plans import ingest_jobs, lake_jobs, migration, sharing
    from platelake.schema import FRAME_SCHEMA
    from platelake.sources import lake as lk
    from platelake.sources import versions
    from platelake.streaming import ingest
    from platelake.streaming import lake as st_lake

    args = _parser().parse_args(argv)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lake = versions.current(spark, args.lake) if getattr(args, "lake", None) else None
    if args.job == "land":
        ingest_jobs.land(spark, args.logs, args.raw).groupBy().count().show()
    elif args.job == "stage":
        ingest_jobs.stage_logs(spark, args.logs, args.staging, args.quarantine).groupBy().count().show()
    elif args.job == "build":
        lake_jobs.publish_lake(spark, lk.read_staging(spark, args.staging), args.lake).show()
    elif args.job == "refresh":
        batch = spark.read.schema(FRAME_SCHEMA).parquet(args.batch)
        lake_jobs.refresh_lake_days(spark, args.staging, batch, lake, args.load_id) \
            .groupBy("table_name").sum("rows").show()
    elif args.job == "validate":
        report = q.validate_lake(spark, lk.read_lake(spark, lake), q.expected_lake_columns(spark))
        report.write.mode("overwrite").parquet(args.out)
        spark.read.parquet(args.out).show(truncate=False)
    elif args.job == "migrate":
        migration.migrate_lake(spark, args.lake, q.expected_lake_columns(spark)).groupBy("table_name").count().show()
    elif args.job == "share":
        secret = Path(args.secret_file).read_text().strip()
        sharing.share_lake(spark, args.lake, args.shared, secret).groupBy().count().show()
    elif args.job == "dashboard":
        with versions.new_version(spark, args.out) as folder:
            traffic.dashboard(lk.read_staging(spark, args.staging)).write.parquet(folder)
    elif args.job == "register":
        lk.register_tables(spark, lake, args.database).show()
    elif args.job == "lookup":
        rows = lookup.lookup(lk.read_lake(spark, lake), args.table, args.filters, args.limit, as_json=not args.csv)
        if args.csv:
            lk.export_csv(rows, args.csv)
        else:
            for row in rows.toLocalIterator():
                print(row["record"])
    elif args.job == "report":
        q.daily_quality_report(lk.read_lake(spark, lake)).write.mode("overwrite").parquet(args.out)
        spark.read.parquet(args.out).orderBy("event_date").show()
    elif args.job == "serve":
        served = lookup.serve_requests(spark.read.parquet(args.requests), lk.read_lake(spark, lake))
        served.write.mode("overwrite").parquet(args.out)
        spark.read.parquet(args.out).groupBy("status", "reason").count().show()
    elif args.job == "stream-logs":
        ingest.stream_logs(spark, args.logs, args.staging, args.quarantine, args.checkpoint,
                           args.max_files).groupBy().count().show()
    elif args.job == "stream-lake":
        st_lake.stream_lake(spark, args.staging, args.lake, args.checkpoint, args.max_files).show()


def main() -> None:
    # Parse first so that --help and argument errors never start Spark.
    _parser().parse_args(sys.argv[1:])
    spark = SparkSession.builder.appName("platelake").getOrCreate()
    try:
        run(sys.argv[1:], spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
