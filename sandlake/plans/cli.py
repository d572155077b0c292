"""Command-line runner for the batch jobs, for ``spark-submit``.

Examples (ship the package with ``--py-files sandlake.zip``)::

    spark-submit sandlake/plans/cli.py tier --database lake --table-name raw --output-path /lake/tiers
    spark-submit sandlake/plans/cli.py team --database lake --table-name raw --output-path /lake/teams
    spark-submit sandlake/plans/cli.py ingest --messages /lake/landing --root /lake/zones
    spark-submit sandlake/plans/cli.py stream --messages /lake/landing --format json --root /lake/zones \\
        --checkpoint /lake/checkpoints/ingest
    spark-submit sandlake/plans/cli.py replay --root /lake/zones --checkpoint /lake/checkpoints/replay
    spark-submit sandlake/plans/cli.py forget --raw /lake/zones/raw 100001 100002
    spark-submit sandlake/plans/cli.py refresh --raw /lake/zones/raw --root /lake/tables --database lake
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sandlake.operators.records import MESSAGE_SCHEMA
from sandlake.plans import jobs
from sandlake.plans.erasure import forget_players
from sandlake.plans.flows import raw_zone_lines
from sandlake.streaming.delivery import deliver
from sandlake.streaming.ingest import run_to_end, start_ingest
from sandlake.streaming.replay import open_errors, start_replay


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sandlake")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("tier", "team"):
        p = sub.add_parser(name, help=f"{name} table from a named raw table")
        p.add_argument("--database", default=None)
        p.add_argument("--table-name", required=True)
        p.add_argument("--output-path", required=True)
    p = sub.add_parser("ingest", help="one-off ingest of a folder of stream messages")
    p.add_argument("--messages", required=True, help="Parquet folder of record_id, partition_key, data, arrival_ts")
    p.add_argument("--root", required=True, help="lake folder receiving deliveries, raw and errors")
    p = sub.add_parser("stream", help="continuous ingest of a landing folder")
    p.add_argument("--messages", required=True, help="folder of record_id, partition_key, data, arrival_ts")
    p.add_argument("--format", choices=("json", "parquet"), default="json")
    p.add_argument("--root", required=True, help="lake folder receiving deliveries, raw and errors")
    p.add_argument("--checkpoint", required=True, help="folder that remembers what has been ingested")
    p.add_argument("--batch-bytes", type=int, default=64 * 1024 * 1024, help="deliver when this much has come in")
    p.add_argument("--interval", type=float, default=60.0, help="deliver after this many seconds at the latest")
    p.add_argument("--once", action="store_true", help="stop when everything present has been ingested")
    p = sub.add_parser("refresh", help="tier and team tables from the raw zone, with each stage's status")
    p.add_argument("--raw", required=True, help="raw zone folder, one processing_date=<day> folder per day")
    p.add_argument("--root", required=True, help="lake folder receiving the processed tables")
    p.add_argument("--database", required=True, help="database in which the tables are registered")
    p = sub.add_parser("replay", help="mend failed records and ingest them again, each once")
    p.add_argument("--root", required=True, help="lake folder that ingest writes to")
    p.add_argument("--checkpoint", required=True, help="folder that remembers what has been replayed")
    p = sub.add_parser("forget", help="erase players from the raw zone; refresh the tables afterwards")
    p.add_argument("--raw", required=True, help="raw zone folder, as ingest writes it")
    p.add_argument("ids", nargs="+", help="ids of the players")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sandlake-{args.job}").getOrCreate()
    if args.job == "tier":
        jobs.tier_job(spark, args.database, args.table_name, args.output_path)
    elif args.job == "team":
        jobs.team_job(spark, args.database, args.table_name, args.output_path)
    elif args.job == "refresh":
        jobs.full_refresh(spark, raw_zone_lines(spark, args.raw), args.root, args.database).show()
    elif args.job == "replay":
        run_to_end(start_replay(spark, args.root, args.checkpoint))
        open_errors(spark, args.root).groupBy("error_type", "error_after").count().show()
    elif args.job == "forget":
        forget_players(spark, args.raw, args.ids, part="batch").where("erased > 0").show(truncate=False)
    elif args.job == "stream":
        messages = spark.readStream.schema(MESSAGE_SCHEMA).format(args.format).option(
            "maxBytesPerTrigger", str(args.batch_bytes)).load(args.messages)
        deliver(spark, args.messages, lambda: start_ingest(messages, args.root, args.checkpoint), args.batch_bytes, args.interval,
                rounds=1 if args.once else None)
    else:
        jobs.ingest_batch(spark.read.parquet(args.messages), args.root)


if __name__ == "__main__":
    main()
