"""Start one streaming job against a Kafka topic or an archived topic folder.

    python -m shelfline.streaming listing-clean --bootstrap broker:9092 --topic book-listings \\
        --sink /shared/listings --checkpoint /shared/checkpoints/listings
    python -m shelfline.streaming user-totals --folder /shared/archive/user-actions \\
        --sink /shared/user_totals --checkpoint /shared/checkpoints/user_totals --until-caught-up

Progress lives in the checkpoint: starting again with the same checkpoint
resumes where the last run stopped. Without ``--until-caught-up`` the job runs
micro-batches every ``--interval`` until it is stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfline import config
from shelfline.sinks.topics import TopicSink
from shelfline.sources.topics import envelope_file_stream, kafka_stream
from shelfline.streaming import actions as SA
from shelfline.streaming import listings as SL
from shelfline.streaming.common import Trigger

# Jobs that read a topic from its first message on first start; the others only
# take messages that arrive after they start.
FROM_EARLIEST = {"action-store"}


def start(job: str, source: DataFrame, args: argparse.Namespace, trigger: Trigger):
    """Start the named streaming job on ``source``. Only archived folders may hold a message twice."""
    repeats = not args.bootstrap
    if job == "listing-clean":
        return SL.start_clean(source, args.sink, args.checkpoint, trigger)
    if job == "listing-reject-counts":
        return SL.start_reject_counts(source, args.sink, args.checkpoint, trigger, repeats)
    if job == "listing-to-topic":
        sink = TopicSink(args.out_topic, bootstrap_servers=args.bootstrap) if args.bootstrap else TopicSink(args.out_topic, folder=args.sink)
        return SL.start_to_topic(source, sink, args.checkpoint, trigger, repeats)
    if job == "listing-to-jdbc":
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or ""}
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        return SL.start_to_jdbc(source, args.jdbc_url, args.jdbc_table, props, args.checkpoint, trigger)
    if job == "action-store":
        return SA.start_consume_store(source, args.sink, args.checkpoint, trigger)
    if job == "action-audit-log":
        return SA.start_audit_log(source, args.sink, args.checkpoint, trigger)
    if job == "action-errors":
        return SA.start_error_filter(source, args.sink, args.checkpoint, trigger=trigger)
    if job == "user-totals":
        return SA.start_user_totals(source, args.sink, args.checkpoint, trigger, repeats)
    raise SystemExit(f"unknown job {job!r}")


JOBS = [
    "listing-clean",
    "listing-reject-counts",
    "listing-to-topic",
    "listing-to-jdbc",
    "action-store",
    "action-audit-log",
    "action-errors",
    "user-totals",
]


def main(argv: list[str] | None = None) -> None:
    """Parse arguments and start the job."""
    p = argparse.ArgumentParser(prog="python -m shelfline.streaming", description=__doc__.split("\n\n")[0])
    p.add_argument("job", choices=JOBS)
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap", help="Kafka bootstrap servers")
    src.add_argument("--folder", help="archived topic folder (Parquet with Kafka's columns)")
    p.add_argument("--topic", help="topic to read (with --bootstrap)")
    p.add_argument("--sink", help="output folder")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--out-topic", default="clean-listings")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table", default="CLEAN_LISTINGS")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--interval", default="5 seconds")
    p.add_argument("--until-caught-up", action="store_true")
    p.add_argument("--max-offsets-per-trigger", type=int, default=None, help="cap on messages per micro-batch (Kafka)")
    p.add_argument(
        "--state-partitions",
        type=int,
        default=None,
        help="shuffle and state partitions; fixed by the checkpoint once a stateful job has started",
    )
    args = p.parse_args(argv)
    builder = SparkSession.builder.appName(f"shelfline {args.job}")
    spark = config.apply(builder, args.state_partitions).getOrCreate()
    if args.bootstrap:
        if not args.topic:
            raise SystemExit("--topic is required with --bootstrap")
        starting = "earliest" if args.job in FROM_EARLIEST else "latest"
        source = kafka_stream(spark, args.bootstrap, args.topic, starting, args.max_offsets_per_trigger)
    else:
        source = envelope_file_stream(spark, args.folder)
    trigger = Trigger(interval=args.interval, available_now=args.until_caught_up)
    query = start(args.job, source, args, trigger)
    if not trigger.available_now:
        query.awaitTermination()


if __name__ == "__main__":
    main()
