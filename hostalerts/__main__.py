"""Run a job from the command line.

    python -m hostalerts JOB --input FOLDER --output PATH
    spark-submit --py-files hostalerts.zip hostalerts/__main__.py JOB --input FOLDER --output PATH

``FOLDER`` holds the tables as ``<name>.parquet``; the job's result is written
to ``PATH`` as Parquet.  ``list`` prints the job names.  Extra options:
``--quarantine PATH`` (alert job dropping malformed messages) and ``--day``
with ``--carry`` (one run of the daily alert chain).

The live alert job:

    python -m hostalerts stream_alerts --input FOLDER --landing DIR --output SINK --checkpoint CKPT

reads message files arriving in ``DIR`` (or ``--kafka SERVERS`` with
``--topic``) and appends alerts to ``SINK`` (or ``--to-topic`` on the same Kafka
servers).  ``--available-now`` drains what has arrived and stops.  Thresholds come
from ``FOLDER``, or from the table ``host_threshold`` of ``--thresholds-url``, a JDBC
URL.  They are read anew for each micro-batch, so edits need no restart.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hostalerts.plans import jobs
from hostalerts.plans import alerts as A
from hostalerts.plans.outputs import write_alerts_with_quarantine, write_table
from hostalerts.session import build_session
from hostalerts.sources.tables import read_table


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hostalerts")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--input", help="folder holding the tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--quarantine", help="where to write unreadable messages")
    parser.add_argument("--day", help="arrival day for the daily alert run (YYYY-MM-DD)")
    parser.add_argument("--carry", help="carry folder written by the previous daily run")
    parser.add_argument("--landing", help="folder where message files arrive (stream_alerts)")
    parser.add_argument("--kafka", help="Kafka bootstrap servers (stream_alerts)")
    parser.add_argument("--topic", default="osmonitor", help="message topic (stream_alerts)")
    parser.add_argument("--to-topic", help="write alerts to this Kafka topic (stream_alerts)")
    parser.add_argument("--thresholds-url", help="JDBC URL of the database with the thresholds (stream_alerts)")
    parser.add_argument("--checkpoint", help="checkpoint folder (stream_alerts)")
    parser.add_argument("--available-now", action="store_true", help="drain and stop (stream_alerts)")
    args = parser.parse_args(argv)

    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job == "stream_alerts":
        return _stream_alerts(parser, args)
    if not args.input or not args.output:
        parser.error("--input and --output are required")
    spark = build_session(f"hostalerts-{args.job}")
    messages = read_table(spark, args.input, "metric_messages")
    thresholds = read_table(spark, args.input, "host_threshold")
    if args.job == "cpu_alerts_drop_malformed" and args.quarantine:
        write_alerts_with_quarantine(messages, thresholds, f"{args.output}", args.quarantine)
    elif args.job == "cpu_alerts_daily_increment" and args.day:
        carry = spark.read.parquet(args.carry) if args.carry else None
        alerts, carry_out = A.daily_increment(messages, thresholds, args.day, carry)
        A.write_day(alerts, carry_out, args.output, args.day)
    elif args.job in job_names():
        write_table(getattr(jobs, args.job)(spark, args.input), args.output)
    else:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    return 0


def _stream_alerts(parser: argparse.ArgumentParser, args) -> int:
    from hostalerts.sources.messages import kafka_records, message_stream
    from hostalerts.streaming.jobs import refreshing_alerts_batch, run_to_folder, run_to_kafka, topic_stream

    if not args.checkpoint or not (args.input or args.thresholds_url) or not (args.landing or args.kafka):
        parser.error("stream_alerts needs --checkpoint, --input or --thresholds-url, and --landing or --kafka")
    if not (args.output or args.to_topic):
        parser.error("stream_alerts needs --output or --to-topic")
    spark = build_session("hostalerts-stream-alerts")

    def thresholds():
        if args.thresholds_url:
            return spark.read.jdbc(args.thresholds_url, "host_threshold")
        return read_table(spark, args.input, "host_threshold")

    if args.kafka:
        messages = kafka_records(spark, args.kafka, args.topic)
    else:
        messages = message_stream(spark, args.landing, max_files_per_trigger=None)
    spec = A.AlertSpec(topic=args.topic)
    records, alerts = topic_stream(messages, args.topic), refreshing_alerts_batch(thresholds, spec)
    if args.to_topic:
        query = run_to_kafka(records, args.kafka, args.to_topic, args.checkpoint, alerts)
    else:
        query = run_to_folder(records, args.output, args.checkpoint, per_batch=alerts, available_now=args.available_now)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
