"""Sources: Kafka-shaped rows, line streams, topic records."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from hostalerts.sources.lines import line_stream
from hostalerts.sources.messages import kafka_frame_to_records, topic_values
from hostalerts.sources.tables import read_table
from hostalerts.streaming.jobs import read_folder, run_to_folder


def test_kafka_rows_map_to_records(spark):
    # Rows shaped like the Kafka source's output, made up for the test.
    ts = dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    kafka = spark.createDataFrame(
        [(b"host-1", b'{"a":1}', "osmonitor", 3, 17, ts, 0), (None, None, "osmonitor", 1, 5, ts, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows = sorted(kafka_frame_to_records(kafka).collect(), key=lambda r: r.msg_offset)
    assert [r.msg_partition for r in rows] == [1, 3]
    assert rows[1].value == '{"a":1}' and rows[0].value is None
    assert rows[1].ingest_ts == ts
    assert "msg_key" not in kafka_frame_to_records(kafka).columns


def test_topic_values_one_row_per_offset(spark, odd):
    messages = read_table(spark, odd, "metric_messages")
    out = topic_values(messages)
    distinct = messages.where(F.col("topic") == "osmonitor").select("msg_partition", "msg_offset").distinct().count()
    assert out.count() == distinct
    assert out.select("msg_partition", "msg_offset").distinct().count() == distinct


def test_line_stream_text_and_parquet(spark):
    root = tempfile.mkdtemp(prefix="lines-test-")
    text_dir = os.path.join(root, "text")
    os.makedirs(text_dir)
    # Lines made up for the test: spaces, tabs, empty and non-ASCII lines.
    lines = ["  lead and trail  ", "tab\there", "", "ÉTÉ naïve", "x" * 3000]
    with open(os.path.join(text_dir, "a.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    run_to_folder(line_stream(spark, text_dir, fmt="text"), sink, ckpt).awaitTermination()
    assert sorted(r.line for r in read_folder(spark, sink).collect()) == sorted(lines)

    pq_dir = os.path.join(root, "pq")
    staged = os.path.join(root, "staged")
    rows = [(i, dt.datetime(2026, 3, 2, 0, 0, i), l) for i, l in enumerate(lines)]
    spark.createDataFrame(rows, "line_no long, received_at timestamp_ntz, line string").coalesce(1).write.parquet(staged)
    os.makedirs(pq_dir)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            shutil.copy2(os.path.join(staged, f), os.path.join(pq_dir, f))
    sink2, ckpt2 = os.path.join(root, "sink2"), os.path.join(root, "ckpt2")
    run_to_folder(line_stream(spark, pq_dir).select("line_no", "line"), sink2, ckpt2).awaitTermination()
    assert sorted((r.line_no, r.line) for r in read_folder(spark, sink2).collect()) == [(i, l) for i, l in enumerate(lines)]


def test_console_sink_prints_prefixed_records(spark):
    root = tempfile.mkdtemp(prefix="console-test-")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    # Alert text made up for the test.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write('{"ORACLE_SID":"s","HOSTNAME":"h"}\n')
    from hostalerts.streaming.jobs import console_lines, print_stream

    stream = spark.readStream.text(folder)
    q = print_stream(stream, "value", prefix="alert", checkpoint=os.path.join(root, "ckpt"), available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    batch = console_lines(spark.read.text(folder), "value", "alert").collect()
    assert [r.line for r in batch] == ['alert> {"ORACLE_SID":"s","HOSTNAME":"h"}']
