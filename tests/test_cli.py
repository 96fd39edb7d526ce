"""The command-line runner, in process, on the smallest tables."""

import datetime as dt

from pyspark.sql import functions as F

from hostalerts.__main__ import job_names, main
from hostalerts.plans import jobs
from hostalerts.sources.tables import read_table


def test_list_and_batch_job(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "cpu_alerts" in listed and "silent_hosts" in listed and listed == job_names()
    out, quarantine = str(tmp_path / "alerts"), str(tmp_path / "quarantine")
    assert main(["cpu_alerts_drop_malformed", "--input", sf0001, "--output", out, "--quarantine", quarantine]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.cpu_alerts_drop_malformed(spark, sf0001).collect())
    assert spark.read.parquet(quarantine).count() == jobs.malformed_messages(spark, sf0001).count()


def test_daily_chain_from_the_command_line(spark, sf0001, tmp_path):
    days = sorted(
        r.d for r in read_table(spark, sf0001, "metric_messages").select(F.to_date("ingest_ts").alias("d")).distinct().collect()
    )
    root = str(tmp_path / "daily")
    previous = None
    for d in days[:2]:
        args = ["cpu_alerts_daily_increment", "--input", sf0001, "--output", root, "--day", d.isoformat()]
        if previous is not None:
            args += ["--carry", f"{root}/carry/day={previous.isoformat()}"]
        assert main(args) == 0
        previous = d
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/alerts").drop("day").collect())
    cut = dt.datetime.combine(days[1] + dt.timedelta(days=1), dt.time())
    full = jobs.cpu_alerts(spark, sf0001)
    offsets = read_table(spark, sf0001, "metric_messages").where(F.col("ingest_ts") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    expected = full.join(offsets.select("msg_partition", "msg_offset").distinct(), ["msg_partition", "msg_offset"])
    assert got == sorted(tuple(r) for r in expected.select("msg_partition", "msg_offset", "alert").collect())


def test_live_alerts_follow_the_threshold_table(spark, sf0001, tmp_path):
    """Thresholds written between two runs apply to the samples that arrive after them."""
    messages, thresholds = (read_table(spark, sf0001, n) for n in ("metric_messages", "host_threshold"))
    noon = F.lit("2026-03-05 12:00:00").cast("timestamp_ntz")
    folders = {n: str(tmp_path / n) for n in ("in", "landing", "out", "ckpt")}
    for early in (True, False):
        part = lambda clock: (F.col(clock) < noon) if early else (F.col(clock) >= noon)
        thresholds.where(part("updated_at")).write.mode("append").parquet(f"{folders['in']}/host_threshold.parquet")
        messages.where(part("ingest_ts")).coalesce(1).write.mode("append").parquet(folders["landing"])
        args = ["--input", folders["in"], "--landing", folders["landing"], "--output", folders["out"], "--checkpoint", folders["ckpt"]]
        assert main(["stream_alerts", *args, "--available-now"]) == 0
    found = sorted(tuple(r) for r in spark.read.parquet(folders["out"]).drop("batch").collect())
    assert found == sorted(tuple(r) for r in jobs.cpu_alerts_asof(spark, sf0001).collect())
    assert found != sorted(tuple(r) for r in jobs.cpu_alerts(spark, sf0001).collect())
