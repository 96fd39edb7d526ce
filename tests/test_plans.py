"""Physical plans: the properties the jobs rely on at scale."""

import re
import uuid

from hostalerts.plans import alerts as A
from hostalerts.plans import jobs
from hostalerts.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_job_plan(spark, sf001):
    m = read_table(spark, sf001, "metric_messages")
    t = read_table(spark, sf001, "host_threshold")
    plan = _plan(A.cpu_alerts(m, t, A.AlertSpec(skew=None)))
    # The topic predicate reaches the Parquet scan, which reads five columns.
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,osmonitor)]" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*metric_messages", plan)
    assert scan is not None
    read = {c.split("#")[0] for c in scan.group(1).split(",")}
    assert read == {"topic", "msg_partition", "msg_offset", "value", "ingest_ts"}
    # Thresholds are broadcast; the samples are shuffled once, by the window key.
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    sample_exchanges = re.findall(r"Exchange hashpartitioning\(oracle_sid#\d+, hostname#\d+", plan)
    assert len(sample_exchanges) == 1
    # No Python runs in the batch alert job.
    assert "Python" not in plan and "ArrowEval" not in plan


def test_broadcast_hint_follows_the_size_check(spark, sf001):
    from hostalerts.operators.lookup import last_match, size_checked

    t = read_table(spark, sf001, "host_threshold")
    dim = last_match(t)
    small = size_checked(dim, max_rows=10_000, bound_rows=t.count())
    large = size_checked(dim, max_rows=10, bound_rows=t.count())
    assert "strategy=broadcast" in small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in large._jdf.queryExecution().analyzed().toString()


def test_sort_values_gathers_only_partition_counts(spark, sf001):
    lines = _plan(jobs.sort_values(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # The only single-partition step reads one row per partition.
            assert "keys=[_part" in lines[i + 1]
