"""The as-of lookup: the ordered pass, split or not, equals the interval join."""

from pyspark.sql import functions as F

from hostalerts.operators.count_window import SkewSplit, segment_bounds
from hostalerts.operators.lookup import attach_threshold_as_of, attach_threshold_as_of_ordered
from hostalerts.plans import jobs
from hostalerts.sources.tables import read_table


def _rows(df):
    return sorted((r.msg_partition, r.msg_offset, r.threshold) for r in df.collect())


def test_ordered_pass_equals_interval_join(spark, sf001, odd):
    for folder in (sf001, odd):
        samples = jobs.distinct_samples(read_table(spark, folder, "metric_messages"))
        thresholds = read_table(spark, folder, "host_threshold")
        joined = attach_threshold_as_of(samples, thresholds)
        ordered = attach_threshold_as_of_ordered(samples, thresholds)
        assert _rows(ordered) == _rows(joined)
        assert ordered.columns == joined.columns


def test_ordered_pass_with_hot_hosts_split(spark, sf001):
    samples = jobs.distinct_samples(read_table(spark, sf001, "metric_messages"))
    thresholds = read_table(spark, sf001, "host_threshold")
    keyed = samples.select("hostname", F.col("ingest_ts").alias("_t")).unionByName(
        thresholds.select("hostname", F.col("updated_at").alias("_t"))
    )
    bounds = segment_bounds(keyed, ("hostname",), "_t", SkewSplit(max_group_rows=50, sample_fraction=1.0))
    assert bounds is not None and bounds.count() > 5
    split = attach_threshold_as_of_ordered(samples, thresholds, bounds=bounds)
    assert _rows(split) == _rows(attach_threshold_as_of(samples, thresholds))


def test_as_of_alert_job_on_the_ordered_path(spark, sf001):
    from hostalerts.plans import alerts as A

    m = read_table(spark, sf001, "metric_messages")
    t = read_table(spark, sf001, "host_threshold")
    forced = A.AlertSpec(
        thresholds="as_of", max_broadcast_rows=10, skew=SkewSplit(max_group_rows=50, sample_fraction=0.5, seed=9)
    )
    assert A.host_bounds(m, t, forced) is not None
    assert sorted(A.cpu_alerts(m, t, forced).collect()) == sorted(jobs.cpu_alerts_asof(spark, sf001).collect())
