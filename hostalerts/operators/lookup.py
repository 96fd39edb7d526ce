"""Threshold lookups: the per-record database lookup restated as joins.

The threshold table is collapsed to one row per hostname and joined to the
samples.  The join is a broadcast hash join (no shuffle of the samples) only
while the table is provably small: its row count bounds the collapsed size
and is checked against ``max_broadcast_rows``.  Above that, the join shuffles
both sides on hostname and adaptive execution splits a hot host's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.constants import DEFAULT_THRESHOLD, NULL_THRESHOLD

# Largest dimension broadcast to every task: about 100 bytes a row in the
# hash relation, so roughly 200 MB at the limit.
MAX_BROADCAST_ROWS = 2_000_000

LATEST_ORDER = ("updated_at", "threshold_id")


def size_checked(dim: DataFrame, max_rows: int, bound_rows: int | None = None) -> DataFrame:
    """``broadcast(dim)`` when at most ``max_rows`` rows, else ``dim`` unchanged.

    ``bound_rows`` is an upper bound the caller already knows (the row count of
    the table ``dim`` was aggregated from); without it ``dim`` is counted.
    """
    rows = dim.count() if bound_rows is None else bound_rows
    return F.broadcast(dim) if rows <= max_rows else dim


def latest_rows(
    thresholds: DataFrame,
    key: str = "hostname",
    order: tuple[str, ...] = LATEST_ORDER,
    value: str = "threshold",
) -> DataFrame:
    """The newest row per non-null ``key``: greatest ``order`` tuple wins.

    A partial aggregate of ``max(struct(order..., value))``: each task keeps
    one row per key before the shuffle, so a key with a long edit history
    costs no more than any other.  The stored value is kept, NULL included.
    """
    newest = F.max(F.struct(*[F.col(c) for c in order], F.col(value))).alias("_newest")
    return (
        thresholds.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest)
        .select(key, F.col(f"_newest.{value}").alias(value), *[F.col(f"_newest.{c}").alias(c) for c in order])
    )


def last_match(
    thresholds: DataFrame,
    key: str = "hostname",
    value: str = "threshold",
    order: tuple[str, ...] = LATEST_ORDER,
    null_value: int = NULL_THRESHOLD,
) -> DataFrame:
    """One effective threshold per hostname, the last matching row winning.

    A NULL threshold in the winning row reads as ``null_value``.
    """
    latest = latest_rows(thresholds, key, order, value)
    return latest.select(key, F.coalesce(F.col(value), F.lit(null_value)).alias(value))


def attach_threshold(
    samples: DataFrame,
    thresholds: DataFrame,
    key: str = "hostname",
    default: int = DEFAULT_THRESHOLD,
    null_value: int = NULL_THRESHOLD,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    bound_rows: int | None = None,
    out: str = "threshold",
    collapsed: bool = False,
) -> DataFrame:
    """Replace ``samples.threshold`` with the host's current threshold.

    Exactly one output row per sample.  No matching row, or a NULL
    ``key`` in the sample, gives ``default``.  With ``collapsed`` the
    thresholds are already one effective row per host (:func:`last_match`).
    """
    effective = thresholds if collapsed else last_match(thresholds, key=key, null_value=null_value)
    dim = effective.select(key, F.col("threshold").alias("_dim_threshold"))
    bound = thresholds.count() if bound_rows is None else bound_rows
    joined = samples.drop(out).join(size_checked(dim, max_broadcast_rows, bound), on=key, how="left")
    return joined.withColumn(out, F.coalesce(F.col("_dim_threshold"), F.lit(default))).drop("_dim_threshold")


def threshold_intervals(
    thresholds: DataFrame,
    key: str = "hostname",
    null_value: int = NULL_THRESHOLD,
) -> DataFrame:
    """Each threshold row as the time interval in which it is in force.

    Row ``r`` of a host is in force from its ``updated_at`` until the next
    row of the same host in ``(updated_at, threshold_id)`` order; rows that
    share ``updated_at`` give way at once to the greater id, so their interval
    is empty.  Intervals of one host never overlap.  The window is over the
    threshold table only, partitioned by host: an edit history, not samples.
    """
    w = Window.partitionBy(key).orderBy(*LATEST_ORDER)
    return thresholds.where(F.col(key).isNotNull()).select(
        key,
        F.col("updated_at").alias("_valid_from"),
        F.lead("updated_at").over(w).alias("_valid_to"),
        F.coalesce(F.col("threshold"), F.lit(null_value)).alias("_iv_threshold"),
    )


def attach_threshold_as_of(
    samples: DataFrame,
    thresholds: DataFrame,
    clock: str = "ingest_ts",
    key: str = "hostname",
    default: int = DEFAULT_THRESHOLD,
    null_value: int = NULL_THRESHOLD,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    bound_rows: int | None = None,
    out: str = "threshold",
    bounds: DataFrame | None = None,
    ordered: bool | None = None,
) -> DataFrame:
    """Attach the threshold in force for the sample's host at ``clock``.

    Among rows with ``updated_at <= clock`` the greatest
    ``(updated_at, threshold_id)`` wins.  Rows written later never affect a
    sample.  While the table is small and no host has a long history, this is
    a broadcast equi-join on hostname with the interval test as the join
    condition; intervals are disjoint, so each sample matches at most one row.
    Otherwise it is :func:`attach_threshold_as_of_ordered` (``bounds`` splits
    hot hosts there).  ``ordered`` passes on a choice already made.
    """
    if ordered is None:
        ordered = as_of_needs_ordered_pass(thresholds, max_broadcast_rows, bound_rows, key)
    if ordered:
        # A long history on one host, or a table too large to broadcast: one
        # ordered pass per host instead of probing every interval.
        return attach_threshold_as_of_ordered(samples, thresholds, clock, key, default, null_value, bounds=bounds, out=out)
    iv = threshold_intervals(thresholds, key, null_value).withColumnRenamed(key, "_iv_key")
    iv = F.broadcast(iv)
    t = F.col(clock)
    cond = (
        (F.col(key) == F.col("_iv_key"))
        & (F.col("_valid_from") <= t)
        & (F.col("_valid_to").isNull() | (t < F.col("_valid_to")))
    )
    joined = samples.drop(out).join(iv, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_iv_threshold"), F.lit(default))).drop(
        "_iv_key", "_valid_from", "_valid_to", "_iv_threshold"
    )


def constant_lookup(
    records: DataFrame,
    table: DataFrame,
    column: str,
    value: object,
    default: str = "default",
    out: str = "name",
) -> DataFrame:
    """Give every record the same looked-up value: ``value`` when ``table`` has
    a row whose ``column`` equals it exactly, else ``default``.

    The lookup does not depend on the record, so it is one global aggregate
    (one row even on a miss), evaluated once as a scalar subquery and placed
    in every record; the records are neither joined nor shuffled.
    """
    hit = table.where(F.col(column) == F.lit(value)).agg(
        F.coalesce(F.max(F.col(column)).cast("string"), F.lit(default)).alias(out)
    )
    return records.withColumn(out, hit.scalar())


# Largest edit history of one host for which the interval join is used: a
# sample probes every interval of its host, so a host with a long history
# switches the lookup to the ordered pass below.
MAX_INTERVALS_PER_HOST = 10_000


def as_of_needs_ordered_pass(
    thresholds: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    bound_rows: int | None = None,
    key: str = "hostname",
) -> bool:
    """True when the as-of lookup must not be an interval join: the table is
    too large to broadcast, or some host's history is too long to probe."""
    per_host = thresholds.groupBy(key).count()
    stats = per_host.agg(
        F.sum("count").alias("rows"),
        F.max(F.when(F.col(key).isNotNull(), F.col("count"))).alias("longest"),
    ).first()
    rows = bound_rows if bound_rows is not None else int(stats["rows"] or 0)
    return rows > max_broadcast_rows or int(stats["longest"] or 0) > MAX_INTERVALS_PER_HOST


def attach_threshold_as_of_ordered(
    samples: DataFrame,
    thresholds: DataFrame,
    clock: str = "ingest_ts",
    key: str = "hostname",
    default: int = DEFAULT_THRESHOLD,
    null_value: int = NULL_THRESHOLD,
    bounds: DataFrame | None = None,
    out: str = "threshold",
) -> DataFrame:
    """The as-of lookup as one ordered pass per host, for any history length.

    Samples and threshold rows of a host are merged in time order (a row
    written at the sample's time comes first; among rows written together the
    greatest id comes last) and each sample takes the last threshold row
    before it.  ``bounds`` (``_b_<key>``, ``_bounds`` from
    ``count_window.segment_bounds`` over the host and the clock) splits hot
    hosts into time segments: within a segment the pass is a window; a
    segment's starting threshold comes from a small table of each segment's
    last row, carried over segments that have none.
    """
    marker = "_asof_kind"
    ts = F.col("_asof_t")
    edits = thresholds.where(F.col(key).isNotNull()).select(
        F.col(key),
        F.col("updated_at").alias("_asof_t"),
        F.lit(0).alias(marker),
        F.col("threshold_id").alias("_asof_id"),
        F.coalesce(F.col("threshold"), F.lit(null_value)).alias("_asof_value"),
    )
    rows = samples.withColumn("_asof_t", F.col(clock)).withColumn(marker, F.lit(1)).withColumn(
        "_asof_id", F.lit(None).cast("long")
    ).withColumn("_asof_value", F.lit(None).cast("int"))
    merged = rows.unionByName(edits, allowMissingColumns=True)
    if bounds is not None:
        merged = merged.join(F.broadcast(bounds), F.col(key).eqNullSafe(F.col(f"_b_{key}")), "left")
        seg = F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b <= ts)), F.lit(0))
        merged = merged.withColumn("_asof_seg", seg).drop("_bounds", f"_b_{key}")
    else:
        merged = merged.withColumn("_asof_seg", F.lit(0))
    order = [ts, F.col(marker), F.col("_asof_id")]
    w = Window.partitionBy(key, "_asof_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_asof_in_seg", F.last("_asof_value", ignorenulls=True).over(w))
    result = merged.where(F.col(marker) == F.lit(1))
    if bounds is not None:
        # Each segment's last threshold row, then carried forward over the
        # segments of the host: one row per segment, broadcast.
        last_per_seg = (
            merged.where(F.col(marker) == F.lit(0))
            .groupBy(key, "_asof_seg")
            .agg(F.max_by("_asof_value", F.struct(ts, F.col("_asof_id"))).alias("_seg_last"))
        )
        segs = result.select(key, "_asof_seg").distinct().unionByName(
            last_per_seg.select(key, "_asof_seg")
        ).distinct()
        carry = segs.join(last_per_seg, [key, "_asof_seg"], "left")
        before = Window.partitionBy(key).orderBy("_asof_seg").rowsBetween(Window.unboundedPreceding, -1)
        carry = carry.select(
            F.col(key).alias("_c_key"),
            F.col("_asof_seg").alias("_c_seg"),
            F.last("_seg_last", ignorenulls=True).over(before).alias("_asof_carry"),
        ).where(F.col("_c_seg") > 0)  # hot hosts only: no more rows than there are cuts
        result = result.join(
            F.broadcast(carry), (F.col(key) == F.col("_c_key")) & (F.col("_asof_seg") == F.col("_c_seg")), "left"
        )
        value = F.coalesce(F.col("_asof_in_seg"), F.col("_asof_carry"))
    else:
        value = F.col("_asof_in_seg")
    return result.withColumn(out, F.coalesce(value, F.lit(default))).select(*samples.drop(out).columns, out)
