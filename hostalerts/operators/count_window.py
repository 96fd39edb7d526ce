"""Per-key sliding count windows that stay balanced when one key dominates.

A count window of size ``k`` at a row holds the newest ``k`` rows of its key
up to and including the row, in arrival order; the first ``k - 1`` rows of a
key see partial windows.  The plain form is a window function:

    collect_list(payload) OVER (PARTITION BY key ORDER BY order
                                ROWS BETWEEN k-1 PRECEDING AND CURRENT ROW)

which sends every row of a key to one task.  When one key holds a large share
of the data (a third of all rows, say) that task becomes the job.  So keys
whose row count exceeds ``max_group_rows`` are split into *segments*:
contiguous ranges of their clock, cut at approximate quantiles taken from a
small Bernoulli sample.  Windows are computed per ``(key, segment)``, which
spreads a hot key over many tasks, and then repaired exactly:

* the last ``k - 1`` rows of every segment (its *tail*) are gathered, a bounded
  ``k - 1`` rows per segment;
* for each segment the tails of the ``k - 1`` segments before it give the
  ``k - 1`` rows that precede it (its *halo*); each earlier non-empty segment
  adds at least one row, so ``k - 1`` segments always suffice;
* only the first ``k - 1`` rows of each segment (its *head*) can reach back
  past the segment start; they are joined to the halo and their windows
  completed.  All other rows pass through untouched.

The result does not depend on where the cuts fall: the sample only decides
how well the work is balanced, never the answer.  Keys below the limit take
the plain path with one shuffle and one sort.

Repeated deliveries of the same record (``dedupe_on``) are dropped inside the
same sort, before windows are formed, so they occupy no window position and
cost no extra shuffle: repeats are identical rows, so they share key, clock
and segment and sort next to each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.session import materialize


@dataclass(frozen=True)
class SkewSplit:
    """When and how to split a hot key.

    ``max_group_rows``: a key estimated to hold more rows than this is split
    into segments of about this many rows.  ``sample_fraction``: share of
    rows sampled to estimate key sizes and cut points.
    """

    max_group_rows: int = 5_000_000
    sample_fraction: float = 0.001
    seed: int = 7
    accuracy: int = 10_000


def _key_cols(keys: tuple[str, ...], prefix: str) -> list[Column]:
    return [F.col(k).alias(f"{prefix}{k}") for k in keys]


def _null_safe_on(keys: tuple[str, ...], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
    return cond


def segment_bounds(
    keyed_sample: DataFrame,
    keys: tuple[str, ...],
    clock: str,
    split: SkewSplit,
) -> DataFrame | None:
    """Cut points for hot keys, from a Bernoulli sample of the rows.

    ``keyed_sample`` holds ``keys`` and ``clock`` for a ``split.sample_fraction``
    sample.  Returns ``(_b_<key>..., _bounds array<clock>)`` for keys whose
    estimated size exceeds ``split.max_group_rows``, or None when no key does.

    Size bound: a hot key has at least ``max_group_rows`` rows, so there are at
    most ``N / max_group_rows`` hot keys and, since each gets about
    ``rows / max_group_rows`` cuts, at most ``N / max_group_rows`` cuts in all.
    """
    scale = 1.0 / split.sample_fraction
    est = keyed_sample.groupBy(*keys).agg((F.count(F.lit(1)) * F.lit(scale)).alias("_est"))
    hot = est.where(F.col("_est") > F.lit(split.max_group_rows))
    stats = hot.agg(F.count(F.lit(1)).alias("n"), F.max("_est").alias("top")).first()
    if stats is None or not stats["n"]:
        return None
    pieces = max(2, math.ceil(stats["top"] / split.max_group_rows))
    fractions = [i / pieces for i in range(1, pieces)]
    hot_keys = hot.select(*_key_cols(keys, "_h_"), "_est")
    quantiles = (
        keyed_sample.join(F.broadcast(hot_keys), _null_safe_on(keys, "_h_"))
        .groupBy(*[F.col(f"_h_{k}") for k in keys])
        .agg(
            F.first("_est").alias("_est"),
            F.percentile_approx(F.col(clock), fractions, max(split.accuracy, 4 * pieces)).alias("_q"),
        )
    )
    # Thin the shared quantile grid to about est / max_group_rows cuts per key.
    own = F.greatest(F.lit(2), F.ceil(F.col("_est") / F.lit(split.max_group_rows)).cast("int"))
    picks = F.transform(
        F.sequence(F.lit(1), own - 1),
        lambda i: F.element_at(F.col("_q"), F.floor(i * F.lit(pieces) / own).cast("int")),
    )
    return quantiles.select(
        *[F.col(f"_h_{k}").alias(f"_b_{k}") for k in keys],
        F.array_sort(F.array_distinct(picks)).alias("_bounds"),
    )


def last_items(arr: Column, n: int) -> Column:
    """The last ``n`` items of an array, or all it has."""
    if n <= 0:
        return F.slice(arr, 1, 0)
    return F.when(F.size(arr) > F.lit(n), F.slice(arr, F.size(arr) - F.lit(n - 1), n)).otherwise(arr)


def count_windows(
    df: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    values: tuple[str, ...],
    size: int,
    dedupe_on: tuple[str, ...] = (),
    bounds: DataFrame | None = None,
    clock: str | None = None,
    with_position: bool = False,
    out: str = "win",
) -> DataFrame:
    """Add ``out``: the count window of each row as ``array<struct<values>>``,
    oldest first, the row's own values last.

    ``keys`` may hold NULLs, which form a key of their own.  ``order`` gives
    arrival order within a key.  With ``with_position`` a ``pos`` column
    numbers each key's rows from 1.  ``bounds`` (from :func:`segment_bounds`)
    splits hot keys on ``clock``; without it every key is one window group.
    """
    if size < 1:
        raise ValueError("window size must be at least 1")
    payload = F.struct(*[F.col(c) for c in values])
    if bounds is None:
        group = list(keys)
        base = df
    else:
        if clock is None:
            raise ValueError("segmenting hot keys needs the clock column")
        base = df.join(F.broadcast(bounds), _null_safe_on(keys, "_b_"), "left")
        seg = F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b <= F.col(clock))), F.lit(0))
        base = base.withColumn("_cw_seg", seg).withColumn("_cw_hot", F.col("_bounds").isNotNull())
        base = base.drop("_bounds", *[f"_b_{k}" for k in keys])
        group = list(keys) + ["_cw_seg"]

    w = Window.partitionBy(*group).orderBy(*order)

    def plain(rows: DataFrame) -> DataFrame:
        if dedupe_on:
            repeat = F.lit(True)
            for c in dedupe_on:
                repeat = repeat & (F.lag(F.col(c)).over(w) == F.col(c))
            rows = rows.withColumn("_cw_repeat", F.coalesce(repeat, F.lit(False)))
            rows = rows.where(~F.col("_cw_repeat")).drop("_cw_repeat")
        return rows.withColumn(out, F.collect_list(payload).over(w.rowsBetween(-(size - 1), 0)))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("pos", F.row_number().over(w).cast("long")) if with_position else rows

    if bounds is None:
        return numbered(plain(base))

    # The tail: the last size - 1 rows of the segment, and at least its last
    # row, which carries the segment's row count.
    hot = plain(base.where("_cw_hot")).withColumn("_cw_rn", F.row_number().over(w)).withColumn(
        "_cw_tail", F.lead(F.lit(1), max(size - 1, 1)).over(w).isNull()
    )
    # Three consumers read the hot keys' rows; write those once to the shared scratch
    # folder instead of recomputing the scan, parse, shuffle and sort each time.
    hot = _repair_segments(materialize(hot, "count-windows"), keys, order, values, size, with_position, out)
    cold = numbered(plain(base.where(~F.col("_cw_hot"))))
    return cold.drop("_cw_seg", "_cw_hot").unionByName(hot)


def _repair_segments(
    windowed: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    values: tuple[str, ...],
    size: int,
    with_position: bool,
    out: str,
) -> DataFrame:
    seg_keys = [F.col(k) for k in keys] + [F.col("_cw_seg")]
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*[F.col(c) for c in values]).alias("_p"))
    tails = (
        windowed.where("_cw_tail")
        .groupBy(*seg_keys)
        .agg(F.collect_list(item).alias("_items"), F.max("_cw_rn").alias("_rows"))
    )
    by_seg = Window.partitionBy(*keys).orderBy("_cw_seg")
    if size > 1:
        prev = F.flatten(F.collect_list("_items").over(by_seg.rowsBetween(-(size - 1), -1)))
    else:
        prev = F.slice(F.array(F.col("_items")[0]), 1, 0)
    halo = tails.select(
        *seg_keys,
        prev.alias("_prev"),
        (F.sum("_rows").over(by_seg.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys],
        F.col("_cw_seg").alias("_h_seg"),
        F.transform(last_items(F.array_sort(F.coalesce(F.col("_prev"), F.array())), size - 1), lambda x: x["_p"]).alias("_halo"),
        F.coalesce(F.col("_before"), F.lit(0)).alias("_before"),
    )
    join_on = _null_safe_on(keys, "_h_") & (F.col("_cw_seg") == F.col("_h_seg"))
    is_head = F.col("_cw_rn") < F.lit(size)
    helper = [f"_h_{k}" for k in keys] + ["_h_seg", "_halo", "_before"]

    if with_position:
        # Every row of a hot key needs the row count of the segments before it:
        # a small table (one row per segment) joined by broadcast.
        rows = windowed.join(F.broadcast(halo), join_on, "left")
        rows = rows.withColumn(
            out,
            F.when(F.col("_cw_rn") < F.lit(size), last_items(F.concat(F.coalesce(F.col("_halo"), F.array()), F.col(out)), size)).otherwise(F.col(out)),
        ).withColumn("pos", (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_cw_rn")).cast("long"))
        result = rows.drop(*helper)
    else:
        heads = windowed.where(is_head).join(halo, join_on, "left")
        heads = heads.withColumn(out, last_items(F.concat(F.coalesce(F.col("_halo"), F.array()), F.col(out)), size))
        result = windowed.where(~is_head).unionByName(heads.drop(*helper))
    return result.drop("_cw_seg", "_cw_hot", "_cw_rn", "_cw_tail")
