"""Global positions, words and the JDBC range scan."""

import math
import uuid

from pyspark.sql import functions as F

from hostalerts.operators.ranking import with_global_position
from hostalerts.operators.words import count_suffix, token_lengths
from hostalerts.sources.tables import read_table


def test_global_position_brute_force(spark):
    vals = [3.0, None, float("nan"), -1.0, 3.0, 2.5, None, 0.0, float("inf"), -math.inf] * 7
    df = spark.createDataFrame([(v,) for v in vals], "value double")
    out = with_global_position(df, [F.col("value").asc_nulls_last()], num_partitions=5).collect()
    got = sorted(((r.pos, r.value) for r in out), key=lambda x: x[0])
    assert [p for p, _ in got] == list(range(1, len(vals) + 1))

    def key(v):
        return (v is None, v is not None and math.isnan(v), v if v is not None and not math.isnan(v) else 0)

    expected = sorted(vals, key=key)
    assert [key(v) for _, v in got] == [key(v) for v in expected]


def test_words(spark):
    texts = ["one two three", "  double  space ", "", "tab\tinside here", "ÉTÉ été née", "THE end"]
    lines = spark.createDataFrame(list(enumerate(texts, 1)), "line_no long, line string")
    words = [w for t in texts for w in t.split(" ")] + ["four", "five"]
    assert count_suffix(lines).first().n == sum(1 for w in words if w.endswith("e"))
    expected = sorted(
        (n, i, len(w)) for n, t in enumerate(texts, 1) for i, w in enumerate(t.split(" "), 1) if len(w) > 3
    )
    got = sorted((r.line_no, r.pos, r.len) for r in token_lengths(lines).collect())
    assert got == expected


def test_global_position_spreads_a_repeated_value(spark):
    df = spark.createDataFrame([(1.0,)] * 3000 + [(float(i),) for i in range(1000)], "value double")
    out = with_global_position(df, [F.col("value").asc_nulls_last()], num_partitions=8)
    got = sorted((r.pos, r.value) for r in out.collect())
    assert [p for p, _ in got] == list(range(1, 4001))
    assert [v for _, v in got] == sorted([1.0] * 3000 + [float(i) for i in range(1000)])
