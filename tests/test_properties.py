"""Property tests: the integer and night rules against a plain Python model."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostalerts.functions.values import effective_limit, safe_int

PLAIN_INT = re.compile(r"[+-]?[0-9]+")


def model_int(text):
    if text is None:
        return 120
    t = text.strip(" \t\n\r\v\f")
    if not PLAIN_INT.fullmatch(t):
        return 120
    n = int(t)
    return n if -(2**31) <= n <= 2**31 - 1 else 120


def model_limit(threshold, ts):
    return threshold + (1 if ts.hour >= 20 or ts.hour < 7 else 0)


pad = st.sampled_from(["", " ", "  ", "\t", "\n "])
number_text = st.builds(
    lambda sign, digits, frac, lpad, rpad: f"{lpad}{sign}{digits}{frac}{rpad}",
    st.sampled_from(["", "+", "-", "--", "+-"]),
    st.text(alphabet="0123456789", min_size=0, max_size=12),
    st.sampled_from(["", ".5", ".0", "e2", "x", " 1"]),
    pad,
    pad,
)
texts = st.one_of(st.none(), number_text, st.text(max_size=6))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_safe_int_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", safe_int(F.col("t")).alias("v")).collect()}
    assert got == {i: model_int(v) for i, v in enumerate(values)}


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=100),
            st.datetimes(min_value=dt.datetime(2026, 1, 1), max_value=dt.datetime(2026, 12, 31)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_night_limit_matches_model(spark, rows):
    df = spark.createDataFrame([(i, t, ts) for i, (t, ts) in enumerate(rows)], "i int, t int, ts timestamp_ntz")
    got = {r.i: r.lim for r in df.select("i", effective_limit(F.col("t"), F.col("ts")).alias("lim")).collect()}
    assert got == {i: model_limit(t, ts) for i, (t, ts) in enumerate(rows)}
