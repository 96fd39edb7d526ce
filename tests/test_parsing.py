"""Hand-worked cases for reading bodies and values (small rows built here)."""

from pyspark.sql import functions as F

from hostalerts.functions.values import safe_int
from hostalerts.operators.parse import malformed_messages, parse_samples

# Message bodies below are made up for the test.
GOOD = '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":"90","metric_tm":"202601010000"}'


def _records(spark, bodies):
    rows = [(0, i, None, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, ingest_ts timestamp_ntz, value string")
    return df


def test_valid_and_invalid_bodies(spark):
    bodies = [
        GOOD,
        GOOD[:-1] + ',"threshold":10,"agent_ver":"2","tags":{"dc":"x"}}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":90.0,"metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":90,"metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":null,"metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":"true","metric_tm":"t"}',
        '{"oracle_sid":"s","HOSTNAME":"h","metric_type":"cpu_usage","metric_value":"1","metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":"1"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":true,"metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":{"a":1},"metric_tm":"t"}',
        '{"oracle_sid":"s","hostname":"h","metric_type":"cpu_usage","metric_value":[1],"metric_tm":"t"}',
        "{'oracle_sid':'s','hostname':'h','metric_type':'cpu_usage','metric_value':'1','metric_tm':'t'}",
        "[" + GOOD + "]",
        "null",
        "",
        None,
        GOOD[:20],
        GOOD + " trailing",
        GOOD + GOOD,
        GOOD + "," + GOOD,
        GOOD.replace('"90"', "NaN"),
        GOOD + '],"x":[1',
        GOOD + '],"body":[' + GOOD,
        GOOD + '}],"end":[{"a":1',
        "agent h restarted, buffer flushed",
    ]
    out = parse_samples(_records(spark, bodies)).orderBy("msg_offset").collect()
    got = [(r.malformed, r.hostname, r.metric_value, r.threshold) for r in out]
    assert got[0] == (False, "h", "90", 85)
    assert got[1] == (False, "h", "90", 85)
    assert got[2] == (False, "h", "90.0", 85)
    assert got[3] == (False, "h", "90", 85)
    assert got[4] == (False, "h", None, 85)
    assert got[5] == (False, "h", "true", 85)
    for g in got[6:]:
        assert g == (True, "xxxx-mon", "10", 85)
    fallback = out[-1]
    assert (fallback.oracle_sid, fallback.metric_type, fallback.metric_tm) == ("flink", "cpu_usage", "201701010000")
    bad = {r.msg_offset for r in malformed_messages(_records(spark, bodies)).collect()}
    assert bad == set(range(6, len(bodies)))


def test_numbers_keep_their_spelling(spark):
    written = ["90.10", "1e2", "-0", "0", "1E+2", "12345678901234567890", '"90.10"', '"0"', " 7.50 ", "1e400", "-1e400", '"Infinity"']
    bodies = [GOOD.replace('"90"', w) for w in written]
    got = [r.metric_value for r in parse_samples(_records(spark, bodies)).orderBy("msg_offset").collect()]
    assert got == [w.strip(' "') for w in written]


def test_numbers_are_read_from_their_own_key(spark):
    nested = '{"x":{"metric_value":90.10},"s":"metric_value\\": 7.0","l":[1.50],' + GOOD[1:].replace('"90"', "90.1")
    (found,) = parse_samples(_records(spark, [nested])).collect()
    assert (found.malformed, found.metric_value, found.hostname) == (False, "90.1", "h")


def test_safe_int(spark):
    cases = {
        "90": 90, " 90 ": 90, "+90": 90, "090": 90, "-5": -5, "+00": 0,
        "85.5": 120, "90.0": 120, "1e2": 120, "abc": 120, "": 120, "n/a": 120,
        "2147483648": 120, "2147483647": 2147483647, "-2147483648": -2147483648, None: 120,
        "0\b": 120, "5\x7f": 120, "5\0": 120, "5\u0085": 120, "\t5\n": 5, "٥": 120,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", safe_int(F.col("t")).alias("v")).collect()}
    assert got == cases
