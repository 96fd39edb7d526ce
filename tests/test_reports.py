"""Reports checked against plain Python over the same rows."""

import math
import re
from collections import defaultdict

from hostalerts.plans import jobs


def test_threshold_suggestions_brute_force(spark, odd):
    rows = jobs.parse_samples(spark, odd).collect()
    thresholds = {r.hostname: r.threshold for r in jobs.last_match_thresholds(spark, odd).collect()}
    values = defaultdict(list)
    for r in rows:
        if r.malformed or r.hostname is None or r.metric_value is None:
            continue
        t = r.metric_value.strip(" \t\n\r")
        if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
            values[r.hostname].append(int(t))
    got = {r.hostname: r for r in jobs.threshold_suggestions(spark, odd).collect()}
    assert set(got) == set(values)
    for host, vs in values.items():
        vs.sort()
        expected = vs[max(0, math.ceil(0.95 * len(vs)) - 1)]
        row = got[host]
        assert row.samples == len(vs)
        assert row.value_at_quantile == expected
        assert row.suggested_threshold == expected + 1
        assert row.current_threshold == thresholds.get(host, 85)
