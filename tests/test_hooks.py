"""User functions over records and windows, and the night rule by the wall clock."""

import datetime as dt

from hostalerts.plans import jobs
from tests import model


def test_map_records_calls_the_function_once_per_sample(spark, odd):
    want = {(s["msg_partition"], s["msg_offset"]): s["hostname"] and s["hostname"].strip(" ").lower() for s in model.samples(odd)}
    found = jobs.map_records(spark, odd).collect()
    assert {(r.msg_partition, r.msg_offset): r.hostname for r in found} == want and len(found) == len(want)


def test_window_apply_emits_what_the_function_returns(spark, odd):
    want = set()
    for s in model.alerting(odd):
        w = s["window"]
        if len(w) == 3 and w[0] < w[1] < w[2]:
            want.add((s["msg_partition"], s["msg_offset"], w[0], w[2], w[2] - w[0]))
    found = jobs.window_apply(spark, odd).collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 0


def test_live_clock_judges_all_samples_by_the_hour_of_evaluation(spark, odd):
    def wanted(clock):
        limits = model.thresholds(odd)
        return {
            (s["msg_partition"], s["msg_offset"])
            for s in model.alerting(odd)
            if len(s["window"]) == 3 and min(s["window"]) >= limits.get(s["hostname"], 85) + model.night(clock)
        }

    now = lambda: dt.datetime.now(dt.timezone.utc)
    before = now()
    found = {(r.msg_partition, r.msg_offset) for r in jobs.cpu_alerts_live_clock(spark, odd).collect()}
    assert found in (wanted(before), wanted(now()))
