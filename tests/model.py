"""The stored tables read in plain Python, as a second opinion on the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ("oracle_sid", "hostname", "metric_type", "metric_value", "metric_tm")
FALLBACK = ("flink", "xxxx-mon", "cpu_usage", "10", "201701010000")


class Number(str):
    """A JSON number as written."""


def refuse(constant):
    raise ValueError(constant)


def json_object(body):
    """The body as a dict, numbers as written; None if it is not a single JSON object."""
    try:
        found = json.loads(body, parse_int=Number, parse_float=Number, parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(folder, topic):
    """One row per offset of a topic, in arrival order."""
    found = {(r["msg_partition"], r["msg_offset"]): r for r in rows(folder, "metric_messages") if r["topic"] == topic}
    return sorted(found.values(), key=lambda r: (r["ingest_ts"], r["msg_partition"], r["msg_offset"]))


def plain_int(text):
    text = (text or "").strip(" \t\n\r\v\f")
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def samples(folder):
    """Host samples in arrival order: the record with its five fields, ``malformed`` and ``v``."""
    for r in records(folder, "osmonitor"):
        body = json_object(r["value"])
        valid = body is not None and all(f in body and (body[f] is None or isinstance(body[f], str)) for f in FIELDS)
        fields = {f: body[f] for f in FIELDS} if valid else dict(zip(FIELDS, FALLBACK))
        yield {**r, **fields, "malformed": not valid, "v": plain_int(fields["metric_value"])}


def thresholds(folder):
    """The threshold each listed host's lookup gives."""
    listed = [r for r in rows(folder, "host_threshold") if r["hostname"] is not None]
    listed.sort(key=lambda r: (r["updated_at"], r["threshold_id"]))
    return {r["hostname"]: r["threshold"] or 0 for r in listed}


def night(clock):
    return int(clock.hour >= 20 or clock.hour < 7)


def alerting(folder):
    """Every sample with ``alerts``: whether it and the two before it reach its limit."""
    limits, windows = thresholds(folder), defaultdict(list)
    for s in samples(folder):
        window = windows[s["oracle_sid"], s["hostname"]]
        value = 120 if s["v"] is None else s["v"]
        window[:] = [*window[-2:], value]
        limit = limits.get(s["hostname"], 85) + night(s["ingest_ts"])
        yield {**s, "v": value, "window": tuple(window), "alerts": len(window) == 3 and min(window) >= limit}
