"""The host that a text line names, and its threshold by a call for each line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostalerts.constants import DEFAULT_THRESHOLD
from hostalerts.operators.external import external_lookup
from hostalerts.operators.lookup import MAX_BROADCAST_ROWS, size_checked
from hostalerts.operators.lookup_store import LookupStoreClient, buckets_for, write_lookup_store


def threshold_store(known: DataFrame) -> Callable[[], LookupStoreClient]:
    """Write thresholds, one per host, as a lookup store; return what opens a client."""
    buckets = buckets_for(known.count())
    path = write_lookup_store(known, "hostname", "threshold", buckets)
    return lambda: LookupStoreClient(path, buckets, default=DEFAULT_THRESHOLD)


def line_thresholds(lines: DataFrame, known: DataFrame, client: Callable, **call) -> DataFrame:
    """Per line number, the first word of the line that is a host in ``known``, and that
    host's threshold (the default if there is none) from a per-record call.

    Hosts are found by a join, so a task's calls ask for hosts only.  ``call`` holds
    options of :func:`hostalerts.operators.external.external_lookup`."""
    words = lines.select("line_no", F.posexplode_outer(F.split("line", "[ \t]+")).alias("at", "word"))
    hosts = known.where("hostname <> ''").select(F.col("hostname").alias("word"), F.lit(True).alias("known"))
    found = words.join(size_checked(hosts, MAX_BROADCAST_ROWS), "word", "left")
    first = F.min(F.when(F.col("known"), F.struct("at", "word")))["word"]
    named = found.groupBy("line_no").agg(first.alias("hostname"))
    return external_lookup(named, client, "hostname", T.StructField("threshold", T.IntegerType()), **call)
