"""What the agents last said about a host when it raised an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import OFFSET_KEY
from hostalerts.functions.text import words
from hostalerts.operators.lookup import MAX_BROADCAST_ROWS, attach_threshold_as_of_ordered, size_checked
from hostalerts.plans.alerts import AlertSpec, alerting_samples, host_bounds
from hostalerts.session import materialize


def alert_context(messages: DataFrame, thresholds: DataFrame, lines: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Each alert with the newest line, received before it, that names its host.

    Only words that are hostnames of alerts are kept, and of lines only their number
    and time, until one line per alert is chosen.  Alerts and mentions of a host are
    merged in time order, and hosts named in very many lines are split by time.
    """
    alerts = materialize(alerting_samples(messages, thresholds, spec).select(*OFFSET_KEY, "hostname", "ingest_ts"), "alerts")
    hosts = size_checked(alerts.select("hostname").distinct(), MAX_BROADCAST_ROWS, alerts.count())
    named = lines.select("line_no", "received_at", F.explode(F.array_distinct(words(F.col("line")))).alias("hostname"))
    # Shaped like a table of values in force from a time on: here, line numbers.
    mentions = materialize(
        named.join(hosts, "hostname", "left_semi").select(
            "hostname", F.col("received_at").alias("updated_at"), F.col("line_no").alias("threshold_id"), F.col("line_no").alias("threshold")
        ),
        "mentions",
    )
    chosen = attach_threshold_as_of_ordered(
        alerts, mentions, default=None, bounds=host_bounds(messages, mentions, spec), out="line_no"
    )
    return chosen.join(lines.select("line_no", "received_at", "line"), "line_no", "left").select(
        *OFFSET_KEY, "hostname", "line_no", "received_at", "line"
    )
