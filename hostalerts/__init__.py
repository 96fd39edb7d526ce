"""Threshold alerting over host metric samples, built on Spark DataFrames.

Metric agents publish JSON samples (``oracle_sid``, ``hostname``, ``metric_type``,
``metric_value``, ``metric_tm``) to a message topic.  This library parses those
messages, attaches each host's alert threshold from a database table, keeps a
sliding count window per ``(oracle_sid, hostname)`` and raises a JSON alert
whenever the newest three samples all reach the threshold.  Every job runs the
same DataFrame operators over stored tables and over Structured Streaming.

Sub-packages:

* ``sources``   - fixed-schema readers for the message topic, threshold table,
  person table and agent line stream (Parquet, Kafka, JDBC, text).
* ``functions`` - Column builders: sample validation, safe integer reading,
  the night rule, alert rendering, word splitting.
* ``operators`` - DataFrame -> DataFrame steps: parsing, threshold lookups,
  skew-safe count windows, alerts, external lookups, user hooks.
* ``plans``     - the end-to-end batch jobs, one function per job.
* ``streaming`` - the same jobs on Structured Streaming, with per-key state.
"""

from hostalerts.constants import (
    ALERT_LEVEL,
    BAD_VALUE,
    DEFAULT_THRESHOLD,
    FALLBACK_SAMPLE,
    SAMPLE_FIELDS,
    WINDOW_SIZE,
)
from hostalerts.shipping import ship_by_value

# Functions of this package that run inside tasks travel with the job, so
# workers need not have the package installed.
ship_by_value(__name__)

__all__ = [
    "ALERT_LEVEL",
    "BAD_VALUE",
    "DEFAULT_THRESHOLD",
    "FALLBACK_SAMPLE",
    "SAMPLE_FIELDS",
    "WINDOW_SIZE",
]
