"""Fixed-schema readers: stored tables, the message topic, JDBC and text streams."""

from hostalerts.sources.tables import read_table, table_path
from hostalerts.sources.messages import (
    kafka_records,
    message_stream,
    topic_records,
    topic_values,
)
from hostalerts.sources.lines import line_stream, line_values, socket_lines

__all__ = [
    "kafka_records",
    "line_stream",
    "line_values",
    "message_stream",
    "read_table",
    "socket_lines",
    "table_path",
    "topic_records",
    "topic_values",
]
