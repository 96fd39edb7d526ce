"""Fixed schemas of the tables the jobs read.  Sources never infer a schema."""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("produced_ts", T.TimestampNTZType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
)

THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("threshold_id", T.LongType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# A parsed host sample: the five wire fields as text plus its threshold.
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("oracle_sid", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("metric_value", T.StringType()),
        T.StructField("metric_tm", T.StringType()),
        T.StructField("threshold", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "metric_messages": MESSAGE_SCHEMA,
    "host_threshold": THRESHOLD_SCHEMA,
    "person": PERSON_SCHEMA,
    "agent_lines": LINE_SCHEMA,
}
