"""Constants that fix the alert semantics.  Every operator takes them as
parameters; these are the defaults the alert job uses."""

# The five string fields every host sample carries, in wire order.
SAMPLE_FIELDS = ("oracle_sid", "hostname", "metric_type", "metric_value", "metric_tm")

# The record that stands in for a message whose body cannot be read as a sample.
FALLBACK_SAMPLE = {
    "oracle_sid": "flink",
    "hostname": "xxxx-mon",
    "metric_type": "cpu_usage",
    "metric_value": "10",
    "metric_tm": "201701010000",
}

# Threshold of a host with no threshold row (and of a sample with a null hostname).
DEFAULT_THRESHOLD = 85

# Threshold of a host whose threshold row holds NULL (a database driver reads it as 0).
NULL_THRESHOLD = 0

# Value used when metric_value is not a plain 32-bit integer.
BAD_VALUE = 120

# Count window: the newest three samples of a key, moving by one sample.
WINDOW_SIZE = 3
WINDOW_SLIDE = 1

# Level written into every alert tuple.
ALERT_LEVEL = 3

# Night hours add one to the threshold: from NIGHT_START:00 to DAY_START:00.
NIGHT_START_HOUR = 20
DAY_START_HOUR = 7

# Alert JSON constants: the sample type and the filler of the two spare columns.
ALERT_SAMPLE_TYPE = "Os_Cpu"
ALERT_FILLER = "------"

# Topics: host samples and database statistics.
HOST_TOPIC = "osmonitor"
DB_TOPIC = "dbmetric"

# Window key and arrival order of the message topic.
SAMPLE_KEY = ("oracle_sid", "hostname")
ARRIVAL_ORDER = ("ingest_ts", "msg_partition", "msg_offset")
OFFSET_KEY = ("msg_partition", "msg_offset")
