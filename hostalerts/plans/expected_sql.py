"""DuckDB SQL stating what the batch jobs return, for tests.

Each constant is a complete query over views named like the tables
(``metric_messages``, ``host_threshold``, ``person``, ``agent_lines``,
``events``) and is named after the job whose result it states.  The SQL is
written independently of the Spark code: it parses bodies with DuckDB's own
JSON functions and computes windows with DuckDB's window functions.
"""

# Host-sample records, each captured offset once (repeats are identical rows).
_RECORDS = """
records AS (
    SELECT DISTINCT msg_partition, msg_offset, ingest_ts, value
    FROM metric_messages
    WHERE topic = 'osmonitor'
)"""

# Bodies that are one JSON object; the five keys must each hold a string,
# number or null.  DuckDB's integer guard: trim, then a full match on
# [+-]?[0-9]+ before the cast, since TRY_CAST alone accepts '85.5' or '1e2'.
_SAMPLES = _RECORDS + """,
objects AS (
    SELECT *,
        CASE WHEN json_valid(value) THEN
            CASE WHEN json_type(value) = 'OBJECT' THEN value END
        END AS body
    FROM records
),
checked AS (
    SELECT *,
        coalesce(
            json_type(body, '$.oracle_sid') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            AND json_type(body, '$.hostname') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            AND json_type(body, '$.metric_type') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            AND json_type(body, '$.metric_value') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            AND json_type(body, '$.metric_tm') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY'),
            false) AS valid
    FROM objects
),
samples AS (
    SELECT msg_partition, msg_offset, ingest_ts, value,
        CASE WHEN valid THEN body ->> '$.oracle_sid' ELSE 'flink' END AS oracle_sid,
        CASE WHEN valid THEN body ->> '$.hostname' ELSE 'xxxx-mon' END AS hostname,
        CASE WHEN valid THEN body ->> '$.metric_type' ELSE 'cpu_usage' END AS metric_type,
        CASE WHEN valid THEN body ->> '$.metric_value' ELSE '10' END AS metric_value,
        CASE WHEN valid THEN body ->> '$.metric_tm' ELSE '201701010000' END AS metric_tm,
        NOT valid AS malformed
    FROM checked
),
latest AS (
    SELECT hostname, coalesce(threshold, 0) AS threshold
    FROM (
        SELECT hostname, threshold,
            row_number() OVER (PARTITION BY hostname ORDER BY updated_at DESC, threshold_id DESC) AS rk
        FROM host_threshold
        WHERE hostname IS NOT NULL
    )
    WHERE rk = 1
),
valued AS (
    SELECT s.*,
        coalesce(
            CASE WHEN regexp_full_match(trim(s.metric_value), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(s.metric_value) AS INTEGER) END,
            120) AS v,
        coalesce(l.threshold, 85) AS threshold,
        coalesce(l.threshold, 85)
            + CASE WHEN hour(s.ingest_ts) >= 20 OR hour(s.ingest_ts) < 7 THEN 1 ELSE 0 END AS lim
    FROM samples s
    LEFT JOIN latest l ON s.hostname = l.hostname
),
windows AS (
    SELECT *,
        list(v) OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS win
    FROM valued
)"""

_ALERT_JSON = """json_object(
        'ORACLE_SID', oracle_sid,
        'HOSTNAME', hostname,
        'SAMPLE_TYPE', 'Os_Cpu',
        'SAMPLE_VALUE', CAST(v AS VARCHAR),
        'EXT_COL1', '------',
        'EXT_COL2', '------',
        'SAMPLE_TM', metric_tm)::VARCHAR"""

TOPIC_VALUES = "WITH" + _RECORDS + """
SELECT msg_partition, msg_offset, ingest_ts AS timestamp, value FROM records"""

LINE_VALUES = "SELECT line_no, line FROM agent_lines"

PERSON_BY_NAME = "SELECT name, age FROM person WHERE name = 'zhe'"

PARSE_SAMPLES = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, ingest_ts, oracle_sid, hostname, metric_type,
    metric_value, metric_tm, 85 AS threshold, malformed
FROM samples"""

MALFORMED_MESSAGES = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, ingest_ts, value FROM samples WHERE malformed"""

SAFE_INT_VALUES = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, metric_value, v FROM valued"""

LAST_MATCH_THRESHOLDS = "WITH" + _SAMPLES + """
SELECT hostname, threshold FROM latest"""

CURRENT_THRESHOLDS = """
SELECT hostname, threshold, updated_at, threshold_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY hostname ORDER BY updated_at DESC, threshold_id DESC) AS rk
    FROM host_threshold
    WHERE hostname IS NOT NULL
)
WHERE rk = 1"""

ENRICH_SAMPLES = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, ingest_ts, oracle_sid, hostname, metric_type,
    metric_value, metric_tm, threshold, malformed
FROM valued"""

UNORDERED_LOOKUP = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, hostname, threshold FROM valued"""

ORDERED_LOOKUP = "WITH" + _SAMPLES + """
SELECT row_number() OVER (ORDER BY ingest_ts, msg_partition, msg_offset) AS pos,
    msg_partition, msg_offset, hostname, threshold
FROM valued"""

THRESHOLD_AS_OF = "WITH" + _SAMPLES + """
, history AS (
    SELECT hostname, updated_at, threshold_id, coalesce(threshold, 0) AS threshold
    FROM host_threshold WHERE hostname IS NOT NULL
)
SELECT s.msg_partition, s.msg_offset, s.ingest_ts, s.hostname,
    coalesce((
        SELECT h.threshold FROM history h
        WHERE h.hostname = s.hostname AND h.updated_at <= s.ingest_ts
        ORDER BY h.updated_at DESC, h.threshold_id DESC
        LIMIT 1), 85) AS threshold
FROM samples s"""

NIGHT_THRESHOLDS = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, ingest_ts, threshold, lim FROM valued"""

BREACH_FLAGS = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, v, lim, v >= lim AS breach FROM valued"""

COUNT_WINDOWS = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, oracle_sid, hostname, win, CAST(len(win) AS INTEGER) AS n
FROM windows"""

WINDOW_BREACH_COUNTS = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, CAST(len(win) AS INTEGER) AS n, lim,
    CAST(len(list_filter(win, lambda x: x >= lim)) AS INTEGER) AS breaches
FROM windows"""

ALERT_TUPLES = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, oracle_sid, hostname, CAST(v AS VARCHAR) AS sample_value,
    metric_tm AS sample_tm, v AS last_value, 3 AS level
FROM windows
WHERE len(win) = 3 AND list_min(win) >= lim"""

VALUE_DELTA = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, '0.0' AS delta
FROM windows
WHERE len(win) = 3 AND list_min(win) >= lim"""

ALERT_JSON = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS json
FROM valued"""

CPU_ALERTS = "WITH" + _SAMPLES + """
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS alert
FROM windows
WHERE len(win) = 3 AND list_min(win) >= lim"""

CPU_ALERTS_DROP_MALFORMED = ("WITH" + _SAMPLES + """
, readable AS (
    SELECT *,
        list(v) OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rwin
    FROM valued
    WHERE NOT malformed
)
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS alert
FROM readable
WHERE len(rwin) = 3 AND list_min(rwin) >= lim""")

CPU_ALERTS_BY_TYPE = ("WITH" + _SAMPLES + """
, typed AS (
    SELECT *,
        list(v) OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS cpu_win
    FROM valued
    WHERE metric_type = 'cpu_usage'
)
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS alert
FROM typed
WHERE len(cpu_win) = 3 AND list_min(cpu_win) >= lim""")

CPU_ALERTS_CUSTOM_WINDOW = ("WITH" + _SAMPLES + """
, wide AS (
    SELECT *,
        list(v) OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset
            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS win5,
        row_number() OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset) AS num
    FROM valued
)
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS alert
FROM wide
WHERE num % 2 = 0 AND len(win5) = 5 AND list_min(win5) >= lim""")

CPU_ALERTS_DAILY_INCREMENT = CPU_ALERTS + """
    AND CAST(ingest_ts AS DATE) = DATE '2026-03-05'"""

CPU_ALERTS_ASOF = ("WITH" + _SAMPLES + """
, history AS (
    SELECT hostname, updated_at, threshold_id, coalesce(threshold, 0) AS threshold
    FROM host_threshold WHERE hostname IS NOT NULL
),
as_of_rows AS (
    SELECT s.*,
        coalesce((
            SELECT h.threshold FROM history h
            WHERE h.hostname = s.hostname AND h.updated_at <= s.ingest_ts
            ORDER BY h.updated_at DESC, h.threshold_id DESC
            LIMIT 1), 85)
        + CASE WHEN hour(s.ingest_ts) >= 20 OR hour(s.ingest_ts) < 7 THEN 1 ELSE 0 END AS lim_asof
    FROM valued s
),
asof_windows AS (
    SELECT *,
        list(v) OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS awin
    FROM as_of_rows
)
SELECT msg_partition, msg_offset, """ + _ALERT_JSON + """ AS alert
FROM asof_windows
WHERE len(awin) = 3 AND list_min(awin) >= lim_asof""")

HOST_ALERT_DAILY = "WITH" + _SAMPLES + """
SELECT hostname, CAST(ingest_ts AS DATE) AS day,
    count(*) AS samples,
    count(*) FILTER (WHERE v >= lim) AS breaches,
    count(*) FILTER (WHERE len(win) = 3 AND list_min(win) >= lim) AS alerts,
    max(v) AS max_value
FROM windows
GROUP BY hostname, CAST(ingest_ts AS DATE)"""

ALERT_RUNS = "WITH" + _SAMPLES + """
, numbered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY oracle_sid, hostname
            ORDER BY ingest_ts, msg_partition, msg_offset) AS sample_pos
    FROM windows
),
alerting AS (
    SELECT *,
        sample_pos - row_number() OVER (
            PARTITION BY oracle_sid, hostname ORDER BY sample_pos) AS run
    FROM numbered
    WHERE len(win) = 3 AND list_min(win) >= lim
)
SELECT oracle_sid, hostname,
    arg_min(msg_partition, sample_pos) AS first_partition,
    arg_min(msg_offset, sample_pos) AS first_offset,
    arg_max(msg_partition, sample_pos) AS last_partition,
    arg_max(msg_offset, sample_pos) AS last_offset,
    count(*) AS alerts,
    max(v) AS peak_value,
    min(ingest_ts) AS started_at,
    max(ingest_ts) AS ended_at
FROM alerting
GROUP BY oracle_sid, hostname, run"""

SILENT_HOSTS = "WITH" + _SAMPLES + """
, readable AS (
    SELECT hostname, ingest_ts,
        lag(ingest_ts) OVER (
            PARTITION BY hostname ORDER BY ingest_ts, msg_partition, msg_offset) AS last_seen
    FROM samples
    WHERE NOT malformed AND hostname IS NOT NULL
)
SELECT hostname, last_seen, ingest_ts AS resumed,
    (epoch_us(ingest_ts) - epoch_us(last_seen)) / 1000000.0 AS silent_seconds
FROM readable
WHERE last_seen IS NOT NULL
  AND (epoch_us(ingest_ts) - epoch_us(last_seen)) / 1000000.0 > 21600"""

THRESHOLD_EDIT_EFFECT = "WITH" + _SAMPLES + """
, alert_times AS (
    SELECT hostname, ingest_ts FROM windows
    WHERE len(win) = 3 AND list_min(win) >= lim AND hostname IS NOT NULL
)
SELECT e.threshold_id, e.hostname, e.updated_at, e.threshold,
    (SELECT count(*) FROM alert_times a
     WHERE a.hostname = e.hostname
       AND a.ingest_ts >= e.updated_at - INTERVAL 1 DAY AND a.ingest_ts < e.updated_at) AS alerts_before,
    (SELECT count(*) FROM alert_times a
     WHERE a.hostname = e.hostname
       AND a.ingest_ts >= e.updated_at AND a.ingest_ts < e.updated_at + INTERVAL 1 DAY) AS alerts_after
FROM host_threshold e
WHERE e.hostname IS NOT NULL"""

SORT_VALUES = """
SELECT row_number() OVER (ORDER BY value ASC NULLS LAST) AS pos, value
FROM events"""

COUNT_SUFFIX = """
SELECT CAST(count(*) AS BIGINT) AS n
FROM (
    SELECT unnest(string_split(line, ' ')) AS word FROM agent_lines
    UNION ALL SELECT 'four'
    UNION ALL SELECT 'five'
)
WHERE suffix(word, 'e')"""

TOKEN_LENGTHS = """
SELECT line_no, CAST(pos AS INTEGER) AS pos, CAST(length(word) AS INTEGER) AS len
FROM (
    SELECT line_no, unnest(string_split(line, ' ')) AS word,
        unnest(generate_series(1, len(string_split(line, ' ')))) AS pos
    FROM agent_lines
)
WHERE length(word) > 3"""

BY_QUERY = {
    "topic_values": TOPIC_VALUES,
    "line_values": LINE_VALUES,
    "person_by_name": PERSON_BY_NAME,
    "parse_samples": PARSE_SAMPLES,
    "malformed_messages": MALFORMED_MESSAGES,
    "safe_int_values": SAFE_INT_VALUES,
    "last_match_thresholds": LAST_MATCH_THRESHOLDS,
    "current_thresholds": CURRENT_THRESHOLDS,
    "enrich_samples": ENRICH_SAMPLES,
    "unordered_lookup": UNORDERED_LOOKUP,
    "ordered_lookup": ORDERED_LOOKUP,
    "threshold_as_of": THRESHOLD_AS_OF,
    "night_thresholds": NIGHT_THRESHOLDS,
    "breach_flags": BREACH_FLAGS,
    "count_windows": COUNT_WINDOWS,
    "window_breach_counts": WINDOW_BREACH_COUNTS,
    "alert_tuples": ALERT_TUPLES,
    "value_delta": VALUE_DELTA,
    "alert_json": ALERT_JSON,
    "cpu_alerts": CPU_ALERTS,
    "cpu_alerts_drop_malformed": CPU_ALERTS_DROP_MALFORMED,
    "cpu_alerts_by_type": CPU_ALERTS_BY_TYPE,
    "cpu_alerts_custom_window": CPU_ALERTS_CUSTOM_WINDOW,
    "cpu_alerts_daily_increment": CPU_ALERTS_DAILY_INCREMENT,
    "cpu_alerts_asof": CPU_ALERTS_ASOF,
    "sort_values": SORT_VALUES,
    "host_alert_daily": HOST_ALERT_DAILY,
    "alert_runs": ALERT_RUNS,
    "silent_hosts": SILENT_HOSTS,
    "threshold_edit_effect": THRESHOLD_EDIT_EFFECT,
    "count_suffix": COUNT_SUFFIX,
    "token_lengths": TOKEN_LENGTHS,
}
