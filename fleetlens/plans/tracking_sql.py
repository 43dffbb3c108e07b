"""Reference SQL (DuckDB dialect) for the tracking-topic jobs.

Each constant states, independently of the Spark code, what a job returns
over tables registered as views under their own names. Tests run both and
compare the rows.
"""

# Valid tracking messages, one per record id. A payload is valid when it is
# one JSON object with keys among the six fields, each absent, null or scalar.
VALID_MESSAGES_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset")
         topic, partition, "offset", "timestamp" AS broker_time, key, value
  FROM tracking_topic
), txt AS (
  SELECT *, decode(value) AS body FROM recs
), checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null'
      WHEN NOT json_valid(body) THEN 'malformed'
      WHEN json_type(body) = 'NULL' THEN 'null'
      WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN len(list_filter(json_keys(body), lambda k: k NOT IN
           ('timestamp', 'vehicle_id', 'group_id', 'event', 'location', 'message'))) > 0 THEN 'unknown_field'
      WHEN coalesce(json_type(body, '$.timestamp'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(body, '$.vehicle_id'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(body, '$.group_id'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(body, '$.event'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(body, '$.location'), '') IN ('OBJECT', 'ARRAY')
        OR coalesce(json_type(body, '$.message'), '') IN ('OBJECT', 'ARRAY') THEN 'wrong_type'
    END AS reason
  FROM txt
)
SELECT topic, partition, "offset", broker_time, key, value, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.timestamp') END AS "timestamp",
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.vehicle_id') END AS vehicle_id,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.group_id') END AS group_id,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.event') END AS event,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.location') END AS location,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.message') END AS message
FROM checked
"""

VEHICLE_COUNTS_SQL = f"""
SELECT vehicle_id AS key, count(*) AS count
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND vehicle_id IS NOT NULL GROUP BY 1
"""

GROUP_COUNTS_SQL = f"""
SELECT group_id AS key, count(*) AS count
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND group_id IS NOT NULL GROUP BY 1
"""

EVENT_COUNTS_SQL = f"""
SELECT event AS key, count(*) AS count
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND event IS NOT NULL GROUP BY 1
"""

DIMENSION_COUNTS_SQL = f"""
SELECT 'vehicle' AS dimension, key, count FROM ({VEHICLE_COUNTS_SQL})
UNION ALL SELECT 'group', key, count FROM ({GROUP_COUNTS_SQL})
UNION ALL SELECT 'event', key, count FROM ({EVENT_COUNTS_SQL})
"""

STRICT_ROWS_SQL = f"""
SELECT partition, "offset", "timestamp", vehicle_id, group_id, event, location, message
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL
"""

REJECTS_SQL = f"""
SELECT partition, "offset", value, reason FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NOT NULL
"""

TOPIC_SCAN_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", "timestamp", "timestampType"
FROM tracking_topic
"""

KEYED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", key, value
FROM tracking_topic WHERE key IS NOT NULL AND value IS NOT NULL
"""

REKEYED_SQL = f"""
SELECT partition, "offset", vehicle_id AS new_key, value FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL
"""

# Running count of each vehicle at every valid message, in broker-time order.
VEHICLE_CHANGELOG_SQL = f"""
SELECT vehicle_id AS key, partition, "offset",
       row_number() OVER (PARTITION BY vehicle_id ORDER BY broker_time, partition, "offset") AS count
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND vehicle_id IS NOT NULL
"""

GROUP_COUNT_LINES_SQL = f"""
SELECT key || ': ' || CAST(count AS VARCHAR) AS line FROM ({GROUP_COUNTS_SQL})
"""

# Lenient decoding: any JSON object whose six fields are absent, null or scalar.
LENIENT_ROWS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", decode(value) AS body
  FROM tracking_topic WHERE value IS NOT NULL
), ok AS (
  SELECT * FROM recs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.timestamp'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(body, '$.vehicle_id'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(body, '$.group_id'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(body, '$.event'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(body, '$.location'), '') NOT IN ('OBJECT', 'ARRAY')
    AND coalesce(json_type(body, '$.message'), '') NOT IN ('OBJECT', 'ARRAY')
)
SELECT partition, "offset",
       json_extract_string(body, '$.timestamp') AS "timestamp",
       json_extract_string(body, '$.vehicle_id') AS vehicle_id,
       json_extract_string(body, '$.group_id') AS group_id,
       json_extract_string(body, '$.event') AS event,
       json_extract_string(body, '$.location') AS location,
       json_extract_string(body, '$.message') AS message
FROM ok
"""

LIVE_LOG_SQL = f"""
SELECT partition, "offset", "timestamp", vehicle_id, event FROM ({LENIENT_ROWS_SQL})
"""

# Every count update of the three dimensions, in broker-time order.
DIMENSION_CHANGELOG_SQL = f"""
WITH m AS (SELECT * FROM ({VALID_MESSAGES_SQL}) v WHERE reason IS NULL),
long AS (
  SELECT 'vehicle' AS dimension, vehicle_id AS key, partition, "offset", broker_time FROM m WHERE vehicle_id IS NOT NULL
  UNION ALL SELECT 'group', group_id, partition, "offset", broker_time FROM m WHERE group_id IS NOT NULL
  UNION ALL SELECT 'event', event, partition, "offset", broker_time FROM m WHERE event IS NOT NULL
)
SELECT dimension, key, partition, "offset",
       row_number() OVER (PARTITION BY dimension, key ORDER BY broker_time, partition, "offset") AS count
FROM long
"""

CHANGELOG_FEED_SQL = f"""
SELECT dimension, key, partition, "offset", count,
       '/topic/track/by' || dimension AS destination,
       CAST(json_object(dimension, key, 'count', count) AS VARCHAR) AS payload,
       unhex(lpad(hex(count), 16, '0')) AS value_bytes
FROM ({DIMENSION_CHANGELOG_SQL})
"""

LATEST_COUNTS_SQL = f"""
SELECT dimension, key, arg_max(count, count) AS count FROM ({DIMENSION_CHANGELOG_SQL}) GROUP BY 1, 2
"""

CURRENT_FEED_SQL = f"""
SELECT '/topic/track/by' || dimension AS destination,
       CAST(json_object(dimension, key, 'count', count) AS VARCHAR) AS payload
FROM ({DIMENSION_COUNTS_SQL})
"""

VEHICLE_COUNT_RECORDS_SQL = f"""
SELECT encode(key) AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM ({VEHICLE_COUNTS_SQL})
"""

# Event time of a payload: digits are epoch milliseconds, ISO text without a
# zone is UTC, anything else unreadable.
EVENT_TIME_SQL = r"""
CASE
  WHEN trim("timestamp") = '' THEN NULL
  WHEN regexp_full_match(trim("timestamp"), '[0-9]+') THEN epoch_ms(TRY_CAST(trim("timestamp") AS BIGINT))
  WHEN regexp_matches(trim("timestamp"), '\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
       THEN CAST(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) AS TIMESTAMP)
  ELSE CAST(TRY_CAST(trim("timestamp") || 'Z' AS TIMESTAMPTZ) AS TIMESTAMP)
END
"""

TIMED_MESSAGES_SQL = f"""
SELECT partition, "offset", CAST(broker_time AS TIMESTAMP) AS broker_time, vehicle_id, event,
       {EVENT_TIME_SQL} AS event_time
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL
"""

MINUTE_ROLLUP_SQL = f"""
SELECT date_trunc('minute', event_time) AS bucket_start, vehicle_id, event, count(*) AS events
FROM ({TIMED_MESSAGES_SQL}) t WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

LATE_FLAGS_SQL = f"""
SELECT partition, "offset",
       coalesce(abs(epoch_us(event_time) - epoch_us(broker_time)) > 600000000, true) AS is_late
FROM ({TIMED_MESSAGES_SQL})
"""

# Records kept by a ten-minute event-time watermark, judged one record at a
# time in broker-time order, then counted per minute and event.
WATERMARKED_ROLLUP_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED_MESSAGES_SQL}) x WHERE event_time IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY broker_time, partition, "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM t
)
SELECT date_trunc('minute', event_time) AS bucket_start, event, count(*) AS events
FROM w
WHERE seen IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > seen - INTERVAL 10 MINUTE
GROUP BY 1, 2
"""

GROUP_JOB_SQL = f"""
SELECT key AS group_id, count FROM ({GROUP_COUNTS_SQL})
"""

REKEY_REPUBLISH_SQL = f"""
SELECT encode(vehicle_id) AS key, value, partition AS source_partition, "offset" AS source_offset
FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND vehicle_id IS NOT NULL
"""

SEGMENTS_SQL = f"""
SELECT date_trunc('hour', date_trunc('minute', event_time)) AS segment,
       date_trunc('minute', event_time) AS bucket_start, event, count(*) AS events
FROM ({TIMED_MESSAGES_SQL}) t WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_CHANGELOG_SQL = f"""
SELECT dimension, key, partition, "offset", count FROM ({DIMENSION_CHANGELOG_SQL})
"""

BOARD_SQL = f"""
SELECT k.dimension, k.key, k.position, c.count
FROM dashboard_keys k LEFT JOIN ({DIMENSION_COUNTS_SQL}) c ON c.dimension = k.dimension AND c.key = k.key
"""

# The same, run once a day: a day's watermark comes from the days before.
DAILY_WATERMARK_ROLLUP_SQL = f"""
WITH t AS (SELECT *, CAST(broker_time AS DATE) AS day FROM ({TIMED_MESSAGES_SQL}) x WHERE event_time IS NOT NULL),
days AS (
  SELECT day, max(max(event_time)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM t GROUP BY day
)
SELECT date_trunc('minute', event_time) AS bucket_start, event, count(*) AS events FROM t JOIN days USING (day)
WHERE watermark IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > watermark GROUP BY 1, 2
"""

PUBLISHED_UPDATES_SQL = f"""
SELECT destination, key, count, value_bytes, payload FROM ({CHANGELOG_FEED_SQL})
"""
