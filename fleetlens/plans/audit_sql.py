"""Reference SQL (DuckDB dialect) for the audit-event jobs."""

AUDIT_EVENTS_SQL = """
SELECT DISTINCT event_uuid, "timestamp", system, actor, action, objects, location, message, received_at
FROM audit_events
"""

LOGIN_COUNTS_SQL = f"""
SELECT actor, count(*) AS logins FROM ({AUDIT_EVENTS_SQL}) e
WHERE action = 'LOGIN' AND actor IS NOT NULL GROUP BY 1
"""

LATE_FLAGS_SQL = f"""
SELECT event_uuid,
       coalesce(abs(epoch_us(epoch_ms("timestamp")) - epoch_us(received_at)) > 600000000, true) AS is_late
FROM ({AUDIT_EVENTS_SQL}) e
"""

MINUTE_ROLLUP_SQL = f"""
SELECT date_trunc('minute', epoch_ms("timestamp")) AS bucket_start, system, action, count(*) AS events
FROM ({AUDIT_EVENTS_SQL}) e WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

SEGMENTED_ROLLUP_SQL = f"""
SELECT date_trunc('hour', bucket_start) AS segment, bucket_start, system, action, events FROM ({MINUTE_ROLLUP_SQL})
"""

# Events kept by a ten-minute watermark judged one row at a time in arrival order.
WATERMARKED_ROLLUP_SQL = f"""
WITH t AS (SELECT *, epoch_ms("timestamp") AS event_time FROM ({AUDIT_EVENTS_SQL}) e WHERE "timestamp" IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY received_at, event_uuid
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM t
)
SELECT date_trunc('minute', event_time) AS bucket_start, system, action, count(*) AS events
FROM w
WHERE seen IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > seen - INTERVAL 10 MINUTE
GROUP BY 1, 2, 3
"""

REPAIRED_ROLLUP_SQL = """
WITH e AS (
  SELECT epoch_ms("timestamp") AS t, system, action,
         coalesce(abs(epoch_us(epoch_ms("timestamp")) - epoch_us(received_at)) <= 600000000, false) AS live
  FROM (SELECT DISTINCT * FROM audit_events) WHERE "timestamp" IS NOT NULL
)
SELECT date_trunc('hour', t) AS segment, date_trunc('minute', t) AS bucket_start, system, action,
       count(*) FILTER (live) AS live_events, count(*) FILTER (NOT live) AS added_events, count(*) AS events
FROM e GROUP BY 1, 2, 3, 4
"""

STEP_TRANSITIONS_SQL = """
WITH n AS (
  SELECT system, action, lead(system) OVER w AS next_system, lead(action) OVER w AS next_action, lead("timestamp") OVER w - "timestamp" AS gap
  FROM (SELECT DISTINCT * FROM audit_events) WHERE "timestamp" IS NOT NULL AND actor IS NOT NULL
  WINDOW w AS (PARTITION BY actor ORDER BY "timestamp", event_uuid NULLS FIRST, system NULLS FIRST, action NULLS FIRST)
)
SELECT system, action, next_system, next_action, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY system, action) AS share, median(gap) AS median_gap_ms
FROM n WHERE gap IS NOT NULL GROUP BY 1, 2, 3, 4
"""

FANOUT_SQL = f"""
SELECT 'json' AS sink, event_uuid FROM ({AUDIT_EVENTS_SQL})
UNION ALL SELECT 'parquet', event_uuid FROM ({AUDIT_EVENTS_SQL})
"""

AUTO_ROLLUP_SQL = """
SELECT date_trunc('minute', epoch_ms("timestamp")) AS bucket_start, system, actor, action,
       CASE WHEN len(objects) > 0 THEN objects END AS objects, message,
       CASE WHEN location.lat IS NOT NULL AND location.lon IS NOT NULL THEN [location.lat, location.lon] END AS geo, count(*) AS events
FROM (SELECT DISTINCT * FROM audit_events) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""
