"""Reference SQL (DuckDB dialect) for the log-line jobs.

Java's ``.`` matches no line terminator (\n, \r, U+0085, U+2028, U+2029) while
DuckDB's matches all but \n, so the pattern below spells ``.`` out.
"""

from fleetlens.plans.tracking_sql import EVENT_TIME_SQL, VALID_MESSAGES_SQL

_ANY = "[^\\n\\r\\x{85}\\x{2028}\\x{2029}]"
_PATTERN = (
    r"\[\[(ANY*)\]\]\s(ANY*)\s(ANY*)\s\*\s(ANY*)\s\*\s\(\+?(ANY\d*)\)\s(ANY*)".replace("ANY", _ANY)
)

PARSED_LINES_SQL = f"""
SELECT file_name, line_no, regexp_matches(line, '{_PATTERN}') AS parsed,
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 1) END AS "timestamp",
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 2) END AS vehicle_id,
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 3) END AS group_id,
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 4) END AS event,
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 5) END AS location,
       CASE WHEN regexp_matches(line, '{_PATTERN}') THEN regexp_extract(line, '{_PATTERN}', 6) END AS message
FROM tracking_lines
"""

LOG_COUNTS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_LINES_SQL}) x WHERE parsed)
SELECT 'vehicle' AS dimension, vehicle_id AS key, count(*) AS count FROM p GROUP BY 2
UNION ALL SELECT 'group', group_id, count(*) FROM p GROUP BY 2
UNION ALL SELECT 'event', event, count(*) FROM p GROUP BY 2
"""

RECONCILIATION_SQL = f"""
WITH both_sides AS (
  SELECT vehicle_id, "timestamp", 1 AS logged FROM ({PARSED_LINES_SQL}) WHERE parsed
  UNION ALL SELECT vehicle_id, "timestamp", 0 FROM ({VALID_MESSAGES_SQL}) WHERE reason IS NULL
), dated AS (SELECT vehicle_id, CAST({EVENT_TIME_SQL} AS DATE) AS day, logged FROM both_sides)
SELECT vehicle_id, day, sum(logged) AS log_messages, sum(1 - logged) AS topic_messages
FROM dated WHERE vehicle_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
