"""Reference SQL (DuckDB dialect) for the movement jobs and the live state of the fleet."""

from fleetlens.plans.tracking_sql import EVENT_TIME_SQL, VALID_MESSAGES_SQL

HAPPENED_SQL = f"""
SELECT * FROM (
  SELECT partition, "offset", vehicle_id, group_id, event, location, message, {EVENT_TIME_SQL} AS event_time
  FROM ({VALID_MESSAGES_SQL}) m WHERE reason IS NULL AND vehicle_id IS NOT NULL
) t WHERE event_time IS NOT NULL
"""

FLEET_STATE_SQL = f"""
SELECT vehicle_id, event_time AS seen_at, group_id, event, location, message FROM ({HAPPENED_SQL})
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time DESC, partition DESC, "offset" DESC) = 1
"""

GEOFENCE_VISITS_SQL = f"""
SELECT vehicle_id, partition, "offset", event_time AS entered_at, CASE WHEN next_event = 'GEO-OUT' THEN next_time END AS left_at
FROM (
  SELECT *, lead(event) OVER w AS next_event, lead(event_time) OVER w AS next_time
  FROM ({HAPPENED_SQL}) WHERE event IN ('GEO-IN', 'GEO-OUT')
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, partition, "offset")
) WHERE event = 'GEO-IN'
"""

_POSITION = r"'[+-]?[0-9]+(\.[0-9]+)?,[+-]?[0-9]+(\.[0-9]+)?'"

POSITIONS_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(location, {_POSITION}) AND abs(CAST(split_part(location, ',', 1) AS DOUBLE)) <= 90
                AND abs(CAST(split_part(location, ',', 2) AS DOUBLE)) <= 180 THEN CAST(split_part(location, ',', 1) AS DOUBLE) END AS lat,
       CASE WHEN lat IS NOT NULL THEN CAST(split_part(location, ',', 2) AS DOUBLE) END AS lon
FROM ({HAPPENED_SQL})
"""

# Distance from the position before, by the haversine formula.
_LEG = """CASE WHEN lag(lat) OVER w IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
  + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) END"""

DAILY_DISTANCE_SQL = f"""
SELECT vehicle_id, CAST(event_time AS DATE) AS day, count(*) AS positions, coalesce(sum(leg), 0) AS distance_km
FROM (SELECT *, {_LEG} AS leg FROM ({POSITIONS_SQL}) WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, partition, "offset"))
GROUP BY 1, 2
"""

TRIPS_SQL = f"""
WITH gaps AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM ({POSITIONS_SQL}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, partition, "offset")
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY vehicle_id ORDER BY event_time, partition, "offset") AS trip FROM gaps
), legs AS (
  SELECT vehicle_id, trip, {_LEG} AS leg FROM numbered WHERE lat IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY event_time, partition, "offset")
), driven AS (SELECT vehicle_id, trip, sum(leg) AS km FROM legs GROUP BY 1, 2)
SELECT vehicle_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS messages, coalesce(any_value(km), 0) AS distance_km
FROM numbered LEFT JOIN driven USING (vehicle_id, trip) GROUP BY vehicle_id, trip
"""

SILENCES_SQL = f"""
SELECT vehicle_id, silent_since, heard_again FROM (
  SELECT vehicle_id, broker_time AS silent_since, lead(broker_time) OVER (PARTITION BY vehicle_id ORDER BY broker_time) AS heard_again
  FROM (SELECT DISTINCT vehicle_id, broker_time FROM ({VALID_MESSAGES_SQL}) WHERE reason IS NULL AND vehicle_id IS NOT NULL AND broker_time IS NOT NULL)
) WHERE epoch_us(coalesce(heard_again, (SELECT max("timestamp") FROM tracking_topic))) - epoch_us(silent_since) > 86400000000
"""
