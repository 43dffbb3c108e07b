"""Jobs on how vehicles move: geofence visits, distance per day and trips.

All use the time that a message names, not its arrival, and order a vehicle's
messages by it. Messages without a vehicle or a readable time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import distance_km, parse_position
from fleetlens.functions.time import interval_seconds, parse_event_time, utc_text
from fleetlens.operators.neighbours import with_latest, with_neighbour
from fleetlens.plans.tracking import messages
from fleetlens.session import stage

#: A vehicle's messages in the order in which they happened.
ORDER = ["event_time", "partition", "offset"]


def _happened(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Valid messages with vehicle_id, event_time, their record's place and ``fields``."""
    rows = messages(spark, tables_dir, fields=("timestamp", "vehicle_id", *fields))
    timed = rows.select("vehicle_id", parse_event_time(F.col("timestamp")).alias("event_time"), "partition", "offset", *fields)
    return timed.filter("vehicle_id IS NOT NULL AND event_time IS NOT NULL")


def geofence_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry into a geofence, with the time of the exit that ends the visit: the
    vehicle's next geofence message, if that is an exit. An entry after an entry leaves the first open."""
    crossings = stage(_happened(spark, tables_dir, "event").filter("event IN ('GEO-IN', 'GEO-OUT')"), "geofence-crossings")
    paired = with_neighbour(crossings, ["vehicle_id"], ORDER, ["event", "event_time"], "next", following=True)
    left = F.when(F.col("next.event") == "GEO-OUT", F.col("next.event_time"))
    return paired.filter("event = 'GEO-IN'").select("vehicle_id", "partition", "offset", F.col("event_time").alias("entered_at"), left.alias("left_at"))


def daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions and kilometres of every vehicle and UTC day. A leg counts on the day of its end,
    so a day can have one from the day before; a day without legs has 0."""
    located = _happened(spark, tables_dir, "location").withColumn("position", parse_position(F.col("location")))
    positions = stage(located.filter("position IS NOT NULL").drop("location"), "positions")
    legs = with_neighbour(positions, ["vehicle_id"], ORDER, ["position"])
    day = utc_text(F.col("event_time")).substr(1, 10).cast("date").alias("day")
    leg = F.coalesce(distance_km(F.col("previous.position"), F.col("position")), F.lit(0.0))
    return legs.groupBy("vehicle_id", day).agg(F.count("*").alias("positions"), F.sum(leg).alias("distance_km"))


def trips(spark: SparkSession, tables_dir: str, silence: str = "30 minutes") -> DataFrame:
    """Trips of every vehicle: a new one starts where it was silent for longer than ``silence``.
    Each has its first and last time, its messages, and the kilometres between its positions."""
    timed = _happened(spark, tables_dir, "location")
    spoken = stage(timed.withColumn("position", parse_position(F.col("location"))).drop("location"), "vehicle-messages")
    before = with_neighbour(spoken, ["vehicle_id"], ORDER, ["event_time"])
    gap = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    starts = F.when(gap.isNull() | (gap > interval_seconds(silence) * 1_000_000), F.col("event_time"))
    marked = stage(before.withColumn("starts", starts).drop("previous"), "trip-starts")
    trip = ["vehicle_id", "started_at"]
    grouped = stage(with_latest(marked, ["vehicle_id"], ORDER, "starts", "started_at").drop("starts"), "trip-messages")
    # Positions of one trip follow each other, whatever messages without one lie between them.
    legs = with_neighbour(grouped.filter("position IS NOT NULL"), ["vehicle_id"], ORDER, ["position", "started_at"])
    driven = F.when(F.col("previous.started_at") == F.col("started_at"), distance_km(F.col("previous.position"), F.col("position")))
    distance = legs.groupBy(*trip).agg(F.sum(driven).alias("distance_km"))
    whole = grouped.groupBy(*trip).agg(F.max("event_time").alias("ended_at"), F.count("*").alias("messages"))
    return whole.join(distance, trip, "left").select(*trip, "ended_at", "messages", F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"))
