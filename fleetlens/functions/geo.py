"""Positions on the earth: reading them from text, and the distance between two."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_POSITION = r"^([+-]?[0-9]+(?:\.[0-9]+)?),([+-]?[0-9]+(?:\.[0-9]+)?)$"


def parse_position(text: Column) -> Column:
    """``struct<lat, lon>`` in degrees from text such as ``52.5,-13.4``; null if it is no such
    text or lies outside 90 and 180 degrees."""
    lat, lon = (F.regexp_extract(text, _POSITION, k).try_cast("double") for k in (1, 2))
    return F.when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.struct(lat.alias("lat"), lon.alias("lon")))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions (structs with lat and lon in degrees) in kilometres; null if either is."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    across = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(b["lon"] - a["lon"]) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))
