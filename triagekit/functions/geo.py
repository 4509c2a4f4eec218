"""Great-circle distance and the drive-time estimate built on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.numeric import round_half_even

#: Sphere radius in metres used for haversine distances (WGS-84 equatorial).
EARTH_RADIUS_M = 6378137.0
#: Metres in a statute mile.
METRES_PER_MILE = 1609.344
#: Road miles per straight-line mile, after adding one mile of access.
ROAD_FACTOR = 1.3
#: Average ground ambulance speed in miles per hour.
GROUND_MPH = 30.0


def haversine(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
              unit: str = "miles", radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance between two points, longitude first.

    ``unit`` is ``miles``, ``km`` or anything else for metres.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    metres = F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    if unit == "miles":
        return metres / METRES_PER_MILE
    if unit == "km":
        return metres / 1000.0
    return metres


def drive_miles(miles: Column) -> Column:
    """Road miles from straight-line miles, to two places (half to even)."""
    return round_half_even((miles + 1) * ROAD_FACTOR, 2)


def ground_minutes(drive: Column) -> Column:
    """Whole minutes of ground travel for a road distance (half to even)."""
    return round_half_even(drive / GROUND_MPH * 60, 0).cast("int")
