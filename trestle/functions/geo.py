"""Great-circle distance and search boxes on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in metres used for all distances.
EARTH_RADIUS_M = 6_378_100.0


def point_lon(location: str = "location") -> Column:
    return F.get(F.col(f"{location}.coordinates"), 0)


def point_lat(location: str = "location") -> Column:
    return F.get(F.col(f"{location}.coordinates"), 1)


def usable_point(location: str = "location") -> Column:
    """A GeoJSON ``Point`` with exactly two numbers, lon in [-180, 180], lat in [-90, 90]."""
    coords = F.col(f"{location}.coordinates")
    lon, lat = point_lon(location), point_lat(location)
    return (
        F.col(location).isNotNull()
        & (F.col(f"{location}.type") == "Point")
        & (F.size(coords) == 2)
        & lon.isNotNull() & lat.isNotNull()
        & ~F.isnan(lon) & ~F.isnan(lat)
        & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    )


def haversine_m(lon1: Column, lat1: Column, lon2: float | Column, lat2: float | Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres; the inner term is clamped to 1 for antipodes."""
    lon2 = lon2 if isinstance(lon2, Column) else F.lit(float(lon2))
    lat2 = lat2 if isinstance(lat2, Column) else F.lit(float(lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def search_box(lon: float, lat: float, max_m: float,
               radius_m: float = EARTH_RADIUS_M) -> tuple[float, float, list[tuple[float, float]]]:
    """Latitude bounds and longitude intervals that contain the search circle.

    The longitude interval is split where it crosses the 180th meridian and
    dropped entirely when the circle reaches a pole.  A small margin keeps
    points on the boundary inside despite rounding.
    """
    ang = max_m / radius_m
    margin = 1e-9
    if ang >= math.pi:
        return -90.0, 90.0, [(-180.0, 180.0)]
    dlat = math.degrees(ang) + margin
    lat_lo, lat_hi = max(-90.0, lat - dlat), min(90.0, lat + dlat)
    if lat_hi >= 90.0 or lat_lo <= -90.0:
        return lat_lo, lat_hi, [(-180.0, 180.0)]
    ratio = math.sin(ang) / math.cos(math.radians(lat))
    if ratio >= 1.0:
        return lat_lo, lat_hi, [(-180.0, 180.0)]
    dlon = math.degrees(math.asin(ratio)) + margin
    lo, hi = lon - dlon, lon + dlon
    if lo < -180.0:
        return lat_lo, lat_hi, [(-180.0, hi), (lo + 360.0, 180.0)]
    if hi > 180.0:
        return lat_lo, lat_hi, [(lo, 180.0), (-180.0, hi - 360.0)]
    return lat_lo, lat_hi, [(lo, hi)]


def in_box(lon_col: Column, lat_col: Column, box) -> Column:
    lat_lo, lat_hi, lon_ranges = box
    lon_ok = F.lit(False)
    for lo, hi in lon_ranges:
        lon_ok = lon_ok | lon_col.between(lo, hi)
    return lat_col.between(lat_lo, lat_hi) & lon_ok
