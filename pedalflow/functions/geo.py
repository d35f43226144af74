"""Spherical geometry on longitude / latitude columns in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit conversion used for the search radius: miles per kilometre and the
# Earth radius in miles.  A radius of km kilometres is an angle of
# km * MILES_PER_KM / EARTH_RADIUS_MILES radians.
MILES_PER_KM = 0.621371
EARTH_RADIUS_MILES = 3963.2


def km_to_radians(km):
    """Central angle, in radians, of a great-circle distance in kilometres.

    Accepts a Python number or a Column.
    """
    return km * MILES_PER_KM / EARTH_RADIUS_MILES


def radians_to_km(angle):
    """Great-circle distance in kilometres of a central angle in radians."""
    return angle * EARTH_RADIUS_MILES / MILES_PER_KM


def central_angle(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Haversine central angle in radians between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def distance_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    return radians_to_km(central_angle(lon1, lat1, lon2, lat2))


def point_lon_lat(location: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a GeoJSON point struct (coordinates lon, lat)."""
    coords = location.getField("coordinates")
    return F.get(coords, 0), F.get(coords, 1)


def point_document(lon: Column, lat: Column) -> Column:
    """A GeoJSON Point struct ``{type: 'Point', coordinates: [lon, lat]}``."""
    return F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))


def cap_lon_half_width_deg(lat_deg: Column, angle_rad: float) -> Column:
    """Half-width in longitude degrees of a spherical cap's bounding box.

    For a cap of angular radius ``angle_rad`` centred at latitude ``lat``, every
    point inside differs in longitude by at most ``asin(sin(angle) / cos(lat))``.
    When the cap reaches a pole the whole circle of longitudes qualifies.
    """
    ratio = F.lit(math.sin(angle_rad)) / F.cos(F.radians(lat_deg))
    pole = (F.abs(lat_deg) + F.lit(math.degrees(angle_rad)) >= 90.0) | (ratio >= 1.0)
    return F.when(pole, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
