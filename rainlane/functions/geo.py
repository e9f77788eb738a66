"""Geospatial expressions for a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Return whether latitude and longitude are in range; false for nulls and NaNs."""
    return F.coalesce(lat.between(-90, 90) & lng.between(-180, 180), F.lit(False))


def great_circle_km(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Compute the haversine distance between two points in kilometres."""
    lat_term = F.sin(F.radians(other_lat - lat) / 2) ** 2
    lng_term = F.sin(F.radians(other_lng - lng) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lng_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert coordinates to a unit vector (``x``, ``y``, ``z``), avoiding edge cases at the poles and date line."""
    cos_lat = F.cos(F.radians(lat))
    return {
        "x": cos_lat * F.cos(F.radians(lng)),
        "y": cos_lat * F.sin(F.radians(lng)),
        "z": F.sin(F.radians(lat)),
    }
