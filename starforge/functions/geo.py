"""Coordinate validation and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Check that latitude and longitude, in degrees, are within their valid ranges."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = sin((radians(lat_b) - radians(lat_a)) / 2)
    sin_half_dlng = sin((radians(lng_b) - radians(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    # Clamp to 1: floating-point error can push the value just above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
