"""Distances between latitude/longitude coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str, long: str) -> Column:
    return col(lat).between(-90, 90) & col(long).between(-180, 180)


def distance_km(from_lat: str, from_long: str, to_lat: str, to_long: str) -> Column:
    """Return the great-circle (haversine) distance; null if either point is missing or out of range."""

    def haversine(start_col: str, end_col: str) -> Column:
        return F.pow(sin(radians(col(end_col) - col(start_col)) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_chord = sqrt(
        haversine(from_lat, to_lat) + cos_lat_product * haversine(from_long, to_long)
    )
    # Clamp to 1: for antipodal points, floating-point error can push the value outside asin's domain.
    central_angle = 2 * asin(least(half_chord, lit(1.0)))
    return when(
        is_valid_coordinate(from_lat, from_long) & is_valid_coordinate(to_lat, to_long),
        EARTH_RADIUS_KM * central_angle,
    )
