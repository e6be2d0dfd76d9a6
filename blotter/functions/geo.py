"""Coordinate predicates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8

# City bounding box in degrees: latitude south and north edges, and the
# longitude edges as absolute values (west longitudes are negative).
LAT_MIN, LAT_MAX = 41.6, 42.1
LON_ABS_MIN, LON_ABS_MAX = 87.5, 87.9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """Not null and not NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def city_box_predicate(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Filter predicate for the box with longitude tested by absolute value,
    edges included; null for null coordinates, false for NaN.

    The absolute test is written as two signed ranges and left without a
    null guard, so that it reaches the Parquet scan as pushed filters and
    prunes row groups by their min/max statistics.
    """
    lat, lon = _col(lat), _col(lon)
    return lat.between(LAT_MIN, LAT_MAX) & (
        lon.between(-LON_ABS_MAX, -LON_ABS_MIN) | lon.between(LON_ABS_MIN, LON_ABS_MAX)
    )


def in_city_box(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Inside the box (absolute longitude, edges in) as a non-null flag: null
    or NaN coordinates are outside."""
    return F.coalesce(city_box_predicate(lat, lon), F.lit(False))


def signed_city_box_predicate(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Filter predicate for the box with west longitudes negative, edges
    included; pushes down to the scan like ``city_box_predicate``."""
    lat, lon = _col(lat), _col(lon)
    return lat.between(LAT_MIN, LAT_MAX) & lon.between(-LON_ABS_MAX, -LON_ABS_MIN)


def in_signed_city_box(lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
    """Inside the signed box as a non-null flag; null or NaN coordinates are
    outside."""
    return F.coalesce(signed_city_box_predicate(lat, lon), F.lit(False))


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
