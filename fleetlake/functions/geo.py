"""Coordinates, great-circle distance and grid cells as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.messages import is_complete_object
from fleetlake.schemas import LOCATION_SCHEMA

#: Sphere radius for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0
#: Default grid resolution: cells of a tenth of a degree.
CELLS_PER_DEGREE = 10


def coordinates(location_text: Column) -> Column:
    """Struct ``(latitude, longitude)`` read from compact location JSON text.

    A null location, text that is not one complete JSON object, or a missing
    or non-numeric field gives null for that coordinate.
    """
    return F.when(is_complete_object(location_text), F.from_json(location_text, LOCATION_SCHEMA))


def location_text(latitude: Column, longitude: Column) -> Column:
    """Pack two coordinates into compact location text."""
    return F.to_json(
        F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def usable_fix(latitude: Column, longitude: Column) -> Column:
    """Both coordinates present and not the ``0.0, 0.0`` no-fix marker."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ~((latitude == 0.0) & (longitude == 0.0))
    )


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def grid_cell(coordinate: Column, cells_per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Index of the grid cell holding ``coordinate``: ``floor(c * cells)``."""
    return F.floor(coordinate * F.lit(cells_per_degree)).cast("bigint")


def quadrant_reached(
    latitude: Column, longitude: Column, dest_lat: Column, dest_lon: Column
) -> Column:
    """Arrival by the quadrant test: north of and west of the destination.

    ``latitude >= dest_lat AND longitude <= dest_lon``; a null on either
    side means not arrived, so the result is never null.
    """
    return F.coalesce((latitude >= dest_lat) & (longitude <= dest_lon), F.lit(False))
