"""Geospatial distance and validation functions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# (latitude, longitude)
Position = tuple[ColumnOrName, ColumnOrName]


def _coordinate_deltas(start: Position, end: Position) -> list[Column]:
    return [as_column(b) - as_column(a) for a, b in zip(start, end)]


def planar_degrees(start: Position, end: Position) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the antimeridian."""
    delta_lat, delta_lon = _coordinate_deltas(start, end)
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def great_circle_km(start: Position, end: Position) -> Column:
    """Return the great-circle distance in km using the haversine formula."""
    hav_lat, hav_lon = (
        F.pow(F.sin(F.radians(angle) / 2), 2)
        for angle in _coordinate_deltas(start, end)
    )
    haversine = (
        hav_lat + F.cos(F.radians(start[0])) * F.cos(F.radians(end[0])) * hav_lon
    )
    # For antipodal points, rounding error can push the square root above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def bearing_degrees(start: Position, end: Position) -> Column:
    """Return the initial great-circle bearing in degrees (0 is north, 90 is east)."""
    from_lat = F.radians(start[0])
    to_lat = F.radians(end[0])
    delta_lon = F.radians(_coordinate_deltas(start, end)[1])
    east = F.sin(delta_lon) * F.cos(to_lat)
    north = F.cos(from_lat) * F.sin(to_lat) - F.sin(from_lat) * F.cos(to_lat) * F.cos(
        delta_lon
    )
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def cartesian_km(position: Position) -> list[Column]:
    """Return Earth-centred x, y, z in km, which are continuous at the poles and antimeridian."""
    lat, lon = (F.radians(angle) for angle in position)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [component * EARTH_RADIUS_KM for component in unit_vector]


def is_in_coordinate_range(position: Position) -> Column:
    return (F.abs(position[0]) <= 90) & (F.abs(position[1]) <= 180)


def is_zero_position(position: Position) -> Column:
    """Check for (0, 0), which tags report when they have no satellite lock."""
    return (as_column(position[0]) == 0) & (as_column(position[1]) == 0)


def is_valid_position(position: Position) -> Column:
    return is_in_coordinate_range(position) & ~is_zero_position(position)


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude to the range [-180, 180)."""
    return degrees - 360.0 * F.floor((degrees + 180) / 360)


def grid_cell(position: Position, size_deg: float | Column) -> list[Column]:
    """Return the row and column indices of the square grid cell containing a position."""
    return [
        F.floor(as_column(coordinate) / size_deg).cast("int") for coordinate in position
    ]
