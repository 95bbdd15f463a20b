"""Distances, rounding and casts of the stop extract.

Arithmetic that feeds a rounding step runs in decimals so that a value such
as 0.005 rounds the same way on every engine; results become doubles last.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Miles per metre as the agency computes it: inches per metre (39.37008),
#: divided by 12 inches per foot, times miles per foot (0.000189394).  The
#: product is exactly 0.00062137141096, slightly off 1/1609.344 on purpose.
MILES_PER_METER = Decimal("0.00062137141096")

#: Local flat-earth scale of the service area: miles per degree of latitude
#: and of longitude, and feet per mile.
MILES_PER_DEGREE_LATITUDE = 69.0480145683935
MILES_PER_DEGREE_LONGITUDE = 48.9928411637813
FEET_PER_MILE = 5280


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def meters_to_miles(meters: Column | str, places: int = 4) -> Column:
    """Metres to miles as an exact decimal, rounded half away from zero."""
    return F.round(_col(meters).cast("decimal(20,0)") * F.lit(MILES_PER_METER), places)


def round_measure(c: Column | str, places: int) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), places)


def stop_offset_feet(
    plan_lat: Column | str,
    plan_lon: Column | str,
    obs_lat: Column | str,
    obs_lon: Column | str,
    lat_miles: float = MILES_PER_DEGREE_LATITUDE,
    lon_miles: float = MILES_PER_DEGREE_LONGITUDE,
) -> Column:
    """Flat-earth distance in feet between a planned and an observed position."""
    dy = (_col(plan_lat) - _col(obs_lat)) * F.lit(lat_miles) * F.lit(FEET_PER_MILE)
    dx = (_col(plan_lon) - _col(obs_lon)) * F.lit(lon_miles) * F.lit(FEET_PER_MILE)
    return F.sqrt(dy * dy + dx * dx)


def to_nullable_long(c: Column | str, name: str = "value") -> Column:
    """Cast to a nullable integer; a fractional value is an error, not a truncation."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("long")).when(
        c == F.floor(c), c.cast("long")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), c.cast("string"))).cast("long"))


def vehicle_number(short_name: Column | str) -> Column:
    """A vehicle's or line's short name read as a number; bad text fails the job (ANSI cast)."""
    return _col(short_name).cast("long")
