"""Great-circle distance and the unit-sphere grid used to find nearby locations.

The distance is the haversine formula with an earth radius of 6373.0 km. The square root
of ``1 - a`` is guarded with ``greatest(.., 0)``: rounding can push ``a`` a hair above one
for antipodal points, which would otherwise give NaN. Null or NaN coordinates still give
null or NaN, because ``greatest`` skips only the constant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6373.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    l1, l2 = F.radians(_col(lon1)), F.radians(_col(lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    c = F.atan2(F.sqrt(a), F.sqrt(F.greatest(F.lit(1.0) - a, F.lit(0.0))))
    return F.lit(2.0 * radius_km) * c


def finite(c: Column | str) -> Column:
    """True for a finite double; false for null, NaN and infinities."""
    c = _col(c)
    return F.coalesce((c == c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """The point on the unit sphere for a latitude and longitude in degrees."""
    p, l = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def cell_width(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Width of a grid cell on the unit sphere: the chord of ``radius_km``, padded for rounding.

    Two points less than ``radius_km`` apart along the surface are less than this chord apart
    in straight line, hence less than one cell apart on every axis.
    """
    angle = min(radius_km / earth_radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0) * (1.0 + 1e-9) + 1e-12
