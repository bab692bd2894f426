"""Coordinates as text keys, and distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unirec.functions._cols import ColumnOrName, as_col

EARTH_RADIUS_M = 6371008.8


def plain_decimal_text(c: ColumnOrName) -> Column:
    """Shortest plain decimal text of a double, with no exponent and no trailing ``.0``.

    Spark prints ``0.0001`` as ``1.0E-4``; going through a decimal gives the plain digits,
    then trailing zeros and a bare point are dropped (``-23.5000`` -> ``-23.5``,
    ``-46.0`` -> ``-46``). Meant for coordinates; values outside ``decimal(38,18)`` are NULL.
    A decimal near zero may print with an exponent too, so its fraction is printed after adding one.
    """
    exact = as_col(c).cast("string").try_cast("decimal(38,18)")
    size = F.abs(exact)
    fraction = F.substring((size % 1 + 1).cast("string"), 2, 19)
    as_dec = F.concat(F.when(exact < 0, "-").otherwise(""), F.floor(size).cast("string"), fraction)
    no_zeros = F.regexp_replace(as_dec, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def geo_key(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Latitude text directly followed by longitude text; NULL if either is NULL.

    Display only: linking compares the two doubles, because text keys without a
    separator collide (``1.2`` + ``34.5`` equals ``1.23`` + ``4.5``).
    """
    return F.concat(plain_decimal_text(lat), plain_decimal_text(lon))


def great_circle_m(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Metres between two points in degrees on a sphere; swapping the points changes no bit of the result."""
    a, b = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    half_lat, half_lon = (b - a) / 2, F.radians(as_col(lon2) - as_col(lon1)) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
