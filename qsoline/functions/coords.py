"""Coordinate text: ``lon1,lat1,lon2,lat2`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent, such as -12.5, .5, 3. or 1.2e-3.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """The number in ``text`` after trimming spaces, or null if it is not one."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.cast("double"))


def parse_coordinate_line(line: Column) -> Column:
    """``struct(lon1, lat1, lon2, lat2)`` from the first four comma-separated fields.

    Longitude comes first in the text.  A missing field or one that is not a
    number gives null; fields after the fourth are ignored.
    """
    parts = F.split(line, ",", -1)
    names = ["lon1", "lat1", "lon2", "lat2"]
    return F.struct(*[parse_number(F.get(parts, i)).alias(n) for i, n in enumerate(names)])
