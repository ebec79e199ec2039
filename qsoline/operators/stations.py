"""The nearest other station of each logging station, anywhere on the globe.

Stations are put into the cells of a cube grid around the earth, which has no seam at
the date line and no narrow cells at the poles.  A station looks for others in its own cell
and the 26 around it; if it finds none within a cell's width, it looks again in a wider
grid.  Stations that still look are far apart from each other, so a few of them at most
share a cell, however crowded the cells that they look into are.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qsoline.functions.geodesic import WGS84_A, WGS84_B, with_geodesic_distance
from qsoline.session import shared_dir

# Widths of a cell in metres; the widest is longer than any line through the earth.
WIDTHS = [10.0 * 4 ** i for i in range(11)] + [13_000_000.0]
CROWDED = 64  # stations in a cell of the first grid, if there is such a grid


def _position(lat: Column, lon: Column) -> list[Column]:
    """Metres from the earth's centre along three axes, for a point on the ellipsoid."""
    lat, lon = F.radians(lat), F.radians(lon)
    flat = (WGS84_B / WGS84_A) ** 2
    n = F.lit(WGS84_A) / F.sqrt(1 - (1 - flat) * F.sin(lat) * F.sin(lat))
    return [n * F.cos(lat) * F.cos(lon), n * F.cos(lat) * F.sin(lon), n * flat * F.sin(lat)]


def _cell(width: Column) -> Column:
    return F.transform("position", lambda x: F.floor(x / width))


def nearest_stations(contacts: DataFrame) -> DataFrame:
    """``mylat, mylong, nearest_lat, nearest_long, distance_m`` for each distinct logging station.

    Positions that are null or out of range are left out.  A station without any other has
    nulls.  The straight line to a point is never longer than the way over the ground, so what is found
    within a cell's width is the nearest.
    """
    shared_dir(contacts.sparkSession)
    here = (contacts.where(F.col("mylat").between(-90, 90) & F.col("mylong").between(-180, 180))
            .select("mylat", "mylong").distinct())
    stations = here.withColumn("position", F.array(*_position(F.col("mylat"), F.col("mylong")))).checkpoint()
    width = F.explode(F.array(*map(F.lit, WIDTHS))).alias("width")
    fullest = (stations.select("position", width).groupBy("width", _cell(F.col("width")).alias("cell")).count()
               .groupBy("width").agg(F.max("count").alias("stations")).collect())  # one row for each width
    first = max([r["width"] for r in fullest if r["stations"] <= CROWDED], default=WIDTHS[0])
    around = F.array(*[F.array(*map(F.lit, step)) for step in itertools.product((-1, 0, 1), repeat=3)])
    looking, settled = stations, []
    for width in WIDTHS[WIDTHS.index(first):]:
        others = stations.select(_cell(F.lit(width)).alias("cell"), F.col("mylat").alias("nearest_lat"),
                                 F.col("mylong").alias("nearest_long"))
        cells = looking.select("mylat", "mylong", _cell(F.lit(width)).alias("own"), F.explode(around).alias("step"))
        pairs = (cells.withColumn("cell", F.zip_with("own", "step", lambda a, b: a + b)).join(others, "cell")
                 .where((F.col("mylat") != F.col("nearest_lat")) | (F.col("mylong") != F.col("nearest_long"))))
        measured = with_geodesic_distance(pairs, lat1="mylat", lon1="mylong", lat2="nearest_lat", lon2="nearest_long")
        # a way that can't be measured leads to the far side of the earth
        order = F.struct(F.coalesce("distance_m", F.lit(float("inf"))).alias("far"), "nearest_lat", "nearest_long", "distance_m")
        best = measured.groupBy("mylat", "mylong").agg(F.min(order).alias("best"))
        found = looking.join(best, ["mylat", "mylong"], "left").checkpoint()
        done = F.lit(True) if width == WIDTHS[-1] else F.coalesce(F.col("best.far") <= width, F.lit(False))
        settled.append(found.where(done).select("mylat", "mylong", "best.nearest_lat", "best.nearest_long", "best.distance_m"))
        looking = found.where(~done).select("mylat", "mylong", "position")
        if looking.isEmpty():
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result
