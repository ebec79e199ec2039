"""Vincenty distances: published values, a scalar re-derivation, and symmetry."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from qsoline.functions.coords import parse_coordinate_line
from qsoline.functions.geodesic import with_geodesic_distance
from qsoline.plans import contacts as jobs
from qsoline.sources.tables import read_table

A, B = 6378137.0, 6356752.3142


def vincenty_scalar(lat1, lon1, lat2, lon2):
    """Plain one-pair Vincenty inverse, written independently of the library kernel."""
    if None in (lat1, lon1, lat2, lon2):
        return None
    if any(map(math.isnan, (lat1, lon1, lat2, lon2))):
        return None
    if abs(lat1) > 90 or abs(lat2) > 90 or abs(lon1) > 180 or abs(lon2) > 180:
        return None
    f = (A - B) / A
    dlon = (lon2 - lon1 + 180.0) % 360.0 - 180.0
    L = math.radians(dlon)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        if ss == 0:
            return 0.0 if cs > 0 else None
        sigma = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a != 0 else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - C) * f * sa * (sigma + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    else:
        return None
    u2 = c2a * (A * A - B * B) / (B * B)
    AA = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    BB = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = BB * ss * (c2sm + BB / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                     - BB / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return B * AA * (sigma - ds)


def _distances(spark, pairs):
    df = spark.createDataFrame(pairs, "lat1 double, lon1 double, lat2 double, lon2 double")
    return [r["distance_m"] for r in
            with_geodesic_distance(df, "lat1", "lon1", "lat2", "lon2").collect()]


def test_published_examples(spark):
    got = _distances(spark, [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 90.0, 0.0),
                             (5.0, 5.0, 5.0, 5.0), (None, 0.0, 1.0, 1.0), (91.0, 0.0, 0.0, 0.0),
                             (0.0, 190.5, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0)])
    assert got[0] == pytest.approx(111319.491, abs=1e-3)
    assert got[1] == pytest.approx(110574.389, abs=1e-3)
    assert got[2] == pytest.approx(10001965.729, abs=1e-3)
    assert got[3] == 0.0
    assert got[4:] == [None, None, None, None]


def test_contacts_match_scalar_and_are_symmetric(spark, sf001):
    c = read_table(spark, sf001, "contacts")
    fwd = with_geodesic_distance(c, "contactlat", "contactlong", "mylat", "mylong", "d1")
    both = with_geodesic_distance(fwd, "mylat", "mylong", "contactlat", "contactlong", "d2")
    checked = 0
    for r in both.collect():
        exp = vincenty_scalar(r["contactlat"], r["contactlong"], r["mylat"], r["mylong"])
        if exp is None:
            assert r["d1"] is None or r["d1"] > 19_900_000  # only near-antipodal pairs may differ
        else:
            assert r["d1"] == pytest.approx(exp, abs=1e-3)
            checked += 1
        if r["d1"] is not None and r["d2"] is not None:
            assert r["d1"] == pytest.approx(r["d2"], abs=1e-3)
    assert checked > 1000


def test_coordinate_lines(spark):
    # Made-up coordinate lines: longitude first, dirty fields.
    lines = ["0,0,1,0", " 0 , 0 ,0,1", "1e0,0,0,0,9", "NA,0,0,0", "0,0,0", "", "0,95,0,0",
             "abc,0,0,0", "-0.5,.5,2.,-1E-2"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    parsed = df.select("line_id", F.inline(F.array(parse_coordinate_line(F.col("line")))))
    got = {r["line_id"]: r["distance_m"] for r in with_geodesic_distance(
        parsed, "lat1", "lon1", "lat2", "lon2").collect()}
    assert got[0] == pytest.approx(111319.491, abs=1e-3)
    assert got[1] == pytest.approx(110574.389, abs=1e-3)
    assert got[2] == pytest.approx(111319.491, abs=1e-3)
    assert [got[i] for i in (3, 4, 5, 6, 7)] == [None] * 5
    assert got[8] == pytest.approx(vincenty_scalar(0.5, -0.5, -0.01, 2.0), abs=1e-3)


def test_coord_line_job_covers_every_line(spark, odd):
    got = jobs.coord_line_distance(spark, odd)
    assert got.count() == read_table(spark, odd, "coord_lines").count()


def test_filtering_on_the_distance_plans_quickly(spark, sf001):
    import time

    c = read_table(spark, sf001, "contacts")
    d = with_geodesic_distance(c, "contactlat", "contactlong", "mylat", "mylong")
    start = time.perf_counter()
    far = d.where(F.col("distance_m") > 10_000_000).count()
    missing = d.where(F.col("distance_m").isNull()).count()
    assert time.perf_counter() - start < 60
    assert far > 0 and missing > 0
