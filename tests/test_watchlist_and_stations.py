"""Mentions of listed terms and nearest stations against plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qsoline.functions import substrings
from qsoline.functions.geodesic import vincenty_metres
from qsoline.operators.stations import nearest_stations
from qsoline.operators.watchlist import mentions
from qsoline.plans import contacts as jobs
from qsoline.sources.tables import read_table


def test_mentions_of_made_up_terms(spark):
    # Made-up terms: overlapping, longer than a key, with symbols and non-ASCII letters, too short, repeated.
    rng = random.Random(3)
    terms = ["K1A", "K1AB", "VK1ABC", "*/*", "ÄÖÜ", "漢字漢", "AB", "", None, "K1A", "a term of more than sixteen bytes",
             "a term of more than sixteen letters", "x" * 16, "x" * 17] + ["".join(rng.choices("AB", k=rng.randint(3, 7))) for _ in range(60)]
    texts = ["call=VK1ABC", "k1a", "K1AK1A", "*/*", "ÄÖÜ漢字漢字", "漢字", None, "", "x" * 40, "a term of more than sixteen letters.",
             "K1", "AB" * 200 + "K1A"] + ["".join(rng.choices("ABC ", k=rng.randint(0, 30))) for _ in range(200)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "line_id long, text string, term string")
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    got = sorted(map(tuple, mentions(rows, F.col("text"), listed).collect()))
    assert got == sorted({(i, t) for i, text in enumerate(texts) for t in terms if t and len(t) >= 3 and t in (text or "")})
    assert mentions(rows, F.col("text"), listed.limit(0)).isEmpty() and mentions(rows.limit(0), F.col("text"), listed).isEmpty()


def test_long_texts_are_searched_to_their_end(spark, monkeypatch):
    # A made-up text longer than what is tested at once, with a term across the border.
    text = "-" * (substrings.STRETCH - 2) + "K1ABC" + "-" * 50 + "W2DEF"
    rows = spark.createDataFrame([(1, text), (2, "K1AB")], "line_id long, text string")
    listed = spark.createDataFrame([("K1ABC",), ("W2DEF",), ("K1ABCD",)], "term string")
    assert sorted(map(tuple, mentions(rows, F.col("text"), listed).collect())) == [(1, "K1ABC"), (1, "W2DEF")]


def nearest_by_hand(stations):
    lat, lon = (np.array(x) for x in zip(*stations))
    out = {}
    for i, s in enumerate(stations):
        d = vincenty_metres(np.full(len(lat), lat[i]), np.full(len(lon), lon[i]), lat, lon)
        d[i] = np.inf
        out[s] = np.nanmin(d)
    return out


def check_nearest(rows, stations):
    want = nearest_by_hand(stations)
    got = {(r["mylat"], r["mylong"]): r for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for s, r in got.items():
        assert math.isclose(r["distance_m"], want[s], abs_tol=1e-3)
        assert (r["nearest_lat"], r["nearest_long"]) in want and (r["nearest_lat"], r["nearest_long"]) != s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_stations_of_the_contact_log(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    stations = {(r["mylat"], r["mylong"]) for r in jobs._latest(spark, root).select("mylat", "mylong").collect()}
    usable = sorted(s for s in stations if None not in s and abs(s[0]) <= 90 and abs(s[1]) <= 180)
    check_nearest(jobs.station_nearest_station(spark, root).collect(), usable)


def test_nearest_stations_at_poles_date_line_and_in_a_crowd(spark):
    # Made-up stations: both poles, both sides of the date line, a crowd within metres and lonely ones.
    rng = random.Random(5)
    stations = [(89.99, 0.0), (89.99, 180.0), (-90.0, 10.0), (-89.0, -170.0), (10.0, 179.9999), (10.0, -179.9999), (-40.0, -100.0)]
    stations += [(48 + rng.random() / 2000, 11 + rng.random() / 2000) for _ in range(200)]
    rows = spark.createDataFrame(stations + stations[:3] + [(None, 1.0), (91.0, 0.0), (0.0, 190.5)], "mylat double, mylong double")
    check_nearest(nearest_stations(rows).collect(), stations)
    alone = nearest_stations(rows.limit(1)).collect()
    assert [tuple(r) for r in alone] == [(89.99, 0.0, None, None, None)]
    assert nearest_stations(rows.limit(0)).isEmpty()
