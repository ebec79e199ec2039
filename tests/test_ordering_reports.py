"""Reports on rows that follow or lie near each other in time, by brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from qsoline.functions.geodesic import vincenty_metres
from qsoline.operators import contacts as ops
from qsoline.operators.logs import file_gaps
from qsoline.operators.ordering import nearest_in_time, with_previous
from qsoline.plans import contacts as jobs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_travel_conflicts(spark, sf001):
    by_sign = {}
    for r in jobs.contact_dedup_latest(spark, sf001).collect():
        sign = (r["callsign"] or "").strip(" ").upper()
        lat, lon = r["contactlat"], r["contactlong"]
        if sign and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            by_sign.setdefault(sign, []).append((r["logged_at"], r["contact_id"], lat, lon))
    pairs = []
    for sign, rows in by_sign.items():
        rows.sort()
        pairs += [(sign, *a, *b) for a, b in zip(rows, rows[1:])]
    points = [np.array([p[i] for p in pairs], dtype=float) for i in (3, 4, 7, 8)]
    metres = vincenty_metres(*points)
    expected = {p[2]: (p[0], p[6]) for p, m in zip(pairs, metres)
                if m > 50_000 + 300 * (p[5] - p[1]).total_seconds()}
    got = {r["from_contact_id"]: (r["callsign"], r["to_contact_id"])
           for r in jobs.callsign_travel_conflicts(spark, sf001).collect()}
    assert expected and got == expected


def test_previous_row_across_blocks(spark):
    values = [1, 2, 9, 10, 35, 36, 90]
    rows = spark.createDataFrame([(k, v) for k in "ab" for v in values], "k string, v int")
    got = {(r["k"], r["row"]["v"]): r["previous"] and r["previous"]["v"]
           for r in with_previous(rows, ["k"], ["v"], F.floor(F.col("v") / 10)).collect()}
    assert got == {(k, v): p for k in "ab" for p, v in zip([None, *values], values)}


def test_gaps_over_several_blocks(spark):
    # Made-up files: one misses every other line, one misses lines 3 to 200,000.
    odd_lines = spark.range(1, 140_001, 2).select(F.lit("odd").alias("file_name"),
                                                  F.col("id").alias("line_no"))
    wide = spark.createDataFrame([("wide", n) for n in (2, 2, 200_001)], "file_name string, line_no long")
    gaps = file_gaps(odd_lines.unionByName(wide).withColumn("host", F.lit("h")))
    assert gaps.where("file_name = 'odd' and missing = 1").count() == 69_999
    assert sorted(tuple(r)[2:] for r in gaps.where("file_name = 'wide'").collect()) == [
        (1, 1, 1), (3, 200_000, 199_998)]


def test_nearest_in_time(spark):
    rng = np.random.default_rng(5)
    keys = ["a", "b", None]

    def made_up(n):
        return [(i, keys[rng.integers(3)], T0 + dt.timedelta(seconds=int(rng.integers(20_000))))
                for i in range(n)]

    events, marks = made_up(300), made_up(60) + [(60, "a", None)]
    got = {r["e"]: r["nearest"]["m"] for r in nearest_in_time(
        spark.createDataFrame(events, "e int, k string, t timestamp"),
        spark.createDataFrame(marks, "m int, k string, t timestamp"), "k", "t", "m", 600).collect()}
    expected = {}
    for e, k, t in events:
        near = [(abs(t - u), m) for m, q, u in marks
                if k is not None and k == q and u and abs(t - u) <= dt.timedelta(seconds=600)]
        if near:
            expected[e] = min(near)[1]
    assert expected and got == expected


def test_suspects_made_up(spark):
    # Made-up call signs: K1AB is worked 40 times, its neighbours once or twice.
    signs = ["k1ab"] * 40 + ["K1AC", " k1xb", "K1A", "K2AC", "Ｋ1AB", "K1AD", "K1AD", "K1AD", None, ""]
    latest = spark.createDataFrame([(s,) for s in signs], "callsign string")
    got = {r["callsign"]: (r["contacts"], r["likely"], r["likely_contacts"])
           for r in ops.callsign_suspects(latest).collect()}
    assert got == {s: (1, "K1AB", 40) for s in ("K1AC", "K1XB", "Ｋ1AB")}
