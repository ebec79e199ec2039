"""Enrichment, country summaries, coordinate lines and CSV JSON against plain Python."""

from __future__ import annotations

import json
import re

import pytest

from qsoline.plans import contacts as jobs
from qsoline.plans import records as record_jobs
from qsoline.sources.tables import read_table
from tests.test_csv import parse_by_hand
from tests.test_geodesic import vincenty_scalar


def _latest(rows):
    best = {}
    for r in rows:
        if r["contact_id"] not in best or r["revision"] > best[r["contact_id"]]["revision"]:
            best[r["contact_id"]] = r
    return best


def _country_of(sign, ranges):
    if sign is None:
        return None
    head = sign[:3].upper()
    if len(head) != 3 or any(c not in "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ" for c in head):
        return None
    for bound, country in ranges:
        if bound >= head:
            return country
    return None


def _ranges(spark, root):
    rows = sorted(jobs.range_table_load(spark, root).collect(), key=lambda r: r["line_no"])
    return [(r["upper_bound"], r["country"]) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enrich_and_country_summary(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ranges = _ranges(spark, root)
    latest = _latest(read_table(spark, root, "contacts").collect())
    enriched = {r["contact_id"]: r for r in jobs.contact_log_enrich(spark, root).collect()}
    assert enriched.keys() == latest.keys()
    by_country = {}
    for cid, r in latest.items():
        e = enriched[cid]
        country = _country_of(r["callsign"], ranges)
        dist = vincenty_scalar(r["contactlat"], r["contactlong"], r["mylat"], r["mylong"])
        assert (e["revision"], e["callsign"], e["country"], e["logged_at"]) == \
            (r["revision"], r["callsign"], country, r["logged_at"])
        if dist is None:
            assert e["distance_m"] is None or e["distance_m"] > 19_900_000
        else:
            assert e["distance_m"] == pytest.approx(dist, abs=1e-3)
        g = by_country.setdefault(country, [0, set(), []])
        g[0] += 1
        sign = (r["callsign"] or "").strip(" ").upper()
        if sign:
            g[1].add(sign)
        if e["distance_m"] is not None:
            g[2].append(e["distance_m"])
    got = {r["country"]: r for r in jobs.contacts_by_country(spark, root).collect()}
    assert got.keys() == by_country.keys()
    for country, (n, signs, dists) in by_country.items():
        r = got[country]
        assert (r["contacts"], r["callsigns"]) == (n, len(signs))
        if dists:
            assert r["mean_distance_m"] == pytest.approx(sum(dists) / len(dists), rel=1e-9)
        else:
            assert r["mean_distance_m"] is None


def test_coordinate_lines_table(spark, sf001):
    got = {r["line_id"]: r["distance_m"] for r in jobs.coord_line_distance(spark, sf001).collect()}
    number = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
    checked = 0
    for r in read_table(spark, sf001, "coord_lines").collect():
        parts = r["line"].split(",")
        vals = []
        for p in parts[:4]:
            t = p.strip(" ")
            vals.append(float(t) if number.match(t) else None)
        exp = None if len(vals) < 4 or None in vals else vincenty_scalar(vals[1], vals[0], vals[3], vals[2])
        if exp is None:
            assert got[r["line_id"]] is None or got[r["line_id"]] > 19_900_000
        else:
            assert got[r["line_id"]] == pytest.approx(exp, abs=1e-3)
            checked += 1
    assert checked > 1000


def test_csv_json_export(spark, odd):
    raw = {r["line_id"]: parse_by_hand(r["line"]) for r in read_table(spark, odd, "csv_lines").collect()}
    got = {r["line_id"]: json.loads(r["json"]) for r in record_jobs.csv_to_json_export(spark, odd).collect()}
    assert got.keys() == {k for k, v in raw.items() if v is not None}
    for k, obj in got.items():
        assert obj == {"key": raw[k][0], "values": raw[k][1:]}
        assert list(obj) == ["key", "values"]
