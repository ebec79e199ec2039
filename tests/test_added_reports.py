"""Further contact and CSV reports: latency quantiles and key spellings by brute force."""

from __future__ import annotations

import math

from qsoline.operators import records
from qsoline.plans import contacts as jobs
from qsoline.plans import records as record_jobs
from qsoline.sources.tables import read_table
from tests.test_csv import parse_by_hand


def test_latency_quantiles(spark, sf001):
    rows = read_table(spark, sf001, "contacts").collect()
    delays = {}
    for r in rows:
        d = (r["received_at"] - r["logged_at"]).total_seconds()
        delays.setdefault((r["mylat"], r["mylong"]), []).append(d)
    got = {(r["mylat"], r["mylong"]): r for r in jobs.contact_report_latency(spark, sf001).collect()}
    assert set(got) == set(delays)
    for k, ds in delays.items():
        ds.sort()
        r = got[k]
        assert r["reports"] == len(ds) and math.isclose(r["max_delay_s"], ds[-1], abs_tol=1e-6)
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s")):
            ranks = [i + 1 for i, d in enumerate(ds) if math.isclose(d, r[col], abs_tol=1e-6)]
            assert ranks and min(abs(x - math.ceil(q * len(ds))) for x in ranks) <= max(1, 0.01 * len(ds))


def test_key_variants(spark, odd):
    lines = read_table(spark, odd, "csv_lines").collect()
    by_norm = {}
    for r in lines:
        fields = parse_by_hand(r["line"])
        if fields is None:
            continue
        e = by_norm.setdefault(fields[0].strip(" ").lower(), [set(), 0])
        e[0].add(fields[0])
        e[1] += 1
    expected = {k: (sorted(v[0]), v[1]) for k, v in by_norm.items() if len(v[0]) > 1}
    got = {r["normalized_key"]: (r["variants"], r["records"])
           for r in record_jobs.csv_key_variants(spark, odd).collect()}
    assert got == expected


def test_key_variants_made_up(spark):
    # Made-up CSV keys.
    recs = spark.createDataFrame([("Ab",), (" ab",), ("ab",), ("ab",), ("c",)], "key string")
    got = {r["normalized_key"]: (r["variants"], r["records"]) for r in records.csv_key_variants(recs).collect()}
    assert got == {"ab": ([" ab", "Ab", "ab"], 4)}


def test_reconciliation_range_join(spark):
    import datetime as dt

    from qsoline.operators import contacts as ops

    t0 = dt.datetime(2026, 1, 1, 0, 9, 59, tzinfo=dt.timezone.utc)
    sec = dt.timedelta(seconds=1)
    # Made-up contacts and logged-contact events around the 600-second tolerance.
    contacts = [(1, "K1A", t0), (2, "k1a ", t0 + 5000 * sec), (3, "W2B", t0), (4, None, t0),
                (5, "W2B", t0 + 86400 * sec), (6, "Z9Z", t0)]
    events = [("K1A", t0 + 600 * sec), ("K1A", t0 + 5601 * sec), ("w2b", t0 - 599 * sec),
              ("W2B", t0 + 86400 * sec + 1 * sec), ("Z9Z", t0 + 601 * sec)]
    latest = spark.createDataFrame(contacts, "contact_id long, callsign string, logged_at timestamp")
    ev = spark.createDataFrame(events, "call string, event_time timestamp")
    got = {str(r["day"]): (r["contacts"], r["matched"], r["unmatched"])
           for r in ops.reconcile_with_events(latest, ev).collect()}

    def matched(sign, at):
        if sign is None or not sign.strip(" "):
            return False
        return any(c.strip(" ").upper() == sign.strip(" ").upper() and abs((t - at).total_seconds()) <= 600
                   for c, t in events)

    expected = {}
    for cid, sign, at in contacts:
        e = expected.setdefault(str(at.date()), [0, 0])
        e[0] += 1
        e[1] += matched(sign, at)
    assert got == {d: (n, m, n - m) for d, (n, m) in expected.items()}
    assert got["2026-01-01"] == (5, 2, 3)
