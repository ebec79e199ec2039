"""Contact log: latest revisions, merging, enrichment and approximate summaries."""

from __future__ import annotations

import pytest

import math

from pyspark.sql import functions as F

from qsoline.operators import contacts as ops
from qsoline.plans import contacts as jobs
from qsoline.session import fresh_output_dir, join_path
from qsoline.sources.tables import read_table
from tests.conftest import rows_of


def test_merge_is_idempotent_and_order_free(spark, sf001):
    contacts = read_table(spark, sf001, "contacts")
    cutoff = F.lit(jobs.MERGE_CUTOFF).cast("timestamp")
    target = ops.latest_revisions(contacts.where(F.col("received_at") < cutoff))
    batch = contacts.where(F.col("received_at") >= cutoff)
    once = ops.merge_contacts(target, batch)
    twice = ops.merge_contacts(once, batch)
    direct = ops.latest_revisions(contacts)
    assert rows_of(once.collect()) == rows_of(direct.collect()) == rows_of(twice.collect())


def test_merge_never_lowers_a_revision(spark):
    cols = "contact_id long, revision int, callsign string, contactlat double, contactlong double, " \
           "mylat double, mylong double, logged_at timestamp, received_at timestamp"
    # Made-up contact reports for the test.
    stored = spark.createDataFrame([(1, 3, "K1A", 1.0, 1.0, 0.0, 0.0, None, None)], cols)
    batch = spark.createDataFrame([(1, 2, "K1B", 2.0, 2.0, 0.0, 0.0, None, None),
                                   (2, 1, "K2A", 2.0, 2.0, 0.0, 0.0, None, None)], cols)
    got = {r["contact_id"]: (r["revision"], r["callsign"]) for r in ops.merge_contacts(stored, batch).collect()}
    assert got == {1: (3, "K1A"), 2: (1, "K2A")}


def test_merge_job_writes_new_versions(spark, sf001):
    base = fresh_output_dir(spark, "test_merge")
    contacts = read_table(spark, sf001, "contacts")
    jobs.store_contact_table(ops.latest_revisions(contacts.where("revision = 1")), join_path(base, "v0"))
    v1 = jobs.merge_into_table(spark, join_path(base, "v0"), contacts, join_path(base, "v1"))
    v2 = jobs.merge_into_table(spark, join_path(base, "v1"), contacts, join_path(base, "v2"))
    expected = ops.latest_revisions(contacts)
    assert rows_of(v1.collect()) == rows_of(v2.collect()) == rows_of(expected.collect())


def test_enrich_job_is_repeatable(spark, odd):
    contacts = read_table(spark, odd, "contacts")
    ranges = read_table(spark, odd, "range_lines")
    a = jobs.run_contact_log_enrich(contacts, ranges, fresh_output_dir(spark, "test_enrich"))
    b = jobs.run_contact_log_enrich(contacts, ranges, fresh_output_dir(spark, "test_enrich"))
    assert rows_of(a.collect()) == rows_of(b.collect())
    assert a.count() == contacts.select("contact_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_summary_adds_up(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    by_country = jobs.contacts_by_country(spark, sf001).collect()
    latest = jobs.contact_dedup_latest(spark, sf001).count()
    assert sum(r["contacts"] for r in by_country) == latest
    per_sign = jobs.distance_by_callsign(spark, sf001).collect()
    enriched = jobs.enrich_contacts(read_table(spark, sf001, "contacts"),
                                    read_table(spark, sf001, "range_lines")).collect()
    norm = {}
    for r in enriched:
        s = (r["callsign"] or "").strip(" ").upper()
        if s:
            e = norm.setdefault(s, [0, None, None])
            e[0] += 1
            d = r["distance_m"]
            if d is not None:
                e[1] = (e[1] or 0.0) + d
                e[2] = d if e[2] is None else max(e[2], d)
    got = {r["callsign"]: (r["contacts"], r["total_distance_m"], r["max_distance_m"]) for r in per_sign}
    assert set(got) == set(norm)
    for k, (n, tot, mx) in norm.items():
        assert got[k][0] == n and got[k][2] == mx
        assert (got[k][1] is None and tot is None) or math.isclose(got[k][1], tot, rel_tol=1e-9)


def test_json_export_round_trips(spark, sf001):
    import json
    latest = {r["contact_id"]: r for r in jobs.contact_dedup_latest(spark, sf001).collect()}
    out = {r["contact_id"]: json.loads(r["json"]) for r in jobs.contact_json_export(spark, sf001).collect()}
    assert out.keys() == latest.keys()
    for cid, obj in out.items():
        assert list(obj) == ["callsign", "contactlat", "contactlong", "mylat", "mylong"]
        assert all(obj[k] == latest[cid][k] for k in obj)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_summaries(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    contacts = read_table(spark, sf001, "contacts").collect()
    exact = {(r["callsign"] or "").strip(" ").upper() for r in contacts} - {""}
    est = jobs.approx_distinct_callsigns(spark, sf001).first()["callsigns"]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    dists = sorted(r["distance_m"] for r in jobs.enrich_contacts(
        read_table(spark, sf001, "contacts"), read_table(spark, sf001, "range_lines")).collect()
        if r["distance_m"] is not None)
    q = jobs.approx_distance_quantiles(spark, sf001).first()
    n = len(dists)
    assert q["n"] == n
    for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        ranks = [i + 1 for i, d in enumerate(dists) if d == q[col]]
        assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= max(1, 0.01 * n)
