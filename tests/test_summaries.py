"""Summaries: worked examples, overflow, empty input, merging and ordered joins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from qsoline.operators import summaries
from qsoline.plans import tallies as jobs
from qsoline.sources.tables import read_table


def test_mean_examples(spark):
    df = spark.createDataFrame([("tea", 1), ("tea", 2), ("mate", 3)], "key string, value int")
    got = {r["key"]: r["mean"] for r in summaries.mean_by_key(df).collect()}
    assert got == {"tea": 1.5, "mate": 3.0}
    nums = spark.createDataFrame([(i,) for i in range(1, 6)], "value int")
    assert tuple(summaries.global_mean(nums).first()) == (15, 5, 3.0)
    report = {r["key"]: r["report"] for r in summaries.mean_report(summaries.mean_by_key(df)).collect()}
    assert report == {"tea": "tea:1.5000", "mate": "mate:3.0000"}


def test_wide_arithmetic_and_nulls(spark):
    df = spark.createDataFrame([(1, 46341, 1.0), (2, 2147483647, None), (3, 1, 2.0), (4, None, None)],
                               "tally_id long, value int, reading double")
    sq = {r["tally_id"]: (r["square"], r["square_double"]) for r in summaries.integer_squares(df).collect()}
    assert sq[1] == (2147488281, 2147488281.0) and sq[4] == (None, None)
    assert summaries.integer_sum(df).first()["total"] == 2147483647 + 46341 + 1
    ms = summaries.mean_square(df).first()
    assert ms["mean_reading"] == 1.5


def test_empty_input(spark):
    empty = spark.createDataFrame([], "key string, value int")
    assert tuple(summaries.global_mean(empty).first()) == (None, 0, None)
    assert summaries.integer_sum(empty).first()["total"] is None
    only_nulls = spark.createDataFrame([("k", None), (None, None)], "key string, value int")
    got = {r["key"]: tuple(r)[1:] for r in summaries.mean_by_key(only_nulls).collect()}
    assert got == {"k": (None, 0, None), None: (None, 0, None)}
    report = {r["key"]: r["report"] for r in summaries.mean_report(
        summaries.mean_by_key(only_nulls)).collect()}
    assert report == {"k": "k:NaN", None: ":NaN"}


def test_report_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("p", 1, 20000), ("m", -1, 20000), ("z", -1, 30000)],
                               "key string, total long, n long")
    got = {r["key"]: r["report"] for r in summaries.mean_report(df).collect()}
    assert got == {"p": "p:0.0001", "m": "m:-0.0001", "z": "z:0.0000"}


def test_merged_partial_states_equal_one_pass(spark, sf001):
    tallies = read_table(spark, sf001, "tallies")
    parts = (tallies.groupBy("key", F.col("tally_id") % 7)
             .agg(F.sum(F.col("value").cast("bigint")).alias("total"), F.count("value").alias("n")))
    merged = {r["key"]: (r["total"], r["n"], r["mean"]) for r in summaries.merged_means(parts).collect()}
    direct = {r["key"]: (r["total"], r["n"], r["mean"]) for r in summaries.mean_by_key(tallies).collect()}
    assert merged.keys() == direct.keys()
    for k in direct:
        assert merged[k][:2] == direct[k][:2]
        assert merged[k][2] == pytest.approx(direct[k][2]) if direct[k][2] is not None else merged[k][2] is None


def test_joined_values_across_chunks(spark, sf001):
    tallies = read_table(spark, sf001, "tallies")
    rows = sorted(tallies.select("key", "tally_id", "value").collect(), key=lambda r: r["tally_id"])
    expected = {}
    for r in rows:
        e = expected.setdefault(r["key"], [0, []])
        if r["value"] is not None:
            e[0] += 1
            e[1].append(str(r["value"]))
    for width in (7, 1 << 16):
        got = {r["key"]: (r["n"], r["values"]) for r in
               summaries.joined_values(tallies, chunk_width=width).collect()}
        assert got == {k: (n, ",".join(v) if n else None) for k, (n, v) in expected.items()}


def test_mean_map_matches_means(spark, sf001):
    means = {r["key"]: r["mean"] for r in jobs.mean_by_key(spark, sf001).collect() if r["key"] is not None}
    assert jobs.mean_by_key_map(spark, sf001).first()["means"] == means


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    tallies = read_table(spark, sf001, "tallies")
    values = {}
    for r in tallies.select("key", "reading").collect():
        if r["reading"] is not None:
            values.setdefault(r["key"], []).append(r["reading"])
    got = {r["key"]: r for r in jobs.approx_reading_quantiles_by_key(spark, sf001).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
        assert got[k]["n"] == n


def test_merged_states_with_no_values(spark):
    states = spark.createDataFrame([("z", 0, 0), ("z", 0, 0), ("k", 10, 4), ("k", 0, 0)],
                                   "key string, total long, n long")
    got = {r["key"]: tuple(r)[1:] for r in summaries.merged_means(states).collect()}
    assert got == {"z": (0, 0, None), "k": (10, 4, 2.5)}
