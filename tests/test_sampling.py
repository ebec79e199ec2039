"""Sampling: hash membership is layout-free; the seeded sample has the right size."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from qsoline.operators import sampling
from qsoline.plans import tallies as jobs
from qsoline.sources.tables import read_table


def test_hash_sample_known_result(spark):
    keys = spark.range(10_000).withColumnRenamed("id", "k")
    for parts in (1, 4):
        kept = sampling.hash_sample(keys.repartition(parts), "k", 0.5, 200)
        row = kept.agg(F.count("*").alias("n"), F.sum("k").alias("s")).first()
        assert (row["n"], row["s"]) == (5005, 25_060_748)


def test_seeded_sample_is_a_subset_of_the_right_size(spark, sf001):
    tallies = read_table(spark, sf001, "tallies")
    n = tallies.count()
    sample = jobs.seeded_sample(spark, sf001)
    m = sample.count()
    assert abs(m - 0.5 * n) <= 3 * math.sqrt(n)
    assert sample.select("tally_id").distinct().count() == m
    cond = (sample["tally_id"] == tallies["tally_id"]) & sample["value"].eqNullSafe(tallies["value"])
    assert sample.join(tallies, cond, "left_anti").count() == 0
    assert sorted(jobs.seeded_sample(spark, sf001).collect()) == sorted(sample.collect())
