"""Exact quantiles of a column, found by counting instead of sorting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024


def exact_quantiles(df: DataFrame, value: str, fractions: list[float]) -> tuple[int, list[float | None]]:
    """The number of finite values, and for each fraction ``q`` the value of rank ``ceil(q * n)``.

    Each pass counts the values between two bounds in equal buckets, for all fractions at once, and
    narrows the bounds to the bucket that holds the rank, until it has a single value.  Nothing is
    sorted or shuffled but the counts.  ``df`` is read once a pass, so it should be stored.
    Quantiles of a column without values are null.
    """
    x = F.col(value)
    values = df.where(F.abs(x) < float("inf")).select(x.cast("double").alias("x"))
    n, low, high = values.agg(F.count("x"), F.min("x"), F.max("x")).first()
    # per fraction: the rank among the values from low to high
    open_ = {i: (max(1, math.ceil(q * n)), low, high) for i, q in enumerate(fractions)}
    found = [None] * len(fractions)
    while n:
        for i, (_, low, high) in list(open_.items()):
            if low == high:
                found[i] = low
                del open_[i]
        if not open_:
            break
        buckets = [F.when(F.col("x").between(low, high), F.struct(
            F.lit(i).alias("i"), F.least(F.lit(BUCKETS - 1), F.floor((F.col("x") / 2 - low / 2) / (high / 2 - low / 2) * BUCKETS))
            .alias("bucket"))) for i, (_, low, high) in open_.items()]
        counts = (values.select("x", F.explode(F.array_compact(F.array(*buckets))).alias("at")).groupBy("at")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")))
        rows = sorted(counts.collect(), key=lambda r: r["at"])  # BUCKETS rows for each fraction at most
        for i, (rank, _, _) in open_.items():
            for r in rows:
                if r["at"]["i"] == i:
                    if rank <= r["n"]:
                        open_[i] = (rank, r["low"], r["high"])
                        break
                    rank -= r["n"]
    return n, found
