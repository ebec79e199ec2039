"""Sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qsoline.functions.sampling import hash_keep, hash_number


def seeded_sample(df: DataFrame, fraction: float = 0.5, seed: int = 200) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    The same input layout and seed give the same rows; another partitioning
    may keep other rows.  Use :func:`hash_sample` when membership must be
    reproducible everywhere.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(df: DataFrame, key: str, fraction: float = 0.5, seed: int = 200) -> DataFrame:
    """Rows whose key hashes into the sample; independent of partitioning.

    It is a plain filter, so it runs where the data is, with no shuffle.
    """
    return df.where(hash_keep(F.col(key), fraction, seed))


def weighted_sample(df: DataFrame, group: str, key: str, weight: str, count: int = 10, seed: int = 200) -> DataFrame:
    """``count`` rows of each ``group``, drawn without replacement in proportion to ``weight``.

    Each row with a weight above 0 gets the priority ``-ln(u) / weight``, where ``u`` follows from
    a hash of its ``key``; the lowest priorities are drawn, numbered by ``draw_no``.  So the
    draw is the same on every run.  Spark cuts each group to ``count`` rows before the
    shuffle.  Null groups are one group; ties go to the smaller key.
    """
    u = (hash_number(F.col(key), seed) + 0.5) / float(2 ** 32)
    lowest = Window.partitionBy(group).orderBy(-F.log(u) / F.col(weight), key)
    return df.where(F.col(weight) > 0).withColumn("draw_no", F.row_number().over(lowest)).where(F.col("draw_no") <= count)
