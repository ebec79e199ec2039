"""Reproducible membership tests for sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_number(key: Column, seed: int) -> Column:
    """A number from 0 to 2^32 - 1: the first eight hexadecimal digits of ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_keep(key: Column, fraction: float, seed: int) -> Column:
    """True when the row with this key belongs to a ``fraction`` sample.

    Its :func:`hash_number` must fall below ``fraction * 2^32``.  Membership
    depends only on the key, so it is the same on any partitioning and in any
    engine that has md5; rows that share a key are kept or dropped together.
    """
    return hash_number(key, seed) < F.lit(fraction * 2 ** 32)
