"""Parquet table access.

Every job reads its inputs through :func:`read_table`, so column pruning and
filter pushdown reach the Parquet scan: a job that uses two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qsoline.session import join_path


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
