"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips and Hadamard
transforms, three times) and hashed to the signed axis nearest to it.  Close
vectors often share an axis.  Each table has a rotation of its own; a query looks
into the buckets of its several nearest axes in every table and the exact cosine,
in double precision, ranks what it finds.

Equal vectors are searched and indexed once, with their smallest ids, so a vector
that a large share of the rows have costs no more than another.  Crowded buckets
are dealt out in blocks.  Vectors that are null, zero or hold a null or
non-finite component take no part, nor do rows without id.  Vectors of different
lengths are never compared.  Rows that repeat an id and vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qsoline.llm.common import staged
from qsoline.sources.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50  # vectors whose id this number divides are the queries
TABLES = 5
PROBES = 20  # buckets that a query looks into, per table
BLOCK_ROWS = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        x = x.reshape(n, size)
        step *= 2
    return x / np.sqrt(size)


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-random rotation of a table, after padding to a power of two."""
    size = 1 << max(int(x.shape[1] - 1).bit_length(), 0)
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x = hadamard(x * flip)
    return x


def nearest_axes(x: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row, nearest first; axis ``i`` is ``2i`` or ``2i+1``."""
    turned = rotate(x, table)
    sides = np.stack([turned, -turned], axis=2).reshape(len(x), -1)
    return np.argsort(-sides, axis=1, kind="stable")[:, :count]


def _bucket_rows(tables: int, probes: int):
    """Rows ``table, axis`` of each vector: its own axis, and for queries the probes."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].str.len()):
                x = np.stack(rows["vector"].to_numpy()).astype(float)
                ask = rows["is_query"].to_numpy(bool)
                for table in range(tables):
                    axes = nearest_axes(x, table, probes)
                    for role, chosen, keep in (("index", axes[:, :1], slice(None)), ("query", axes, ask)):
                        width = chosen.shape[1]
                        out = rows[keep]
                        out = out.loc[out.index.repeat(width), ["key_a", "key_b", "size", "vector", "ids"]]
                        yield out.assign(role=role, table=table, axis=chosen[keep].ravel())

    return hashed


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _search_block(k: int):
    def search(key, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"key_a": [], "key_b": [], "ids": [], "score": []})
        q, x = (np.stack(side["vector"].to_numpy()).astype(float) for side in (queries, index))
        q /= np.linalg.norm(q, axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        first = np.array([ids[0] for ids in index["ids"]])
        score = q @ x.T
        # a vector and its equals offer up to k + 1 ids, so k + 1 vectors are enough
        top = [np.lexsort((first, -row))[:k + 1] for row in score]
        rows, columns = np.repeat(np.arange(len(q)), [len(t) for t in top]), np.concatenate(top)
        return pd.DataFrame({"key_a": queries["key_a"].to_numpy()[rows],
                             "key_b": queries["key_b"].to_numpy()[rows],
                             "ids": index["ids"].to_numpy()[columns], "score": score[rows, columns]})

    return search


_SAME = ["key_a", "key_b"]  # name a vector by its hashes
_BUCKETS = "key_a long, key_b long, size int, vector array<double>, ids array<long>, role string, table int, axis int"


def _best_in_buckets(rows: DataFrame, k: int) -> DataFrame:
    """``key_a, key_b, vec_id, score, place``: the ``k + 1`` best ids that each query's buckets hold."""
    bucket = ["size", "table", "axis"]
    groups = [*bucket, "index_blocks", "query_blocks"]
    counts = rows.groupBy(*bucket).agg(
        F.ceil(F.count_if(F.col("role") == "index") / BLOCK_ROWS).alias("index_blocks"),
        F.ceil(F.count_if(F.col("role") == "query") / BLOCK_ROWS).alias("query_blocks"))
    placed = rows.join(counts, bucket)

    def dealt(role: str, own: str, other: str) -> DataFrame:
        """Rows of one side, each in a block of its own side, for every block of the other."""
        return (placed.where((F.col("role") == role) & (F.col(other) > 0))
                .withColumn(own, F.pmod(F.xxhash64("key_b"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .select(*[F.col(c).alias(c) for c in [*_SAME, "vector", "ids", *groups]]))

    found = (dealt("index", "index_blocks", "query_blocks").groupBy(*groups)
             .cogroup(dealt("query", "query_blocks", "index_blocks").groupBy(*groups))
             .applyInPandas(_search_block(k), "key_a long, key_b long, ids array<long>, score double"))
    # the same pair found in several tables has the same ids
    best = Window.partitionBy(*_SAME).orderBy(F.desc("score"), "vec_id")
    return staged(found.select(*_SAME, F.explode("ids").alias("vec_id"), "score")
                  .groupBy(*_SAME, "vec_id").agg(F.max("score").alias("score"))
                  .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1), "neighbours")


def _ranked(asked: DataFrame, top: DataFrame, k: int) -> DataFrame:
    per_query = Window.partitionBy("query_id").orderBy("place")
    return (asked.join(top, _SAME).where(F.col("query_id") != F.col("vec_id"))
            .withColumn("rank", F.row_number().over(per_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score`` of up to ``k`` neighbours of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries.
    A vector is never its own neighbour; equal scores go to the smaller id.  Queries whose
    buckets hold fewer than ``k`` others are compared with all vectors, in blocks.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = (vectors.where(F.col("vec_id").isNotNull())
            .select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(_usable(F.col("vector")))
            .withColumns({"key_a": F.xxhash64(F.lit(1), "vector"), "key_b": F.xxhash64(F.lit(2), "vector")}))
    smallest = Window.partitionBy(*_SAME).orderBy("vec_id")
    # equal vectors: the k + 1 smallest ids are all that any query can need
    kept = (rows.withColumn("nth", F.dense_rank().over(smallest)).where(F.col("nth") <= k + 1)
            .groupBy(*_SAME).agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids")))
    asked = rows.where("is_query").select(*_SAME, F.col("vec_id").alias("query_id")).distinct()
    asked = staged(asked, "neighbour_queries")
    marks = asked.select(*_SAME).distinct().withColumn("is_query", F.lit(True))
    distinct = kept.join(marks, _SAME, "left").select(
        *_SAME, "vector", "ids", F.coalesce("is_query", F.lit(False)).alias("is_query"),
        F.size("vector").alias("size"))
    hashed = staged(distinct.mapInPandas(_bucket_rows(tables, probes), _BUCKETS), "neighbour_buckets")
    found = staged(_ranked(asked, _best_in_buckets(hashed, k), k), "neighbours_found")
    full = found.where(F.col("rank") == k).select("query_id")
    short = staged(asked.join(full, "query_id", "left_anti"), "neighbours_short")
    if short.isEmpty():
        return found
    # one bucket for all vectors of a length
    everything = hashed.where((F.col("role") == "index") & (F.col("table") == 0)).withColumn("axis", F.lit(0))
    missing = everything.join(short.select(*_SAME).distinct(), _SAME, "left_semi").withColumn("role", F.lit("query"))
    exact = _ranked(short, _best_in_buckets(everything.unionByName(missing), k), k)
    return found.join(short.select("query_id").distinct(), "query_id", "left_anti").unionByName(exact)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
