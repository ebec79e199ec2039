"""Steps that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qsoline.session import fresh_output_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    Cuts the lineage at a table that every executor can read again, so a lost
    executor costs only its running tasks.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame, job: str, **values: Column) -> DataFrame:
    """Write each row of ``docs`` as ``doc``, with ``values`` and a ``row_key`` of its own, and read it back.

    The key is made once and read from then on, so it always names the same row.
    """
    return staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              *[v.alias(k) for k, v in values.items()],
                              F.monotonically_increasing_id().alias("row_key")), job)


def row_to_keep(key: str, doc_id: str) -> Column:
    """Aggregate ``keep_key``: the key of one row with the smallest id, of any row if none has an id."""
    return F.coalesce(F.min_by(key, doc_id), F.min(key)).alias("keep_key")


# Keys that are joined apart from the others because they have the most rows.
HOT_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for each ``key``; ``size`` counts the key's rows.

    The ``HOT_KEYS`` largest groups are broadcast, so their rows stay where they
    are.  Any other key has less than one in ``HOT_KEYS`` of the rows, and those
    are shuffled.  ``groups`` must give the same rows each time it is read.
    """
    hot = groups.orderBy(F.desc(size), key).limit(HOT_KEYS)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(groups, key))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents held out: those whose id has CRC-32 ``fold`` modulo ``folds``."""
    crc = F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    per_class: int, max_chars: int | None = None) -> DataFrame:
    """Training rows ``doc_id, text, label, weight``: at most ``per_class`` of each label.

    Rows of the held-out fold and rows without a 0/1 label or a text take no
    part.  The sample is the first rows by a hash of the id, so it is the same on
    every run.  With ``max_chars``, longer texts come after all others, and the
    texts of a label hold at most ``per_class * max_chars`` characters, or are a
    single one.  ``weight`` restores the share of each label.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
                     & ~in_fold(F.col("doc_id"), folds, fold)))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if max_chars is not None:
        sizes = texts.groupBy("doc_id").agg(F.sum(F.length("text")).alias("chars"))
        usable = staged(usable.join(sizes, "doc_id"), "labelled_sizes")
        order.insert(0, F.col("chars") > max_chars)
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    rows = None
    for value, count in sorted(counts.items()):
        part = usable.where(F.col("label") == value).orderBy(*order).limit(per_class)
        taken = min(count, per_class)
        if max_chars is not None:
            # at most per_class rows of three numbers
            ids, chars = [], 0
            for r in part.collect():
                chars += r["chars"]
                if ids and chars > per_class * max_chars:
                    break
                ids.append((r["doc_id"], value))
            part, taken = docs.sparkSession.createDataFrame(ids, usable.select("doc_id", "label").schema), len(ids)
        part = part.withColumn("weight", F.lit(count / taken))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        rows = usable.select("doc_id", "label", F.lit(1.0).alias("weight"))
    # at most 2 * per_class rows of three numbers
    return texts.join(F.broadcast(rows), "doc_id")


def byte_slices(texts: pa.Array, size: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes of text, at least one row each.

    Bounds the memory of vectorised work on a batch that holds very long texts.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(texts) else []
    for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts.slice(start, end - start)
