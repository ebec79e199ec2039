"""Output tables for streams.

Append-only results use Spark's file sink, whose commit log makes each
micro-batch visible exactly once.  Results that change, such as running
totals or a contact replaced by a later revision, go to an *upsert log*: each
micro-batch appends its changed rows tagged with the batch id, and readers
take the newest row per key.  A replayed batch (after a failure between the
write and the checkpoint commit) recomputes the same rows from the same state
and offsets, so any copy it leaves behind is identical and resolves away.
Nothing is ever rewritten in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def append_with_batch_id(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))

    return write


def newest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values for each key (null keys included)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return log.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def read_upsert_log(spark: SparkSession, path: str, keys: list[str],
                    order: list[str] | None = None, snapshot: str | None = None,
                    schema: str | None = None) -> DataFrame:
    """Current table of an upsert log: per key, the row of the latest batch.

    ``order`` goes before the batch order when the row itself says which
    version wins, such as a revision number; a log written by the file sink
    has no batch column and is resolved by ``order`` alone.  With ``snapshot``
    (written by :func:`compact_upsert_log`), only log batches newer than the
    snapshot are read next to it, so reads stay proportional to the table
    plus the recent batches instead of the whole history.  A log without batch
    ids cannot be cut this way; the snapshot is then only a resolved copy.
    ``schema`` (the columns without the batch id) lets a log without rows be read.
    """
    reader = spark.read.schema(f"{schema}, {BATCH_COLUMN} BIGINT") if schema else spark.read
    log = reader.parquet(path)
    has_batch = BATCH_COLUMN in log.columns
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        if has_batch:
            newest = base.agg(F.max(BATCH_COLUMN)).scalar()
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > newest))
        else:
            log = base.unionByName(log)
    by_batch = [BATCH_COLUMN] if has_batch else []
    latest = newest_per_key(log, keys, (order or []) + by_batch)
    return latest.drop(BATCH_COLUMN)


def compact_upsert_log(spark: SparkSession, path: str, keys: list[str], out: str,
                       order: list[str] | None = None) -> str:
    """Write the current table of the log at ``path`` to the new folder ``out``.

    The snapshot keeps each row's batch id, so :func:`read_upsert_log` can
    skip every batch it already contains.  Nothing is removed: the log and
    older snapshots stay as they are.
    """
    log = spark.read.parquet(path)
    by_batch = [BATCH_COLUMN] if BATCH_COLUMN in log.columns else []
    newest_per_key(log, keys, (order or []) + by_batch).write.mode("errorifexists").parquet(out)
    return out
