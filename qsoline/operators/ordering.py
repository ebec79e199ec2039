"""Neighbours in an order, without sorting a whole group in one task.

A busy call sign or a huge log file may hold a large share of all rows.  Both
functions here cut each group into blocks of its order (hours, ranges of lines),
order the rows inside a block, and carry over only what lies at block edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qsoline.session import fresh_output_dir


def with_previous(rows: DataFrame, keys: list[str], order: list[str], block: Column) -> DataFrame:
    """Each row and the one before it in its group, as structs ``row`` and ``previous``.

    ``order`` must be unique within a group, and ``block`` must never fall along it.
    ``previous`` is null for the first row of a group.  Blocks are ordered on their
    own; only one row per block takes part in the ordering of the whole group.
    """
    others = [c for c in rows.columns if c not in keys and c not in order]
    blocks = Window.partitionBy(*keys, "_block")
    placed = (rows.select(*keys, block.alias("_block"), F.struct(*order, *others).alias("row"))
              .select("*", F.lag("row").over(blocks.orderBy("row")).alias("previous"),
                      F.max("row").over(blocks).alias("_last")))
    inside = placed.where(F.col("previous").isNotNull()).select(*keys, "previous", "row")
    first_of_block = placed.where(F.col("previous").isNull())
    across = first_of_block.select(
        *keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")).alias("previous"),
        "row")
    return inside.unionByName(across)


def nearest_in_time(rows: DataFrame, candidates: DataFrame, key: str, time: str, candidate_id: str,
                    tolerance_seconds: int, block_seconds: int = 3600) -> DataFrame:
    """Each row with the candidate of the same ``key`` nearest in ``time``, as ``nearest``.

    Both inputs have the columns ``key`` and ``time``.  Rows with no candidate within
    ``tolerance_seconds`` (inclusive), or with a null key or time, are left out; ties
    go to the smallest ``candidate_id``.  No pairs are formed: rows and candidates
    are ordered together, and each row looks at the last candidate up to its time and
    the first one from it.  A candidate close to a block's edge is put into both blocks.
    """
    seconds = F.unix_seconds(F.col(time))
    micros = F.unix_micros(F.col(time))
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    rest = [c for c in candidates.columns if c not in (key, candidate_id)]
    # One candidate per key and instant: ties at the same time are settled here.
    marks = (candidates.where(usable)
             .groupBy(F.col(key).alias("_key"), micros.alias("_at"), seconds.alias("_second"))
             .agg(F.min(F.struct(candidate_id, *rest)).alias("_candidate"))
             .select("_key", "_at", F.struct("_at", "_candidate").alias("_mark"),
                     F.explode(F.sequence(
                         F.floor((F.col("_second") - tolerance_seconds) / block_seconds),
                         F.floor((F.col("_second") + tolerance_seconds + 1) / block_seconds)))
                     .alias("_block")))
    probes = rows.where(usable).select(
        F.col(key).alias("_key"), micros.alias("_at"),
        F.floor(seconds / block_seconds).alias("_block"), F.struct(*rows.columns).alias("_row"))
    together = probes.unionByName(marks, allowMissingColumns=True)

    def last_mark(order: Column) -> Column:
        upto = (Window.partitionBy("_key", "_block").orderBy(order)
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return F.last("_mark", ignorenulls=True).over(upto)

    def with_gap(mark: str) -> Column:
        gap = F.abs(F.col(mark)["_at"] - F.col("_at"))
        return F.when(F.col(mark).isNotNull(),
                      F.struct(gap.alias("gap"), F.col(mark)["_candidate"].alias("candidate")))

    found = (together.select("_row", "_at", last_mark(F.col("_at").asc()).alias("_before"),
                             last_mark(F.col("_at").desc()).alias("_after"))
             .where(F.col("_row").isNotNull())
             .select("_row", F.least(with_gap("_before"), with_gap("_after")).alias("_best")))
    return (found.where(F.col("_best.gap") <= tolerance_seconds * 1_000_000)
            .select("_row.*", F.col("_best.candidate").alias("nearest")))


def with_running_total(rows: DataFrame, order: list[str], value: str, total: str = "running_total") -> DataFrame:
    """All columns plus ``total``: the 64-bit sum of ``value`` from the first row of ``order`` to this one.

    ``order`` must be unique.  The rows are dealt out in consecutive ranges of the order and
    stored, so that each keeps its range; every range is summed up on its own and starts from the
    total of those before it.  Only one row for each range is ordered in a single task.
    A null value adds nothing, and the total is null until the first value.
    """
    spark, part = rows.sparkSession, "_range"
    path = fresh_output_dir(spark, "running_total")
    ranges = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .withColumn(part, F.spark_partition_id()))
    ranges.write.parquet(path)
    stored = spark.read.schema(ranges.schema).parquet(path)
    number = F.sum(F.col(value).cast("bigint"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(part).agg(number.alias("_sum"))
              .select(part, F.sum("_sum").over(before).alias("_start")))
    upto = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = stored.withColumn("_here", number.over(upto)).join(F.broadcast(starts), part)  # one row for each range
    sum_ = F.coalesce(F.col("_start") + F.col("_here"), "_start", "_here")
    return here.select(*rows.columns, sum_.alias(total))
