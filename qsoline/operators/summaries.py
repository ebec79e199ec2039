"""Numeric summaries: totals, counts and means, global and per key.

Totals are 64-bit and means are doubles, so 32-bit inputs never wrap.  Means
are ``try_divide(total, n)``: null for an empty group instead of an error.
Every aggregate here is mergeable, so Spark combines partial (total, count)
states on the map side before the shuffle and a hot key costs no more than a
cold one after the partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qsoline.functions.timeparts import utc_day


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n)


def global_mean(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: ``total`` (64-bit sum), ``n`` (non-null count), ``mean``."""
    return (df.agg(F.sum(F.col(value).cast("bigint")).alias("total"),
                   F.count(value).alias("n"))
            .select("total", "n", _mean(F.col("total"), F.col("n")).alias("mean")))


def integer_sum(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: exact 64-bit sum of the non-null values, null when there are none."""
    return df.agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def integer_squares(df: DataFrame, value: str = "value", keep=("tally_id",)) -> DataFrame:
    """Each value squared as a 64-bit integer and, widened first, as a double."""
    v = F.col(value)
    return df.select(*keep, v.alias(value),
                     (v.cast("bigint") * v.cast("bigint")).alias("square"),
                     (v.cast("double") * v.cast("double")).alias("square_double"))


def mean_square(df: DataFrame, reading: str = "reading", value: str = "value") -> DataFrame:
    """One row: mean of ``reading`` and mean of ``value`` squared as a double."""
    v = F.col(value).cast("double")
    return df.agg(F.avg(reading).alias("mean_reading"),
                  F.avg(v * v).alias("mean_value_square"))


def mean_by_key(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key: ``total``, ``n`` and ``mean`` of the non-null values.

    Keys group by exact text and a null key is its own group.  A key whose
    values are all null has total null, n 0 and mean null.
    """
    return (df.groupBy(key)
            .agg(F.sum(F.col(value).cast("bigint")).alias("total"),
                 F.count(value).alias("n"))
            .select(key, "total", "n", _mean(F.col("total"), F.col("n")).alias("mean")))


def mean_report(means: DataFrame, key: str = "key") -> DataFrame:
    """``key:mean`` lines from :func:`mean_by_key` output.

    The mean is rounded half away from zero to four decimals in exact decimal
    arithmetic (total and count as decimals, so no binary rounding error decides
    a tie) and written with four decimals.  A null key is written as the empty
    string and a key without values as ``NaN``.
    """
    exact = F.col("total").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    text = F.round(exact, 4).cast("decimal(38,4)").cast("string")
    shown = F.when(F.col("n") > 0, text).otherwise(F.lit("NaN"))
    return means.select(key, F.concat(F.coalesce(F.col(key), F.lit("")), F.lit(":"), shown)
                        .alias("report"))


def mean_map(means: DataFrame, key: str = "key") -> DataFrame:
    """One row whose ``means`` map holds every non-null key's mean.

    The per-key means are computed distributed; only the finished (key, mean)
    pairs meet in the single task that builds the map, so the map is as large
    as the number of keys and no larger.
    """
    return (means.where(F.col(key).isNotNull())
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col("mean"))))
                 .alias("means")))


def merged_means(states: DataFrame, key: str = "key") -> DataFrame:
    """Merge stored partial ``(total, n)`` states into per-key totals and means.

    States with ``n = 0`` contribute nothing; a key whose states all have
    ``n = 0`` gets total 0, n 0 and a null mean.  The merge is the same addition
    a single pass would do, so the result equals one pass over the values.
    """
    counted = F.col("n") != 0
    return (states.groupBy(key)
            .agg(F.coalesce(F.sum(F.when(counted, F.col("total").cast("bigint"))),
                            F.lit(0).cast("bigint")).alias("total"),
                 F.sum(F.col("n").cast("bigint")).alias("n"))
            .select(key, "total", "n", _mean(F.col("total"), F.col("n")).alias("mean")))


def joined_values(df: DataFrame, key: str = "key", value: str = "value",
                  order: str = "tally_id", chunk_width: int = 1 << 16) -> DataFrame:
    """Per key, ``n`` non-null values joined by ``,`` in ``order`` order (null if none).

    Built in two levels so a hot key is not sorted and joined in one task:
    first per (key, range of ``order`` of width ``chunk_width``), which spreads a
    key over many tasks, then per key by concatenating the ready chunks in range
    order.  The output string of a key is necessarily one value.
    """
    present = F.col(value).isNotNull()
    chunks = (df.groupBy(F.col(key), F.floor(F.col(order) / F.lit(chunk_width)).alias("_chunk"))
              .agg(F.count(value).alias("_n"),
                   F.array_join(F.transform(
                       F.array_sort(F.collect_list(
                           F.when(present, F.struct(F.col(order), F.col(value))))),
                       lambda s: s[value].cast("string")), ",").alias("_text")))
    return (chunks.groupBy(key)
            .agg(F.sum("_n").alias("n"),
                 F.array_join(F.transform(
                     F.array_sort(F.collect_list(
                         F.when(F.col("_n") > 0, F.struct("_chunk", "_text")))),
                     lambda s: s["_text"]), ",").alias("_values"))
            .select(key, "n", F.when(F.col("n") > 0, F.col("_values")).alias("values")))


def daily_mean_by_key(df: DataFrame, key: str = "key", value: str = "value",
                      ts: str = "recorded_at") -> DataFrame:
    """Per key and UTC day: ``n``, 64-bit ``total`` and ``mean`` of the non-null values."""
    return (df.groupBy(F.col(key), utc_day(F.col(ts)).alias("day"))
            .agg(F.count(value).alias("n"), F.sum(F.col(value).cast("bigint")).alias("total"))
            .select(key, "day", "n", "total", _mean(F.col("total"), F.col("n")).alias("mean")))


def reading_quantiles_by_key(df: DataFrame, key: str = "key", reading: str = "reading",
                             accuracy: int = 10_000) -> DataFrame:
    """Per key with readings: exact ``n`` and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per key, so partial sketches
    are combined before the shuffle.  With ``accuracy`` 10,000 the returned
    values' ranks are within n / 10,000 of the exact ranks.
    """
    q = F.percentile_approx(reading, [0.5, 0.9], accuracy)
    return (df.groupBy(key)
            .agg(F.count(reading).alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def reading_outliers(tallies: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings more than ``deviations`` standard deviations from the mean of their key.

    Null, NaN and infinite readings take no part; null keys form one group.  The level of
    each key is aggregated first and joined back, so a busy key is never gathered
    in one task.  Keys whose readings are all equal have no outliers.
    """
    reading = F.col("reading")
    finite = (tallies.select("tally_id", "key", "reading")
              .where(F.abs(reading) < F.lit(float("inf"))))
    levels = (finite.groupBy(F.col("key").alias("_key"))
              .agg(F.avg(reading).alias("mean"), F.stddev_pop(reading).alias("deviation"),
                   (F.min(reading) < F.max(reading)).alias("_spread"))
              .where(F.col("_spread")))
    joined = finite.join(levels, F.col("key").eqNullSafe(F.col("_key")))
    return (joined.select("tally_id", "key", "reading", "mean", "deviation",
                          F.try_divide(reading - F.col("mean"), F.col("deviation")).alias("z"))
            .where(F.abs(F.col("z")) > deviations))
