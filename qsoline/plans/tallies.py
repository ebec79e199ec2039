"""Jobs over the ``tallies`` and ``tally_states`` tables: totals, means, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.operators import sampling, summaries
from qsoline.operators.ordering import with_running_total
from qsoline.sources.tables import read_table

SAMPLE_FRACTION = 0.5
SAMPLE_SEED = 200


def _tallies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tallies")


def global_mean(spark: SparkSession, root: str) -> DataFrame:
    """Total, count and mean of all tally values."""
    return summaries.global_mean(_tallies(spark, root))


GLOBAL_MEAN_SQL = """
SELECT CAST(SUM(value) AS BIGINT) AS total, COUNT(value) AS n,
       CAST(SUM(value) AS DOUBLE) / NULLIF(COUNT(value), 0) AS mean
FROM tallies
"""


def integer_sum(spark: SparkSession, root: str) -> DataFrame:
    """Exact 64-bit sum of all tally values."""
    return summaries.integer_sum(_tallies(spark, root))


INTEGER_SUM_SQL = "SELECT CAST(SUM(value) AS BIGINT) AS total FROM tallies"


def integer_squares(spark: SparkSession, root: str) -> DataFrame:
    """Every tally value squared, as a 64-bit integer and as a double."""
    return summaries.integer_squares(_tallies(spark, root))


INTEGER_SQUARES_SQL = """
SELECT tally_id, value, CAST(value AS BIGINT) * CAST(value AS BIGINT) AS square,
       CAST(value AS DOUBLE) * CAST(value AS DOUBLE) AS square_double
FROM tallies
"""


def mean_square(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading and mean squared value."""
    return summaries.mean_square(_tallies(spark, root))


MEAN_SQUARE_SQL = """
SELECT AVG(reading) AS mean_reading,
       AVG(CAST(value AS DOUBLE) * CAST(value AS DOUBLE)) AS mean_value_square
FROM tallies
"""


def mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-key total, count and mean of tally values."""
    return summaries.mean_by_key(_tallies(spark, root))


MEAN_BY_KEY_SQL = """
SELECT key, CAST(SUM(value) AS BIGINT) AS total, COUNT(value) AS n,
       CAST(SUM(value) AS DOUBLE) / NULLIF(COUNT(value), 0) AS mean
FROM tallies GROUP BY key
"""


def mean_report(spark: SparkSession, root: str) -> DataFrame:
    """One ``key:mean`` line per key, the mean at four decimals."""
    return summaries.mean_report(summaries.mean_by_key(_tallies(spark, root)))


# The mean in units of 1e-4, rounded half away from zero in integer arithmetic.
MEAN_REPORT_SQL = """
WITH m AS (
  SELECT key, SUM(value) AS total, COUNT(value) AS n FROM tallies GROUP BY key
), r AS (
  SELECT key, n, total,
         CASE WHEN n > 0 THEN (ABS(total) * 20000 + n) // (2 * n) END AS units
  FROM m
)
SELECT key,
       COALESCE(key, '') || ':' ||
       CASE WHEN n = 0 THEN 'NaN'
            ELSE (CASE WHEN total < 0 AND units > 0 THEN '-' ELSE '' END)
                 || CAST(units // 10000 AS VARCHAR) || '.'
                 || lpad(CAST(units % 10000 AS VARCHAR), 4, '0') END AS report
FROM r
"""


def mean_by_key_map(spark: SparkSession, root: str) -> DataFrame:
    """All per-key means in one key-to-mean map (the null key left out)."""
    return summaries.mean_map(summaries.mean_by_key(_tallies(spark, root)))


def merged_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-key means merged from stored partial (total, count) states."""
    return summaries.merged_means(read_table(spark, root, "tally_states"))


MERGED_MEANS_SQL = """
SELECT key, CAST(COALESCE(SUM(CASE WHEN n <> 0 THEN total END), 0) AS BIGINT) AS total,
       CAST(SUM(n) AS BIGINT) AS n,
       CAST(SUM(CASE WHEN n <> 0 THEN total END) AS DOUBLE) / NULLIF(SUM(n), 0) AS mean
FROM tally_states GROUP BY key
"""


def joined_values(spark: SparkSession, root: str) -> DataFrame:
    """Per key, its values joined by commas in recording (tally_id) order."""
    return summaries.joined_values(_tallies(spark, root))


JOINED_VALUES_SQL = """
SELECT key, COUNT(value) AS n,
       string_agg(CAST(value AS VARCHAR), ',' ORDER BY tally_id) AS "values"
FROM tallies GROUP BY key
"""


def daily_mean_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key and UTC day of recording: count, total and mean of values."""
    return summaries.daily_mean_by_key(_tallies(spark, root))


DAILY_MEAN_BY_KEY_SQL = """
SELECT key, CAST(timezone('UTC', recorded_at) AS DATE) AS day, COUNT(value) AS n,
       CAST(SUM(value) AS BIGINT) AS total,
       CAST(SUM(value) AS DOUBLE) / NULLIF(COUNT(value), 0) AS mean
FROM tallies GROUP BY ALL
"""


def approx_reading_quantiles_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per key: exact reading count, approximate median and 90th percentile."""
    return summaries.reading_quantiles_by_key(_tallies(spark, root))


def seeded_sample(spark: SparkSession, root: str) -> DataFrame:
    """Random half of the tallies, seed 200, without replacement."""
    return sampling.seeded_sample(_tallies(spark, root).select("tally_id", "value"),
                                  SAMPLE_FRACTION, SAMPLE_SEED)


def hash_sample(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible half of the tallies, chosen by a hash of the id."""
    return sampling.hash_sample(_tallies(spark, root).select("tally_id", "value"),
                                "tally_id", SAMPLE_FRACTION, SAMPLE_SEED)


HASH_SAMPLE_SQL = """
SELECT tally_id, value FROM tallies
WHERE CAST('0x' || substr(md5('200:' || CAST(tally_id AS VARCHAR)), 1, 8) AS UBIGINT)
      < 0.5 * 4294967296
"""


def reading_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from the mean of their key."""
    return summaries.reading_outliers(_tallies(spark, root))


READING_OUTLIERS_SQL = """
WITH f AS (SELECT tally_id, key, reading FROM tallies WHERE isfinite(reading)),
g AS (SELECT key, AVG(reading) AS mean, stddev_pop(reading) AS deviation
      FROM f GROUP BY key HAVING MIN(reading) < MAX(reading))
SELECT f.tally_id, f.key, f.reading, g.mean, g.deviation, (f.reading - g.mean) / g.deviation AS z
FROM f JOIN g ON f.key IS NOT DISTINCT FROM g.key
WHERE abs((f.reading - g.mean) / g.deviation) > 3
"""


def tally_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running total of all tallies in the order they were recorded."""
    return with_running_total(_tallies(spark, root).select("tally_id", "recorded_at", "value"),
                              ["recorded_at", "tally_id"], "value")


TALLY_RUNNING_TOTAL_SQL = """
SELECT tally_id, recorded_at, value,
       CAST(SUM(value) OVER (ORDER BY recorded_at, tally_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM tallies
"""


def weighted_tally_sample(spark: SparkSession, root: str) -> DataFrame:
    """Ten tallies of each key for review, larger values with a greater chance."""
    return sampling.weighted_sample(_tallies(spark, root).select("tally_id", "key", "value"), "key", "tally_id", "value")


WEIGHTED_TALLY_SAMPLE_SQL = """
WITH p AS (SELECT tally_id, key, value, -ln((CAST(CAST('0x' || substr(md5('200:' || CAST(tally_id AS VARCHAR)), 1, 8)
                  AS UBIGINT) AS DOUBLE) + 0.5) / 4294967296) / value AS priority
           FROM tallies WHERE value > 0)
SELECT tally_id, key, value, row_number() OVER (PARTITION BY key ORDER BY priority, tally_id) AS draw_no
FROM p QUALIFY draw_no <= 10
"""
