"""Hours at which a host's log volume shifts to a new level.

The lines of a host are counted per hour, and the series of counts is cut into periods of
a steady rate.  A cut must pay for itself: each period costs a fixed amount plus how badly its
mean rate explains the counts.  The best cut is found exactly, by dynamic programming; starts of a
period that can never be best again are given up, so long series take little more than linear time.
A host has one number for each hour, however many lines it sends.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qsoline.functions.timeparts import utc_hour

# The kernel needs only NumPy and pandas, so it travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD_COST = 20.0


def steady_periods(hours: np.ndarray, counts: np.ndarray, period_cost: float = PERIOD_COST) -> list[tuple[int, int, int]]:
    """``(first hour, length, count)`` of each period of the cheapest cut.

    ``hours`` are ascending whole numbers with a count above 0; hours between them count 0.  A period of ``h`` hours
    with ``n`` lines costs ``period_cost + n * ln(h / n)``, or ``period_cost`` without lines.
    """
    series = np.zeros(hours[-1] - hours[0] + 1, np.int64)
    series[hours - hours[0]] = counts
    upto = np.concatenate([[0], np.cumsum(series)])
    best, came_from = np.zeros(len(upto)), np.zeros(len(upto), np.int64)
    best[0] = -period_cost  # so that a start's cost with a new period is best + period_cost
    starts = np.array([0])
    for end in range(1, len(upto)):
        n, h = upto[end] - upto[starts], end - starts
        cost = best[starts] + n * np.log(h / np.maximum(n, 1))
        first = int(np.argmin(cost))
        best[end], came_from[end] = cost[first] + period_cost, starts[first]
        # a start that is dearer than a new period from here on stays so
        starts = np.append(starts[cost <= best[end] + 1e-6], end)
    periods, end = [], len(series)
    while end:
        start = int(came_from[end])
        periods.append((int(hours[0]) + start, end - start, int(upto[end] - upto[start])))
        end = start
    return periods[::-1]


def rate_changes(lines: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Per host, its periods of steady volume: ``from_hour, hours, lines, lines_per_hour``.

    Every row counts, in the UTC hour of its arrival.
    """
    hour = (F.unix_seconds(utc_hour(F.col("received_at"))) / 3600).cast("bigint")
    counts = lines.groupBy("host", hour.alias("hour")).agg(F.count(F.lit(1)).alias("lines"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        periods = steady_periods(rows["hour"].to_numpy(), rows["lines"].to_numpy(), period_cost)
        return pd.DataFrame(periods, columns=["hour", "hours", "lines"]).assign(host=rows["host"].iloc[0])

    # few bytes but much work: keep Spark from putting all hosts into one task
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    periods = counts.repartition(tasks, "host").groupBy("host").applyInPandas(cut, "host string, hour long, hours long, lines long")
    return periods.select("host", F.timestamp_seconds(F.col("hour") * 3600).alias("from_hour"), "hours", "lines",
                          (F.col("lines") / F.col("hours")).alias("lines_per_hour"))
