"""Exact quantiles, call signs in periods, sessions and rate changes against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from qsoline.operators.changes import PERIOD_COST, steady_periods
from qsoline.operators.contacts import contact_distances, latest_revisions
from qsoline.operators.logs import sessions
from qsoline.operators.quantiles import exact_quantiles
from qsoline.plans import contacts as jobs
from qsoline.plans import logs as log_jobs
from qsoline.sources.tables import read_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("values", [[3.0], [2.0] * 50, [float(i % 7) for i in range(300)], [10.0 ** i for i in range(-150, 150)],
                                    [-1e308, 0.0, 1e308], []])
def test_exact_quantiles_of_made_up_values(spark, values):
    fractions = [0.0, 0.01, 0.5, 0.9, 1.0]
    rows = [(v,) for v in [*values, None, math.nan, math.inf]]
    n, got = exact_quantiles(spark.createDataFrame(rows, "v double"), "v", fractions)
    assert n == len(values)
    assert got == [sorted(values)[max(1, math.ceil(q * n)) - 1] if values else None for q in fractions]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distance_quantiles_are_exact(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    latest = latest_revisions(read_table(spark, root, "contacts"))
    d = sorted(r[0] for r in contact_distances(latest).select("distance_m").collect() if r[0] is not None)
    want = (len(d), *[d[math.ceil(q * len(d)) - 1] for q in (0.5, 0.9, 0.99)])
    assert tuple(jobs.exact_distance_quantiles(spark, root).first()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_callsigns_in_period(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    signs = {}
    for r in read_table(spark, root, "contacts").select("callsign", "logged_at").collect():
        day = r["logged_at"].astimezone(dt.timezone.utc).date()
        signs.setdefault(day, set()).add((r["callsign"] or "").strip(" ").upper())
    got = {r["day"]: r["callsigns"] for r in jobs.callsigns_in_period(spark, root).collect()}
    assert set(got) == set(signs)
    for day, n in got.items():
        exact = len(set().union(*[signs.get(day - dt.timedelta(i), ()) for i in range(30)]) - {""})
        assert abs(n - exact) <= max(2, 0.05 * exact)


def test_sessions_of_made_up_events(spark):
    # Made-up event times, with gaps of exactly half an hour and just over it, and repeated times.
    rng = random.Random(6)
    events = []
    for host in ("a", "b", None):
        at = 0.0
        for _ in range(200):
            events.append((host, T0 + dt.timedelta(seconds=at)))
            at += rng.choice([0, 5, 900, 1799.999999, 1800, 1800.000001, 4000])
    want = []
    for host, at in sorted(events, key=lambda e: (str(e[0]), e[1])):
        if want and want[-1][0] == host and (at - want[-1][2]).total_seconds() <= 1800:
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([host, at, at, 1])
    rng.shuffle(events)
    got = sessions(spark.createDataFrame([*events, ("a", None)], "host string, event_time timestamp")).collect()
    naive = [(h, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for h, a, b, n in want]
    assert sorted(((r[0], r[1].astimezone(dt.timezone.utc).replace(tzinfo=None),
                    r[2].astimezone(dt.timezone.utc).replace(tzinfo=None), r[3]) for r in got), key=str) == sorted(naive, key=str)


def least_cost(series):
    """Cheapest cut of a series by trying every start for every end."""
    upto, best = np.concatenate([[0], np.cumsum(series)]), [0.0]
    for end in range(1, len(upto)):
        best.append(min(best[s] + period_cost(end - s, upto[end] - upto[s]) for s in range(end)))
    return best[-1]


def period_cost(hours, lines):
    return PERIOD_COST + (lines * math.log(hours / lines) if lines else 0.0)


def test_steady_periods_are_the_cheapest():
    # Made-up series of counts with shifts, empty stretches and single bursts.
    rng = np.random.default_rng(9)
    for rates in ([5], [5, 50], [0.01, 30, 0.01], [100, 90, 100], list(range(1, 12))):
        series = np.concatenate([rng.poisson(r, 40) for r in rates])
        series[[0, -1]] += 1
        hours = np.flatnonzero(series) + 7
        found = steady_periods(hours, series[series > 0])
        assert found[0][0] == 7 and all(a[0] + a[1] == b[0] for a, b in zip(found, found[1:]))
        assert sum(h for _, h, _ in found) == len(series) and sum(n for *_, n in found) == series.sum()
        assert math.isclose(sum(period_cost(h, n) for _, h, n in found), least_cost(series), abs_tol=1e-6)


def test_rate_changes_count_every_line(spark, sf001):
    lines = {}
    for r in read_table(spark, sf001, "log_lines").select("host").collect():
        lines[r["host"]] = lines.get(r["host"], 0) + 1
    got = {}
    for r in log_jobs.host_rate_changes(spark, sf001).collect():
        got[r["host"]] = got.get(r["host"], 0) + r["lines"]
        assert math.isclose(r["lines_per_hour"], r["lines"] / r["hours"])
    assert got == lines
