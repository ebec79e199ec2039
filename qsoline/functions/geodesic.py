"""Ellipsoidal distance by Vincenty's inverse method.

T. Vincenty, "Direct and Inverse Solutions of Geodesics on the Ellipsoid with
Application of Nested Equations", Survey Review 23(176), 1975.

The method iterates on the auxiliary longitude until it changes by less than
1e-12 radians.  Spark's expression language has no loop that compiles to
tight code: unrolling the steps as nested expressions grows the tree
exponentially, and unrolling them as chained projections lets the optimizer
inline the chain again whenever a filter on the result is pushed down.  So
the iteration runs as a vectorised NumPy kernel inside an Arrow-batched pandas
UDF: Spark still partitions the rows and moves them in columnar batches, the
optimizer sees one opaque expression, and each batch iterates only over the
rows that have not converged yet.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kernel needs only NumPy, so it travels to the Python workers with the
# UDF instead of requiring this package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 semi-axes in metres.
WGS84_A = 6378137.0
WGS84_B = 6356752.3142

TOLERANCE = 1e-12
MAX_STEPS = 200


def vincenty_metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray,
                    a: float = WGS84_A, b: float = WGS84_B) -> np.ndarray:
    """Distances in metres for arrays of positions in degrees; NaN where undefined.

    NaN marks a missing or out-of-range coordinate, or a pair that does not
    converge within ``MAX_STEPS`` steps (points close to antipodal).  Identical
    points give 0.
    """
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    out = np.full(lat1.shape, np.nan)
    with np.errstate(invalid="ignore"):
        valid = ((np.abs(lat1) <= 90) & (np.abs(lat2) <= 90)
                 & (np.abs(lon1) <= 180) & (np.abs(lon2) <= 180))
    rows = np.nonzero(valid)[0]
    if rows.size == 0:
        return out
    f = (a - b) / a
    big_l = np.radians(np.mod(lon2[rows] - lon1[rows] + 180.0, 360.0) - 180.0)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1[rows])))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2[rows])))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    n = rows.size
    lam = big_l.copy()
    sin_sigma, cos_sigma, sigma = np.zeros(n), np.zeros(n), np.zeros(n)
    cos2_alpha, cos_2sm = np.zeros(n), np.zeros(n)
    done = np.zeros(n, dtype=bool)
    active = np.arange(n)
    for _ in range(MAX_STEPS):
        if active.size == 0:
            break
        lam_a = lam[active]
        sl, cl = np.sin(lam_a), np.cos(lam_a)
        s1, c1, s2, c2 = su1[active], cu1[active], su2[active], cu2[active]
        ss = np.sqrt((c2 * sl) ** 2 + (c1 * s2 - s1 * c2 * cl) ** 2)
        cs = s1 * s2 + c1 * c2 * cl
        sg = np.arctan2(ss, cs)
        with np.errstate(divide="ignore", invalid="ignore"):
            sa = np.where(ss == 0, 0.0, c1 * c2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * s1 * s2 / c2a)
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        lam_new = big_l[active] + (1 - c) * f * sa * (
            sg + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        sin_sigma[active], cos_sigma[active], sigma[active] = ss, cs, sg
        cos2_alpha[active], cos_2sm[active] = c2a, c2sm
        lam[active] = lam_new
        settled = np.abs(lam_new - lam_a) < TOLERANCE
        done[active[settled]] = True
        active = active[~settled]

    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm * cos_2sm)))
    length = b * big_a * (sigma - delta_sigma)
    coincident = sin_sigma == 0
    # sin(sigma) = 0 with cos(sigma) < 0 is an exactly antipodal pair: no unique geodesic.
    length = np.where(coincident, np.where(cos_sigma > 0, 0.0, np.nan), length)
    out[rows] = np.where(done, length, np.nan)
    return out


def geodesic_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                      a: float = WGS84_A, b: float = WGS84_B) -> Column:
    """Metres between (lat1, lon1) and (lat2, lon2) on the ellipsoid; null when undefined.

    Null for a null or out-of-range coordinate (latitude outside [-90, 90],
    longitude outside [-180, 180], NaN) and for pairs that do not converge.
    """

    @F.pandas_udf("double")
    def distance(p1: pd.Series, q1: pd.Series, p2: pd.Series, q2: pd.Series) -> pd.Series:
        return pd.Series(vincenty_metres(p1.to_numpy(dtype="float64", na_value=np.nan),
                                         q1.to_numpy(dtype="float64", na_value=np.nan),
                                         p2.to_numpy(dtype="float64", na_value=np.nan),
                                         q2.to_numpy(dtype="float64", na_value=np.nan), a, b))

    return distance(lat1.cast("double"), lon1.cast("double"), lat2.cast("double"),
                    lon2.cast("double"))


def with_geodesic_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                           out: str = "distance_m", a: float = WGS84_A,
                           b: float = WGS84_B) -> DataFrame:
    """Add column ``out`` with the distance between two named positions.

    Columns are named arguments, so latitude and longitude cannot be swapped by
    position.
    """
    return df.withColumn(out, geodesic_distance(F.col(lat1), F.col(lon1), F.col(lat2),
                                                F.col(lon2), a, b))
