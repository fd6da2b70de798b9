"""Geodesic distance on the WGS-84 ellipsoid, as native Spark expressions.

Distances follow Vincenty's inverse method (Survey Review 23(176), 1975).
Its iteration for the auxiliary longitude converges by a factor of about
the flattening per step, so a fixed number of steps reaches full double
precision for any pair that is not nearly antipodal.  Each step is one
projection over the previous step's columns: Catalyst keeps the steps as
separate projections (it will not inline an expensive expression that is
used more than once), so the plan stays small, runs inside whole-stage
code generation and never calls Python.

Many pairs can be solved side by side in the same projections.
"""

import itertools
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_B_KM = WGS84_A_KM * (1 - WGS84_F)

DEFAULT_ITERATIONS = 10

_counter = itertools.count()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Pair:
    """One distance to solve: from (lat1, lon1) to (lat2, lon2), into ``out``."""

    lat1: object
    lon1: object
    lat2: object
    lon2: object
    out: str


def with_geodesic_km(df: DataFrame, lat1, lon1, lat2, lon2, out: str,
                     iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Add column ``out``: distance in km from (lat1, lon1) to (lat2, lon2).

    Null when a coordinate is null or a latitude lies outside -90..90;
    zero for identical points.
    """
    return with_geodesic_km_many(df, [Pair(lat1, lon1, lat2, lon2, out)], iterations)


def with_geodesic_km_many(df: DataFrame, pairs, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Solve several distances per row in the same projections.

    Each step's expressions are written as SQL text, so building the plan
    costs a handful of calls per step rather than one per operator.
    """
    f = repr(WGS84_F)
    tag = f"__geo{next(_counter)}"
    temps = []
    inputs = {}
    names = []
    for j, p in enumerate(pairs):
        ends = []
        for k, c in zip(("lat1", "lon1", "lat2", "lon2"), (p.lat1, p.lon1, p.lat2, p.lon2)):
            n = f"{tag}_{j}_{k}"
            inputs[n] = _col(c).cast("double")
            temps.append(n)
            ends.append(n)
        n = {k: f"{tag}_{j}_{k}" for k in ("ok", "su1", "cu1", "su2", "cu2", "L", "lam", "ss", "cs", "sa",
                                            "sig", "c2a", "c2sm")}
        n.update(dict(zip(("lat1", "lon1", "lat2", "lon2"), ends)))
        temps.extend(v for k, v in n.items() if k not in ("lat1", "lon1", "lat2", "lon2"))
        names.append(n)
    df = df.withColumns(inputs)

    def step(d, exprs):
        return d.withColumns({k: F.expr(v) for k, v in exprs.items()})

    prep = {}
    for n in names:
        prep[n["ok"]] = (f"{n['lat1']} IS NOT NULL AND {n['lon1']} IS NOT NULL AND {n['lat2']} IS NOT NULL "
                         f"AND {n['lon2']} IS NOT NULL AND abs({n['lat1']}) <= 90 AND abs({n['lat2']}) <= 90")
        u1 = f"atan((1 - {f}) * tan(radians({n['lat1']})))"
        u2 = f"atan((1 - {f}) * tan(radians({n['lat2']})))"
        prep[n["su1"]], prep[n["cu1"]] = f"sin({u1})", f"cos({u1})"
        prep[n["su2"]], prep[n["cu2"]] = f"sin({u2})", f"cos({u2})"
        prep[n["L"]] = f"radians({n['lon2']} - {n['lon1']})"
    df = step(df, prep)
    df = step(df, {n["lam"]: n["L"] for n in names})

    def sigma(d):
        """From the auxiliary longitude, the angular terms and the azimuth sine."""
        exprs = {}
        for n in names:
            sl, cl = f"sin({n['lam']})", f"cos({n['lam']})"
            ss = f"sqrt(power({n['cu2']} * {sl}, 2) + power({n['cu1']} * {n['su2']} - {n['su1']} * {n['cu2']} * {cl}, 2))"
            exprs[n["ss"]] = ss
            exprs[n["cs"]] = f"{n['su1']} * {n['su2']} + {n['cu1']} * {n['cu2']} * {cl}"
            exprs[n["sa"]] = f"coalesce(try_divide({n['cu1']} * {n['cu2']} * {sl}, {ss}), 0D)"
        return step(d, exprs)

    def terms(n):
        c2a = f"(1D - {n['sa']} * {n['sa']})"
        c2sm = (f"(CASE WHEN {c2a} = 0 THEN 0D ELSE {n['cs']} - try_divide(2 * {n['su1']} * {n['su2']}, {c2a}) END)")
        return f"atan2({n['ss']}, {n['cs']})", c2a, c2sm

    for _ in range(iterations):
        df = sigma(df)
        exprs = {}
        for n in names:
            sig, c2a, c2sm = terms(n)
            c = f"({f} / 16 * {c2a} * (4 + {f} * (4 - 3 * {c2a})))"
            exprs[n["lam"]] = (f"{n['L']} + (1 - {c}) * {f} * {n['sa']} * ({sig} + {c} * {n['ss']} * "
                               f"({c2sm} + {c} * {n['cs']} * (-1 + 2 * {c2sm} * {c2sm})))")
        df = step(df, exprs)
    df = sigma(df)
    final = {}
    for n in names:
        sig, c2a, c2sm = terms(n)
        final[n["sig"]], final[n["c2a"]], final[n["c2sm"]] = sig, c2a, c2sm
    df = step(df, final)

    ep = repr((WGS84_A_KM ** 2 - WGS84_B_KM ** 2) / WGS84_B_KM ** 2)
    outs = {}
    for p, n in zip(pairs, names):
        ss, cs, sig, c2sm = n["ss"], n["cs"], n["sig"], n["c2sm"]
        u2 = f"({n['c2a']} * {ep})"
        big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
        big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
        dsig = (f"({big_b} * {ss} * ({c2sm} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2sm} * {c2sm}) "
                f"- {big_b} / 6 * {c2sm} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2sm} * {c2sm}))))")
        outs[p.out] = (f"CASE WHEN NOT {n['ok']} THEN CAST(NULL AS DOUBLE) WHEN {ss} = 0 THEN 0D "
                       f"ELSE {WGS84_B_KM!r} * {big_a} * ({sig} - {dsig}) END")
    df = step(df, outs).drop(*temps)
    return _constraint_barrier(df)


def _constraint_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows through a one-element ``inline`` so the optimizer stops here.

    Above a long projection chain, Catalyst's constraint inference
    substitutes every alias into every constraint, and a filter or join on
    a distance then costs time and memory exponential in the chain length.
    A generator does not forward its child's constraints, so one row in,
    one row out through ``inline`` keeps planning linear at the price of a
    trivial per-row step inside the same code-generated stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def vincenty_udf(iterations: int = 50):
    """A vectorised (Arrow) UDF computing the same distance with NumPy.

    It iterates until every pair has converged, so it doubles as an
    independent check of the native expression.  The body is a closure so
    that Python workers need nothing but NumPy and pandas.
    """
    def vincenty_km(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        import numpy as np
        a, f = 6378.137, 1 / 298.257223563
        b = a * (1 - f)
        p1 = lat1.to_numpy(dtype="float64", na_value=np.nan)
        p2 = lat2.to_numpy(dtype="float64", na_value=np.nan)
        l1 = lon1.to_numpy(dtype="float64", na_value=np.nan)
        l2 = lon2.to_numpy(dtype="float64", na_value=np.nan)
        bad = np.isnan(p1) | np.isnan(p2) | np.isnan(l1) | np.isnan(l2) | (np.abs(p1) > 90) | (np.abs(p2) > 90)
        with np.errstate(all="ignore"):
            u1 = np.arctan((1 - f) * np.tan(np.radians(p1)))
            u2 = np.arctan((1 - f) * np.tan(np.radians(p2)))
            big_l = np.radians(l2 - l1)
            su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
            lam = big_l.copy()
            for _ in range(iterations):
                sl, cl = np.sin(lam), np.cos(lam)
                ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
                cs = su1 * su2 + cu1 * cu2 * cl
                sig = np.arctan2(ss, cs)
                sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1.0, ss))
                c2a = 1 - sa * sa
                c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
                c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
                new = big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm ** 2)))
                done = np.all(np.abs(new - lam) < 1e-13) if new.size else True
                lam = new
                if done:
                    break
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / np.where(ss == 0, 1.0, ss))
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
            u_sq = c2a * (a * a - b * b) / (b * b)
            big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
            big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
            dsig = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                                      - big_b / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
            dist = np.where(ss == 0, 0.0, b * big_a * (sig - dsig))
        return pd.Series(np.where(bad, np.nan, dist)).astype("float64").where(~bad, None)

    return F.pandas_udf(vincenty_km, T.DoubleType())


def register_geodesic_function(spark, name: str = "geodesic_km"):
    """Register the vectorised distance under a SQL name and return it."""
    udf = vincenty_udf()
    spark.udf.register(name, udf)
    return udf
