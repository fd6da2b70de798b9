"""Spatial jobs against brute-force versions computed locally on small inputs."""

import math

import numpy as np
import pytest

from blotter.functions.geodesic import with_geodesic_km
from blotter.plans import spatial
from blotter.sources.tables import Tables
from helpers import incidents


def brute_components(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for (y, x) in cells:
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                n = (y + dy, x + dx)
                if n in parent:
                    a, b = find((y, x)), find(n)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_hotspots_match_union_find(spark):
    # made-up points: two touching dense cells, one isolated dense cell, sparse background
    pts = [(34.001, -118.001)] * 30 + [(34.011, -118.011)] * 30 + [(34.501, -118.501)] * 30
    pts += [(33.0 + i * 0.05, -117.0 - i * 0.05) for i in range(40)]
    df = incidents(spark, [{"dr_no": i, "lat": a, "lon": b} for i, (a, b) in enumerate(pts)])
    got = {(r.cell_y, r.cell_x): ((r.cluster_y, r.cluster_x), r.cluster_size)
           for r in spatial.hotspot_grid_clusters(df, factor=5).collect()}
    cells = spatial.grid_cells(df).collect()
    mean = sum(r.incident_count for r in cells) / len(cells)
    dense = [(r.cell_y, r.cell_x) for r in cells if r.incident_count >= 5 * mean]
    assert got == brute_components(dense)
    assert len(got) == 3


def vincenty(p1, l1, p2, l2):
    a, f = 6378.137, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(p1))), math.atan((1 - f) * math.tan(math.radians(p2)))
    big_l = math.radians(l2 - l1)
    lam = big_l
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        new = big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(new - lam) < 1e-13:
            lam = new
            break
        lam = new
    usq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm ** 2) - big_b / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * big_a * (sig - ds)


@pytest.mark.parametrize("outliers", [[], [(34.05, 118.25), (-33.9, 151.2), (34.05, -108.2), (89.95, 20.0)]])
def test_site_search_matches_brute_force(spark, tiny, outliers):
    t = Tables(spark, tiny)
    # made-up incidents far from the city, as a wrong sign or digit gives
    far = incidents(spark, [{"dr_no": -i, "lat": a, "lon": b, "date_rptd": t.incidents.first()["date_rptd"],
                             "weapon_used_cd": 101} for i, (a, b) in enumerate(outliers)])
    rows = t.incidents.unionByName(far, allowMissingColumns=True)
    got = spatial.new_station_site_search(rows, t.stations, t.geocodes, k=2).orderBy("step").collect()
    from blotter.plans.prepared import firearm_rows
    demand = firearm_rows(rows).groupBy("lat", "lon").count().collect()
    stations = [(r.y, r.x) for r in t.stations.collect()]
    cands = sorted({(r.lat, r.lon) for r in t.geocodes.collect()})
    w = np.array([r["count"] for r in demand], dtype=float)
    cur = np.array([min(vincenty(r.lat, r.lon, s, x) for s, x in stations) for r in demand])
    dist = np.array([[vincenty(r.lat, r.lon, c, d) for c, d in cands] for r in demand])
    for step in got:
        costs = (w[:, None] * np.minimum(cur[:, None], dist)).sum(axis=0)
        best = min(range(len(cands)), key=lambda j: (round(costs[j], 6), cands[j]))
        assert (step.lat, step.lon) == cands[best]
        cur = np.minimum(cur, dist[:, best])
        assert step.mean_nearest_km == pytest.approx((w * cur).sum() / w.sum(), rel=1e-9)


def test_site_search_measures_few_candidates(spark, monkeypatch):
    # made-up incidents around one place, far from the only station
    rows = incidents(spark, [{"dr_no": k, "lat": 34.05 + k % 6 / 5000, "lon": -118.25 + k // 6 / 5000,
                              "date_rptd": "01/02/2020 12:00:00 AM", "weapon_used_cd": 101} for k in range(30)])
    stations = spark.createDataFrame([(1, 34.3, -118.25)], "prec int, y double, x double")
    sites = [(round(33.95 + a / 200, 4), round(-118.35 + b / 200, 4)) for a in range(40) for b in range(40)]
    measured = []

    def measure(df, lat, lon, to_lat, to_lon, out):
        if to_lat == "clat":
            measured.append(df.count())
        return with_geodesic_km(df, lat, lon, to_lat, to_lon, out)

    monkeypatch.setattr(spatial, "with_geodesic_km", measure)
    got = spatial.new_station_site_search(rows, stations, spark.createDataFrame(sites, "lat double, lon double"), k=1).first()
    assert (got["lat"], got["lon"]) == (34.05, -118.25)
    assert 0 < sum(measured) < 30 * len(sites) / 20
