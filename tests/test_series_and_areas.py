"""Linked series and balanced station areas against exact solutions of small made-up cases."""

import datetime
import random
from collections import defaultdict

import numpy as np
import pytest
from blotter.plans import station_areas
from helpers import incidents


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def day_text(day):
    return (datetime.date(2020, 1, 1) + datetime.timedelta(days=day)).strftime("%m/%d/%Y 12:00:00 AM")


def plain_series(rows, days=14, steps=100):
    def linked(p, q):
        return (p["crm_cd"] == q["crm_cd"] and abs(p["day"] - q["day"]) <= days
                and all(abs(round(10000 * p[c]) - round(10000 * q[c])) <= steps for c in ("lat", "lon"))
                and len(set(p["mocodes"].split()) & set(q["mocodes"].split())) > 1)
    usable = [r for r in rows if r["day"] is not None and r["mocodes"] and r["lat"] and r["lon"]]
    edges = [(p["dr_no"], q["dr_no"]) for k, p in enumerate(usable) for q in usable[:k] if linked(p, q)]
    label = smallest_reachable({r["dr_no"] for r in rows}, edges)
    sizes = defaultdict(int)
    for found in label.values():
        sizes[found] += 1
    return {(n, found, sizes[found]) for n, found in label.items() if sizes[found] > 1}


def as_incidents(spark, rows):
    return incidents(spark, [{**{k: v for k, v in r.items() if k != "day"},
                              "date_occ": None if r["day"] is None else day_text(r["day"])} for r in rows])


# ------------------------------------------------------------------- areas

def least_shared_km(loads, km, limit, steps=40_000):
    """A lower bound of the least total distance when stations may share cells.

    Any prices give one: the cheapest offers without what full stations would
    take in.  Following the loads finds prices whose bound is close to the best.
    """
    loads, km, price, best = np.array(loads, float), np.array(km), np.zeros(len(km[0])), 0.0
    for step in range(steps):
        offers = km + price
        best = max(best, (loads * offers.min(axis=1)).sum() - limit * price.sum())
        carried = np.bincount(offers.argmin(axis=1), loads, len(price))
        price = np.maximum(0, price + (carried - limit) / limit * 5 / (step + 5)**.5)
    return best


@pytest.mark.parametrize("places", [
    [(34.05, -118.25), (34.10, -118.30), (34.02, -118.40)],
    [(34.05, -118.25), (34.05, -118.25), (34.15, -118.30)],  # two stations in one building
    [(34.05, -118.25)]])
def test_areas_are_balanced_and_close_to_the_exact_solution(spark, places):
    draw = random.Random(4)
    spots = [(round(draw.gauss(34.05, .02), 4), round(draw.gauss(-118.25, .02), 4)) for _ in range(25)]
    rows = [{"dr_no": k, "lat": a, "lon": b} for k, (a, b) in enumerate(draw.choices(spots, k=700))]
    rows += [{"dr_no": 1, "lat": 0.0, "lon": 0.0}, {"dr_no": 2, "lat": None, "lon": -118.0}]
    stations = spark.createDataFrame([(10 + k, a, b) for k, (a, b) in enumerate(places)], "prec int, y double, x double")
    df = incidents(spark, rows)
    got = station_areas.balanced_station_areas(df, stations).collect()
    assert len({(r["cell_y"], r["cell_x"]) for r in got}) == len(got) and sum(r["incident_count"] for r in got) == 700
    limit, loads = 1.2 * 700 / len(places), defaultdict(list)
    for r in got:
        loads[r["prec"]].append(r["incident_count"])
    assert all(sum(x) - max(x) <= limit for x in loads.values())
    options = {(r["cell_y"], r["cell_x"]): [o["km"] for o in sorted(r["options"])] for r in station_areas._cells(
        df, stations.orderBy("prec").collect()).collect()}
    best = least_shared_km([r["incident_count"] for r in got],
                           [[km / r["incident_count"] for km in options[r["cell_y"], r["cell_x"]]] for r in got], limit)
    assert sum(r["total_km"] for r in got) <= 1.05 * best
    assert all(r["total_km"] == options[r["cell_y"], r["cell_x"]][r["prec"] - 10] for r in got)


def test_areas_without_stations_or_incidents(spark):
    none = spark.createDataFrame([], "prec int, y double, x double")
    one = spark.createDataFrame([(1, 34.0, -118.0)], none.schema)
    assert station_areas.balanced_station_areas(incidents(spark, [{"lat": 34.0, "lon": -118.0}]), none).count() == 0
    assert station_areas.balanced_station_areas(incidents(spark, []), one).count() == 0
