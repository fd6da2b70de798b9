"""Solved cases that resemble open ones, repeats, projections, station loads and ZIP codes on small made-up rows."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest

from blotter.functions.geodesic import with_geodesic_km
from blotter.operators.nearest import facilities_nearer_than, nearest_facility
from blotter.plans import cases, distances, near_repeats, repair, summaries
from blotter.plans.enrichment import physical_plan
from helpers import incidents


def plain_matches(rows, k):
    """Every open case against every solved one; rows hold dr_no, crm_cd, status, codes and day."""
    solved = {r["dr_no"] for r in rows if r["status"] in ("AA", "JA")}
    still_open = {r["dr_no"] for r in rows if r["status"] == "IC"} - solved
    codes, day = defaultdict(set), {}
    for r in rows:
        case = r["dr_no"], r["crm_cd"]
        codes[case] |= set((r["mocodes"] or "").split())
        day[case] = max(day.get(case, 0), r["day"])
    found = set()
    for case in (c for c in codes if c[0] in still_open):
        alike = [(-len(codes[case] & codes[o]) / len(codes[case] | codes[o]), -day[o], o[0]) for o in codes
                 if o[0] in solved and o[1] == case[1] and codes[case] & codes[o]]
        found |= {(*case, rank, dr_no, -likeness) for rank, (likeness, _, dr_no) in enumerate(sorted(alike)[:k], 1)}
    return found


@pytest.mark.parametrize("most_listed", [10, 3])
def test_similar_cases_match_a_full_comparison(spark, monkeypatch, most_listed):
    monkeypatch.setattr(cases, "MOST_LISTED", most_listed)
    draw = random.Random(5)
    rows = []
    for dr_no in range(150):
        held = draw.sample(range(1000, 1009), draw.randrange(0, 7))
        if dr_no % 25 == 0:
            held = range(1000, 1000 + draw.randrange(12, 16))
        day = draw.choice([0, 1, 2, 3])  # 0: a date that cannot be read
        rows.append({"dr_no": dr_no, "crm_cd": draw.choice([1, 1, 1, 2]), "status": draw.choice(["IC", "IC", "AA", "JA", "AO", None]),
                     "mocodes": "  ".join(map(str, held)) or draw.choice([None, "", " "]), "day": day})
    rows += [{**r, "status": "AA", "mocodes": "1001 1020"} for r in rows[:10]] + rows[40:60]
    table = incidents(spark, [{**{c: v for c, v in r.items() if c != "day"},
                               "date_occ": f"1/{r['day']}/2020 12:00:00 AM"} for r in rows])
    got = [tuple(r) for r in cases.similar_solved_cases(table, k=2).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_matches(rows, 2)


def test_code_selections_are_never_broadcast(spark, monkeypatch):
    plans = []
    store = cases.write_and_read
    monkeypatch.setattr(cases, "write_and_read", lambda s, df, path: plans.append(physical_plan(df)) or store(s, df, path))
    rows = [{"dr_no": n, "crm_cd": 1, "status": status, "mocodes": "1001 1002"} for n, status in enumerate(["IC", "AA"])]
    plans.append(physical_plan(cases.similar_solved_cases(incidents(spark, rows))))
    assert sum("SortMergeJoin" in plan for plan in plans) == 2
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_arrests_are_compared_with_the_mix_of_offences(spark):
    of = lambda dr_no, area, crm_cd, status: {"dr_no": dr_no, "area": area, "crm_cd": crm_cd, "status": status,
                                              "date_rptd": "1/5/2020 12:00:00 AM"}
    rows = [of(1, 1, 7, "AA"), of(1, 1, 7, "IC"), of(2, 1, 7, "IC"), of(3, 2, 7, "JA"), of(4, 2, 7, None), of(5, 2, 8, "aa"),
            of(6, 3, 8, "IC"), {**of(7, 1, 7, "AA"), "date_rptd": "unknown"}]
    got = {r["area"]: tuple(r)[2:] for r in cases.adjusted_arrest_rates(incidents(spark, rows + rows)).collect()}
    assert got == {1: (2, 1, 1.0, 1.0), 2: (3, 1, 1.0, 1.0), 3: (1, 0, 0.0, None)}


def test_near_repeats_at_the_edges_of_the_bands(spark):
    at = lambda dr_no, day, lat, lon=-118.0: {"dr_no": dr_no, "crm_cd": 1, "date_occ": f"1/{day}/2020 12:00:00 AM",
                                              "lat": lat, "lon": lon}
    rows = [at(1, 1, 34.0), at(2, 1, 34.0), at(3, 8, 34.002), at(4, 15, 34.004), at(5, 30, 34.0041, -118.0041)]
    rows += rows[:2] + [{**at(9, 1, 34.0), "crm_cd": 2}, at(10, 2, 0.0), {**at(11, 2, 34.0), "date_occ": None}]
    got = {tuple(r)[:3]: tuple(r)[3:5] for r in near_repeats.near_repeat_risk(incidents(spark, rows)).collect()}
    # Of ten pairs, one is at the same place, three up to 20 steps away, and two up to 40; the fifth is near none but 3 and 4 by latitude.
    assert {k: v[0] for k, v in got.items()} == {(1, 0, 1): 1, (1, 0, 2): 0, (1, 1, 1): 3, (1, 1, 2): 0, (1, 2, 1): 0, (1, 2, 2): 2}
    assert got[1, 1, 1][1] == pytest.approx(3 * 4 / 10) and got[1, 2, 2][1] == pytest.approx(2 * 2 / 10)


def test_near_repeats_in_crowded_places_equal_every_pair(spark):
    draw = random.Random(5)
    # Around a corner of four tiles and the end of a period, with places and days that repeat.
    y, x, day = 266 * near_repeats.TILE, -922 * near_repeats.TILE, 13 * near_repeats.PERIOD
    events = [(draw.randint(1, 2), day + draw.randint(-25, 25), y + draw.randint(-70, 70), x + draw.randint(-70, 70)) for _ in range(700)]
    events += events[:90]
    date = lambda d: (datetime.date(1970, 1, 1) + datetime.timedelta(d)).strftime("%m/%d/%Y 12:00:00 AM")
    rows = [{"dr_no": k, "crm_cd": c, "date_occ": date(d), "lat": a / 10000, "lon": b / 10000} for k, (c, d, a, b) in enumerate(events)]
    observed, anywhen, soon, every = Counter(), Counter(), Counter(), Counter()
    for (c, d, a, b), (other, e, f, g) in itertools.combinations(events, 2):
        if c == other:
            apart, days = max(abs(a - f), abs(b - g)), abs(d - e)
            place, time = (0 if apart == 0 else 1 if apart <= 20 else 2 if apart <= 40 else None), (1 if days <= 7 else 2 if days <= 14 else None)
            observed[c, place, time] += 1
            anywhen[c, place] += 1
            soon[c, time] += 1
            every[c] += 1
    got = near_repeats.near_repeat_risk(incidents(spark, rows)).collect()
    assert len(got) == 12
    for c, place, time, pairs, expected, _ in got:
        assert pairs == observed[c, place, time]
        assert expected == pytest.approx(anywhen[c, place] * soon[c, time] / every[c])


def test_months_grow_as_older_ones_did(spark):
    late = lambda occurred, reported, n: [{"date_occ": f"{occurred}/1/2020 12:00:00 AM", "date_rptd": f"{reported}/2/2020 12:00:00 AM"}] * n
    rows = late(1, 1, 4) + late(1, 2, 2) + late(1, 4, 2) + late(3, 3, 6) + late(3, 4, 3) + late(4, 4, 10) + late(4, 3, 5)
    got = {r["month"]: (r["reported_count"], r["projected_count"]) for r in summaries.projected_month_counts(
        incidents(spark, rows)).collect()}
    # From age 0 to 1, (6 + 9) / (4 + 6); from 1 to 2, 6 / 6; from 2 to 3, 8 / 6.
    assert got == {1: (8, 8.0), 3: (9, pytest.approx(12.0)), 4: (10, pytest.approx(20.0))}


def test_facilities_nearer_than_a_limit_match_every_pair(spark):
    draw = random.Random(9)
    spot = lambda: (draw.uniform(-80, 80), draw.choice([draw.uniform(-180, 180), draw.uniform(179, 180), -179.9]))
    places = spark.createDataFrame([(*spot(), draw.choice([None, 5.0, 300.0, 4000.0])) for _ in range(60)],
                                   "lat double, lon double, limit double")
    sites = spark.createDataFrame([(k, *spot()) for k in range(80)], "prec int, y double, x double")
    pairs = places.join(sites, places["lat"] < 91)
    want = with_geodesic_km(pairs, "lat", "lon", "y", "x", "km").where("km < limit")
    want = {(r["lat"], r["lon"], r["prec"]) for r in want.collect()}
    got = [(r["lat"], r["lon"], r["nearer_prec"]) for r in facilities_nearer_than(places, sites, "limit").collect()]
    assert len(want) > 50 and len(got) == len(want) and set(got) == want


def test_places_almost_as_near_tie(spark):
    places = spark.createDataFrame([(34.0, -118.0)], "lat double, lon double")
    sites = spark.createDataFrame([(3, 34.001, -118.0), (2, 34.001000005, -118.0), (1, 34.00102, -118.0)], "prec int, y double, x double")
    assert nearest_facility(places, sites).first()["nearest_prec"] == 3
    assert nearest_facility(places, sites, tie_km=0.001).first()["nearest_prec"] == 2
    assert nearest_facility(places, sites, tie_km=0.003).first()["nearest_prec"] == 1


def test_station_loads_after_moving_to_the_nearest(spark):
    stations = spark.createDataFrame([(1, "A", 34.0, -118.0), (2, "B", 34.1, -118.0), (3, "C", 34.2, -118.0), (4, "D", 34.2, -118.0)],
                                     "prec int, division string, y double, x double")
    at = lambda area, lat, n=1: [{"area": area, "lat": lat, "lon": -118.0}] * n
    rows = at(1, 34.01, 5) + at(1, 34.19, 2) + at(4, 34.2) + at(2, 0.0) + at(9, 34.0) + at(2, 34.2)
    got = {tuple(r) for r in distances.station_workload_balance(incidents(spark, rows), stations).collect()}
    assert got == {(1, "A", 7, 0, 0, 2, 5), (2, "B", 1, 2, 0, 1, 0), (3, "C", 0, 3, 3, 0, 3), (4, "D", 1, 3, 0, 0, 1)}


def test_locations_take_the_nearest_known_zip(spark):
    geocodes = spark.createDataFrame([(34.0, -118.0, "90002"), (34.0, -118.0, "90001-1234"), (34.0, -118.0, "90002x"),
                                      (34.1, -118.0, "9000"), (34.2, -118.0, "90009"), (0.0, -118.0, "90003"), (34.1, -118.0, None)],
                                     "lat double, lon double, zipcode string")
    table = incidents(spark, [{"lat": lat, "lon": -118.0} for lat in (34.0, 34.0, 34.11, 95.0, None)])
    got = {r["lat"]: tuple(r)[2:] for r in repair.completed_zips(table, geocodes).collect()}
    assert got == {34.0: (2, 90001, 0.0), 34.11: (1, 90009, pytest.approx(9.984, abs=0.01))}
    assert [tuple(r)[2:] for r in repair.completed_zips(table, geocodes.limit(0)).where("lat > 34.05").collect()] == [(1, None, None)]


def test_empty_tables_give_empty_results(spark):
    none = incidents(spark, [])
    for job in (cases.similar_solved_cases, cases.adjusted_arrest_rates, near_repeats.near_repeat_risk, summaries.projected_month_counts):
        assert job(none).count() == 0
