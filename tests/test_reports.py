"""Reports on small hand-built rows covering ties, repeats, nulls and fan-out."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.nearest import with_identifier_minimum
from blotter.plans import reports
from blotter.plans.prepared import income_extremes
from blotter.sources.tables import read_incident_csv, stack_extracts
from blotter.sources.schemas import INCIDENT_NAMES
from helpers import incidents, normalise


def day(m, d, y=2018):
    return f"{m}/{d}/{y} 12:00:00 AM"


def test_peak_months_keeps_ties_and_sql_cuts_them(spark):
    rows = ([{"dr_no": i, "date_occ": day(1, 1)} for i in range(5)] + [{"dr_no": i, "date_occ": day(2, 1)} for i in range(4)]
            + [{"dr_no": i, "date_occ": day(3, 1)} for i in range(3)] + [{"dr_no": i, "date_occ": day(4, 1)} for i in range(3)]
            + [{"dr_no": 99, "date_occ": "junk"}])
    df = incidents(spark, rows)
    ranked = [tuple(r) for r in reports.peak_months(df).collect()]
    assert ranked == [(2018, 1, 5, 1), (2018, 2, 4, 2), (2018, 3, 3, 3), (2018, 4, 3, 3)]
    numbered = [tuple(r) for r in reports.peak_months_sql(spark, df).collect()]
    assert numbered == [(2018, 1, 5), (2018, 2, 4), (2018, 3, 3)]


def test_occurrence_and_report_years_differ(spark):
    df = incidents(spark, [{"dr_no": 1, "date_occ": day(12, 31, 2018), "date_rptd": day(1, 2, 2019), "weapon_used_cd": 102,
                            "lat": 34.05, "lon": -118.25, "area": 1}])
    st = spark.createDataFrame([(-118.24, 34.06, 1, "A", "x", 1)],
                               "x double, y double, fid int, division string, station_location string, prec int")
    assert reports.peak_months(df).first().year == 2018
    assert reports.assigned_distance_by_year(df, st).first().year == 2019


def test_rdd_form_equals_dataframe_form(spark):
    times = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, None]
    rows = [{"dr_no": i, "time_occ": t, "premis_desc": "STREET"} for i, t in enumerate(times)]
    rows += [{"dr_no": 50, "time_occ": 800, "premis_desc": "STREET "}, {"dr_no": 51, "time_occ": 800, "premis_desc": None}]
    df = incidents(spark, rows)
    a = [tuple(r) for r in reports.street_by_part_of_day(df).collect()]
    b = [tuple(r) for r in reports.street_by_part_of_day_rdd(df).collect()]
    assert a == b
    assert sum(r[1] for r in a) == 10
    assert a[0] == ("Νύχτα", 4)


def test_income_extremes_null_is_poorest_and_overlap_repeats(spark):
    inc = spark.createDataFrame([(1, "a", None), (2, "b", "$10"), (3, "c", "$20"), (4, "d", "$30")],
                                "zip_code int, community string, estimated_median_income string")
    got = [tuple(r) for r in income_extremes(inc, 3).orderBy("side", "position").collect()]
    assert got == [("bottom", 1, 1, None), ("bottom", 2, 2, 10), ("bottom", 3, 3, 20),
                   ("top", 1, 4, 30), ("top", 2, 3, 20), ("top", 3, 2, 10)]


def test_descent_counts_repeat_geocodes_and_drop_null_descent(spark):
    df = incidents(spark, [{"dr_no": 1, "date_occ": day(5, 5, 2015), "lat": 34.0, "lon": -118.0, "vict_descent": "A"},
                           {"dr_no": 2, "date_occ": day(5, 5, 2015), "lat": 34.0, "lon": -118.0, "vict_descent": None},
                           {"dr_no": 3, "date_occ": day(5, 5, 2014), "lat": 34.0, "lon": -118.0, "vict_descent": "B"}])
    geo = spark.createDataFrame([(34.0, -118.0, "90001"), (34.0, -118.0, "90001"), (35.0, -118.0, "90001-1234")],
                                "lat double, lon double, zipcode string")
    inc = spark.createDataFrame([(90001, "x", "$10,000")], "zip_code int, community string, estimated_median_income string")
    got = [tuple(r) for r in reports.descent_by_income_extremes(df, geo, inc, year=2015, k=3).collect()]
    # 90001 is both among the richest and the poorest, and listed twice in geocodes: 2 x 2 pairings
    assert got == [("Unknown", 4)]


def test_nearest_is_shared_per_identifier_and_grouped_by_assigned_division(spark):
    st = spark.createDataFrame([(-118.0, 34.0, 1, "A", "a", 1), (-118.5, 34.0, 2, "B", "b", 2)],
                               "x double, y double, fid int, division string, station_location string, prec int")
    base = {"date_rptd": day(1, 1, 2020), "weapon_used_cd": 101}
    df = incidents(spark, [
        {**base, "dr_no": 7, "area": 1, "lat": 34.0, "lon": -118.49},   # assigned A, nearest B
        {**base, "dr_no": 7, "area": 1, "lat": 34.0, "lon": -118.25},   # same identifier, farther
        {**base, "dr_no": None, "area": 1, "lat": 34.0, "lon": -118.0},  # null identifier drops
    ])
    rows = reports.nearest_distances(df, st).collect()
    assert len(rows) == 2 and len({r.min_distance for r in rows}) == 1
    assert rows[0].min_distance < 1.0
    by_div = reports.nearest_distance_by_division(df, st).collect()
    assert [(r.division, r.incident_count) for r in by_div] == [("A", 2)]
    assigned = reports.assigned_distance_by_division(df, st).first()
    assert assigned.incident_count == 3 and by_div[0].average_distance <= assigned.average_distance


def test_rows_of_a_hot_identifier_are_split_over_tasks(spark):
    st = spark.createDataFrame([(-118.0, 34.0, 1, "A", "a", 1)],
                               "x double, y double, fid int, division string, station_location string, prec int")
    # made-up incidents, half of them with one identifier
    rows = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id) as dr_no", "1 as area", "2020 as year", "34 + id % 50 / 100 as lat", "-118.1D as lon",
        "sha2(string(id), 256) as note")
    rows = rows.withColumn("lat", rows.lat.cast("double"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = with_identifier_minimum(rows, st)
        got = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "skew=true" in plan.split("Initial Plan")[0]
    assert len(got) == 40_000
    assert len({r.min_distance for r in got if r.dr_no == 7}) == 1
    assert len({r.min_distance for r in got if r.dr_no != 7}) == 25


def test_csv_extracts_with_drifting_headers_stack_by_name(spark, scratch):
    names = [n.upper() for n in INCIDENT_NAMES]
    values = {"DR_NO": "1", "AREA": "5", "LAT": "34.1", "LON": "-118.2"}
    for name, area in (("a", "AREA "), ("b", "AREA")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(",".join(area if n == "AREA" else n for n in names) + "\n")
            f.write(",".join(values.get(n, "") for n in names) + "\n")
    a = read_incident_csv(spark, f"{scratch}/a.csv")
    b = read_incident_csv(spark, f"{scratch}/b.csv")
    both = stack_extracts(a, b)
    assert "area" in both.columns and both.where(F.col("area") == 5).count() == 2


def test_reports_return_every_row_in_full(spark):
    rows = [{"dr_no": i, "premis_desc": f"A VERY LONG PREMISE DESCRIPTION NUMBER {i}", "time_occ": 800} for i in range(25)]
    from blotter.plans.summaries import part_of_day_by_premise
    out = part_of_day_by_premise(incidents(spark, rows)).collect()
    assert len(out) == 25 and all(len(r.premis_desc) > 20 for r in out)


def test_normalise_helper_sorts_rows():
    assert normalise([(2, 1.0000000001), (1, None)]) == [(1, None), (2, 1.0)]


def test_repeat_location_counts_same_day_and_thirty_day_repeats(spark):
    from blotter.plans.summaries import repeat_location_incidents
    at = {"area": 3, "lat": 34.1, "lon": -118.2}
    rows = [{**at, "dr_no": 1, "date_occ": day(1, 1)}, {**at, "dr_no": 2, "date_occ": day(1, 1)},  # same day: 1 repeat
            {**at, "dr_no": 3, "date_occ": day(1, 31)},                                            # 30 days later: repeat
            {**at, "dr_no": 4, "date_occ": day(3, 15)},                                            # 43 days later: not
            {"area": 3, "lat": 34.2, "lon": -118.2, "dr_no": 5, "date_occ": day(1, 2)},            # other place
            {**at, "dr_no": 6, "date_occ": "junk"}, {"area": 3, "lat": 0.0, "lon": -118.2, "dr_no": 7, "date_occ": day(1, 1)}]
    got = repeat_location_incidents(incidents(spark, rows)).first()
    assert (got.incident_count, got.repeat_count, got.repeat_locations) == (5, 2, 1)


@pytest.mark.parametrize("count", [1, 21, 5000])
def test_nearest_facility_matches_brute_force(spark, count):
    from blotter.functions.geodesic import with_geodesic_km
    from blotter.operators.nearest import nearest_facility
    rng = random.Random(count)
    # made-up facilities and points in one city, at longitude 180, at a pole and far from everything
    far = [(9001, 10.0, 10.0), (9002, 0.0, -179.9), (9003, 0.0, 179.0), (9004, 89.9, 30.0)]
    sites = [(k, rng.uniform(33.6, 34.4), rng.uniform(-118.8, -118.0)) for k in range(count)] + far * (count > 1)
    sites += [(k + 10_000, y, x) for k, y, x in sites[:1]]  # the same place twice: the smaller key wins
    points = [(rng.uniform(33.5, 34.5), rng.uniform(-118.9, -117.9)) for _ in range(60)]
    points += [(0.5, 0.5), (60.0, -100.0), (0.0, 179.9), (0.0, -180.0), (89.95, -150.0), (-90.0, 0.0), (34.05, 118.25)]
    facilities = spark.createDataFrame([*sites, (None, None, None)], "prec int, y double, x double")
    places = spark.createDataFrame([*points, points[0], (None, 1.0)], "lat double, lon double")
    got = {(r.lat, r.lon): (r.nearest_km, r.nearest_prec) for r in nearest_facility(places, facilities).collect()}
    every = spark.createDataFrame([(*p, *s) for p in points for s in sites],
                                  "lat double, lon double, prec int, y double, x double")
    best = with_geodesic_km(every, "lat", "lon", "y", "x", "km").groupBy("lat", "lon").agg(
        F.min(F.struct("km", "prec")).alias("best"))
    assert got == {(r.lat, r.lon): tuple(r.best) for r in best.collect()}


def test_results_do_not_depend_on_partition_count(spark, tiny):
    from blotter import jobs
    names = ["peak_months", "nearest_distance_by_division", "duplicate_incident_ids", "repeat_location_incidents"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append({n: normalise(getattr(jobs, n)(spark, tiny).collect()) for n in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
