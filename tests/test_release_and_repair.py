"""Released victim counts, repaired coordinates, spikes and lookup files on small made-up rows."""

import pytest

from blotter import jobs
from blotter.operators.ranking import with_position
from blotter.plans import offences, release, repair
from blotter.sources.tables import read_lookup_csv
from helpers import incidents


def victims(first, n, **values):
    return [{"dr_no": first + k, "area": 1, "date_rptd": "1/5/2020 12:00:00 AM", "vict_age": 30, "vict_sex": "F",
             "vict_descent": "B", "crm_cd": 1} | values for k in range(n)]


def test_small_groups_pass_on_until_they_are_large_enough(spark):
    rows = victims(0, 5) + victims(0, 3)  # repeated rows do not make a group larger
    rows += victims(10, 3, date_rptd="2/5/2020 12:00:00 AM") + victims(20, 2, date_rptd="03/5/2020 12:00:00 AM")
    rows += victims(30, 4, vict_descent="W") + victims(40, 1, vict_descent=None)
    rows += victims(50, 4, vict_sex=None) + victims(60, 1, vict_age=-1) + victims(70, 4, area=2)
    got = {tuple(r) for r in release.anonymised_victims(incidents(spark, rows)).collect()}
    assert got == {(1, 1, 2020, 1, "18-34", "F", "Black", 5), (2, 1, 2020, None, "18-34", "F", "Black", 5),
                   (3, 1, 2020, None, "18-34", "F", None, 5), (4, 1, 2020, None, None, None, None, 5)}


def test_coordinates_come_from_most_rows_of_the_address(spark):
    at = lambda n, where, lat, lon: {"dr_no": n, "location": where, "lat": lat, "lon": lon}
    rows = [at(1, "1  Main st ", 34.2, -118.0), at(2, "1 MAIN ST", 34.1, -118.5), at(3, "1 main  st", 34.1, -118.4),
            at(4, " 1 Main St", 34.1, -118.4), at(5, "1 Main St", None, -118.0), at(6, "", 34.0, -118.0),
            at(7, " ", 0.0, 0.0), at(8, "2 Main St", 34.0, 0.0), at(5, "1 Main St", None, -118.0)]
    filled, report = repair.repaired_coordinates(incidents(spark, rows))
    assert sorted(map(tuple, report.collect()), key=repr) == sorted([
        (5, "1 MAIN ST", 34.1, -118.4, 2, 2), (5, "1 MAIN ST", 34.1, -118.4, 2, 2), (7, "", None, None, 0, 0),
        (8, "2 MAIN ST", None, None, 0, 0)], key=repr)
    places = sorted(((r["dr_no"], r["lat"], r["lon"]) for r in filled.collect()), key=repr)
    kept = [(r["dr_no"], r["lat"], r["lon"]) for r in rows if r["dr_no"] != 5]
    assert places == sorted([*kept, (5, 34.1, -118.4), (5, 34.1, -118.4)], key=repr)


def test_absent_weeks_count_as_zero(spark):
    days = {"01/01/2020": 1, "03/02/2020": 8, "03/09/2020": 5, "06/01/2020": 4, "06/08/2020": 5}
    rows = [{"area": 1, "crm_cd": 1, "date_occ": f"{day} 12:00:00 AM"} for day, n in days.items() for _ in range(n)]
    got = {str(r["week_start"]): (r["incident_count"], r["baseline_mean"], r["is_spike"])
           for r in offences.weekly_offence_spikes(incidents(spark, rows)).collect()}
    assert got == {"2019-12-30": (1, None, False), "2020-03-02": (8, 0.0, True), "2020-03-09": (5, 1.0, True),
                   "2020-06-01": (4, 0.0, False), "2020-06-08": (5, 0.5, True)}
    got = {str(r["week_start"]): r["is_spike"] for r in offences.weekly_offence_spikes(
        incidents(spark, rows), deviations=4).collect()}
    assert not got["2020-03-09"]


def test_positions_follow_the_order_over_all_tasks(spark):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 as k", "id").repartition(5)
    assert all(r["position"] == r["k"] + 1 for r in with_position(df, ["k"]).collect())
    assert with_position(df.limit(0), ["k"]).count() == 0


def test_lookup_files_come_back_exactly(spark, scratch):
    # Made-up values with everything that a careless reader loses.
    odd = [' outer ', 'a,b', 'say "no"', '"', 'two\nlines', 'ends\\', '"",', '\t', "x\r\ny"]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = ["estimated median income , ZIP CODE,Community"]
    lines += [f"{quoted(text)},{k},{quoted(text)}" for k, text in enumerate(odd)] + ['"",90,""', ",91,", ",x,plain"]
    files = {"zip_incomes": "\n".join(lines) + "\n", "geocodes": "ZIPcode,lat,LON\n90001-12,34.1,-118.25\n",
             "police_stations": "PREC,X,Y,FID,DIVISION,LOCATION\n1,-118.2,34.0,3,Central,\"1 Main St, LA\"\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            f.write(text)
    got = jobs.load_lookup_files(spark, scratch)
    assert [(r["name"], r["detail"]) for r in got.where("source = 'zip_incomes'").orderBy("code").collect()] == [
        ("plain", None), *[(t, t) for t in odd], ("", ""), (None, None)]
    assert {tuple(r) for r in got.where("source <> 'zip_incomes'").collect()} == {
        ("police_stations", 34.0, -118.2, 3, 1, "Central", "1 Main St, LA"),
        ("geocodes", 34.1, -118.25, None, None, "90001-12", None)}
    with open(f"{scratch}/short.csv", "w") as f:
        f.write("X,Y,FID,DIVISION,PREC\n")
    with pytest.raises(ValueError, match="location"):
        read_lookup_csv(spark, f"{scratch}/short.csv", "police_stations")
