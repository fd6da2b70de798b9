import math

import pytest
from pyspark.sql import functions as F

from blotter.plans import learning, quality
from blotter.plans.distances import exact_percentiles
from blotter.plans.enrichment import physical_plan
from blotter.sources.schemas import INCIDENT_NAMES
from blotter.sources.tables import Tables
from helpers import incidents


def test_quarantine_and_clean_partition_the_input(spark, tiny):
    t = Tables(spark, tiny)
    clean, bad = quality.quarantine_split(t.incidents)
    assert clean.count() + bad.count() == t.incidents.count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_quarantine_reasons_in_order(spark):
    df = incidents(spark, [{"dr_no": 1, "date_occ": "1/5/2020 12:00:00 AM", "date_rptd": "1/1/2020 12:00:00 AM",
                            "time_occ": 2460, "lat": 0.0, "lon": -118.0, "vict_age": 120}])
    assert quality.with_reasons(df).first().reasons == ["rptd_before_occ", "bad_time", "bad_coordinates", "bad_age"]


def test_upsert_replaces_changed_identifiers(spark):
    first = incidents(spark, [{"dr_no": 1, "status": "IC"}, {"dr_no": 2, "status": "IC"}])
    table, conflicts = quality.upsert_by_id(None, first)
    later = incidents(spark, [{"dr_no": 1, "status": "AA"}, {"dr_no": 2, "status": "IC"}, {"dr_no": 2, "status": "AO"},
                              {"dr_no": 3, "status": "IC"}, {"dr_no": 3, "status": "IC"}])
    table, conflicts = quality.upsert_by_id(table, later)
    assert sorted((r.dr_no, r.status) for r in table.collect()) == [(1, "AA"), (3, "IC")]
    assert sorted(r.dr_no for r in conflicts.collect()) == [2, 2]


def test_duplicate_ids_count_versions_with_nulls_equal(spark):
    ex = {"a": incidents(spark, [{"dr_no": 1}, {"dr_no": 1}, {"dr_no": 2, "status": "X"}]),
          "b": incidents(spark, [{"dr_no": 2, "status": None}])}
    got = sorted(tuple(r) for r in quality.duplicate_incident_ids(ex).collect())
    assert got == [(1, 2, 1, False), (2, 2, 2, True)]


#: Jobs over two halves of a table, with their results for the rows below.
REPEATS = {
    "merge": (lambda a, b: quality.upsert_by_id(None, a.unionByName(b))[0].select("dr_no", "area"), [(1, 1), (3, 1)]),
    "summary": (lambda a, b: quality.data_quality_summary({"a": a, "b": b}).select("source", "row_count", "repeated_rows", "repeated_ids"),
                [("a", 4, 1, 2), ("b", 4, 1, 1)]),
    "ids": (lambda a, b: quality.duplicate_incident_ids({"a": a, "b": b}), [(1, 2, 1, False), (2, 2, 2, False), (None, 3, 2, False)]),
    "distinct": (lambda a, b: quality.distinct_incidents(a.unionByName(b)).select("dr_no", "area"),
                 [(1, 1), (2, 1), (2, 2), (3, 1), (None, 1), (None, 2)]),
}


@pytest.mark.parametrize("job", REPEATS)
def test_only_rows_of_repeated_identifiers_are_compared(spark, monkeypatch, job):
    run, want = REPEATS[job]
    halves = [incidents(spark, [{"dr_no": n, "area": area} for n, area in rows])
              for rows in ([(1, 1), (1, 1), (2, 1), (2, 2)], [(3, 1), (None, 1), (None, 1), (None, 2)])]
    for most_sent, apart in ((100, True), (0, False)):
        monkeypatch.setattr(quality, "MOST_SENT", most_sent)
        got = run(*halves)
        assert ("LeftSemi" in physical_plan(got)) == apart
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_firearm_classifier_beats_auc_floor(spark, small, scratch):
    t = Tables(spark, small)
    newer = t.newer.withColumn("y", learning.is_firearm("weapon_used_cd").cast("double"))
    scored = learning.firearm_use_classifier(t.older, newer, f"{scratch}/model", keep=["y"])
    assert scored.count() == t.newer.count()
    assert learning.area_under_roc(scored, "firearm_probability", "y") >= 0.80


def test_distinct_incidents_keeps_differing_rows(spark):
    df = incidents(spark, [{"dr_no": 1}, {"dr_no": 1}, {"dr_no": 1, "status": "AA"}])
    assert quality.distinct_incidents(df).count() == 2
    assert quality.distinct_incidents(df).columns == INCIDENT_NAMES


def test_exact_percentiles_with_a_hot_group(spark):
    import random
    rng = random.Random(5)
    data = ([("hot", rng.random()) for _ in range(6000)] + [("hot", 0.5)] * 2000
            + [("cold", v) for v in (1.0, 2.0, 2.0, 7.0)] + [("one", 3.0)] + [("none", None)])
    df = spark.createDataFrame(data, "k string, v double")
    qs = [("p50", 0.5), ("p90", 0.9), ("p01", 0.01)]
    for band_rows in (100_000, 300):
        got = {r.k: r for r in exact_percentiles(df, "k", "v", qs, bins=16, band_rows=band_rows).collect()}
        for k in ("hot", "cold", "one"):
            values = sorted(v for kk, v in data if kk == k)
            for name, q in qs:
                assert got[k][name] == values[math.ceil(q * len(values)) - 1]
        assert "none" not in got


def test_command_line_lists_jobs_and_writes(spark, tiny, scratch):
    from blotter.__main__ import job_names, main
    assert "peak_months" in job_names() and "stream_peak_months" in job_names()
    main(["street_by_part_of_day", tiny, "--out", f"{scratch}/out", "--format", "csv"])
    assert spark.read.option("header", True).csv(f"{scratch}/out").count() == 4
