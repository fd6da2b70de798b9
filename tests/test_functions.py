import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date, parse_local_timestamp
from blotter.functions.geodesic import with_geodesic_km, vincenty_udf
from blotter.functions.labels import descent_label, has_code_prefix, part_of_day, valid_coordinates
from blotter.functions.money import parse_currency


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_dates_parse_padded_and_unpadded(spark):
    df = one_col(spark, ["01/08/2020 12:00:00 AM", "1/8/2020 12:30:00 PM"], "string")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == [dt.date(2020, 1, 8)] * 2


def test_bad_dates_give_null_without_error(spark):
    df = one_col(spark, ["junk", "01/08/2020", "02/30/2020 12:00:00 AM", "2020-01-08", "", None], "string")
    assert [r[0] for r in df.select(parse_date("v")).collect()] == [None] * 6


def test_local_timestamp_ignores_session_zone(spark):
    df = one_col(spark, ["3/8/2020 02:30:00 AM"], "string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(parse_local_timestamp("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2020, 3, 8, 2, 30)


def test_part_of_day_boundaries(spark):
    times = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, None]
    got = [r[0] for r in one_col(spark, times, "int").select(part_of_day("v")).collect()]
    night, morning, afternoon, evening = "Νύχτα", "Πρωί", "Απόγευμα", "Βράδυ"
    assert got == [night, morning, morning, afternoon, afternoon, evening, evening, night, night, night]


def test_descent_recode_is_case_sensitive(spark):
    got = [r[0] for r in one_col(spark, ["B", "W", "H", "L", "M", "h", "A", "-"], "string")
           .select(descent_label("v")).collect()]
    assert got == ["Black", "White"] + ["Hispanic/Latin/Mexican"] * 3 + ["Unknown"] * 3


def test_currency_truncates_cents_and_nulls_junk(spark):
    got = [r[0] for r in one_col(spark, ["$9,000", "$120,000", "$33,887.50", "---", None], "string")
           .select(parse_currency("v")).collect()]
    assert got == [9000, 120000, 33887, None, None]


def test_firearm_prefix_matches_text_prefix(spark):
    got = [r[0] for r in one_col(spark, [1, 10, 102, 1000, 201, None], "int").select(has_code_prefix("v", "1")).collect()]
    assert got == [True, True, True, True, False, False]


def test_valid_coordinates_needs_both_non_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0), (34.0, 0.0), (0.0, -118.0), (None, -118.0), (34.0, -118.0)], "lat double, lon double")
    assert [r[0] for r in df.select(valid_coordinates()).collect()] == [False, False, False, False, True]


KNOWN = [((34.05, -118.25), (34.06, -118.25), 1.109234), ((34.05, -118.25), (34.05, -118.24), 0.923306),
         ((33.75, -118.29), (34.25, -118.53), 59.728967), ((0, 0), (0, 1), 111.319491),
         ((0, 0), (1, 0), 110.574389), ((0, 0), (90, 0), 10001.965729)]


def test_geodesic_known_distances(spark):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1])) for a, b, _ in KNOWN],
                               "a double, b double, c double, d double")
    got = [r.km for r in with_geodesic_km(df, "a", "b", "c", "d", "km").collect()]
    for (_, _, want), km in zip(KNOWN, got):
        assert km == pytest.approx(want, abs=1e-6)


def test_geodesic_edge_cases(spark):
    df = spark.createDataFrame([(34.0, -118.0, 34.0, -118.0), (None, -118.0, 34.0, -118.0), (91.0, -118.0, 34.0, -118.0)],
                               "a double, b double, c double, d double")
    assert [r.km for r in with_geodesic_km(df, "a", "b", "c", "d", "km").collect()] == [0.0, None, None]


def test_native_distance_agrees_with_converged_udf(spark):
    df = spark.range(2000).select(
        (F.lit(33.7) + F.rand(1) * 0.6).alias("a"), (F.lit(-118.7) + F.rand(2) * 0.6).alias("b"),
        (F.lit(33.7) + F.rand(3) * 0.6).alias("c"), (F.lit(-118.7) + F.rand(4) * 0.6).alias("d"))
    out = with_geodesic_km(df, "a", "b", "c", "d", "km").withColumn("u", vincenty_udf()("a", "b", "c", "d"))
    assert out.agg(F.max(F.abs(F.col("km") - F.col("u")))).first()[0] < 1e-9


def test_epoch_round_trip_in_session_zone(spark):
    from blotter.functions.dates import format_epoch, parse_epoch
    df = one_col(spark, ["1/8/2020 12:30:00 PM", "junk"], "string")
    got = df.select(parse_epoch("v").alias("e")).select("e", format_epoch("e").alias("t")).collect()
    assert got[0].e == 1578486600 and got[0].t == "2020-01-08 12:30:00"
    assert got[1].e is None and got[1].t is None


def test_numbered_top_k_cuts_ties_by_tie_breaker(spark):
    from blotter.operators.ranking import top_k_numbered, top_k_with_ties
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 4), (1, 3, 3), (1, 4, 3), (2, 1, 1)], "g int, m int, c int")
    numbered = sorted((r.g, r.m) for r in top_k_numbered(df, ["g"], "c", [F.col("m")], 3).collect())
    assert numbered == [(1, 1), (1, 2), (1, 3), (2, 1)]
    tied = sorted((r.g, r.m) for r in top_k_with_ties(df, ["g"], "c", 3).collect())
    assert tied == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]


def test_coordinate_join_is_exact_and_repeats_fan_out(spark):
    from blotter.operators.joins import join_on_coordinates
    pts = spark.createDataFrame([(1, 34.0, -118.0), (2, 34.00001, -118.0), (3, None, -118.0)], "id int, lat double, lon double")
    geo = spark.createDataFrame([(34.0, -118.0, "90001"), (34.0, -118.0, "90002"), (None, -118.0, "x")],
                                "lat double, lon double, zipcode string")
    got = sorted((r.id, r.zipcode) for r in join_on_coordinates(pts, geo).collect())
    assert got == [(1, "90001"), (1, "90002")]


def test_incident_timestamps_do_not_shift_with_session_zone(spark):
    from blotter.plans.summaries import incident_timestamps
    from helpers import incidents
    df = incidents(spark, [{"dr_no": 1, "date_occ": "1/8/2020 12:30:00 PM"}, {"dr_no": 2, "date_occ": "3/8/2020 02:30:00 AM"}])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = sorted((r.dr_no, r.occurred_epoch, r.occurred_text) for r in incident_timestamps(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [(1, 1578486600, "2020-01-08 12:30:00"), (2, 1583634600, "2020-03-08 02:30:00")]
