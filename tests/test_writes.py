"""Jobs that write tables: full output, replacement on rerun, one row per input row."""

from blotter import jobs
from blotter.sources.tables import Tables
from helpers import normalise


def test_publish_reports_replaces_output_and_repeats_rows(spark, tiny, scratch):
    root = f"{scratch}/reports"
    first = {r.report: r.row_count for r in jobs.publish_reports(spark, tiny, root).collect()}
    before = normalise(spark.read.parquet(f"{root}/peak_months").collect())
    second = {r.report: r.row_count for r in jobs.publish_reports(spark, tiny, root).collect()}
    assert first == second and len(first) == 9
    after = spark.read.parquet(f"{root}/peak_months").collect()
    assert normalise(after) == before and len(after) == first["peak_months"]
    assert first["peak_months"] == jobs.peak_months(spark, tiny).count()


def test_load_incidents_writes_one_row_per_input_row(spark, tiny):
    typed = jobs.load_incidents(spark, tiny)
    rows = typed.count()
    assert rows == Tables(spark, tiny).incidents.count()
    assert dict(typed.dtypes)["date_occ"] == "date" and dict(typed.dtypes)["date_rptd"] == "date"
    # a rerun replaces the files, so only the DataFrame it returns is read from here on
    assert jobs.load_incidents(spark, tiny).count() == rows


def test_quarantine_job_writes_clean_and_quarantine_tables(spark, tiny):
    from blotter.sources.workspace import output_dir
    bad = jobs.quarantine_invalid_incidents(spark, tiny)
    clean = spark.read.parquet(output_dir(spark, tiny, "quarantine") + "/clean")
    assert bad.count() + clean.count() == Tables(spark, tiny).incidents.count()


def test_outputs_of_two_data_folders_stay_apart(spark, tiny, small):
    first = jobs.load_incidents(spark, tiny)
    second = jobs.load_incidents(spark, small)
    assert 0 < first.count() < second.count()


def test_load_logs_its_row_count(spark, tiny, caplog):
    caplog.set_level("INFO", logger="blotter.jobs")
    rows = jobs.load_incidents(spark, tiny).count()
    assert f"loaded {rows} incidents" in caplog.text


def test_empty_extracts_are_counted(spark, tiny):
    from blotter.plans import quality, summaries
    t = Tables(spark, tiny)
    extracts = {"older": t.older, "newer": t.newer.limit(0)}
    counts = {r["source"]: r["row_count"] for r in summaries.count_by_extract(extracts).collect()}
    assert counts == {"older": t.older.count(), "newer": 0, "all": t.older.count()}
    assert {r["source"]: r["row_count"] for r in quality.data_quality_summary(extracts).collect()}["newer"] == 0


def test_reports_run_from_csv_lookups_and_missing_columns_fail(spark, tiny, scratch):
    import pytest
    from blotter.plans import reports
    from blotter.sources.tables import read_lookup_csv
    t, read = Tables(spark, tiny), {}
    for name, table in (("geocodes", t.geocodes), ("zip_incomes", t.incomes), ("police_stations", t.stations)):
        table.toDF(*[c.upper().replace("_", " ") for c in table.columns]).write.option("header", True).csv(f"{scratch}/{name}")
        read[name] = read_lookup_csv(spark, f"{scratch}/{name}", name)
    assert normalise(reports.descent_by_income_extremes(t.older, read["geocodes"], read["zip_incomes"]).collect()) == \
        normalise(jobs.descent_by_income_extremes(spark, tiny).collect())
    assert normalise(reports.assigned_distance_by_year(t.incidents, read["police_stations"]).collect()) == \
        normalise(jobs.assigned_distance_by_year(spark, tiny).collect())
    with pytest.raises(ValueError, match="zipcode"):
        read_lookup_csv(spark, f"{scratch}/zip_incomes", "geocodes")


def test_clusters_need_a_shared_folder():
    import pytest
    from types import SimpleNamespace
    from blotter.sources.workspace import shared_dir
    context = SimpleNamespace(master="yarn", applicationId="x", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_a_later_merge_replaces_changed_identifiers_and_keeps_the_others(spark, scratch):
    from blotter.sources.schemas import INCIDENT_SCHEMA
    from helpers import incidents
    row = lambda n, status: {"dr_no": n, "status": status}
    runs = [([row(1, "IC"), row(1, "IC"), row(2, "IC"), row(3, "IC")], {(1, "IC"), (2, "IC"), (3, "IC")}),
            ([row(2, "AA"), row(3, "IC"), row(3, "AA"), row(4, "IC")], {(1, "IC"), (2, "AA"), (4, "IC")}),
            ([row(3, "AA")], {(1, "IC"), (2, "AA"), (3, "AA"), (4, "IC")})]
    spark.createDataFrame([], INCIDENT_SCHEMA).write.parquet(f"{scratch}/incidents_2010_2019.parquet")
    for rows, expected in runs:
        incidents(spark, rows).write.mode("overwrite").parquet(f"{scratch}/incidents_2020_on.parquet")
        spark.catalog.clearCache()
        got = jobs.merge_incident_extracts(spark, scratch)
        assert sorted((r["dr_no"], r["status"]) for r in got.collect()) == sorted(expected)
