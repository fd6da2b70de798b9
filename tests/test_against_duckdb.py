"""Every job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from blotter import jobs
from blotter.plans.duckdb_checks import CHECKS
from helpers import assert_same_rows

TABLES = ["incidents_2010_2019", "incidents_2020_on", "police_stations", "geocodes", "zip_incomes"]


@pytest.fixture(scope="module")
def duck(tiny):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tiny}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_duckdb(spark, duck, tiny, name):
    got = getattr(jobs, name)(spark, tiny)
    want = duck.execute(CHECKS[name]).fetchall()
    assert_same_rows(got.collect(), want)


def test_ordered_reports_are_sorted(spark, tiny):
    rows = jobs.peak_months(spark, tiny).collect()
    keys = [(r.year, -r.crime_total, r.month) for r in rows]
    assert keys == sorted(keys)
    rows = jobs.assigned_distance_by_division(spark, tiny).collect()
    keys = [(-r.incident_count, r.division) for r in rows]
    assert keys == sorted(keys)
