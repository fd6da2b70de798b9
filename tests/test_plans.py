"""Physical plans: filters reach the scan, columns are pruned, no Python or Cartesian steps."""

import pytest

from blotter import jobs
from blotter.plans.enrichment import physical_plan
from blotter.plans.prepared import firearm_rows
from blotter.sources.tables import Tables

DISTANCE_REPORTS = ["assigned_distance_by_year", "assigned_distance_by_division", "nearest_distance_by_year",
                    "nearest_distance_by_division", "nearest_station_per_incident", "incident_station_distance"]


@pytest.mark.parametrize("name", DISTANCE_REPORTS)
def test_distance_reports_stay_in_the_jvm_without_cross_products(spark, tiny, name):
    plan = physical_plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_firearm_filters_are_pushed_and_columns_pruned(spark, tiny):
    # The nearest-distance reports store these rows before they look for stations.
    plan = physical_plan(firearm_rows(Tables(spark, tiny).incidents))
    assert "PushedFilters: [" in plan and "Not(EqualTo(lat,0.0))" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "incidents" in line] or \
        [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schemas and all("crm_cd_desc" not in line and "mocodes" not in line for line in read_schemas)


def test_ranking_filter_becomes_a_group_limit(spark, tiny):
    plan = physical_plan(jobs.peak_months(spark, tiny))
    assert "WindowGroupLimit" in plan
