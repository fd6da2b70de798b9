"""One job per question: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the tables as Parquet
(``incidents_2010_2019``, ``incidents_2020_on``, ``police_stations``,
``geocodes``, ``zip_incomes``).  Jobs that write tables put them under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.joins import STRATEGIES
from blotter.plans import (approximate, cases, distances, enrichment, learning, near_repeats, offences, prepared, quality,
                           release, repair, reports, series, spatial, station_areas, summaries)
from blotter.sources.schemas import EXTRACTS, NEWER_EXTRACT, OLDER_EXTRACT
from blotter.sources.sinks import add_version, latest_version, write_and_read, write_table
from blotter.sources.tables import Tables, lookup_entries, read_keyed_incidents, read_lookup_csv
from blotter.sources.workspace import fresh_dir, output_dir
from blotter.streaming import jobs as streams

log = logging.getLogger(__name__)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest three months of each occurrence year, ties kept."""
    return reports.peak_months(Tables(spark, data_dir).incidents)


def peak_months_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly three busiest months per year, via SQL over a named view."""
    return reports.peak_months_sql(spark, Tables(spark, data_dir).incidents)


def street_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day."""
    return reports.street_by_part_of_day(Tables(spark, data_dir).incidents)


def street_by_part_of_day_rdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day, by map and per-key reduce."""
    return reports.street_by_part_of_day_rdd(Tables(spark, data_dir).incidents)


def descent_by_income_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """2015 victim descent in the three richest and three poorest ZIP codes."""
    t = Tables(spark, data_dir)
    return reports.descent_by_income_extremes(t.extract(OLDER_EXTRACT), t.geocodes, t.incomes)


def assigned_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean km from firearm incidents to their assigned station, per report year."""
    t = Tables(spark, data_dir)
    return reports.assigned_distance_by_year(t.incidents, t.stations)


def assigned_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean km from firearm incidents to their assigned station, per division."""
    t = Tables(spark, data_dir)
    return reports.assigned_distance_by_division(t.incidents, t.stations)


def nearest_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean km from firearm incidents to the nearest station, per report year."""
    t = Tables(spark, data_dir)
    return reports.nearest_distance_by_year(t.incidents, t.stations)


def nearest_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean km to the nearest station, grouped by the assigned division."""
    t = Tables(spark, data_dir)
    return reports.nearest_distance_by_division(t.incidents, t.stations)


# ----------------------------------------------------------------- summaries

def count_incidents_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each extract and of both together."""
    t = Tables(spark, data_dir)
    return summaries.count_by_extract({n: t.extract(n) for n in EXTRACTS})


def monthly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area, occurrence year and month."""
    return summaries.monthly_counts_by_area(Tables(spark, data_dir).incidents)


def peak_months_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three occurrence months of each area and year, ties kept."""
    return summaries.peak_months_by_area(Tables(spark, data_dir).incidents)


def part_of_day_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premise description and part of the day."""
    return summaries.part_of_day_by_premise(Tables(spark, data_dir).incidents)


def part_of_day_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per occurrence year and part of the day."""
    return summaries.part_of_day_by_year(Tables(spark, data_dir).incidents)


def firearm_share_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of firearm incidents per area and report year."""
    return summaries.firearm_share_by_area_year(Tables(spark, data_dir).incidents)


def station_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per police division and report month."""
    t = Tables(spark, data_dir)
    return summaries.station_monthly_load(t.incidents, t.stations)


def mocode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each modus operandi code, and rows carrying it."""
    return summaries.mocode_frequency(Tables(spark, data_dir).incidents)


def busiest_divisions_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty divisions with the most firearm incidents."""
    t = Tables(spark, data_dir)
    return summaries.busiest_divisions(t.incidents, t.stations, n=20)


def descent_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim descent counts per geocoded ZIP code."""
    t = Tables(spark, data_dir)
    return summaries.descent_by_zip(t.incidents, t.geocodes)


def incidents_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded incidents per income band of their ZIP code."""
    t = Tables(spark, data_dir)
    return summaries.incidents_by_income_band(t.incidents, t.geocodes, t.incomes)


def report_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay statistics per occurrence year."""
    return summaries.report_delay_by_year(Tables(spark, data_dir).incidents)


def late_reports_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents reported more than a year late, per area and report year."""
    return summaries.late_reports_by_area(Tables(spark, data_dir).incidents)


def clean_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP-code incomes as integers."""
    return prepared.clean_incomes(Tables(spark, data_dir).incomes)


def income_extreme_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three richest and three poorest ZIP codes."""
    return prepared.income_extremes(Tables(spark, data_dir).incomes, 3)


def reverse_geocode_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP code text of every incident by exact coordinate match."""
    t = Tables(spark, data_dir)
    return summaries.reverse_geocode(t.incidents, t.geocodes)


def incident_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Km from every incident to its assigned station."""
    t = Tables(spark, data_dir)
    return summaries.incident_station_distance(t.incidents, t.stations)


def nearest_station_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest station and its distance for every incident with valid coordinates."""
    t = Tables(spark, data_dir)
    return summaries.nearest_station_per_incident(t.incidents, t.stations)


def incident_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both date texts as local timestamps, with epoch seconds and text."""
    return summaries.incident_timestamps(Tables(spark, data_dir).incidents)


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, stacked incident table, log its row count and return it as written."""
    path = output_dir(spark, data_dir, "typed_incidents")
    typed = summaries.typed_incidents(Tables(spark, data_dir).incidents)
    written = write_and_read(spark, typed, path)
    log.info("loaded %d incidents into %s", written.count(), path)
    return written


def top_crime_codes_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent offence codes of each area, ties kept."""
    return summaries.top_crime_codes_per_area(Tables(spark, data_dir).incidents, k=5)


def weapon_group_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per occurrence year and weapon group."""
    return summaries.weapon_group_by_year(Tables(spark, data_dir).incidents)


def victim_age_band_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per victim age band and sex."""
    return summaries.victim_age_band_by_sex(Tables(spark, data_dir).incidents)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's yearly count beside the previous year's."""
    return summaries.year_over_year_change(Tables(spark, data_dir).incidents)


def zip_incident_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code: income, income rank and geocoded incidents."""
    t = Tables(spark, data_dir)
    return summaries.zip_incident_income(t.incidents, t.geocodes, t.incomes)


def unmatched_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, valid-coordinate incidents the geocodes do not know."""
    t = Tables(spark, data_dir)
    return summaries.unmatched_coordinates(t.incidents, t.geocodes)


def zip_without_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded ZIP texts without an income row, with their incidents."""
    t = Tables(spark, data_dir)
    return summaries.zip_without_income(t.incidents, t.geocodes, t.incomes)


def street_by_part_of_day_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day, labelled in Arrow batches."""
    return reports.street_by_part_of_day_batches(Tables(spark, data_dir).incidents)


def station_distance_by_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned-station distance through a SQL-registered vectorised function."""
    t = Tables(spark, data_dir)
    return summaries.station_distance_by_sql_function(spark, t.incidents, t.stations)


def station_distance_by_vectorised_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned-station distance through a vectorised column function."""
    t = Tables(spark, data_dir)
    return summaries.station_distance_by_vectorised_udf(t.incidents, t.stations)


def assigned_station_by_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their assigned station by broadcast hash join."""
    t = Tables(spark, data_dir)
    return enrichment.enrich_assigned_station(t.incidents, t.stations, "broadcast")


def assigned_station_by_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their assigned station by sort-merge join."""
    t = Tables(spark, data_dir)
    return enrichment.enrich_assigned_station(t.incidents, t.stations, "merge")


def assigned_station_by_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their assigned station by shuffled hash join."""
    t = Tables(spark, data_dir)
    return enrichment.enrich_assigned_station(t.incidents, t.stations, "shuffle_hash")


def assigned_station_by_nested_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents with their assigned station by filtered Cartesian product against the small station table."""
    t = Tables(spark, data_dir)
    return enrichment.enrich_assigned_station(t.incidents, t.stations, "shuffle_replicate_nl")


def repeat_location_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-repeat incidents per area (same location within 30 days)."""
    return summaries.repeat_location_incidents(Tables(spark, data_dir).incidents, window_days=30)


# ------------------------------------------------------------------- quality

def duplicate_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers on two or more rows, with their distinct versions."""
    t = Tables(spark, data_dir)
    return quality.duplicate_incident_ids({n: t.extract(n) for n in EXTRACTS})


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows with exact repeats removed."""
    return quality.distinct_incidents(Tables(spark, data_dir).incidents)


def merge_incident_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both extracts into the stored table of incidents, keyed by ``dr_no``.

    A first run fills the table.  A later one replaces the identifiers that the
    extracts hold and keeps all others.  Conflicting identifiers and all their
    rows go to a quarantine table.  Returns the merged table as written.
    """
    root = output_dir(spark, data_dir, "merged_incidents")
    stored, number = latest_version(spark, f"{root}/table")
    table, conflicts = quality.upsert_by_id(stored, Tables(spark, data_dir).incidents)
    write_table(conflicts, f"{root}/conflicts")
    return add_version(spark, table, f"{root}/table", number + 1).select(*quality.MERGED_COLUMNS)


def quarantine_invalid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantined rows; return the quarantine (dr_no, reasons)."""
    root = output_dir(spark, data_dir, "quarantine")
    clean, bad = quality.quarantine_split(Tables(spark, data_dir).incidents)
    write_table(clean, f"{root}/clean")
    return write_and_read(spark, bad, f"{root}/quarantine").select("dr_no", "reasons")


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data problem per extract."""
    t = Tables(spark, data_dir)
    return quality.data_quality_summary({n: t.extract(n) for n in EXTRACTS})


def crime_code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes seen with more than one description."""
    return quality.code_description_conflicts(Tables(spark, data_dir).incidents)


def premise_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premise descriptions differing only in case or spacing."""
    return quality.premise_text_variants(Tables(spark, data_dir).incidents)


def repair_incident_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all incidents with coordinates recovered from their address; return the report on the incomplete ones."""
    incidents, report = repair.repaired_coordinates(Tables(spark, data_dir).incidents)
    root = output_dir(spark, data_dir, "repaired_incidents")
    write_table(incidents, f"{root}/incidents")
    return write_and_read(spark, report, f"{root}/report")


def load_lookup_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write the lookups of a folder of CSV files as typed tables; return all their rows in one list.

    The files are named after the tables: ``police_stations.csv``,
    ``geocodes.csv`` and ``zip_incomes.csv``.
    """
    root = output_dir(spark, csv_dir, "lookups")
    return lookup_entries(*[write_and_read(spark, read_lookup_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name),
                                           f"{root}/{name}") for name in ("police_stations", "geocodes", "zip_incomes")])


# ---------------------------------------------------------------- enrichment

ENRICHMENT_PLANS = {
    "enrich_income_zip": lambda t, s: enrichment.enrich_income_zip(t.extract(OLDER_EXTRACT), t.geocodes, t.incomes, s),
    "enrich_assigned_station": lambda t, s: enrichment.enrich_assigned_station(t.incidents, t.stations, s),
    "enrich_nearest_distance": lambda t, s: enrichment.enrich_nearest_distance(t.incidents, t.stations, s),
}


def _enrich(spark: SparkSession, data_dir: str, job: str, strategy: str) -> DataFrame:
    df = ENRICHMENT_PLANS[job](Tables(spark, data_dir), strategy)
    return write_and_read(spark, df, output_dir(spark, data_dir, f"{job}/{strategy}"))


def enrich_income_zip(spark: SparkSession, data_dir: str, strategy: str = "broadcast") -> DataFrame:
    """Older-extract incidents in the income-extreme ZIP codes, written under the chosen strategy."""
    return _enrich(spark, data_dir, "enrich_income_zip", strategy)


def enrich_assigned_station(spark: SparkSession, data_dir: str, strategy: str = "broadcast") -> DataFrame:
    """Every incident with its assigned station, written under the chosen strategy."""
    return _enrich(spark, data_dir, "enrich_assigned_station", strategy)


def enrich_nearest_distance(spark: SparkSession, data_dir: str, strategy: str = "broadcast") -> DataFrame:
    """Firearm incidents with nearest-station distance and assigned division, under the chosen strategy."""
    return _enrich(spark, data_dir, "enrich_nearest_distance", strategy)


def incident_enrichment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per incident: dates, ZIP, income, division and distances (written)."""
    t = Tables(spark, data_dir)
    df = enrichment.incident_enrichment_full(t.incidents, t.stations, t.geocodes, t.incomes)
    return write_and_read(spark, df, output_dir(spark, data_dir, "incident_enrichment_full"))


def join_strategy_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each enrichment under every strategy; compare each output with broadcast's.

    Each run's physical plan is written as JSON beside the outputs.  Outputs
    are compared as multisets: each different row must occur equally often.
    """
    rows = []
    plan_root = output_dir(spark, data_dir, "join_strategy_plans")
    tables = Tables(spark, data_dir)
    for job, plan_of in ENRICHMENT_PLANS.items():
        outputs = {}
        for strategy in STRATEGIES:
            df = plan_of(tables, strategy)
            outputs[strategy] = write_and_read(spark, df, output_dir(spark, data_dir, f"join_strategy_study/{job}/{strategy}"))
            plan = spark.createDataFrame([(job, strategy, enrichment.physical_plan(df))],
                                         "job string, strategy string, plan string")
            plan.write.mode("overwrite").json(f"{plan_root}/{job}/{strategy}")
        rows += [(job, *found) for found in enrichment.compared_outputs(outputs, "broadcast")]
    return spark.createDataFrame(rows, "job string, strategy string, row_count bigint, same_as_broadcast boolean")


REPORTS = {
    "peak_months": peak_months,
    "peak_months_sql": peak_months_sql,
    "street_by_part_of_day": street_by_part_of_day,
    "descent_by_income_extremes": descent_by_income_extremes,
    "assigned_distance_by_year": assigned_distance_by_year,
    "assigned_distance_by_division": assigned_distance_by_division,
    "nearest_distance_by_year": nearest_distance_by_year,
    "nearest_distance_by_division": nearest_distance_by_division,
    "street_by_part_of_day_rdd": street_by_part_of_day_rdd,
}


def publish_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each of the nine reports in full to its own folder, replacing earlier output.

    Returns one row per report with the number of rows written.
    """
    root = out_root or output_dir(spark, data_dir, "reports")
    counts = []
    for name, fn in REPORTS.items():
        written = write_and_read(spark, fn(spark, data_dir), f"{root.rstrip('/')}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ------------------------------------------------------ distances and spatial

def nearest_vs_assigned_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division, incidents lying nearer to another station."""
    t = Tables(spark, data_dir)
    return distances.nearest_vs_assigned_mismatch(t.incidents, t.stations)


def station_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the load it would gain and lose if incidents went to the nearest station."""
    t = Tables(spark, data_dir)
    return distances.station_workload_balance(t.incidents, t.stations)


def division_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of firearm distance per division."""
    t = Tables(spark, data_dir)
    return distances.division_distance_percentiles(t.incidents, t.stations)


def monthly_firearm_distance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean firearm distance to the assigned station per report month."""
    t = Tables(spark, data_dir)
    return distances.monthly_firearm_distance_trend(t.incidents, t.stations)


def hotspot_grid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0.01-degree cells and the clusters they form."""
    return spatial.hotspot_grid_clusters(Tables(spark, data_dir).incidents, factor=5)


def new_station_site_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three new station sites chosen greedily among geocoded locations."""
    t = Tables(spark, data_dir)
    return spatial.new_station_site_search(t.incidents, t.stations, t.geocodes, k=3)


def incident_hotspot_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of incident locations."""
    return spatial.incident_hotspot_kmeans(Tables(spark, data_dir).incidents)


def balanced_station_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells dealt to stations so that loads are balanced and distances short."""
    t = Tables(spark, data_dir)
    return station_areas.balanced_station_areas(t.incidents, t.stations)


def police_distance_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance to the assigned and the nearest station per income quintile."""
    t = Tables(spark, data_dir)
    return distances.police_distance_by_income(t.incidents, t.stations, t.geocodes, t.incomes)


# ------------------------------------------------------ offences and victims

def linked_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of incidents alike in offence, place, time and method."""
    return series.linked_series(Tables(spark, data_dir).incidents)


def mocode_pairs_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of modus operandi codes per offence, with lift."""
    return offences.mocode_pairs_by_offence(Tables(spark, data_dir).incidents)


def weekly_offence_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts per area and offence, with the baseline of the eight weeks before."""
    return offences.weekly_offence_spikes(Tables(spark, data_dir).incidents)


def anonymised_victim_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write victim counts without small groups, replacing the previous release, and return them."""
    released = release.anonymised_victims(Tables(spark, data_dir).incidents)
    return write_and_read(spark, released, output_dir(spark, data_dir, "victim_release"))


def near_repeat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence, whether incidents follow each other nearby and soon more often than by chance."""
    return near_repeats.near_repeat_risk(Tables(spark, data_dir).incidents)


def similar_solved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every open case, the three solved cases committed most alike."""
    return cases.similar_solved_cases(Tables(spark, data_dir).incidents, k=3)


def adjusted_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests per area and year against those that its mix of offences leads to expect."""
    return cases.adjusted_arrest_rates(Tables(spark, data_dir).incidents)


def projected_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per month so far, and projected for when late reports are in."""
    return summaries.projected_month_counts(Tables(spark, data_dir).incidents)


def complete_location_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every incident location with a ZIP code, replacing the previous table, and return it."""
    t = Tables(spark, data_dir)
    completed = repair.completed_zips(t.incidents, t.geocodes)
    return write_and_read(spark, completed, output_dir(spark, data_dir, "location_zips"))


# --------------------------------------------------------------- approximate

def approx_distinct_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations per area."""
    return approximate.approx_distinct_locations_by_area(Tables(spark, data_dir).incidents)


def approx_median_nearest_distance_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of nearest distance per division."""
    t = Tables(spark, data_dir)
    return approximate.approx_median_nearest_distance_by_division(t.incidents, t.stations)


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reporting-delay quantiles per occurrence year."""
    return approximate.approx_report_delay_quantiles(Tables(spark, data_dir).incidents)


def heavy_hitter_crime_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence codes making up at least 1% of incidents."""
    return approximate.heavy_hitter_crime_codes(Tables(spark, data_dir).incidents)


def stratified_incident_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% random sample of each area."""
    return approximate.stratified_sample(read_keyed_incidents(spark, data_dir), fraction=0.01)


# -------------------------------------------------------------------- models

def firearm_use_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm probability for every newer incident, from a model fitted on the older extract."""
    t = Tables(spark, data_dir)
    return learning.firearm_use_classifier(t.older, t.newer, output_dir(spark, data_dir, "models/firearm_use"))


def case_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest probability for every newer incident, from a model fitted on the older extract."""
    t = Tables(spark, data_dir)
    return learning.case_status_classifier(t.older, t.newer, output_dir(spark, data_dir, "models/case_status"))


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily incidents per area for four weeks ahead."""
    return learning.daily_count_forecast(Tables(spark, data_dir).incidents)


# ----------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, name: str):
    root = fresh_dir(spark, f"streams/{name}")
    return f"{root}/checkpoint", f"{root}/output"


def _newer_stream_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{NEWER_EXTRACT}*.parquet"


def stream_daily_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed running incident counts per area and report date."""
    ck, out = _stream_dirs(spark, "daily_counts_by_area")
    streams.run_daily_counts_by_area(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def stream_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed top-three occurrence months of each year."""
    ck, out = _stream_dirs(spark, "peak_months")
    streams.run_peak_months(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def stream_part_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed street incident counts per part of the day."""
    ck, out = _stream_dirs(spark, "part_of_day_counts")
    streams.run_part_of_day_counts(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def stream_assigned_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed mean firearm distance to the assigned station per report year."""
    ck, out = _stream_dirs(spark, "assigned_distance_by_year")
    streams.run_assigned_distance_by_year(spark, _newer_stream_source(data_dir), Tables(spark, data_dir).stations,
                                          ck, out)
    return spark.read.parquet(out)


def stream_dedup_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed per-identifier row counts and first report dates."""
    ck, out = _stream_dirs(spark, "dedup_incidents")
    streams.run_dedup_incidents(spark, _newer_stream_source(data_dir), ck, out)
    return streams.read_dedup_incidents(spark, out)


def stream_weekly_report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed weekly counts per area, late rows counted in their own week."""
    ck, out = _stream_dirs(spark, "weekly_report_windows")
    streams.run_weekly_report_windows(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def stream_district_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed activity sessions per reporting district."""
    ck, out = _stream_dirs(spark, "district_sessions")
    streams.run_district_sessions(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def stream_late_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed alerts for incidents reported over a year late."""
    ck, out = _stream_dirs(spark, "late_report_alerts")
    streams.run_late_report_alerts(spark, _newer_stream_source(data_dir), ck, out)
    return spark.read.parquet(out)


def incremental_load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both extract files into the typed table; return the loaded key columns."""
    ck, out = _stream_dirs(spark, "incremental_load")
    streams.run_incremental_load(spark, f"{data_dir.rstrip('/')}/incidents_*.parquet", ck, out)
    return spark.read.parquet(out).select("dr_no", "date_rptd", "date_occ", "area", "lat", "lon")
