"""Enrichment jobs with a selectable join strategy, and the wide incident table.

Each enrichment accepts one of the join strategies in
:data:`blotter.operators.joins.STRATEGIES` and returns the same rows under
every one of them; only the physical join changes.
"""

from __future__ import annotations

import contextlib
import io
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import STRATEGIES, join_with_strategy, validate_strategy, zip_as_int
from blotter.operators.locations import with_assigned_distance, zip_by_location
from blotter.operators.nearest import nearest_facility, with_identifier_minimum
from blotter.plans.prepared import clean_incomes, firearm_rows, income_extremes, with_dates
from blotter.functions.labels import valid_coordinates


def for_growing_side(strategy: str) -> str | None:
    """The strategy for a side that grows with the data.

    Spark broadcasts it only if it measures it as small, and never pairs each
    of its rows with each of the other side's: that is quadratic.
    """
    return None if strategy in ("broadcast", "shuffle_replicate_nl") else strategy


def enrich_income_zip(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                      strategy: str = "broadcast", k: int = 3) -> DataFrame:
    """Incidents geocoded into the k richest and k poorest ZIP codes.

    The short ZIP list meets the geocodes first, then the incidents meet
    the resulting points.  The strategy holds for the join with the list, and
    for the other one where it suits two sides that grow.
    """
    validate_strategy(strategy)
    chosen = income_extremes(incomes, k).select("zip_code", "income")
    points = geocodes.select("lat", "lon", "zipcode", zip_as_int("zipcode").alias("__zip"))
    selected = join_with_strategy(points, chosen, points["__zip"] == chosen.zip_code, strategy).drop("__zip")
    rows = incidents.select("dr_no", "lat", "lon")
    return join_with_strategy(rows, selected, ["lat", "lon"], for_growing_side(strategy)).select(
        "dr_no", "lat", "lon", "zipcode", "zip_code", "income")


def enrich_assigned_station(incidents: DataFrame, stations: DataFrame, strategy: str = "broadcast") -> DataFrame:
    validate_strategy(strategy)
    rows = incidents.select("dr_no", "area", "date_rptd", "lat", "lon")
    st = stations.select("prec", "fid", "division", "x", "y")
    return join_with_strategy(rows, st, rows.area == st.prec, strategy).select(
        "dr_no", "area", "date_rptd", "lat", "lon", "fid", "division", "x", "y")


def enrich_nearest_distance(incidents: DataFrame, stations: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """Firearm rows with the nearest-station distance (shared per ``dr_no``) and assigned division.

    The strategy holds for the join with the stations; Spark chooses how the
    rows meet the distances, which grow with the data.
    """
    validate_strategy(strategy)
    rows = firearm_rows(incidents).where(F.col("dr_no").isNotNull()).drop("month")
    shared = with_identifier_minimum(rows, stations)
    st = stations.select("prec", "division")
    return join_with_strategy(shared, st, shared.area == st.prec, strategy).select(
        "dr_no", "year", "area", "lat", "lon", "min_distance", "division")


def physical_plan(df: DataFrame) -> str:
    """The formatted physical plan of ``df`` as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def compared_outputs(outputs: dict[str, DataFrame], base: str) -> list[tuple[str, int, bool]]:
    """For each named output its number of rows, and whether it holds the same rows as ``base``, equally often.

    All outputs are counted together, row by row, in one shuffle.
    """
    tagged = reduce(lambda a, b: a.unionByName(b), [df.withColumn("__output", F.lit(n)) for n, df in outputs.items()])
    times = tagged.groupBy(*outputs[base].columns).agg(*[F.count_if(F.col("__output") == n).alias(f"__{n}") for n in outputs])
    found = times.agg(*[F.coalesce(F.sum(f"__{n}"), F.lit(0)).alias(f"rows_{n}") for n in outputs],
                      *[F.coalesce(F.bool_and(F.col(f"__{n}") == F.col(f"__{base}")), F.lit(True)).alias(f"same_{n}")
                        for n in outputs]).first()
    return [(n, found[f"rows_{n}"], found[f"same_{n}"]) for n in outputs]


def location_lookup(points: DataFrame, stations: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Everything that depends only on (lat, lon, area), once per distinct triple.

    Columns: lat, lon, area, zip_code, income, division, assigned_km,
    nearest_km.  Distances are null unless both coordinates are present and
    non-zero.
    """
    locs = points.select("lat", "lon", "area").distinct()
    zips = zip_by_location(geocodes)
    inc = clean_incomes(incomes).select(F.col("zip_code").alias("__zip"), "income")
    zips = zips.join(inc, zips.zip_code == inc["__zip"], "left").drop("__zip")
    out = locs.join(zips, ["lat", "lon"], "left")
    out = with_assigned_distance(out, stations, how="left")
    valid = valid_coordinates("lat", "lon")
    best = nearest_facility(locs.where(valid), stations, km_out="nearest_km", key_out="__np").drop("__np")
    out = out.join(best, ["lat", "lon"], "left")
    return out.select("lat", "lon", "area", "zip_code", "income", "division",
                      F.when(valid, F.col("assigned_km")).alias("assigned_km"),
                      F.when(valid, F.col("nearest_km")).alias("nearest_km"))


def incident_enrichment_full(incidents: DataFrame, stations: DataFrame, geocodes: DataFrame,
                             incomes: DataFrame) -> DataFrame:
    """One wide row per incident row: dates, ZIP and income, division, distances.

    The incidents are read twice: once for their distinct (lat, lon, area)
    triples, on which every lookup and distance is solved, and once to pick
    up that answer through a single null-safe join.
    """
    rows = with_dates(incidents.select("dr_no", "date_occ", "date_rptd", "area", "lat", "lon"))
    lookup = location_lookup(rows, stations, geocodes, incomes)
    cond = [rows.lat.eqNullSafe(lookup.lat), rows.lon.eqNullSafe(lookup.lon), rows.area.eqNullSafe(lookup.area)]
    joined = rows.join(lookup, cond, "left")
    return joined.select(rows.dr_no, "occ_date", "rptd_date", "zip_code", "income", "division",
                         "assigned_km", "nearest_km")


__all__ = ["STRATEGIES", "enrich_income_zip", "enrich_assigned_station", "enrich_nearest_distance",
           "incident_enrichment_full", "physical_plan"]
