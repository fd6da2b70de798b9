"""The register's headline reports.

* peak months of each year, by DataFrame ranking and by SQL numbering,
* street incidents by part of the day, by DataFrame and by map-reduce,
* victim descent in the richest and poorest ZIP codes,
* mean distance of firearm incidents to the assigned and to the nearest
  police station, per report year and per division.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import DATE_PATTERN, parse_date
from blotter.functions.labels import FIREARM_PREFIX, NIGHT, PART_OF_DAY_RANGES, descent_label, part_of_day
from blotter.operators.joins import zip_as_int
from blotter.operators.nearest import with_identifier_minimum
from blotter.operators.ranking import top_k_with_ties
from blotter.operators.locations import with_assigned_distance
from blotter.plans.prepared import firearm_rows, income_extremes


def monthly_counts(incidents: DataFrame, date_col: str = "date_occ", keys=()) -> DataFrame:
    """Rows per (keys..., year, month) of a date column; null dates drop."""
    d = parse_date(date_col)
    return (incidents.select(*keys, F.year(d).alias("year"), F.month(d).alias("month"))
            .where(F.col("year").isNotNull())
            .groupBy(*keys, "year", "month").agg(F.count(F.lit(1)).alias("crime_total")))


def peak_months(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Months of each occurrence year whose count ranks in the top ``k`` (ties kept).

    Columns: year, month, crime_total, month_rank.  A year may return more
    than ``k`` rows when counts tie.
    """
    ranked = top_k_with_ties(monthly_counts(incidents), ["year"], "crime_total", k, out="month_rank")
    return ranked.select("year", "month", "crime_total", "month_rank").orderBy(
        "year", F.desc("crime_total"), "month")


# The peak-months question stated in SQL: exactly k months per year, equal
# counts taking the earlier month first.
PEAK_MONTHS_SQL = f"""
SELECT year, month, crime_total
FROM (
  SELECT year(occ) AS year, month(occ) AS month, count(*) AS crime_total,
         ROW_NUMBER() OVER (PARTITION BY year(occ) ORDER BY count(*) DESC, month(occ)) AS month_number
  FROM (SELECT CAST(try_to_timestamp(date_occ, '{DATE_PATTERN}') AS DATE) AS occ FROM {{view}}) dated
  WHERE occ IS NOT NULL
  GROUP BY year(occ), month(occ)
) numbered
WHERE month_number <= :k
ORDER BY year, crime_total DESC, month
"""


def peak_months_sql(spark: SparkSession, incidents: DataFrame, k: int = 3,
                    view: str = "incidents") -> DataFrame:
    """Exactly ``k`` busiest months per year, through a named SQL view."""
    incidents.createOrReplaceTempView(view)
    return spark.sql(PEAK_MONTHS_SQL.format(view=view), args={"k": k})


def street_by_part_of_day(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """Incidents on one premise type per part of the day, largest first."""
    return (incidents.where(F.col("premis_desc") == premise)
            .groupBy(part_of_day("time_occ").alias("part_of_day"))
            .agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), "part_of_day"))


def street_by_part_of_day_rdd(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """The same counts as a per-row classifier and a per-key reduce.

    Rows are filtered and pruned to one column in Catalyst first, so only
    the matching times cross into Python; ``reduceByKey`` combines on the
    map side before the shuffle.
    """
    ranges = list(PART_OF_DAY_RANGES)
    night = NIGHT

    def classify(row):
        t = row[0]
        if t is None:
            return night, 1
        hour = int(t / 100)
        for lo, hi, label in ranges:
            if lo <= hour < hi:
                return label, 1
        return night, 1

    times = incidents.where(F.col("premis_desc") == premise).select("time_occ")
    pairs = times.rdd.map(classify).reduceByKey(add)
    schema = T.StructType([T.StructField("part_of_day", T.StringType()),
                           T.StructField("incident_count", T.LongType())])
    spark = incidents.sparkSession
    return spark.createDataFrame(pairs, schema).orderBy(F.desc("incident_count"), "part_of_day")


def selected_geocodes(geocodes: DataFrame, incomes: DataFrame, k: int = 3) -> DataFrame:
    """Geocode points in the k richest and k poorest ZIP codes (with repeats).

    The six-entry ZIP list is joined to the geocodes first, so incidents
    meet a short point list instead of the whole lookup.
    """
    chosen = income_extremes(incomes, k).select("zip_code", "income")
    points = geocodes.select("lat", "lon", "zipcode", zip_as_int("zipcode").alias("zip_int"))
    return points.join(chosen, points.zip_int == chosen.zip_code).drop("zip_int")


def descent_by_income_extremes(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                               year: int = 2015, k: int = 3) -> DataFrame:
    """Victim descent counts in one year's incidents in the income-extreme ZIP codes."""
    occ = parse_date("date_occ")
    rows = (incidents.where(F.col("vict_descent").isNotNull() & (F.year(occ) == year))
            .select("lat", "lon", "vict_descent"))
    matched = rows.join(selected_geocodes(geocodes, incomes, k).select("lat", "lon"), ["lat", "lon"])
    return (matched.groupBy(descent_label("vict_descent").alias("vict_descent"))
            .agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), "vict_descent"))


def assigned_distances(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    """Firearm rows with their assigned station and the distance to it (km)."""
    rows = with_assigned_distance(firearm_rows(incidents, prefix), stations)
    return rows.withColumnRenamed("assigned_km", "distance")


def nearest_distances(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    """Firearm rows with ``min_distance`` to the nearest station and the assigned division.

    The nearest distance is solved once per distinct location, and the
    smallest per ``dr_no`` is shared by every row of that identifier (rows
    with a null identifier drop).  Rows then need a station with
    ``prec = area``.
    """
    rows = firearm_rows(incidents, prefix).where(F.col("dr_no").isNotNull())
    shared = with_identifier_minimum(rows, stations)
    st = stations.select("prec", "division")
    return shared.join(st, shared.area == st.prec).drop("prec")


def _average_by(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.round(F.avg(value), 3).alias("average_distance"),
                               F.count(F.lit(1)).alias("incident_count"))


def assigned_distance_by_year(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    return _average_by(assigned_distances(incidents, stations, prefix), "year", "distance").orderBy("year")


def assigned_distance_by_division(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    return (_average_by(assigned_distances(incidents, stations, prefix), "division", "distance")
            .orderBy(F.desc("incident_count"), "division"))


def nearest_distance_by_year(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    return _average_by(nearest_distances(incidents, stations, prefix), "year", "min_distance").orderBy("year")


def nearest_distance_by_division(incidents: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    """Grouped by the assigned division, not the nearest station's."""
    return (_average_by(nearest_distances(incidents, stations, prefix), "division", "min_distance")
            .orderBy(F.desc("incident_count"), "division"))


def street_by_part_of_day_batches(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    """The street part-of-day counts with the classifier run on Arrow batches.

    The matching rows' times are labelled batch by batch in Python
    (``mapInPandas``), then counted by Spark with a map-side combine.
    """
    ranges = list(PART_OF_DAY_RANGES)
    night = NIGHT

    def label_batches(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            t = pdf["time_occ"].to_numpy(dtype="float64", na_value=np.nan)
            hour = np.trunc(t / 100)
            out = np.full(len(pdf), night, dtype=object)
            for lo, hi, label in ranges:
                out[(hour >= lo) & (hour < hi)] = label
            yield pd.DataFrame({"part_of_day": out})

    times = incidents.where(F.col("premis_desc") == premise).select("time_occ")
    labelled = times.mapInPandas(label_batches, "part_of_day string")
    return (labelled.groupBy("part_of_day").agg(F.count(F.lit(1)).alias("incident_count"))
            .orderBy(F.desc("incident_count"), "part_of_day"))
