"""Counting reports over the stacked extracts.

All of these are one scan and one or two aggregations.  Where a lookup
(stations, geocodes, incomes) is involved, incidents are first reduced to
counts per join key and only then joined, so the join sees one row per key
instead of one per incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import days_between, epoch_seconds, format_timestamp, parse_date, parse_local_timestamp
from blotter.functions.labels import (NO_INCOME_ROW, age_band, descent_label, income_band, is_firearm,
                                      part_of_day, valid_coordinates, weapon_group)
from blotter.operators.joins import join_on_coordinates, zip_as_int
from blotter.operators.locations import with_assigned_distance
from blotter.operators.nearest import with_nearest
from blotter.operators.ranking import top_k_with_ties
from blotter.plans.prepared import clean_incomes
from blotter.plans.reports import monthly_counts
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir



def count_by_extract(extracts: dict) -> DataFrame:
    """Rows per extract (by table name) and for all together, in one pass (a rollup); an empty extract has 0."""
    tagged = None
    for name, df in extracts.items():
        part = df.select(F.lit(name).alias("source"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = (tagged.rollup("source").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.coalesce("source", F.lit("all")).alias("source"), "row_count"))
    names = tagged.sparkSession.createDataFrame([(n,) for n in [*extracts, "all"]], "source string")
    return names.join(counts, "source", "left").select("source", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def monthly_counts_by_area(incidents: DataFrame) -> DataFrame:
    return monthly_counts(incidents, "date_occ", ["area"]).withColumnRenamed("crime_total", "incident_count")


def peak_months_by_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    counts = monthly_counts(incidents, "date_occ", ["area"])
    return (top_k_with_ties(counts, ["area", "year"], "crime_total", k, out="month_rank")
            .select("area", "year", "month", "crime_total", "month_rank")
            .orderBy("area", "year", F.desc("crime_total"), "month"))


def part_of_day_by_premise(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy("premis_desc", part_of_day("time_occ").alias("part_of_day"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def part_of_day_by_year(incidents: DataFrame, premise: str = "STREET") -> DataFrame:
    return (incidents.where(F.col("premis_desc") == premise)
            .groupBy(F.year(parse_date("date_occ")).alias("year"), part_of_day("time_occ").alias("part_of_day"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def firearm_share_by_area_year(incidents: DataFrame) -> DataFrame:
    year = F.year(parse_date("date_rptd"))
    return (incidents.select("area", year.alias("year"), is_firearm("weapon_used_cd").alias("f"))
            .where(F.col("year").isNotNull())
            .groupBy("area", "year")
            .agg(F.count(F.lit(1)).alias("incident_count"), F.count_if("f").alias("firearm_count"))
            .withColumn("firearm_share", F.col("firearm_count") / F.col("incident_count")))


def station_monthly_load(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Incidents per division and report month (pre-aggregated per area)."""
    per_area = monthly_counts(incidents, "date_rptd", ["area"])
    st = stations.select("prec", "division")
    return (per_area.join(st, per_area.area == st.prec)
            .groupBy("division", "year", "month").agg(F.sum("crime_total").cast("bigint").alias("incident_count")))


def mocode_frequency(incidents: DataFrame) -> DataFrame:
    """Occurrences of each modus operandi code, and rows containing it."""
    pieces = F.filter(F.split(F.col("mocodes"), r"\s+"), lambda p: p != "")
    per_row = incidents.select(pieces.alias("p")).where(F.size("p") > 0).select(
        F.explode(F.transform(F.array_distinct("p"),
                              lambda code: F.struct(code.alias("mocode"),
                                                    F.size(F.filter("p", lambda x: x == code)).alias("n")))).alias("c"))
    return (per_row.groupBy(F.col("c.mocode").alias("mocode"))
            .agg(F.sum("c.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("incident_rows")))


def busiest_divisions(incidents: DataFrame, stations: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` divisions with the most firearm incidents, with their position."""
    per_area = (incidents.where(is_firearm("weapon_used_cd")).groupBy("area").agg(F.count(F.lit(1)).alias("c")))
    st = stations.select("prec", "division")
    per_div = (per_area.join(st, per_area.area == st.prec)
               .groupBy("division").agg(F.sum("c").cast("bigint").alias("incident_count")))
    top = per_div.orderBy(F.desc("incident_count"), "division").limit(n)
    w = Window.orderBy(F.desc("incident_count"), "division")
    return top.withColumn("position", F.row_number().over(w)).orderBy("position")


def _geocoded_counts(incidents: DataFrame, geocodes: DataFrame, keys) -> DataFrame:
    """Incident counts per (location, keys) joined to every geocode row of the location."""
    per_loc = incidents.groupBy("lat", "lon", *keys).agg(F.count(F.lit(1)).alias("c"))
    geo = geocodes.select("lat", "lon", zip_as_int("zipcode").alias("zip_code"))
    return per_loc.join(geo, ["lat", "lon"])


def descent_by_zip(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    rows = incidents.where(F.col("vict_descent").isNotNull()).select(
        "lat", "lon", descent_label("vict_descent").alias("vict_descent"))
    paired = _geocoded_counts(rows, geocodes, ["vict_descent"]).where(F.col("zip_code").isNotNull())
    return paired.groupBy("zip_code", "vict_descent").agg(F.sum("c").cast("bigint").alias("incident_count"))


def incidents_by_income_band(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    paired = _geocoded_counts(incidents.select("lat", "lon"), geocodes, [])
    inc = clean_incomes(incomes).select(F.col("zip_code").alias("__zip"), "income", F.lit(True).alias("__has"))
    joined = paired.join(inc, paired.zip_code == inc["__zip"], "left")
    band = F.when(F.col("__has").isNull(), F.lit(NO_INCOME_ROW)).otherwise(income_band("income"))
    return joined.groupBy(band.alias("income_band")).agg(F.sum("c").cast("bigint").alias("incident_count"))


def _delays(incidents: DataFrame, keys=()) -> DataFrame:
    occ, rptd = parse_date("date_occ"), parse_date("date_rptd")
    return (incidents.select(*keys, occ.alias("occ"), rptd.alias("rptd"))
            .where(F.col("occ").isNotNull() & F.col("rptd").isNotNull())
            .withColumn("delay", days_between("rptd", "occ")))


def report_delay_by_year(incidents: DataFrame, late_after_days: int = 30) -> DataFrame:
    d = _delays(incidents)
    return (d.groupBy(F.year("occ").alias("year"))
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.avg(F.col("delay").cast("double")).alias("mean_delay_days"),
                 F.max("delay").alias("max_delay_days"),
                 (F.count_if(F.col("delay") > late_after_days) / F.count(F.lit(1))).alias("late_share"),
                 F.count_if(F.col("delay") < 0).alias("negative_count")))


def late_reports_by_area(incidents: DataFrame, threshold_days: int = 365) -> DataFrame:
    d = _delays(incidents, ["area"]).where(F.col("delay") > threshold_days)
    return (d.groupBy("area", F.year("rptd").alias("year"))
            .agg(F.count(F.lit(1)).alias("late_count"), F.max("delay").alias("max_delay_days")))


def reverse_geocode(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    rows = incidents.select("dr_no", "lat", "lon")
    return join_on_coordinates(rows, geocodes.select("lat", "lon", "zipcode")).select("dr_no", "lat", "lon", "zipcode")


def incident_station_distance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    rows = with_assigned_distance(incidents.select("dr_no", "area", "lat", "lon"), stations)
    return rows.select("dr_no", "area", F.col("assigned_km").alias("distance_km"))


def nearest_station_per_incident(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    rows = incidents.where(valid_coordinates()).select("dr_no", "area", "lat", "lon")
    out = with_nearest(rows, stations, km_out="nearest_km", key_out="nearest_prec")
    return out.select("dr_no", "area", F.col("nearest_prec").cast("int").alias("nearest_prec"), "nearest_km")


def incident_timestamps(incidents: DataFrame) -> DataFrame:
    occ, rptd = parse_local_timestamp("date_occ"), parse_local_timestamp("date_rptd")
    return (incidents.select("dr_no", occ.alias("occurred_at"), rptd.alias("reported_at"))
            .withColumns({"occurred_epoch": epoch_seconds("occurred_at"),
                          "occurred_text": format_timestamp("occurred_at")}))


def typed_incidents(incidents: DataFrame) -> DataFrame:
    """The 28 columns with both date texts typed as dates."""
    return incidents.withColumns({"date_rptd": parse_date("date_rptd"), "date_occ": parse_date("date_occ")})


def top_crime_codes_per_area(incidents: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent offence codes of each area, ties kept."""
    counts = incidents.groupBy("area", "crm_cd").agg(F.count(F.lit(1)).alias("incident_count"))
    return top_k_with_ties(counts, ["area"], "incident_count", k, out="code_rank").select(
        "area", "crm_cd", "incident_count", "code_rank")


def weapon_group_by_year(incidents: DataFrame) -> DataFrame:
    return (incidents.select(F.year(parse_date("date_occ")).alias("year"), weapon_group("weapon_used_cd").alias("weapon_group"))
            .where(F.col("year").isNotNull())
            .groupBy("year", "weapon_group").agg(F.count(F.lit(1)).alias("incident_count")))


def victim_age_band_by_sex(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy(age_band("vict_age").alias("age_band"), "vict_sex")
            .agg(F.count(F.lit(1)).alias("incident_count")))


def year_over_year_change(incidents: DataFrame) -> DataFrame:
    """Each (area, year) count beside the same area's count in the year before."""
    counts = (incidents.select("area", F.year(parse_date("date_occ")).alias("year")).where(F.col("year").isNotNull())
              .groupBy("area", "year").agg(F.count(F.lit(1)).alias("incident_count")))
    prev = counts.select("area", (F.col("year") + 1).alias("year"), F.col("incident_count").alias("prev_count"))
    return (counts.join(prev, ["area", "year"], "left")
            .withColumn("change", F.col("incident_count") - F.col("prev_count")))


def _zip_pairings(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Incident-to-geocode pairings per geocode row: zipcode text, integer ZIP, count."""
    per_loc = incidents.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("c"))
    geo = geocodes.select("lat", "lon", "zipcode", zip_as_int("zipcode").alias("zip_code"))
    return per_loc.join(geo, ["lat", "lon"])


def zip_incident_income(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Per income row: income, its rank (1 = richest, ties share) and geocoded incidents."""
    inc = clean_incomes(incomes).select("zip_code", "income")
    ranked = inc.withColumn("income_rank", F.when(
        F.col("income").isNotNull(), F.rank().over(Window.orderBy(F.desc_nulls_last("income")))).cast("int"))
    per_zip = (_zip_pairings(incidents, geocodes).where(F.col("zip_code").isNotNull())
               .groupBy("zip_code").agg(F.sum("c").cast("bigint").alias("incident_count")))
    return (ranked.join(per_zip, "zip_code", "left")
            .select("zip_code", "income", "income_rank", F.coalesce("incident_count", F.lit(0)).alias("incident_count")))


def unmatched_coordinates(incidents: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Per area: valid-coordinate incidents, those the geocodes do not know, and their locations."""
    per_loc = (incidents.where(valid_coordinates()).groupBy("area", "lat", "lon")
               .agg(F.count(F.lit(1)).alias("c")))
    known = geocodes.select("lat", "lon").distinct().withColumn("__known", F.lit(True))
    flagged = per_loc.join(known, ["lat", "lon"], "left")
    miss = F.col("__known").isNull()
    return (flagged.groupBy("area")
            .agg(F.sum("c").cast("bigint").alias("valid_count"),
                 F.coalesce(F.sum(F.when(miss, F.col("c"))), F.lit(0)).cast("bigint").alias("unmatched_count"),
                 F.count_if(miss).alias("unmatched_locations")))


def zip_without_income(incidents: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """ZIP texts of geocoded incidents with no usable income row, with their pairings."""
    pairs = _zip_pairings(incidents, geocodes)
    known = incomes.select(F.col("zip_code").alias("__zip")).distinct()
    orphan = pairs.join(known, pairs.zip_code == known["__zip"], "left_anti")
    return orphan.groupBy("zipcode").agg(F.sum("c").cast("bigint").alias("incident_count"))


def station_distance_by_sql_function(spark, incidents: DataFrame, stations: DataFrame,
                                     function_name: str = "geodesic_km") -> DataFrame:
    """Distance to the assigned station through a SQL-registered vectorised function."""
    from blotter.functions.geodesic import register_geodesic_function
    register_geodesic_function(spark, function_name)
    incidents.createOrReplaceTempView("incidents")
    stations.createOrReplaceTempView("police_stations")
    return spark.sql(f"""
        SELECT i.dr_no, i.area, {function_name}(i.lat, i.lon, s.y, s.x) AS distance_km
        FROM incidents i JOIN police_stations s ON i.area = s.prec""")


def station_distance_by_vectorised_udf(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Distance to the assigned station with the Arrow-batched distance function as a column."""
    from blotter.functions.geodesic import vincenty_udf
    st = stations.select("prec", "y", "x")
    joined = incidents.select("dr_no", "area", "lat", "lon").join(st, F.col("area") == F.col("prec"))
    return joined.select("dr_no", "area", vincenty_udf()("lat", "lon", "y", "x").alias("distance_km"))


def repeat_location_incidents(incidents: DataFrame, window_days: int = 30) -> DataFrame:
    """Near-repeat incidents per area: incidents at a location hit within the previous ``window_days``.

    An incident is a repeat when an earlier incident at the same area and
    coordinates occurred on the same day (all but the day's first) or on a
    day at most ``window_days`` before.  Incidents are first counted per
    (area, location, day), so the window runs over at most one row per day
    of each location, however many incidents a hot location has.
    """
    d = parse_date("date_occ")
    days = (incidents.where(valid_coordinates()).select("area", "lat", "lon", d.alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("area", "lat", "lon", "d").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("area", "lat", "lon").orderBy("d")
    gap = F.datediff("d", F.lag("d").over(w))
    marked = days.withColumn("repeats", F.when(gap <= window_days, F.col("n")).otherwise(F.col("n") - 1))
    per_loc = (marked.groupBy("area", "lat", "lon")
               .agg(F.sum("n").alias("n"), F.sum("repeats").alias("repeats")))
    return (per_loc.groupBy("area")
            .agg(F.sum("n").cast("bigint").alias("incident_count"),
                 F.sum("repeats").cast("bigint").alias("repeat_count"),
                 F.count_if(F.col("repeats") > 0).alias("repeat_locations"))
            .withColumn("repeat_share", F.col("repeat_count") / F.col("incident_count"))
            .select("area", "incident_count", "repeat_count", "repeat_share", "repeat_locations"))


def projected_month_counts(incidents: DataFrame) -> DataFrame:
    """Incidents reported for each month so far, and how many there will be once late reports are in.

    A month's age is the number of months from it to the latest report.  By
    how much a month grows from one age to the next is taken from all older
    months together, and a month's count is multiplied by its growth up to the
    greatest age.  Incidents are counted per occurrence and report month
    first; what follows handles one row per month of the calendar.
    """
    spark = incidents.sparkSession
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    dated = incidents.select(parse_date("date_occ").alias("occ"), parse_date("date_rptd").alias("rptd")).where("rptd >= occ")
    counts = (dated.groupBy(number(F.col("occ")).alias("m"), number(F.col("rptd")).alias("reported"))
              .agg(F.count(F.lit(1)).alias("n")))
    counts = write_and_read(spark, counts, fresh_dir(spark, "report-months"))
    first, latest = counts.agg(F.min("m"), F.max("reported")).first()
    greatest = 0 if first is None else latest - first
    counts = counts.withColumns({"lag": F.col("reported") - F.col("m"), "age": latest - F.col("m") if latest else F.lit(0)})

    # A row counts at every age from its lag until its month's own age; running totals of these changes give the counts.
    change = lambda age, now, later: F.struct(age.cast("bigint").alias("age"), now.alias("now"), later.alias("later"))
    n, none = F.col("n"), F.lit(0).cast("bigint")
    changes = counts.select(F.inline(F.array(
        change(F.col("lag"), n, none), change(F.greatest(F.col("lag") - 1, F.lit(0)), none, n), change(F.col("age"), -n, -n))))
    ages = spark.range(greatest + 1).select(F.col("id").alias("age"), none.alias("now"), none.alias("later"))
    changes = changes.unionByName(ages).groupBy("age").agg(F.sum("now").alias("now"), F.sum("later").alias("later"))
    so_far = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    growth = changes.select("age", F.sum("now").over(so_far).alias("now"), F.sum("later").over(so_far).alias("later"))
    growth = growth.select("age", F.when(F.col("now") > 0, F.col("later") / F.col("now")).otherwise(1.0).alias("growth"))
    still = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, 0)).alias("still"))
    return (counts.groupBy("m", "age").agg(F.sum("n").alias("reported_count")).join(still, "age")
            .select(F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
                    "reported_count", (F.col("reported_count") * F.col("still")).alias("projected_count")))
