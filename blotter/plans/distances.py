"""Distributions of incident-to-station distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.labels import valid_coordinates
from blotter.operators.locations import assigned_station_distances, with_assigned_distance, zip_by_location
from blotter.operators.nearest import facilities_nearer_than, nearest_facility
from blotter.operators.ranking import with_position
from blotter.plans.prepared import clean_incomes
from blotter.plans.reports import assigned_distances
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import checkpoint, fresh_dir


def nearest_vs_assigned_mismatch(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per assigned division: incidents lying strictly nearer to another station."""
    rows = with_assigned_distance(incidents.where(valid_coordinates()).select("area", "lat", "lon"), stations)
    best = nearest_facility(rows, stations, km_out="nearest_km", key_out="nearest_prec")
    rows = rows.join(best, ["lat", "lon"])
    mism = F.col("nearest_km") < F.col("assigned_km")
    return (rows.groupBy("division")
            .agg(F.count(F.lit(1)).alias("incident_count"), F.count_if(mism).alias("mismatched_count"),
                 F.avg(F.when(mism, F.col("assigned_km") - F.col("nearest_km"))).alias("mean_extra_km"))
            .select("division", "incident_count", "mismatched_count",
                    (F.col("mismatched_count") / F.col("incident_count")).alias("mismatched_share"), "mean_extra_km"))


def station_workload_balance(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """What each station would gain and lose if every incident went to its nearest station.

    One row per station.  ``nearer_count`` counts incidents assigned elsewhere
    that lie strictly nearer to the station than to their own;
    ``gained_count`` only those to which no other station is nearer still
    (ties go to the smaller number).  Incidents are counted per place and
    area first, so distances are measured once for each of those.
    """
    spark = incidents.sparkSession
    places = (incidents.where(valid_coordinates()).groupBy("area", "lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    places = write_and_read(spark, places, fresh_dir(spark, "places-by-area"))
    assigned = places.join(assigned_station_distances(places, stations), ["lat", "lon", "area"])
    assigned = write_and_read(spark, assigned.drop("division"), fresh_dir(spark, "assigned-places"))
    nearer = write_and_read(spark, facilities_nearer_than(assigned, stations, "assigned_km"), fresh_dir(spark, "nearer-stations"))
    moved = (nearer.groupBy("area", "lat", "lon", "n").agg(F.min(F.struct("km", "nearer_prec")).alias("to"))
             .groupBy("area", "to.nearer_prec").agg(F.sum("n").alias("n")))
    counts = ["assigned_count", "nearer_count", "gained_count", "lost_count"]
    part = lambda rows, prec, name: rows.select(F.col(prec).alias("prec"), *[
        (F.col("n") if c == name else F.lit(0).cast("bigint")).alias(c) for c in counts])
    parts = (part(assigned, "area", "assigned_count").unionByName(part(nearer, "nearer_prec", "nearer_count"))
             .unionByName(part(moved, "nearer_prec", "gained_count")).unionByName(part(moved, "area", "lost_count")))
    totals = parts.groupBy("prec").agg(*[F.sum(c).alias(c) for c in counts])
    return (stations.select("prec", "division").join(totals, "prec", "left").na.fill(0, counts)
            .withColumn("balanced_count", F.expr("assigned_count + gained_count - lost_count")))


def exact_percentiles(df: DataFrame, key: str, value: str, quantiles, bins: int = 1024,
                      band_rows: int = 100_000, max_rounds: int = 32) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ceil(q n).

    No group is ever sorted or gathered whole, so a group holding a large
    share of the rows does not land in one task.  For every (group,
    quantile) the search keeps a value band known to hold the target rank.
    Each round counts the band's rows per histogram bin (a map-side-combined
    aggregate) and keeps the bin holding the rank.  Once every band holds at
    most ``band_rows`` rows, only those rows are sorted.  The two input
    columns are materialised once, so the passes do not recompute them.
    Null values are ignored.
    """
    rows = checkpoint(df.select(F.col(key).alias("__k"), F.col(value).cast("double").alias("__v"))
                      .where(F.col("__v").isNotNull()))
    sizes = rows.groupBy("__k").agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    qs = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(float(q)).alias("p")) for name, q in quantiles])
    state = (sizes.select("*", F.explode(qs).alias("__qp"))
             .select("__k", F.col("__qp.q").alias("__q"), "__n", "__lo", "__hi",
                     F.ceil(F.col("__n") * F.col("__qp.p")).cast("bigint").alias("__r"),
                     F.col("__n").alias("__band")))
    state = checkpoint(state)
    for _ in range(max_rounds):
        wide = state.where((F.col("__band") > band_rows) & (F.col("__hi") > F.col("__lo")))
        if wide.isEmpty():
            break
        narrow = state.join(wide.select("__k", "__q"), ["__k", "__q"], "left_anti")
        width = (F.col("__hi") - F.col("__lo")) / bins
        in_band = rows.join(wide, "__k").where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
        binned = in_band.withColumn("__b", F.least(F.floor((F.col("__v") - F.col("__lo")) / width), F.lit(bins - 1)))
        hist = binned.groupBy("__k", "__q", "__b").agg(
            F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__blo"), F.max("__v").alias("__bhi"))
        w = Window.partitionBy("__k", "__q").orderBy("__b")
        hist = hist.withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        picked = (hist.join(wide.select("__k", "__q", "__n", "__r"), ["__k", "__q"])
                  .where((F.col("__cum") >= F.col("__r")) & (F.col("__cum") - F.col("__c") < F.col("__r")))
                  .select("__k", "__q", "__n", F.col("__blo").alias("__lo"), F.col("__bhi").alias("__hi"),
                          (F.col("__r") - (F.col("__cum") - F.col("__c"))).alias("__r"), F.col("__c").alias("__band")))
        state = checkpoint(narrow.unionByName(picked))
    else:
        raise RuntimeError("percentile search did not converge")
    # A band holding one value is the answer; the other bands are small, so sort only their rows.
    single = state.where(F.col("__hi") == F.col("__lo")).select("__k", "__q", F.col("__lo").alias("__v"))
    small = state.where(F.col("__hi") > F.col("__lo"))
    band = rows.join(small, "__k").where((F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi")))
    ranked = band.withColumn("__pos", F.row_number().over(Window.partitionBy("__k", "__q").orderBy("__v")))
    chosen = ranked.where(F.col("__pos") == F.col("__r")).select("__k", "__q", "__v").unionByName(single)
    wide_out = chosen.groupBy("__k").pivot("__q", [name for name, _ in quantiles]).agg(F.first("__v"))
    return (sizes.join(wide_out, "__k", "left")
            .select(F.col("__k").alias(key), F.col("__n").alias("incident_count"), *[name for name, _ in quantiles]))


def division_distance_percentiles(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    return exact_percentiles(assigned_distances(incidents, stations), "division", "distance",
                             [("p50_km", 0.5), ("p90_km", 0.9)])


def monthly_firearm_distance_trend(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    return (assigned_distances(incidents, stations).groupBy("year", "month")
            .agg(F.avg("distance").alias("average_distance"), F.count(F.lit(1)).alias("incident_count")))


def police_distance_by_income(incidents: DataFrame, stations: DataFrame, geocodes: DataFrame, incomes: DataFrame,
                              groups: int = 5) -> DataFrame:
    """Mean distance to the police by income: ZIP codes in equal groups, from poorest to richest.

    Counts incidents with valid coordinates, an assigned station and a place
    that the geocodes give exactly one ZIP code with a known income.  Equal
    incomes are ordered by ZIP code.  ``assigned_km`` and ``nearest_km`` are null
    for a group without incidents.
    """
    spark = incidents.sparkSession
    known = clean_incomes(incomes).where("income is not null").select("zip_code", "income")
    placed = with_position(known, ["income", "zip_code"])
    total = placed.count()
    zips = placed.select("zip_code", "income", (F.floor(groups * (F.col("position") - 1) / F.lit(max(total, 1))) + 1)
                         .cast("int").alias("quintile"))
    zips = write_and_read(spark, zips, fresh_dir(spark, "income-groups"))
    places = (incidents.where(valid_coordinates()).groupBy("lat", "lon", "area").agg(F.count(F.lit(1)).alias("n"))
              .join(zip_by_location(geocodes), ["lat", "lon"]).join(zips, "zip_code")
              .select("lat", "lon", "area", "n", "quintile"))
    places = write_and_read(spark, places, fresh_dir(spark, "places-by-income"))
    both = (places.join(assigned_station_distances(places, stations), ["lat", "lon", "area"])
            .join(nearest_facility(places, stations), ["lat", "lon"]))
    mean = lambda km: F.sum(F.col("n") * F.col(km)) / F.sum("n")
    distances = both.groupBy("quintile").agg(F.sum("n").alias("incident_count"), mean("assigned_km").alias("assigned_km"),
                                             mean("nearest_km").alias("nearest_km"))
    return (zips.groupBy("quintile").agg(F.count(F.lit(1)).alias("zip_count"), F.min("income").alias("min_income"),
                                         F.max("income").alias("max_income"))
            .join(distances, "quintile", "left")
            .select("quintile", "zip_count", "min_income", "max_income",
                    F.coalesce("incident_count", F.lit(0)).alias("incident_count"), "assigned_km", "nearest_km"))
