"""Gaps filled from what is near: coordinates from the address, ZIP codes from the closest known place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.labels import valid_coordinates
from blotter.operators.nearest import nearest_facility
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir


def address(location: str = "location") -> Column:
    """A street address in capitals, trimmed, with single spaces."""
    return F.upper(F.trim(F.regexp_replace(location, r"\s+", " ")))


def usual_coordinates(incidents: DataFrame) -> DataFrame:
    """For each address the pair of coordinates that most of its incidents carry.

    Columns: address, usual_lat, usual_lon, support (rows with the pair) and
    other_pairs (further pairs seen there).  Of equally frequent pairs the one
    with the lower latitude, then longitude, counts.  Rows are counted per
    address and pair first, so a busy address is a few rows when its pairs
    are compared.
    """
    pairs = (incidents.where(valid_coordinates()).select(address().alias("address"), "lat", "lon").where("address <> ''")
             .groupBy("address", "lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    best = pairs.groupBy("address").agg(F.min(F.struct((-F.col("n")).alias("fewest"), "lat", "lon")).alias("best"),
                                        (F.count(F.lit(1)) - 1).alias("other_pairs"))
    return best.select("address", F.col("best.lat").alias("usual_lat"), F.col("best.lon").alias("usual_lon"),
                       (-F.col("best.fewest")).alias("support"), "other_pairs")


def repaired_coordinates(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All incidents with coordinates filled in where an address tells them, and a report on the rows in question.

    The report has a row for each incident without valid coordinates: dr_no,
    address, lat and lon (null if nothing is known), support and other_pairs.
    Other incidents stay as they are, and so do those that cannot be repaired.
    """
    spark = incidents.sparkSession
    broken = incidents.where(~valid_coordinates()).withColumn("address", address())
    broken = write_and_read(spark, broken.join(usual_coordinates(incidents), "address", "left"),
                            fresh_dir(spark, "repaired-rows"))
    found = F.col("usual_lat").isNotNull()
    filled = broken.withColumns({c: F.when(found, F.col(f"usual_{c}")).otherwise(F.col(c)) for c in ("lat", "lon")})
    report = broken.select("dr_no", "address", F.col("usual_lat").alias("lat"), F.col("usual_lon").alias("lon"),
                           *[F.coalesce(c, F.lit(0)).alias(c) for c in ("support", "other_pairs")])
    return incidents.where(valid_coordinates()).unionByName(filled.select(*incidents.columns)), report


def known_zips(geocodes: DataFrame) -> DataFrame:
    """The ZIP code (lat, lon, zip_code) that most readable rows of a geocoded place carry, of equals the lower.

    Readable are five digits, also with a hyphen and four more.
    """
    readable = F.col("zipcode").rlike(r"\A[0-9]{5}(-[0-9]{4})?\z")
    votes = (geocodes.where(_on_earth() & readable)
             .groupBy("lat", "lon", F.substring("zipcode", 1, 5).cast("int").alias("zip_code")).agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("fewest"), "zip_code"))
    return votes.groupBy("lat", "lon").agg(best.alias("best")).select("lat", "lon", "best.zip_code")


def _on_earth() -> Column:
    return valid_coordinates() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def completed_zips(incidents: DataFrame, geocodes: DataFrame, tie_km: float = 0.001) -> DataFrame:
    """Every incident location with a ZIP code: its own, or else that of the nearest place that has one.

    Places less than ``tie_km`` further than the nearest count as equally
    near; the lower latitude, then longitude wins.  ``distance_km`` is 0 for a
    location with its own code.  Without any known place both are null.
    """
    spark = incidents.sparkSession
    known = write_and_read(spark, known_zips(geocodes), fresh_dir(spark, "known-zips"))
    places = incidents.where(_on_earth()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("incident_count"))
    places = write_and_read(spark, places.join(known, ["lat", "lon"], "left"), fresh_dir(spark, "places-with-zips"))
    points = known.select("lat", "lon", F.struct("lat", "lon", "zip_code").alias("point"))
    nearest = nearest_facility(places.where("zip_code is null"), points, km_out="km", key_out="point", key="point",
                               f_lat="lat", f_lon="lon", tie_km=tie_km)
    own = F.when(F.col("zip_code").isNotNull(), 0.0)
    return places.join(nearest, ["lat", "lon"], "left").select(
        "lat", "lon", "incident_count", F.coalesce("zip_code", "point.zip_code").alias("zip_code"),
        F.coalesce(own, "km").alias("distance_km"))
