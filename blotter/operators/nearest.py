"""Distance from points to the nearest facility, for facility tables of any size.

Distance depends only on where an incident lies, and the number of distinct
places is bounded by geography rather than by the number of incidents.  So
the nearest facility is solved once per place, and incident rows pick up
their place's answer by an equi-join on the coordinates.

Places share small grid cells.  A cheap spherical distance finds, for each
cell, the few facilities that can be nearest to any place in it; only those
are measured exactly.  Every step is an equi-join on cell numbers or an
aggregate, so no place is paired with the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import with_geodesic_km
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: Side of the smallest cells, in degrees.
CELL_DEG = 0.01
#: Cells double in size from level to level; the largest spans more than all longitudes.
LEVELS = 16
EARTH_KM = 6371.0
KM_PER_DEGREE = 111.0
#: No place in a smallest cell is further from its centre.
CELL_REACH_KM = CELL_DEG * 112 * 0.5**0.5
#: The sphere's distances differ from the ellipsoid's by less than 0.6%, which counts up to three times.
SPHERE_MARGIN = 1.02


def spherical_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(degrees: Column, level: Column) -> Column:
    return F.floor(degrees / (CELL_DEG * F.pow(F.lit(2.0), level)))


def _with_block(cells: DataFrame) -> DataFrame:
    """Each row nine times, with the cells (ly, lx) of its ``level`` in and around which its centre lies."""
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    return (cells.withColumns({"ly": _cell(F.col("clat"), F.col("level")), "lx": _cell(F.col("clon"), F.col("level"))})
            .select("*", F.inline(steps))
            .withColumns({"ly": F.col("ly") + F.col("dy"), "lx": F.col("lx") + F.col("dx")}).drop("dy", "dx"))


def _level_spanning(km: Column) -> Column:
    """The finest level whose cells are at least as wide and high as ``km`` around a cell's centre."""
    high = km / KM_PER_DEGREE
    top = F.abs("clat") + high
    wide = F.when(top < 89.9, high / F.cos(F.radians(top))).otherwise(180.0)
    level = F.ceil(F.log2(F.greatest(high, F.least(wide, F.lit(180.0))) / CELL_DEG))
    return F.least(F.greatest(level, F.lit(0)), F.lit(LEVELS - 1)).cast("int")


def _with_centre(cells: DataFrame) -> DataFrame:
    return cells.withColumns({"clat": (F.col("cy") + 0.5) * CELL_DEG, "clon": (F.col("cx") + 0.5) * CELL_DEG})


def _placed(sites: DataFrame) -> DataFrame:
    """The sites in their cells of every level, also one turn further east and west, to join across longitude 180."""
    turned = sites.withColumn("turned", F.explode(F.array(*[F.col("slon") + turn for turn in (-360, 0, 360)])))
    return (turned.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
            .withColumns({"ly": _cell(F.col("slat"), F.col("level")), "lx": _cell(F.col("turned"), F.col("level"))}))


def _sites_within(cells: DataFrame, placed: DataFrame) -> DataFrame:
    """For each cell (cy, cx), the sites at most ``limit`` km from its centre (clat, clon)."""
    km = spherical_km(F.col("clat"), F.col("clon"), F.col("slat"), F.col("slon"))
    search = _with_block(cells.withColumn("level", _level_spanning(F.col("limit"))))
    return search.join(placed, ["level", "ly", "lx"]).where(km <= F.col("limit")).select(
        "cy", "cx", "site_key", "slat", "slon")


def _candidates(cells: DataFrame, sites: DataFrame, slack_km: float) -> DataFrame:
    """For each cell (cy, cx), the sites that can be nearest to a place in it, or up to ``slack_km`` further."""
    cells, placed = _with_centre(cells), _placed(sites)
    km = spherical_km(F.col("clat"), F.col("clon"), F.col("slat"), F.col("slon"))
    # One site of each large and small cell around shows how far the nearest site can be at most.
    some = placed.groupBy("level", "ly", "lx").agg(F.min(F.struct("slat", "slon")).alias("s")).select(
        "level", "ly", "lx", "s.*")
    around = _with_block(cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))))
    limit = (around.join(some, ["level", "ly", "lx"]).groupBy("cy", "cx", "clat", "clon")
             .agg(((F.min(km) + 2 * CELL_REACH_KM + slack_km) * SPHERE_MARGIN).alias("limit")))
    return _sites_within(limit, placed)


def _in_cells(places: DataFrame, lat: str, lon: str) -> DataFrame:
    return places.withColumns({"cy": F.floor(F.col(lat) / CELL_DEG), "cx": F.floor(F.col(lon) / CELL_DEG)})


def _sites(facilities: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    return facilities.select(F.col(key).alias("site_key"), F.col(lat).cast("double").alias("slat"),
                             F.col(lon).cast("double").alias("slon")).where("slat is not null and slon is not null")


def nearest_facility(points: DataFrame, facilities: DataFrame, lat: str = "lat", lon: str = "lon",
                     km_out: str = "nearest_km", key_out: str = "nearest_prec",
                     key: str = "prec", f_lat: str = "y", f_lon: str = "x", tie_km: float = 0.0) -> DataFrame:
    """Distinct non-null places of ``points`` with their nearest facility; ties go to the smaller key.

    Facilities less than ``tie_km`` further than the nearest tie with it.
    Facilities without coordinates are left out.  The places are stored
    first, so that ``points`` is read once.
    """
    spark = points.sparkSession
    places = points.select(lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()
    places = _in_cells(write_and_read(spark, places, fresh_dir(spark, "places")), lat, lon)
    sites = _sites(facilities, key, f_lat, f_lon)
    pairs = places.join(_candidates(places.select("cy", "cx").distinct(), sites, tie_km), ["cy", "cx"])
    measured = with_geodesic_km(pairs, lat, lon, "slat", "slon", "km")
    first = F.min(F.struct("km", "site_key"))
    if tie_km:
        least = F.min("km").over(Window.partitionBy(lat, lon))
        measured = measured.withColumn("least", least).where(F.col("km") < F.col("least") + tie_km)
        first = F.min(F.struct("site_key", "km"))
    best = measured.groupBy(lat, lon).agg(first.alias("best"))
    return best.select(lat, lon, F.col("best.km").alias(km_out), F.col("best.site_key").alias(key_out))


def facilities_nearer_than(places: DataFrame, facilities: DataFrame, limit_km: str, lat: str = "lat", lon: str = "lon",
                           km_out: str = "km", key_out: str = "nearer_prec",
                           key: str = "prec", f_lat: str = "y", f_lon: str = "x") -> DataFrame:
    """Each row of ``places`` once for every facility strictly nearer than its own ``limit_km``.

    Rows without such a facility, a coordinate or a limit are left out.
    ``places`` is read twice, so it should be a stored table.
    """
    placed = _in_cells(places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon)
    widest = placed.groupBy("cy", "cx").agg(((F.max(limit_km) + CELL_REACH_KM) * SPHERE_MARGIN).alias("limit"))
    near = _sites_within(_with_centre(widest.where("limit is not null")), _placed(_sites(facilities, key, f_lat, f_lon)))
    near = near.distinct()  # a wide search meets a site and its turned copies
    measured = with_geodesic_km(placed.join(near, ["cy", "cx"]), lat, lon, "slat", "slon", km_out)
    return (measured.where(F.col(km_out) < F.col(limit_km)).withColumnRenamed("site_key", key_out)
            .drop("cy", "cx", "slat", "slon"))


def with_nearest(df: DataFrame, facilities: DataFrame, lat: str = "lat", lon: str = "lon",
                 km_out: str = "nearest_km", key_out: str = "nearest_prec") -> DataFrame:
    """Add the nearest facility's distance and key to every row; rows with a null coordinate get nulls."""
    return df.join(nearest_facility(df, facilities, lat, lon, km_out, key_out), [lat, lon], "left")


def with_identifier_minimum(rows: DataFrame, stations: DataFrame, id_col: str = "dr_no",
                            km_out: str = "min_distance") -> DataFrame:
    """Add the distance (km) to the nearest station, the smallest one among all rows of an identifier.

    Only identifiers seen at places with different distances are looked up;
    every other row keeps its own.  The rows are stored first, so that their
    source is read once.  So are both lookups: Spark then broadcasts them if
    their files are small, and otherwise joins plain tables, where adaptive
    execution can split the rows of a hot identifier or place.
    """
    spark = rows.sparkSession
    rows = write_and_read(spark, rows, fresh_dir(spark, "rows-to-place"))
    best = nearest_facility(rows, stations, km_out="__km", key_out="__key").drop("__key")
    rows = rows.join(write_and_read(spark, best, fresh_dir(spark, "nearest-by-location")), ["lat", "lon"])
    several = (rows.groupBy(id_col).agg(F.min("__km").alias(km_out), F.max("__km").alias("__most"))
               .where(F.col(km_out) < F.col("__most")).drop("__most"))
    several = write_and_read(spark, several, fresh_dir(spark, "nearest-by-identifier"))
    return rows.join(several, id_col, "left").withColumn(km_out, F.coalesce(km_out, "__km")).drop("__km")
