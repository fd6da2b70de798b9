"""Spatial jobs: grid hotspots, greedy new-station siting, k-means clusters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesic import with_geodesic_km
from blotter.functions.labels import valid_coordinates
from blotter.operators.components import connected_components
from blotter.operators.nearest import nearest_facility, spherical_km
from blotter.plans.prepared import firearm_rows
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import checkpoint, fresh_dir

# The eight neighbouring grid offsets and the cell itself.
NEIGHBOUR_OFFSETS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def cell_number(degrees: str) -> Column:
    """Number of the 0.01-degree row or column that holds a coordinate of four decimals."""
    return F.floor(F.round(F.col(degrees) * 10000) / 100).cast("bigint")


def grid_cells(incidents: DataFrame) -> DataFrame:
    """Incident counts per 0.01-degree cell of valid coordinates."""
    rows = incidents.where(valid_coordinates())
    return (rows.groupBy(cell_number("lat").alias("cell_y"), cell_number("lon").alias("cell_x"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def hotspot_grid_clusters(incidents: DataFrame, factor: float = 5) -> DataFrame:
    """Dense cells (count at least ``factor`` times the mean non-empty cell) and their clusters.

    Touching dense cells (edge or corner) form one cluster, named by its
    smallest cell.
    """
    cells = grid_cells(incidents)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("incident_count").alias("total")).first()
    if not stats["n"]:
        return cells.select("cell_y", "cell_x", "incident_count",
                            *[F.lit(None).cast("bigint").alias(c) for c in ("cluster_y", "cluster_x", "cluster_size")])
    # count >= factor * total / n, compared without rounding
    dense = checkpoint(cells.where(F.col("incident_count") * F.lit(stats["n"]) >= F.lit(factor) * F.lit(stats["total"])))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in NEIGHBOUR_OFFSETS])
    around = dense.select("cell_y", "cell_x", F.explode(offsets).alias("o"))
    around = around.select(F.struct("cell_y", "cell_x").alias("src"),
                           (F.col("cell_y") + F.col("o.dy")).alias("ny"), (F.col("cell_x") + F.col("o.dx")).alias("nx"))
    edges = around.join(dense.select(F.col("cell_y").alias("ny"), F.col("cell_x").alias("nx")), ["ny", "nx"]) \
        .select("src", F.struct(F.col("ny").alias("cell_y"), F.col("nx").alias("cell_x")).alias("dst"))
    alone = dense.select(F.struct("cell_y", "cell_x").alias("node"))
    joined = connected_components(edges, "src", "dst")
    labels = checkpoint(alone.join(joined, "node", "left").select("node", F.coalesce("label", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = dense.join(labels.select(F.col("node.cell_y").alias("cell_y"), F.col("node.cell_x").alias("cell_x"), "label"),
                     ["cell_y", "cell_x"]).join(sizes, "label")
    return out.select("cell_y", "cell_x", "incident_count", F.col("label.cell_y").alias("cluster_y"),
                      F.col("label.cell_x").alias("cluster_x"), "cluster_size")


# Lower bounds on km per degree, used to widen a search box safely.
KM_PER_DEGREE_LAT = 110.0
KM_PER_DEGREE_LON_AT_EQUATOR = 111.0
# A search radius spans at most this many cells.
CELLS_PER_RADIUS = 4
# Side of the squares of candidates that are judged together, in degrees, and a bound on their centre's distance to a corner.
SQUARE_DEG = 0.005
SQUARE_REACH_KM = SQUARE_DEG * 112 * 0.5**0.5
# Distances on the sphere and on the ellipsoid differ by less than this factor.
SPHERE_FACTOR = 1.006


def _levels(cell_deg: float) -> int:
    """How often cells must double in size until CELLS_PER_RADIUS of them span 180 degrees."""
    return math.ceil(math.log2(max(180 / cell_deg / CELLS_PER_RADIUS, 1)))


def _cells_of(lat, lon, cell_deg):
    """A place's cell at every level, as an array."""
    return F.array(*[F.struct(F.lit(n).alias("level"), F.floor(lat / (cell_deg * 2**n)).alias("cy"),
                              F.floor(lon / (cell_deg * 2**n)).alias("cx")) for n in range(_levels(cell_deg) + 1)])


def _search_cells(lat, lon, radius_km, cell_deg):
    """Array of grid cells covering every point within ``radius_km`` of (lat, lon), each cell once.

    The level grows with the radius, so a far outlier needs no more cells than
    a point in town.  Longitudes go on at the other side of 180 degrees.
    """
    r = radius_km * 1.05
    dlat = F.least(r / KM_PER_DEGREE_LAT, F.lit(180.0))
    phi = F.least(F.abs(lat) + dlat, F.lit(89.9))
    dlon = F.when(F.abs(lat) + dlat > 89.9, 180.0).otherwise(
        F.least(r / (KM_PER_DEGREE_LON_AT_EQUATOR * F.cos(F.radians(phi))), F.lit(180.0)))
    level = F.ceil(F.log2(F.greatest(dlat, dlon, F.lit(cell_deg)) / (cell_deg * CELLS_PER_RADIUS)))
    level = F.least(F.greatest(level, F.lit(0)), F.lit(_levels(cell_deg))).cast("int")
    size = cell_deg * F.pow(F.lit(2.0), level)
    cells = lambda low, high: F.sequence(F.floor(low / size), F.floor(high / size))
    none, west, east = F.array().cast("array<bigint>"), lon - dlon, lon + dlon
    xs = F.array_distinct(F.concat(
        cells(F.greatest(west, F.lit(-180.0)), F.least(east, F.lit(180.0))),
        F.when(west < -180, cells(west + 360, F.lit(180.0))).otherwise(none),
        F.when(east > 180, cells(F.lit(-180.0), east - 360)).otherwise(none)))
    return F.flatten(F.transform(cells(lat - dlat, lat + dlat), lambda y: F.transform(
        xs, lambda x: F.struct(level.alias("level"), y.alias("cy"), x.alias("cx")))))


def _in_reach(demand: DataFrame, sites: DataFrame, reach_km: float, cell_deg: float) -> DataFrame:
    """Demand points paired with the sites (clat, clon) at most ``reach_km`` further away than their nearest station."""
    tasks = 4 * demand.sparkSession.sparkContext.defaultParallelism  # few rows, but much work for each
    cells = _search_cells(F.col("lat"), F.col("lon"), F.col("cur") + reach_km, cell_deg)
    probe = demand.repartition(tasks).select("lat", "lon", "w", "cur", F.inline(cells))
    placed = sites.select("clat", "clon", F.inline(_cells_of(F.col("clat"), F.col("clon"), cell_deg)))
    return probe.join(placed, ["level", "cy", "cx"])


def _saving(km: Column) -> Column:
    """What a site at this distance saves a demand point."""
    return F.sum(F.col("w") * F.greatest(F.col("cur") - km, F.lit(0.0)))


def _saving_bounds(demand: DataFrame, sites: DataFrame, reach_km: float, cell_deg: float) -> DataFrame:
    """Add the ``least`` and ``most`` that any place up to ``reach_km`` from each site can save, from cheap distances."""
    km = spherical_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"))
    found = (_in_reach(demand, sites, reach_km, cell_deg).withColumn("km", km).groupBy("clat", "clon")
             .agg(_saving(F.col("km") * SPHERE_FACTOR + reach_km).alias("least"),
                  _saving(F.greatest(F.col("km") / SPHERE_FACTOR - reach_km, F.lit(0.0))).alias("most")))
    bounds = sites.join(found, ["clat", "clon"], "left").fillna(0.0, ["least", "most"])
    return write_and_read(demand.sparkSession, bounds, fresh_dir(demand.sparkSession, "site-bounds"))


def _best_site(demand: DataFrame, cands: DataFrame, squares: DataFrame, cell_deg: float):
    """The candidate with the largest saving (ties: lower lat, then lon); None without candidates.

    Whole squares of candidates are ruled out first, then single candidates,
    when the most they can save is less than another one saves at least.  Only
    the few that are left are measured exactly.
    """
    judged = _saving_bounds(demand, squares, SQUARE_REACH_KM, cell_deg)
    top = judged.orderBy(F.desc("most"), "sy", "sx").first()
    if top is None:
        return None
    saved = lambda bounds: bounds.agg(F.max("least")).first()[0]
    possible = lambda least: F.col("most") >= least * (1 - 1e-9)  # sums differ in their last digits
    least = saved(_saving_bounds(demand, cands.where((F.col("sy") == top["sy"]) & (F.col("sx") == top["sx"])), 0.0, cell_deg))
    kept = cands.join(judged.where(possible(least)).select("sy", "sx"), ["sy", "sx"])
    kept = _saving_bounds(demand, kept, 0.0, cell_deg)
    kept = kept.where(possible(saved(kept))).select("clat", "clon")
    measured = with_geodesic_km(_in_reach(demand, kept, 0.0, cell_deg), "lat", "lon", "clat", "clon", "d")
    gains = measured.groupBy("clat", "clon").agg(_saving(F.col("d")).alias("gain"))
    return (kept.join(gains, ["clat", "clon"], "left").fillna(0.0, ["gain"])
            .orderBy(F.desc("gain"), "clat", "clon").first())


def new_station_site_search(incidents: DataFrame, stations: DataFrame, geocodes: DataFrame, k: int = 3,
                            cell_deg: float = 0.02) -> DataFrame:
    """Greedily add ``k`` sites from the geocoded locations, each minimising total nearest distance.

    Demand is the firearm incidents, weighted per distinct location.  A
    candidate can only help a demand point that lies closer to it than the
    point's current nearest station, so each demand point is paired only
    with candidates in grid cells within that radius (an equi-join on the
    cell, never a cross product).  Larger radii use coarser cells.  Bounds
    rule out most candidates before distances are measured; the result is
    exact, not capped.  The candidate with the largest total saving (ties:
    lower lat, then lon) is added, demand distances are updated and
    checkpointed, and the search repeats.
    """
    spark = incidents.sparkSession
    demand = firearm_rows(incidents).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
    best = nearest_facility(demand, stations, km_out="cur", key_out="__k").drop("__k")
    demand = checkpoint(demand.join(best, ["lat", "lon"]))
    total_w = demand.agg(F.sum("w")).first()[0] or 0
    cands = (geocodes.select(F.col("lat").alias("clat"), F.col("lon").alias("clon"))
             .where("clat is not null and clon is not null").distinct()
             .withColumns({"sy": F.floor(F.col("clat") / SQUARE_DEG), "sx": F.floor(F.col("clon") / SQUARE_DEG)}))
    cands = write_and_read(spark, cands, fresh_dir(spark, "site-candidates"))
    squares = cands.select("sy", "sx").distinct().withColumns(
        {"clat": (F.col("sy") + 0.5) * SQUARE_DEG, "clon": (F.col("sx") + 0.5) * SQUARE_DEG})
    steps = []
    for step in range(1, k + 1):
        pick = _best_site(demand, cands, squares, cell_deg)
        if pick is None:
            break
        lat0, lon0 = float(pick["clat"]), float(pick["clon"])
        demand = with_geodesic_km(demand.withColumns({"__slat": F.lit(lat0), "__slon": F.lit(lon0)}),
                                  "lat", "lon", "__slat", "__slon", "__d")
        demand = checkpoint(demand.select("lat", "lon", "w", F.least("cur", "__d").alias("cur")))
        cost = demand.agg(F.sum(F.col("w") * F.col("cur"))).first()[0] or 0.0
        steps.append((step, lat0, lon0, cost / total_w if total_w else None))
    return spark.createDataFrame(steps, "step int, lat double, lon double, mean_nearest_km double")


def incident_hotspot_kmeans(incidents: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster valid incident locations into ``k`` groups with k-means.

    Returns one row per cluster: cluster, center_lat, center_lon,
    incident_count (rows assigned to it).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(
        incidents.where(valid_coordinates()).select("lat", "lon"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(points)
    counts = model.transform(points).groupBy("cluster").agg(F.count(F.lit(1)).alias("incident_count"))
    centers = incidents.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double")
    return centers.join(counts, "cluster", "left").select(
        "cluster", "center_lat", "center_lon", F.coalesce("incident_count", F.lit(0)).alias("incident_count"))
