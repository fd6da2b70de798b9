"""Redrawing station areas so that no station carries far more incidents than the others.

Each map cell goes to the station that is nearest once a price is added to
the distance.  Prices start at zero.  As long as a station has more than it
may carry, its price rises to the point where enough cells find another
station cheaper.  Prices only rise, and a station that has a price stays as
full as it may be; so at the end no other division of the cells under the
same limit, shared cells included, has a much smaller total distance.

Stations next to each other would only pass cells to and fro.  They share a
price and what they may carry, and divide their cells at the end.

A round is one aggregation over the cells.  Only prices and the few stations
whose price rises pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import with_geodesic_km
from blotter.functions.labels import valid_coordinates
from blotter.operators.nearest import KM_PER_DEGREE
from blotter.plans.spatial import cell_number
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: Every cell is measured against every station, which suits the stations of a region.
MOST_STATIONS = 1000
#: Stations that are no further apart share a price.
NEXT_DOOR_KM = 0.1
#: Steps of the margins in which cells leave a station, for each doubling of the margin.
STEPS_PER_DOUBLING = 64
#: A price rises by this much at least.
SMALLEST_KM = 1e-3


def _cells(incidents: DataFrame, sites: list) -> DataFrame:
    """Each non-empty cell with its incidents and, for every station by position, the distance summed over them."""
    places = incidents.where(valid_coordinates()).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    stations = F.array(*[F.struct(F.lit(k).alias("at"), F.lit(s["y"]).alias("sy"), F.lit(s["x"]).alias("sx"))
                         for k, s in enumerate(sites)])
    pairs = with_geodesic_km(places.select("*", F.inline(stations)), "lat", "lon", "sy", "sx", "km")
    return (pairs.groupBy(cell_number("lat").alias("cell_y"), cell_number("lon").alias("cell_x"), "at")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("km")).alias("km"))
            .groupBy("cell_y", "cell_x").agg(F.max("n").alias("incident_count"),
                                             F.collect_list(F.struct("at", "km")).alias("options")))


def _shared_prices(sites: list) -> list[int]:
    """For each station the position of the price that it shares with those next door."""
    firsts: list[int] = []
    shared = []
    for site in sites:
        east = KM_PER_DEGREE * math.cos(math.radians(site["y"]))
        near = [k for k, f in enumerate(firsts) if math.hypot(
            (sites[f]["y"] - site["y"]) * KM_PER_DEGREE, (sites[f]["x"] - site["x"]) * east) <= NEXT_DOOR_KM]
        if not near:
            firsts.append(len(shared))
        shared.append(near[0] if near else len(firsts) - 1)
    return shared


def _choices(cells: DataFrame, shared: list[int], prices: list[float]) -> DataFrame:
    """Cells with the price ``at`` of their cheapest station, and how much dearer the next price's is (``margin``)."""
    price, at = F.array(*map(F.lit, prices)), F.array(*map(F.lit, shared))
    km = lambda o: F.coalesce(o["km"], F.lit(0.0)) / F.col("incident_count")
    offer = lambda o: F.struct((km(o) + F.get(price, F.get(at, o["at"]))).alias("cost"), F.get(at, o["at"]).alias("at"))
    offers = cells.withColumn("offers", F.transform("options", offer)).withColumn("best", F.array_min("offers"))
    others = F.array_min(F.filter("offers", lambda o: o["at"] != F.col("best.at")))
    return offers.select("cell_y", "cell_x", "incident_count", "options", F.col("best.at").alias("at"),
                         (others["cost"] - F.col("best.cost")).alias("margin"))


def _rises(choices: DataFrame, limits: list[float]) -> list:
    """Prices whose stations carry over their limit without the largest cell, and the least margin a cell must keep.

    Cells with the largest margins stay up to the limit.  Margins are grouped
    in steps, so the ordered part is short however many cells a station has.
    """
    step = F.floor(F.log2(F.greatest("margin", F.lit(1e-9))) * STEPS_PER_DOUBLING)
    steps = choices.groupBy("at", step.alias("step")).agg(
        F.sum("incident_count").alias("load"), F.max("incident_count").alias("largest"), F.min("margin").alias("margin"))
    dearest_first = Window.partitionBy("at").orderBy(F.desc_nulls_first("step"))
    limit = F.get(F.array(*map(F.lit, limits)), F.col("at"))
    upto = steps.withColumn("over", F.sum("load").over(dearest_first) > limit)
    return (upto.groupBy("at").agg((F.sum("load") - F.max("largest")).alias("load"),
                                   F.max(F.when(F.col("over"), F.col("margin"))).alias("rise"))
            .where((F.col("load") > limit) & F.col("rise").isNotNull()).collect())


def balanced_station_areas(incidents: DataFrame, stations: DataFrame, most_load: float = 1.2) -> DataFrame:
    """Give each 0.01-degree cell to one station: cell_y, cell_x, incident_count, prec, total_km.

    A station carries at most ``most_load`` times the mean load and one cell.
    The total distance stays close to the least possible under that limit.
    Every row with valid coordinates counts.  Without stations or such rows
    the result is empty.
    """
    spark = incidents.sparkSession
    sites = stations.select("prec", "y", "x").orderBy("prec", "y", "x").take(MOST_STATIONS + 1)
    if len(sites) > MOST_STATIONS:
        raise ValueError(f"areas can be drawn for at most {MOST_STATIONS} stations")
    if not sites:
        return incidents.limit(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cell_y", "bigint"), ("cell_x", "bigint"), ("incident_count", "bigint"), ("prec", "int"), ("total_km", "double"))])
    cells = write_and_read(spark, _cells(incidents, sites), fresh_dir(spark, "area-cells"))
    limit = most_load * (cells.agg(F.sum("incident_count")).first()[0] or 0) / len(sites)
    shared = _shared_prices(sites)
    members = [[k for k, at in enumerate(shared) if at == price] for price in range(max(shared) + 1)]
    prices = [0.0] * len(members)
    while rises := _rises(_choices(cells, shared, prices), [limit * len(m) for m in members]):
        for row in rises:
            # Just under the margin, so that the cell at the limit stays.
            prices[row["at"]] += max(row["rise"] * (1 - 1e-9), SMALLEST_KM)
    chosen = _choices(cells, shared, prices).withColumn("members", F.get(F.array(
        *[F.array(*map(F.lit, m)) for m in members]), F.col("at")))
    # Stations next door take one cell after the other until they are full, the largest cells last.
    in_turn = Window.partitionBy("at").orderBy("incident_count", "cell_y", "cell_x")
    before = F.sum("incident_count").over(in_turn) - F.col("incident_count")
    together = (chosen.where(F.size("members") > 1)
                .withColumn("turn", F.least(F.floor(before / limit), F.size("members") - 1).cast("int")))
    alone = chosen.where(F.size("members") == 1).withColumn("turn", F.lit(0))
    precs = F.array(*[F.lit(s["prec"]) for s in sites])
    return (alone.unionByName(together).withColumn("station", F.get("members", F.col("turn")))
            .select("cell_y", "cell_x", "incident_count", F.get(precs, F.col("station")).alias("prec"),
                    F.filter("options", lambda o: o["at"] == F.col("station"))[0]["km"].alias("total_km")))
