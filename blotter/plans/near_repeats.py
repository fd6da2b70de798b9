"""Whether incidents draw others: pairs that are near in place and time, against what chance gives."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.labels import valid_coordinates
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: Largest distance of each band after the first (the same place), in ten-thousandths of a degree.
STEPS = (20, 40)
#: Largest number of days of each time band.
DAYS = (7, 14)
#: Side of a tile of places, in the same unit as the bands, and days of a period, that are counted together.
TILE, PERIOD = 1280, 1400
#: Pairs compared at once, about.
AT_ONCE = 1 << 19


def _within(n: str) -> Column:
    """Pairs among ``n`` events."""
    return (F.col(n) * (F.col(n) - 1) / 2).cast("bigint")


def _tiled(events: DataFrame, axes: dict[str, tuple[int, int]]) -> GroupedData:
    """Events grouped by offence and tile, each also in every tile within reach; ``own`` marks the tile that it lies in.

    ``axes`` gives the size of tiles and the reach along each column.
    """
    tile = lambda value, size: F.floor(value / size)
    for axis, (size, reach) in axes.items():
        events = events.select("*", F.explode(F.sequence(
            tile(F.col(axis) - reach, size), tile(F.col(axis) + reach, size))).alias(f"{axis}_tile"))
    own = functools.reduce(Column.__and__, [F.col(f"{axis}_tile") == tile(F.col(axis), size) for axis, (size, _) in axes.items()])
    tiles = ["crm_cd", *[f"{axis}_tile" for axis in axes]]
    # A tile takes some time however few rows it has, so small tables are spread over all tasks too.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.withColumn("own", own).repartition(tasks, *tiles).groupBy(*tiles)


def _pairs_of_places(key: tuple, rows: pa.Table) -> pa.Table:
    """Pairs by distance band, each counted from both sides, from sums over all places below and left of each place."""
    y, x, n, own = (rows[c].to_numpy() for c in ("y", "x", "n", "own"))
    reach = STEPS[-1]
    y, x = y - y.min() + reach + 1, x - x.min() + reach + 1
    sums = np.zeros((y.max() + reach + 1, x.max() + reach + 1), np.int64)
    sums[y, x] = n
    sums = sums.cumsum(0).cumsum(1)
    y, x, n = y[own], x[own], n[own]
    near = [int(n @ (sums[y + r, x + r] - sums[y - r - 1, x + r] - sums[y + r, x - r - 1] + sums[y - r - 1, x - r - 1]))
            for r in (0, *STEPS)]
    return pa.table({"crm_cd": pa.array([key[0].as_py()] * 3, pa.int32()), "distance_band": pa.array([0, 1, 2], pa.int32()),
                     "pairs": [near[0] - int(n.sum()), near[1] - near[0], near[2] - near[1]]})


def _pairs_of_events(key: tuple, rows: pa.Table) -> pa.Table:
    """Pairs by distance and time band, each counted from both sides.

    Events are sorted by strips of latitude and time as large as the outermost
    bands, then by longitude, so that those near an event are a few runs of rows.
    """
    y, x, day, n, own = (rows[c].to_numpy() for c in ("y", "x", "day", "n", "own"))
    reach = STEPS[-1]
    row, time = y // reach, day // DAYS[-1]
    row, time, x = row - row.min() + 1, time - time.min() + 1, x - x.min() + reach
    times, width = int(time.max()) + 2, int(x.max()) + reach + 1
    places = (row * times + time) * width + x
    order = np.argsort(places)
    places, own, n = places[order], np.flatnonzero(own[order]), n[order]
    y, x, day = ((v - v.min())[order].astype(np.int32) for v in (y, x, day))
    found = np.zeros(6)
    for strip, sides in ((0, 1), (1, 2), (times - 1, 2), (times, 2), (times + 1, 2)):  # later strips stand for earlier ones too
        at = places[own] + strip * width
        first = np.searchsorted(places, at - reach)
        many = np.searchsorted(places, at + reach, "right") - first
        cuts = np.searchsorted(np.cumsum(many), np.arange(AT_ONCE, many.sum(), AT_ONCE))
        for part in np.split(np.arange(len(own)), cuts):
            runs = many[part]
            a = np.repeat(own[part], runs)
            b = np.arange(len(a)) + np.repeat(first[part] - np.cumsum(runs) + runs, runs)
            apart, days = np.maximum(np.abs(y[a] - y[b]), np.abs(x[a] - x[b])), np.abs(day[a] - day[b])
            near = np.flatnonzero((apart <= reach) & (days <= DAYS[-1]))
            apart, days = apart[near], days[near]
            band = 2 * ((apart > 0).astype(np.int8) + (apart > STEPS[0])) + (days > DAYS[0])
            found += sides * np.bincount(band, n[a[near]] * n[b[near]], minlength=6)
    found[0] -= n[own].sum()  # no event is a pair with itself
    return pa.table({"crm_cd": pa.array([key[0].as_py()] * 6, pa.int32()), "distance_band": pa.array([0, 0, 1, 1, 2, 2], pa.int32()),
                     "time_band": pa.array([1, 2] * 3, pa.int32()), "pairs": found.astype(np.int64)})


def near_repeat_risk(incidents: DataFrame) -> DataFrame:
    """Per offence, pairs of incidents near each other in place and time, against independent place and time.

    ``distance_band`` is 0 for the same place, 1 and 2 for places up to 20 and
    40 ten-thousandths of a degree away in latitude and longitude;
    ``time_band`` is 1 and 2 for incidents up to 7 and 14 days apart.
    ``risk_ratio`` above 1 means that incidents follow each other there more
    often than chance explains; it is null where chance gives none.  Repeated
    rows count once.  Offences with fewer than two incidents are left out.
    """
    spark = incidents.sparkSession
    grid = lambda c: F.round(F.col(c) * 10000).cast("bigint")
    day = F.datediff(parse_date("date_occ"), F.lit("1970-01-01").cast("date"))
    events = (incidents.where(valid_coordinates()).select("dr_no", "crm_cd", day.alias("day"), "lat", "lon")
              .where("day is not null").distinct()
              .groupBy("crm_cd", "day", grid("lat").alias("y"), grid("lon").alias("x")).agg(F.count(F.lit(1)).alias("n")))
    events = write_and_read(spark, events, fresh_dir(spark, "counted-events"))

    half = (F.sum("pairs") / 2).cast("bigint")
    side = (TILE, STEPS[-1])
    places = events.groupBy("crm_cd", "y", "x").agg(F.sum("n").alias("n"))
    at_distance = (_tiled(places, {"y": side, "x": side})
                   .applyInArrow(_pairs_of_places, "crm_cd int, distance_band int, pairs bigint")
                   .groupBy("crm_cd", "distance_band").agg(half.alias("at_distance")))
    near = (_tiled(events, {"y": side, "x": side, "day": (PERIOD, DAYS[-1])})
            .applyInArrow(_pairs_of_events, "crm_cd int, distance_band int, time_band int, pairs bigint")
            .groupBy("crm_cd", "distance_band", "time_band").agg(half.alias("pairs")))
    daily = events.groupBy("crm_cd", "day").agg(F.sum("n").alias("n"))
    before = lambda first, last: F.coalesce(F.sum("n").over(
        Window.partitionBy("crm_cd").orderBy("day").rangeBetween(-last, -first)), F.lit(0)) * F.col("n")
    at_time = (daily.select("crm_cd", (before(1, DAYS[0]) + _within("n")).alias("soon"), before(DAYS[0] + 1, DAYS[1]).alias("later"))
               .groupBy("crm_cd").agg(F.sum("soon").alias("soon"), F.sum("later").alias("later")))
    total = F.col("n").cast("double") * (F.col("n") - 1) / 2
    every = (daily.groupBy("crm_cd").agg(F.sum("n").alias("n")).where("n > 1").select("crm_cd", total.alias("every"))
             .join(at_time, "crm_cd")
             .select("*", F.explode(F.array(*map(F.lit, (0, 1, 2)))).alias("distance_band"))
             .select("*", F.explode(F.array(*map(F.lit, (1, 2)))).alias("time_band")))
    in_time = F.when(F.col("time_band") == 1, F.col("soon")).otherwise(F.col("later"))
    expected = F.coalesce("at_distance", F.lit(0)).cast("double") * in_time / F.col("every")
    return (every.join(at_distance, ["crm_cd", "distance_band"], "left")
            .join(near, ["crm_cd", "distance_band", "time_band"], "left")
            .select("crm_cd", "distance_band", "time_band", F.coalesce("pairs", F.lit(0)).alias("observed_pairs"),
                    expected.alias("expected_pairs"))
            .withColumn("risk_ratio", F.when(F.col("expected_pairs") > 0, F.col("observed_pairs") / F.col("expected_pairs"))))
