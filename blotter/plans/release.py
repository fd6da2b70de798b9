"""Victim counts that can be published: no group is small enough to point at a person."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.labels import age_band, descent_label
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

GROUP = ["area", "year", "month", "age_band", "vict_sex", "descent"]
#: The columns that each level groups by; every level knows less than the one before.
LEVELS = [GROUP, ["area", "year", "age_band", "vict_sex", "descent"], ["area", "year", "age_band", "vict_sex"],
          ["area", "year"]]


def anonymised_victims(incidents: DataFrame, least: int = 5) -> DataFrame:
    """Incident counts by victim group, coarser where fewer than ``least`` incidents would be seen.

    Level 1 groups all incidents.  Each further level groups only what the
    level before held back, so no incident is counted in two groups, and what
    is still too small at the end is withheld.  Columns that a level does not
    group by are null; nulls in the data form groups of their own.  A group's
    size is its number of distinct identifiers.
    """
    spark = incidents.sparkSession
    reported = parse_date("date_rptd")
    left = incidents.select("dr_no", "area", F.year(reported).alias("year"), F.month(reported).alias("month"),
                            age_band().alias("age_band"), "vict_sex",
                            F.when(F.col("vict_descent").isNotNull(), descent_label("vict_descent")).alias("descent"))
    left = write_and_read(spark, left.distinct(), fresh_dir(spark, "victims"))
    released = []
    for level, keys in enumerate(LEVELS, 1):
        sizes = write_and_read(spark, left.groupBy(*keys).agg(F.count_distinct("dr_no").alias("incident_count")),
                               fresh_dir(spark, f"victim-groups-{level}"))
        kept = [F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in GROUP]
        released.append(sizes.where(F.col("incident_count") >= least).select(F.lit(level).alias("level"), *kept,
                                                                             "incident_count"))
        small = sizes.where(F.col("incident_count") < least)
        left = left.join(small, reduce(and_, [left[c].eqNullSafe(small[c]) for c in keys]), "left_semi")
    return reduce(DataFrame.unionByName, released)
