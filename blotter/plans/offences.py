"""How offences are committed, and when they suddenly become frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.plans.series import code_list, code_pairs
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: A Monday; weeks are numbered from it.
FIRST_MONDAY = "1900-01-01"


def mocode_pairs_by_offence(incidents: DataFrame) -> DataFrame:
    """Modus operandi codes that occur together on an incident, per offence, with their lift.

    Lift compares the rows that hold both codes with what independent codes
    would give.  Rows, single codes and pairs are counted in one pass: the
    empty text stands beside each row's codes, so its pairs count the codes.
    """
    none = F.struct(F.lit("").alias("code_a"), F.lit("").alias("code_b"))
    rows = incidents.select("crm_cd", code_list().alias("codes")).where("size(codes) > 0")
    held = F.concat(F.array(none), code_pairs(F.concat(F.array(F.lit("")), "codes")))
    counts = (rows.select("crm_cd", F.inline(held)).groupBy("crm_cd", "code_a", "code_b")
              .agg(F.count(F.lit(1)).alias("pair_count")))
    counts = write_and_read(incidents.sparkSession, counts, fresh_dir(incidents.sparkSession, "code-counts"))
    single = counts.where("code_a = ''")
    of = lambda code: single.select("crm_cd", F.col("code_b").alias(code), F.col("pair_count").alias(code.replace("code", "count")))
    total = single.where("code_b = ''").select("crm_cd", F.col("pair_count").alias("n"))
    lift = F.col("n").cast("double") * F.col("pair_count") / (F.col("count_a").cast("double") * F.col("count_b"))
    return (counts.where("code_a <> ''").join(of("code_a"), ["crm_cd", "code_a"]).join(of("code_b"), ["crm_cd", "code_b"])
            .join(total, "crm_cd")
            .select("crm_cd", "code_a", "code_b", "pair_count", "count_a", "count_b", lift.alias("lift")))


def weekly_offence_spikes(incidents: DataFrame, baseline_weeks: int = 8, least_count: int = 5,
                          deviations: float = 3) -> DataFrame:
    """Weeks in which an offence is far more frequent in an area than in the weeks before.

    The baseline is the mean weekly count of the weeks directly before, in
    which weeks without incidents count as zero; it is null until the data
    covers that many weeks.  A spike has at least ``least_count`` incidents and
    exceeds the baseline by ``deviations`` standard deviations of a Poisson
    count with that mean.
    """
    spark = incidents.sparkSession
    monday = F.lit(FIRST_MONDAY).cast("date")
    week = F.floor(F.datediff(parse_date("date_occ"), monday) / 7).cast("int")
    weekly = (incidents.select("area", "crm_cd", week.alias("week")).where("week is not null")
              .groupBy("area", "crm_cd", "week").agg(F.count(F.lit(1)).alias("incident_count")))
    weekly = write_and_read(spark, weekly, fresh_dir(spark, "weekly-counts"))
    first = weekly.agg(F.min("week")).first()[0] or 0
    before = Window.partitionBy("area", "crm_cd").orderBy("week").rangeBetween(-baseline_weeks, -1)
    mean = F.when(F.col("week") - first >= baseline_weeks,
                  F.coalesce(F.sum("incident_count").over(before), F.lit(0)) / baseline_weeks)
    high = F.col("incident_count") > F.col("baseline_mean") + deviations * F.sqrt("baseline_mean")
    return (weekly.withColumn("baseline_mean", mean)
            .select("area", "crm_cd", F.date_add(monday, F.col("week") * 7).alias("week_start"), "incident_count",
                    "baseline_mean",
                    F.coalesce((F.col("incident_count") >= least_count) & high, F.lit(False)).alias("is_spike")))
