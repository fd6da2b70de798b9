"""Ranking within groups and picking the extremes of a table."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir


def rank_within(df: DataFrame, partition, value: str, out: str = "rank") -> DataFrame:
    """Rank rows within each group by ``value`` descending; ties share a rank and leave gaps."""
    w = Window.partitionBy(*partition).orderBy(F.desc(value))
    return df.withColumn(out, F.rank().over(w))


def top_k_with_ties(df: DataFrame, partition, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k`` (ties kept).

    Catalyst turns the rank filter into a per-group limit that runs before
    the shuffle, so each task forwards at most a few rows per group.
    """
    return rank_within(df, partition, value, out).where(F.col(out) <= k)


def top_k_numbered(df: DataFrame, partition, value: str, tie_breakers, k: int,
                   out: str = "row_number") -> DataFrame:
    """Exactly ``min(k, rows)`` rows per group, ties cut by ``tie_breakers``."""
    w = Window.partitionBy(*partition).orderBy(F.desc(value), *tie_breakers)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def highest(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties by ``key``."""
    return df.orderBy(F.desc_nulls_last(by), F.asc(key)).limit(k)


def lowest(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``by`` (nulls first), ties by ``key``."""
    return df.orderBy(F.asc_nulls_first(by), F.asc(key)).limit(k)


def extremes(df: DataFrame, by: str, key: str, k: int) -> DataFrame:
    """Top ``k`` and bottom ``k`` rows together, with ``side`` and ``position``.

    A row in both halves appears twice.  Each half is a top-k (a bounded
    per-task sort), so the table is never sorted as a whole.
    """
    top = highest(df, by, key, k)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(F.desc_nulls_last(by), F.asc(key))))
    bottom = lowest(df, by, key, k)
    bottom = bottom.withColumn("position", F.row_number().over(Window.orderBy(F.asc_nulls_first(by), F.asc(key))))
    return (top.withColumn("side", F.lit("top"))
            .unionByName(bottom.withColumn("side", F.lit("bottom"))))


def with_position(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Number all rows from 1 in the order of some columns, without sorting them in one task.

    Rows are dealt to tasks by ranges of the order and numbered there; the
    sizes of the ranges before, one number for each task, give the rest.
    """
    spark = df.sparkSession
    ranges = write_and_read(spark, df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()),
                            fresh_dir(spark, "ranges"))
    sizes = ranges.groupBy("range").count().orderBy("range").collect()
    before = [0, *accumulate(r["count"] for r in sizes)]
    starts = spark.createDataFrame([(r["range"], n) for r, n in zip(sizes, before)], "range int, start bigint")
    number = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(starts, "range").withColumn(out, F.col("start") + number).drop("range", "start")
