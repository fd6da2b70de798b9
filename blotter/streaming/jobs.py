"""Streaming roll-ups of the incident register.

Every job reads incident files as a stream with the declared schema, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted at any point: the final output depends only on the rows that
arrived, not on how they were cut into micro-batches.

Three patterns are used:

* Aggregates over small, bounded key spaces (area and day, year and
  month, part of day, report year, week and area, district and day) are
  stateful ``complete``-mode aggregations.  ``foreachBatch`` overwrites the
  output folder with the full current table, so a replayed batch rewrites
  the same result.
* Per-identifier bookkeeping, whose key space grows without bound, keeps
  no Spark state at all: each micro-batch's partial aggregate is written to
  a folder named by its batch id (a replay overwrites it), and readers
  combine the partials.
* Row-level alerts and the incremental load append through the file sink,
  whose commit log makes each row land exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import days_between, parse_date
from blotter.functions.geodesic import with_geodesic_km
from blotter.functions.labels import FIREARM_PREFIX, has_code_prefix, part_of_day, valid_coordinates
from blotter.plans.summaries import typed_incidents
from blotter.sources.schemas import INCIDENT_SCHEMA


def read_incident_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident files under ``path`` (a folder or a glob) as a stream, with the declared schema."""
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _overwrite(path: str, finish=None):
    """A ``foreachBatch`` function replacing ``path`` with the batch's full table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)
    return write


def _complete(agg: DataFrame, checkpoint: str, output: str, finish=None, once: bool = True):
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(output, finish))
    return _run(writer, checkpoint, once)


# --- running counts --------------------------------------------------------

def daily_counts_by_area(stream: DataFrame) -> DataFrame:
    return (stream.select("area", parse_date("date_rptd").alias("report_date"))
            .where(F.col("report_date").isNotNull())
            .groupBy("area", "report_date").agg(F.count(F.lit(1)).alias("incident_count")))


def run_daily_counts_by_area(spark, source, checkpoint, output, max_files=None, once=True):
    return _complete(daily_counts_by_area(read_incident_stream(spark, source, max_files)), checkpoint, output, once=once)


def monthly_occurrence_counts(stream: DataFrame) -> DataFrame:
    d = parse_date("date_occ")
    return (stream.select(F.year(d).alias("year"), F.month(d).alias("month"))
            .where(F.col("year").isNotNull())
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("crime_total")))


def current_peak_months(counts: DataFrame, k: int = 3) -> DataFrame:
    """Rank the current monthly counts within each year; keep ranks up to ``k`` (ties kept)."""
    w = Window.partitionBy("year").orderBy(F.desc("crime_total"))
    return (counts.withColumn("month_rank", F.rank().over(w)).where(F.col("month_rank") <= k)
            .select("year", "month", "crime_total", "month_rank"))


def run_peak_months(spark, source, checkpoint, output, max_files=None, once=True, k: int = 3):
    counts = monthly_occurrence_counts(read_incident_stream(spark, source, max_files))
    return _complete(counts, checkpoint, output, finish=lambda b: current_peak_months(b, k), once=once)


def street_part_of_day_counts(stream: DataFrame, premise: str = "STREET") -> DataFrame:
    return (stream.where(F.col("premis_desc") == premise)
            .groupBy(part_of_day("time_occ").alias("part_of_day"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def run_part_of_day_counts(spark, source, checkpoint, output, max_files=None, once=True):
    return _complete(street_part_of_day_counts(read_incident_stream(spark, source, max_files)),
                     checkpoint, output, once=once)


def assigned_distance_sums(stream: DataFrame, stations: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    """Running distance sum and count per report year (stream joined to the static stations)."""
    rows = (stream.where(valid_coordinates() & has_code_prefix("weapon_used_cd", prefix))
            .select("area", F.year(parse_date("date_rptd")).alias("year"), "lat", "lon")
            .where(F.col("year").isNotNull()))
    st = stations.select("prec", F.col("y").alias("sy"), F.col("x").alias("sx"))
    joined = with_geodesic_km(rows.join(st, rows.area == st.prec), "lat", "lon", "sy", "sx", "distance")
    return joined.groupBy("year").agg(F.sum("distance").alias("distance_sum"),
                                      F.count(F.lit(1)).alias("incident_count"))


def finish_average(sums: DataFrame) -> DataFrame:
    return sums.select("year", F.round(F.col("distance_sum") / F.col("incident_count"), 3).alias("average_distance"),
                       "incident_count")


def run_assigned_distance_by_year(spark, source, stations, checkpoint, output, max_files=None, once=True):
    sums = assigned_distance_sums(read_incident_stream(spark, source, max_files), stations)
    return _complete(sums, checkpoint, output, finish=finish_average, once=once)


def monday_of(d):
    """The Monday starting the week of date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_report_counts(stream: DataFrame) -> DataFrame:
    d = parse_date("date_rptd")
    return (stream.select(monday_of(d).alias("week_start"), "area").where(F.col("week_start").isNotNull())
            .groupBy("week_start", "area").agg(F.count(F.lit(1)).alias("incident_count")))


def run_weekly_report_windows(spark, source, checkpoint, output, max_files=None, once=True):
    return _complete(weekly_report_counts(read_incident_stream(spark, source, max_files)),
                     checkpoint, output, once=once)


def district_day_counts(stream: DataFrame) -> DataFrame:
    return (stream.select("rpt_dist_no", parse_date("date_occ").alias("d")).where(F.col("d").isNotNull())
            .groupBy("rpt_dist_no", "d").agg(F.count(F.lit(1)).alias("n")))


def sessions_from_days(days: DataFrame, gap_days: int = 2) -> DataFrame:
    """Group each district's dates into sessions split by gaps of more than ``gap_days``."""
    w = Window.partitionBy("rpt_dist_no").orderBy("d")
    starts = days.withColumn("__new", F.coalesce(F.datediff("d", F.lag("d").over(w)) > gap_days, F.lit(True)))
    numbered = starts.withColumn("__sid", F.sum(F.col("__new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("rpt_dist_no", "__sid")
            .agg(F.min("d").alias("session_start"), F.max("d").alias("session_end"),
                 F.sum("n").cast("bigint").alias("incident_count"))
            .drop("__sid"))


def run_district_sessions(spark, source, checkpoint, output, max_files=None, once=True, gap_days: int = 2):
    days = district_day_counts(read_incident_stream(spark, source, max_files))
    return _complete(days, checkpoint, output, finish=lambda b: sessions_from_days(b, gap_days), once=once)


# --- identifier bookkeeping without state ----------------------------------

def id_partials(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("dr_no").isNotNull())
            .groupBy("dr_no").agg(F.count(F.lit(1)).alias("row_count"),
                                  F.min(parse_date("date_rptd")).alias("first_report_date")))


def run_dedup_incidents(spark, source, checkpoint, output, max_files=None, once=True):
    def write(batch: DataFrame, batch_id: int) -> None:
        id_partials(batch).write.mode("overwrite").parquet(f"{output}/partials/batch={batch_id}")
    writer = read_incident_stream(spark, source, max_files).writeStream.foreachBatch(write)
    return _run(writer, checkpoint, once)


_PARTIAL_SCHEMA = "dr_no bigint, row_count bigint, first_report_date date, batch bigint"
_SNAPSHOT_SCHEMA = "dr_no bigint, row_count bigint, first_report_date date, upto bigint"


def _combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy("dr_no").agg(F.sum("row_count").cast("bigint").alias("row_count"),
                                      F.min("first_report_date").alias("first_report_date"))


def _latest_snapshot(spark: SparkSession, output: str):
    """(last batch covered, snapshot table) of the newest snapshot, or (None, None)."""
    try:
        snaps = spark.read.schema(_SNAPSHOT_SCHEMA).parquet(f"{output}/snapshots")
    except AnalysisException:
        return None, None
    return snaps.agg(F.max("upto")).first()[0], snaps


def _since_snapshot(spark: SparkSession, output: str, until=None) -> DataFrame:
    """The newest snapshot plus the partials after it (up to batch ``until`` when given)."""
    upto, snaps = _latest_snapshot(spark, output)
    parts = spark.read.schema(_PARTIAL_SCHEMA).parquet(f"{output}/partials")
    if until is not None:
        parts = parts.where(F.col("batch") <= until)
    if upto is None:
        return _combine(parts)
    base = snaps.where(F.col("upto") == upto).drop("upto")
    later = parts.where(F.col("batch") > upto).drop("batch")
    return _combine(base.unionByName(later))


def read_dedup_incidents(spark: SparkSession, output: str) -> DataFrame:
    """One row per identifier: the latest snapshot plus the partials written after it.

    Folder names carry the batch ids, so partials a snapshot already covers
    are skipped by partition pruning without being read.
    """
    return _since_snapshot(spark, output)


def compact_dedup_incidents(spark: SparkSession, output: str) -> int:
    """Fold the partials written so far into a new snapshot; returns the last batch it covers.

    Earlier snapshots and partials stay in place; readers stop reading what
    the newest snapshot covers.  Partials that arrive while compacting are
    left for the next snapshot.
    """
    last = spark.read.schema(_PARTIAL_SCHEMA).parquet(f"{output}/partials").agg(F.max("batch")).first()[0]
    upto, _ = _latest_snapshot(spark, output)
    if last is None or (upto is not None and upto >= last):
        return upto if upto is not None else -1
    _since_snapshot(spark, output, until=last).write.mode("overwrite").parquet(f"{output}/snapshots/upto={last}")
    return last


# --- appended rows -----------------------------------------------------------

def late_report_alerts(stream: DataFrame, threshold_days: int = 365) -> DataFrame:
    rows = stream.select("dr_no", "area", parse_date("date_occ").alias("occ_date"),
                         parse_date("date_rptd").alias("rptd_date"))
    rows = rows.withColumn("delay_days", days_between("rptd_date", "occ_date"))
    return rows.where(F.col("delay_days") > threshold_days)


def run_late_report_alerts(spark, source, checkpoint, output, max_files=None, once=True):
    writer = late_report_alerts(read_incident_stream(spark, source, max_files)).writeStream \
        .format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, once)


def run_incremental_load(spark, source, checkpoint, output, max_files=None, once=True):
    """Append newly arrived extract files, typed, to the incident table."""
    writer = typed_incidents(read_incident_stream(spark, source, max_files)).writeStream \
        .format("parquet").outputMode("append").option("path", output)
    return _run(writer, checkpoint, once)
