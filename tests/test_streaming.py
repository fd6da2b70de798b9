"""Streams give the batch answer whatever the micro-batches, and survive a stop and restart."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from blotter.plans.duckdb_checks import CHECKS
from blotter.sources.tables import read_table
from blotter.streaming import jobs as streams
from helpers import assert_same_rows


def split_into_files(spark, tiny, folder, parts):
    """Write the newer extract as ``parts`` files, in row order."""
    df = read_table(spark, tiny, "incidents_2020_on").coalesce(1).withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    size = -(-n // parts)
    for i in range(parts):
        chunk = df.where((F.col("__i") >= i * size) & (F.col("__i") < (i + 1) * size)).drop("__i")
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(parts)]


def duck_rows(tiny, sql):
    con = duckdb.connect()
    for t in ["incidents_2010_2019", "incidents_2020_on", "police_stations", "geocodes", "zip_incomes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tiny}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture()
def staged(spark, tiny, scratch):
    src = f"{scratch}/staging"
    split_into_files(spark, tiny, src, 6)
    return scratch, src


CASES = [
    ("stream_daily_counts_by_area", streams.run_daily_counts_by_area, None),
    ("stream_peak_months", streams.run_peak_months, None),
    ("stream_part_of_day_counts", streams.run_part_of_day_counts, None),
    ("stream_weekly_report_windows", streams.run_weekly_report_windows, None),
    ("stream_district_sessions", streams.run_district_sessions, None),
    ("stream_late_report_alerts", streams.run_late_report_alerts, None),
    ("stream_dedup_incidents", streams.run_dedup_incidents, streams.read_dedup_incidents),
]


@pytest.mark.parametrize("name,run,read", CASES, ids=[c[0] for c in CASES])
def test_stream_over_many_batches_with_restart(spark, tiny, staged, name, run, read):
    scratch, src = staged
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    # first run sees only the first three files, one per micro-batch
    live = f"{scratch}/live"
    os.makedirs(live)
    files = sorted(os.listdir(src))
    for f in files[:3]:
        os.rename(f"{src}/{f}", f"{live}/{f}")
    run(spark, f"{live}/*", ck, out, max_files=1)
    for f in files[3:]:
        os.rename(f"{src}/{f}", f"{live}/{f}")
    run(spark, f"{live}/*", ck, out, max_files=2)
    got = read(spark, out) if read else spark.read.parquet(out)
    assert_same_rows(got.collect(), duck_rows(tiny, CHECKS[name]))


def test_incremental_load_writes_each_row_once(spark, tiny, scratch):
    live = f"{scratch}/live"
    os.makedirs(live)
    ck, out = f"{scratch}/ck", f"{scratch}/out"
    read_table(spark, tiny, "incidents_2010_2019").write.parquet(f"{live}/older")
    streams.run_incremental_load(spark, f"{live}/*", ck, out)
    streams.run_incremental_load(spark, f"{live}/*", ck, out)
    read_table(spark, tiny, "incidents_2020_on").write.parquet(f"{live}/newer")
    streams.run_incremental_load(spark, f"{live}/*", ck, out)
    got = spark.read.parquet(out).select("dr_no", "date_rptd", "date_occ", "area", "lat", "lon")
    assert_same_rows(got.collect(), duck_rows(tiny, CHECKS["incremental_load_incidents"]))


def test_dedup_compaction_keeps_the_answer(spark, tiny, staged):
    scratch, src = staged
    ck, out, live = f"{scratch}/ck", f"{scratch}/out", f"{scratch}/live"
    os.makedirs(live)
    files = sorted(os.listdir(src))
    for f in files[:2]:
        os.rename(f"{src}/{f}", f"{live}/{f}")
    streams.run_dedup_incidents(spark, f"{live}/*", ck, out, max_files=1)
    covered = streams.compact_dedup_incidents(spark, out)
    assert covered == 1
    for f in files[2:]:
        os.rename(f"{src}/{f}", f"{live}/{f}")
    streams.run_dedup_incidents(spark, f"{live}/*", ck, out, max_files=1)
    want = duck_rows(tiny, CHECKS["stream_dedup_incidents"])
    assert_same_rows(streams.read_dedup_incidents(spark, out).collect(), want)
    assert streams.compact_dedup_incidents(spark, out) == 5
    assert_same_rows(streams.read_dedup_incidents(spark, out).collect(), want)
