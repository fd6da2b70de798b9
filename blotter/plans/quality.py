"""Data-quality jobs: repeated rows and identifiers, invalid values, drift.

Repeated rows are found by grouping on all 28 columns (grouping treats
nulls as equal), which Spark pre-aggregates on the map side; a hot
identifier is then combined per task before it is shuffled.  Only rows whose
identifier occurs again can repeat, so all others are set apart first and
never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.sources.schemas import INCIDENT_NAMES
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: Longer lists of identifiers are not sent to every executor (some 200 MB there).
MOST_SENT = 4_000_000

# Reason codes of the quarantine checks, in the order they are reported.
REASONS = ["bad_occ_date", "bad_rptd_date", "rptd_before_occ", "bad_time", "bad_coordinates", "bad_age"]


def tag_source(extracts: dict) -> DataFrame:
    """Stack extracts by name with a ``source`` column naming each."""
    return reduce(lambda a, b: a.unionByName(b),
                  [df.withColumn("source", F.lit(name)) for name, df in extracts.items()])


def _stored_ids(ids: DataFrame) -> tuple[DataFrame, bool]:
    """The identifiers as a stored table, and whether they are few enough to be sent to every executor."""
    ids = write_and_read(ids.sparkSession, ids, fresh_dir(ids.sparkSession, "identifiers"))
    few = ids.count() <= MOST_SENT
    return (ids.hint("broadcast") if few else ids), few


def single_and_repeated(incidents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(single, repeated): rows whose ``dr_no`` is on no other row, and all others with those without one.

    Only identifiers are shuffled.  When very many repeat, all rows count as
    repeated, since setting some apart would cost as much as grouping them.
    """
    ids, few = _stored_ids(incidents.where("dr_no is not null").groupBy("dr_no").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("dr_no"))
    if not few:
        return incidents.where(F.lit(False)), incidents
    names = incidents.columns
    single = incidents.where("dr_no is not null").join(ids, "dr_no", "left_anti").select(*names)
    repeated = incidents.join(ids, "dr_no", "left_semi").select(*names)
    return single, repeated.unionByName(incidents.where("dr_no is null"))


def versions(incidents: DataFrame, extra=()) -> DataFrame:
    """Distinct rows over the 28 columns with their repeat count ``n``."""
    return incidents.groupBy(*INCIDENT_NAMES, *extra).agg(F.count(F.lit(1)).alias("n"))


def duplicate_incident_ids(extracts: dict) -> DataFrame:
    """Identifiers on two or more rows, with distinct versions and presence in both extracts."""
    names = list(extracts)
    _, tagged = single_and_repeated(tag_source(extracts))
    flags = [F.max(F.col("source") == n).alias(f"__in{i}") for i, n in enumerate(names)]
    v = tagged.groupBy(*INCIDENT_NAMES).agg(F.count(F.lit(1)).alias("n"), *flags)
    per_id = v.groupBy("dr_no").agg(
        F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"),
        *[F.max(f"__in{i}").alias(f"__in{i}") for i in range(len(names))])
    both = reduce(lambda a, b: a & b, [F.col(f"__in{i}") for i in range(len(names))])
    return per_id.where(F.col("row_count") >= 2).select("dr_no", "row_count", "distinct_versions",
                                                         both.alias("in_both"))


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """Every different row once."""
    single, repeated = single_and_repeated(incidents.select(*INCIDENT_NAMES))
    return single.unionByName(repeated.distinct())


def split_by_agreement(incidents: DataFrame):
    """(merged, conflicts): identifiers whose rows all agree, one row each; and
    every row of identifiers with two or more distinct versions."""
    single, repeated = single_and_repeated(incidents.select(*INCIDENT_NAMES))
    v = versions(repeated)
    per_id = v.groupBy("dr_no").agg(F.count(F.lit(1)).alias("__versions"))
    merged = v.join(per_id.where(F.col("__versions") == 1).select("dr_no"), "dr_no").select(*INCIDENT_NAMES)
    conflicting = per_id.where(F.col("__versions") > 1).select("dr_no")
    conflicts = repeated.join(conflicting, "dr_no").select(*INCIDENT_NAMES)
    return single.unionByName(merged), conflicts


MERGED_COLUMNS = ["dr_no", "date_rptd", "date_occ", "area", "status", "lat", "lon"]


def upsert_by_id(existing: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of incident rows into a table keyed by ``dr_no``.

    Identifiers present in the batch are replaced: when all their rows
    agree they get the new row, otherwise they leave the table and all
    their rows go to the returned conflicts.  Other identifiers keep their
    existing row.  Returns (table, conflicts).
    """
    merged, conflicts = split_by_agreement(batch)
    if existing is None:
        return merged, conflicts
    others, _ = _stored_ids(existing.select("dr_no").join(batch.select("dr_no").distinct(), "dr_no", "left_anti"))
    kept = existing.join(others, "dr_no", "left_semi").select(*INCIDENT_NAMES)
    return kept.unionByName(merged), conflicts


def quality_checks(incidents: DataFrame) -> DataFrame:
    """Adds one boolean column per reason code."""
    occ, rptd = parse_date("date_occ"), parse_date("date_rptd")
    t = F.col("time_occ")
    return incidents.withColumns({
        "bad_occ_date": occ.isNull(),
        "bad_rptd_date": rptd.isNull(),
        "rptd_before_occ": F.coalesce(rptd < occ, F.lit(False)),
        "bad_time": t.isNull() | (t % 100 > 59) | (F.floor(t / 100) > 23),
        "bad_coordinates": F.col("lat").isNull() | F.col("lon").isNull() | (F.col("lat") == 0) | (F.col("lon") == 0),
        "bad_age": F.coalesce((F.col("vict_age") < 0) | (F.col("vict_age") > 110), F.lit(False)),
    })


def with_reasons(incidents: DataFrame) -> DataFrame:
    """Adds ``reasons``: the failing reason codes, in order (empty when valid)."""
    checked = quality_checks(incidents)
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in REASONS]), lambda x: x.isNotNull())
    return checked.withColumn("reasons", reasons).drop(*REASONS)


def quarantine_split(incidents: DataFrame):
    """(clean, quarantine): rows passing every check; failing rows with reasons."""
    r = with_reasons(incidents)
    return (r.where(F.size("reasons") == 0).drop("reasons"),
            r.where(F.size("reasons") > 0))


def data_quality_summary(extracts: dict) -> DataFrame:
    """Per extract: rows, bad dates, bad coordinates, null descent, reversed dates, repeats.

    The checks are counted where the rows are read.  Repeats are counted per
    identifier, then added up.
    """
    tagged = tag_source(extracts)
    base = quality_checks(tagged).groupBy("source").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("bad_occ_date").alias("bad_occ_date"),
        F.count_if("bad_rptd_date").alias("bad_rptd_date"),
        F.count_if("bad_coordinates").alias("zero_or_null_coordinates"),
        F.count_if(F.col("vict_descent").isNull()).alias("null_descent"),
        F.count_if("rptd_before_occ").alias("rptd_before_occ"))
    _, repeated = single_and_repeated(tagged)
    repeats = (versions(repeated, ["source"]).groupBy("source", "dr_no").agg(F.sum("n").alias("c"), F.count(F.lit(1)).alias("v"))
               .groupBy("source").agg(F.sum(F.col("c") - F.col("v")).alias("repeated_rows"),
                                      F.count_if(F.col("c") >= 2).alias("repeated_ids")))
    names = tagged.sparkSession.createDataFrame([(n,) for n in extracts], "source string")  # empty extracts too
    counts = ["row_count", "bad_occ_date", "bad_rptd_date", "zero_or_null_coordinates", "null_descent",
              "rptd_before_occ", "repeated_rows", "repeated_ids"]
    return (names.join(base, "source", "left").join(repeats, "source", "left")
            .select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


# Code columns and their description columns, by kind.
CODE_PAIRS = [("crime", "crm_cd", "crm_cd_desc"), ("premise", "premis_cd", "premis_desc"),
              ("weapon", "weapon_used_cd", "weapon_desc")]


def code_description_conflicts(incidents: DataFrame) -> DataFrame:
    """Codes seen with two or more distinct descriptions (null counts as one)."""
    parts = []
    for kind, code, desc in CODE_PAIRS:
        pairs = (incidents.where(F.col(code).isNotNull()).groupBy(code, desc).agg(F.count(F.lit(1)).alias("n")))
        parts.append(pairs.groupBy(F.col(code).alias("code"))
                     .agg(F.count(F.lit(1)).alias("__d"), F.sort_array(F.collect_list(desc)).alias("descriptions"),
                          F.sum("n").cast("bigint").alias("row_count"))
                     .where(F.col("__d") >= 2)
                     .select(F.lit(kind).alias("code_kind"), F.col("code").cast("int").alias("code"),
                             "descriptions", "row_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def normal_text(c):
    """Upper-cased, trimmed, inner white-space runs collapsed to one space."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def premise_text_variants(incidents: DataFrame) -> DataFrame:
    raw = (incidents.where(F.col("premis_desc").isNotNull())
           .groupBy("premis_desc").agg(F.count(F.lit(1)).alias("n")))
    return (raw.groupBy(normal_text(F.col("premis_desc")).alias("normal"))
            .agg(F.sort_array(F.collect_list("premis_desc")).alias("variants"),
                 F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("__v"))
            .where(F.col("__v") >= 2).drop("__v"))
