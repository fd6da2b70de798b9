"""How cases end: arrest rates that can be compared, and solved cases that resemble open ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.plans.series import code_list
from blotter.sources.sinks import write_and_read
from blotter.sources.workspace import fresh_dir

#: Status codes of cases that ended in an arrest, and of those still investigated.
ARREST = ["AA", "JA"]
OPEN = "IC"
#: Longest code list whose combinations are listed; longer ones are compared code by code.
MOST_LISTED = 10


def ended_in_arrest(status: str = "status") -> Column:
    """Whether a row's status is an arrest (never null)."""
    return F.coalesce(F.col(status).isin(ARREST), F.lit(False))


def adjusted_arrest_rates(incidents: DataFrame) -> DataFrame:
    """Arrests per area and report year beside those expected from its mix of offences.

    A case is an identifier with its area, offence and year, however many
    rows it has.  Each case is expected to end in an arrest as often as cases
    of its offence do in all areas that year.  A ratio above 1 means more
    arrests than the mix explains; it is null where none are expected.
    """
    cases = (incidents.select("dr_no", "area", "crm_cd", F.year(parse_date("date_rptd")).alias("year"),
                              ended_in_arrest().alias("arrested"))
             .where("year is not null").groupBy("dr_no", "area", "crm_cd", "year").agg(F.max("arrested").alias("arrested")))
    mix = cases.groupBy("area", "crm_cd", "year").agg(F.count(F.lit(1)).alias("cases"), F.count_if("arrested").alias("arrests"))
    everywhere = Window.partitionBy("crm_cd", "year")
    usual = F.sum("arrests").over(everywhere) / F.sum("cases").over(everywhere)
    return (mix.withColumn("expected", F.col("cases") * usual).groupBy("area", "year")
            .agg(F.sum("cases").alias("case_count"), F.sum("arrests").alias("arrest_count"),
                 F.sum("expected").alias("expected_arrests"))
            .withColumn("arrest_ratio", F.when(F.col("expected_arrests") > 0, F.col("arrest_count") / F.col("expected_arrests"))))


def _coded_cases(incidents: DataFrame) -> DataFrame:
    """dr_no, crm_cd, codes (sorted, over all rows), day (latest), solved, open; cases without codes are left out.

    Rows are first reduced to one for each code of a case, so that a case with
    very many rows gathers no more than its different codes.
    """
    codes = F.explode_outer(code_list())
    rows = (incidents.where("dr_no is not null and crm_cd is not null")
            .select("dr_no", "crm_cd", parse_date("date_occ").alias("day"), ended_in_arrest().alias("solved"),
                    F.coalesce(F.col("status") == OPEN, F.lit(False)).alias("open"), codes.alias("code")))
    latest = [F.max(c).alias(c) for c in ("day", "solved", "open")]
    cases = (rows.groupBy("dr_no", "crm_cd", "code").agg(*latest)
             .groupBy("dr_no", "crm_cd").agg(*latest, F.array_sort(F.collect_set("code")).alias("codes")))
    same = Window.partitionBy("dr_no")  # one row per offence of the identifier
    return (cases.withColumns({"solved": F.max("solved").over(same), "open": F.max("open").over(same)})
            .where("size(codes) > 0 and (solved or open)"))


def _combinations(codes: str) -> Column:
    """Every non-empty selection (part, shared) of a sorted code list, as text and number of codes."""
    none = F.array(F.struct(F.lit("").alias("part"), F.lit(0).alias("shared")))
    grown = F.aggregate(codes, none, lambda found, code: F.concat(found, F.transform(found, lambda s: F.struct(
        F.concat(s["part"], F.lit(" "), code).alias("part"), (s["shared"] + 1).alias("shared")))))
    return F.filter(grown, lambda s: s["shared"] > 0)


def similar_solved_cases(incidents: DataFrame, k: int = 3) -> DataFrame:
    """For every open case, the ``k`` solved cases of its offence whose modus operandi codes are most alike.

    Similarity is the number of codes in both cases over those in either; only
    cases that share a code are matched.  Ties go to the later case (without a
    date: last), then to the smaller identifier.  An identifier is solved if
    any of its rows is.

    No two cases are compared one by one.  For each selection of codes, the
    ``k`` solved cases that hold it and have the fewest codes are at least as
    good a match as any other that shares just this selection.  So an open
    case finds its matches under its own selections, and each offers ``k`` at
    most.  Open cases with the same codes are matched once.  Cases of more than
    ``MOST_LISTED`` codes have too many selections and are compared by the
    codes they share.

    Listed selections are many times larger than the stored lists they come
    from, by whose size Spark would broadcast them; they are always sorted and
    merged.
    """
    spark = incidents.sparkSession
    cases = write_and_read(spark, _coded_cases(incidents), fresh_dir(spark, "coded-cases"))
    later = [F.desc_nulls_last("day"), F.asc("solved_dr_no")]
    first = lambda rows, group, *order: (rows.withColumn("match_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(*order))).where(F.col("match_rank") <= k))

    solved = cases.where("solved").select("crm_cd", "codes", "day", F.col("dr_no").alias("solved_dr_no"))
    solved = first(solved, ["crm_cd", "codes"], *later).select("crm_cd", "day", "solved_dr_no", F.size("codes").alias("n"),
                                                               F.col("codes").alias("solved_codes"))
    solved = write_and_read(spark, solved, fresh_dir(spark, "solved-codes"))
    wanted = cases.where("open and not solved").select("crm_cd", "codes").distinct()
    wanted = write_and_read(spark, wanted, fresh_dir(spark, "open-codes"))

    offered = solved.where(F.col("n") <= MOST_LISTED).select("crm_cd", "day", "solved_dr_no", "n",
                                                             F.inline(_combinations("solved_codes")))
    offered = first(offered, ["crm_cd", "part"], F.asc("n"), *later).drop("match_rank", "shared")
    listed = (wanted.where(F.size("codes") <= MOST_LISTED).select("crm_cd", "codes", F.inline(_combinations("codes")))
              .join(offered.hint("merge"), ["crm_cd", "part"]).select("crm_cd", "codes", "day", "solved_dr_no", "n", "shared"))

    by_code = lambda rows, codes: rows.withColumn("code", F.explode(codes))
    long_open, long_solved = F.size("codes") > MOST_LISTED, F.col("n") > MOST_LISTED
    shares = [by_code(a, "codes").join(by_code(b.drop("match_rank"), "solved_codes").drop("solved_codes").hint("merge"),
                                       ["crm_cd", "code"])
              for a, b in ((wanted.where(long_open), solved), (wanted.where(~long_open), solved.where(long_solved)))]
    compared = (shares[0].unionByName(shares[1]).groupBy("crm_cd", "codes", "day", "solved_dr_no", "n")
                .agg(F.count(F.lit(1)).cast("int").alias("shared")))

    alike = F.col("shared") / (F.size("codes") + F.col("n") - F.col("shared"))
    matches = (listed.unionByName(compared).groupBy("crm_cd", "codes", "day", "solved_dr_no")
               .agg(F.max(alike).alias("similarity")))
    matches = first(matches, ["crm_cd", "codes"], F.desc("similarity"), *later)
    matches = write_and_read(spark, matches.drop("day"), fresh_dir(spark, "matched-codes"))
    return (cases.where("open and not solved").join(matches.hint("merge"), ["crm_cd", "codes"])
            .select("dr_no", "crm_cd", "match_rank", "solved_dr_no", "similarity"))
