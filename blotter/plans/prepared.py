"""Row sets that several reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import parse_date
from blotter.functions.labels import FIREARM_PREFIX, has_code_prefix, valid_coordinates
from blotter.functions.money import parse_currency
from blotter.operators.ranking import extremes


def with_dates(incidents: DataFrame) -> DataFrame:
    """Add ``occ_date`` and ``rptd_date`` parsed from the date text."""
    return incidents.withColumns({"occ_date": parse_date("date_occ"), "rptd_date": parse_date("date_rptd")})


def firearm_rows(incidents: DataFrame, prefix: str = FIREARM_PREFIX) -> DataFrame:
    """Incidents with a report year, valid coordinates and a firearm code.

    Columns: dr_no, area, year (report year), month (report month), lat, lon.
    The coordinate predicates reach the Parquet scan as pushed filters.
    """
    rptd = parse_date("date_rptd")
    return (incidents
            .where(valid_coordinates("lat", "lon") & has_code_prefix("weapon_used_cd", prefix))
            .select("dr_no", "area", F.year(rptd).alias("year"), F.month(rptd).alias("month"), "lat", "lon")
            .where(F.col("year").isNotNull()))


def clean_incomes(incomes: DataFrame) -> DataFrame:
    """zip_code, community and the income as an integer."""
    return incomes.select("zip_code", "community", parse_currency("estimated_median_income").alias("income"))


def income_extremes(incomes: DataFrame, k: int = 3) -> DataFrame:
    """The k richest and k poorest ZIP codes: side, position, zip_code, income."""
    cleaned = clean_incomes(incomes).select("zip_code", "income")
    return extremes(cleaned, "income", "zip_code", k).select(
        "side", F.col("position").cast("int").alias("position"), "zip_code", "income")
