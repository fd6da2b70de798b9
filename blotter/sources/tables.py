"""Readers for the incident register and its lookup tables.

Tables are Parquet folders or files named after the table inside one data
folder.  Every read declares its schema, so there is no inference pass and
the extracts agree on types before they are stacked.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.sources.schemas import EXTRACTS, INCIDENT_SCHEMA, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stack_extracts(*frames: DataFrame) -> DataFrame:
    """Stack extracts by column name, keeping every row (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_incidents(spark: SparkSession, data_dir: str, extracts=EXTRACTS) -> DataFrame:
    """Both extracts stacked by name; repeated rows stay."""
    return stack_extracts(*[read_extract(spark, data_dir, e) for e in extracts])


def read_keyed_incidents(spark: SparkSession, data_dir: str, extracts=EXTRACTS) -> DataFrame:
    """The stacked incidents with ``row_key``: extract, file and row number, which never change for the same files."""
    key = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    return stack_extracts(*[read_extract(spark, data_dir, e).withColumn("row_key", F.concat_ws(":", F.lit(e), key))
                            for e in extracts])


def snake_case(name: str) -> str:
    """Normalise a raw header: trim, lower-case, non-alphanumerics to '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def normalise_headers(df: DataFrame) -> DataFrame:
    """Rename raw CSV headers such as ``'AREA '`` and ``'AREA'`` to one snake_case name."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_incident_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Read an incident CSV extract with a header, normalising drifting headers.

    The header row only supplies names; every value is read as text and
    typed with the declared incident schema (bad numbers become null), so
    there is no inference pass over the data.  ``null_value`` is the text
    that marks a null cell, when the files use one, so that empty text
    stays empty text.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    raw = reader.csv(path)
    raw = normalise_headers(raw)
    return _typed(raw, INCIDENT_SCHEMA, path)


def _typed(raw: DataFrame, schema: StructType, path: str) -> DataFrame:
    """The schema's columns with their types; bad numbers become null, a missing column is an error."""
    if missing := [f.name for f in schema.fields if f.name not in raw.columns]:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


#: Headers of lookup files whose columns have another name here.
LOOKUP_HEADERS = {"police_stations": {"location": "station_location"}}
#: Quotes inside a value are doubled; values may hold line breaks and outer spaces.
CSV_FORMAT = {"header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup table (``police_stations``, ``geocodes`` or ``zip_incomes``) from CSV with a header.

    Columns are found by their headers, in any order, whatever their case and
    outer spaces; a missing one is an error.  Values come back exactly: an
    empty cell is null, a quoted empty text stays one, and commas, quotes, line
    breaks and spaces survive.
    """
    # With a null marker that no text holds, only an unquoted empty cell is null.
    reader = spark.read.options(**CSV_FORMAT).option("nullValue", "\0").option("inferSchema", False)
    raw = normalise_headers(reader.csv(path))
    for header, own in LOOKUP_HEADERS.get(name, {}).items():
        if header not in raw.columns and own not in raw.columns:
            raise ValueError(f"{path} has no column for {header}")
        raw = raw if own in raw.columns else raw.withColumnRenamed(header, own)
    return _typed(raw, SCHEMAS[name], path)


def lookup_entries(stations: DataFrame, geocodes: DataFrame, incomes: DataFrame) -> DataFrame:
    """The three lookups in one list: source, lat, lon, fid, code, name and detail, null where a lookup has no such column."""
    columns = {"source": "string", "lat": "double", "lon": "double", "fid": "int", "code": "int", "name": "string",
               "detail": "string"}

    def listed(df: DataFrame, source: str, **own: str) -> DataFrame:
        return df.select(*[(F.lit(source) if c == "source" else F.col(own[c]) if c in own else F.lit(None)).cast(kind)
                           .alias(c) for c, kind in columns.items()])

    return stack_extracts(
        listed(stations, "police_stations", lat="y", lon="x", fid="fid", code="prec", name="division",
               detail="station_location"),
        listed(geocodes, "geocodes", lat="lat", lon="lon", name="zipcode"),
        listed(incomes, "zip_incomes", code="zip_code", name="community", detail="estimated_median_income"))


class Tables:
    """Lazy accessors for the five tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def extract(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.data_dir, name)

    @property
    def older(self) -> DataFrame:
        return self.extract(EXTRACTS[0])

    @property
    def newer(self) -> DataFrame:
        return self.extract(EXTRACTS[1])

    @property
    def incidents(self) -> DataFrame:
        return read_incidents(self.spark, self.data_dir)

    @property
    def stations(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "police_stations")

    @property
    def geocodes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "geocodes")

    @property
    def incomes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "zip_incomes")
