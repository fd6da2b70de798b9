"""Declared schemas of the incident register and its lookups.

Declaring the schema skips an inference pass over the files and pins the
column types, so both extracts stack by name with identical types.
"""

from pyspark.sql import types as T

INCIDENT_COLUMNS = [
    ("dr_no", T.LongType()),
    ("date_rptd", T.StringType()),
    ("date_occ", T.StringType()),
    ("time_occ", T.IntegerType()),
    ("area", T.IntegerType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.IntegerType()),
    ("part_1_2", T.IntegerType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.IntegerType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.IntegerType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_COLUMNS])
INCIDENT_NAMES = [n for n, _ in INCIDENT_COLUMNS]

STATION_SCHEMA = T.StructType([
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
    T.StructField("fid", T.IntegerType(), True),
    T.StructField("division", T.StringType(), True),
    T.StructField("station_location", T.StringType(), True),
    T.StructField("prec", T.IntegerType(), True),
])

GEOCODE_SCHEMA = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("zipcode", T.StringType(), True),
])

INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.IntegerType(), True),
    T.StructField("community", T.StringType(), True),
    T.StructField("estimated_median_income", T.StringType(), True),
])

OLDER_EXTRACT = "incidents_2010_2019"
NEWER_EXTRACT = "incidents_2020_on"
EXTRACTS = (OLDER_EXTRACT, NEWER_EXTRACT)

SCHEMAS = {
    OLDER_EXTRACT: INCIDENT_SCHEMA,
    NEWER_EXTRACT: INCIDENT_SCHEMA,
    "police_stations": STATION_SCHEMA,
    "geocodes": GEOCODE_SCHEMA,
    "zip_incomes": INCOME_SCHEMA,
}
