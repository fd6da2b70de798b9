"""DuckDB statements that state what each job returns.

Each constant is one SELECT over the tables registered as views under
their own names (``incidents_2010_2019``, ``incidents_2020_on``,
``police_stations``, ``geocodes``, ``zip_incomes``).  The tests run them
in DuckDB and compare with the Spark jobs, so every job is checked by a
second engine written in a different style.

DuckDB differs from Spark in a few places, handled explicitly: it parses
an unpadded hour that Spark rejects (hence the regular-expression guard on
dates), its integer division rounds differently (hence ``//``), and its
ascending sort puts nulls last (hence ``NULLS FIRST``).
"""

from __future__ import annotations

# WGS-84 semi-major axis (km) and flattening.
_A = 6378.137
_F = 1 / 298.257223563
_B = _A * (1 - _F)

INCIDENTS = ("(SELECT * FROM incidents_2010_2019 UNION ALL BY NAME "
             "SELECT * FROM incidents_2020_on)")


def parse_date(col: str) -> str:
    """Date text ``M/d/yyyy hh:mm:ss a`` to a date; null when it does not fit."""
    return (f"(CASE WHEN regexp_full_match({col}, "
            f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') AS DATE) END)")


def parse_timestamp(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, "
            f"'[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [AaPp][Mm]') "
            f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END)")


def income(col: str = "estimated_median_income") -> str:
    return f"CAST(trunc(TRY_CAST(replace(replace({col}, '$', ''), ',', '') AS DECIMAL(38,18))) AS INTEGER)"


FIREARM = "starts_with(CAST(weapon_used_cd AS VARCHAR), '1')"
VALID_COORDS = "(lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)"


def part_of_day(col: str = "time_occ") -> str:
    h = f"({col} // 100)"
    return (f"(CASE WHEN {h} >= 5 AND {h} < 12 THEN 'Πρωί' WHEN {h} >= 12 AND {h} < 17 THEN 'Απόγευμα' "
            f"WHEN {h} >= 17 AND {h} < 21 THEN 'Βράδυ' ELSE 'Νύχτα' END)")


def descent(col: str = "vict_descent") -> str:
    return (f"(CASE WHEN {col} = 'B' THEN 'Black' WHEN {col} = 'W' THEN 'White' "
            f"WHEN {col} IN ('H', 'L', 'M') THEN 'Hispanic/Latin/Mexican' ELSE 'Unknown' END)")


def _sigma_terms(lam: str):
    """Text of Vincenty's per-step quantities for auxiliary longitude ``lam``."""
    ss = f"sqrt((__g_cu2 * sin({lam})) ** 2 + (__g_cu1 * __g_su2 - __g_su1 * __g_cu2 * cos({lam})) ** 2)"
    cs = f"(__g_su1 * __g_su2 + __g_cu1 * __g_cu2 * cos({lam}))"
    sa = f"(CASE WHEN {ss} = 0 THEN 0.0 ELSE __g_cu1 * __g_cu2 * sin({lam}) / {ss} END)"
    sig = f"atan2({ss}, {cs})"
    c2a = f"(1 - {sa} * {sa})"
    c2sm = f"(CASE WHEN {c2a} = 0 THEN 0.0 ELSE {cs} - 2 * __g_su1 * __g_su2 / {c2a} END)"
    return ss, cs, sa, sig, c2a, c2sm


def with_distance(src: str, lat1: str, lon1: str, lat2: str, lon2: str, out: str, iterations: int = 10) -> str:
    """A SELECT adding ``out``: Vincenty's distance in km.

    The iteration runs as a recursive CTE, one row step per iteration, with
    a row number keeping repeated input rows apart.
    """
    ss, cs, sa, sig, c2a, c2sm = _sigma_terms("__g_lam")
    c = f"({_F / 16!r} * {c2a} * (4 + {_F!r} * (4 - 3 * {c2a})))"
    lam_new = (f"(__g_L + (1 - {c}) * {_F!r} * {sa} * ({sig} + {c} * {ss} * "
               f"({c2sm} + {c} * {cs} * (-1 + 2 * {c2sm} * {c2sm}))))")
    ep = ((_A * _A) - (_B * _B)) / (_B * _B)
    usq = f"({c2a} * {ep!r})"
    big_a = f"(1 + {usq} / 16384 * (4096 + {usq} * (-768 + {usq} * (320 - 175 * {usq}))))"
    big_b = f"({usq} / 1024 * (256 + {usq} * (-128 + {usq} * (74 - 47 * {usq}))))"
    dsig = (f"({big_b} * {ss} * ({c2sm} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2sm} * {c2sm}) "
            f"- {big_b} / 6 * {c2sm} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2sm} * {c2sm}))))")
    prep = (f"SELECT *, row_number() OVER () AS __g_row, "
            f"({lat1} IS NOT NULL AND {lon1} IS NOT NULL AND {lat2} IS NOT NULL AND {lon2} IS NOT NULL "
            f"AND abs({lat1}) <= 90 AND abs({lat2}) <= 90) AS __g_ok, "
            f"sin(atan({1 - _F!r} * tan(radians({lat1})))) AS __g_su1, cos(atan({1 - _F!r} * tan(radians({lat1})))) AS __g_cu1, "
            f"sin(atan({1 - _F!r} * tan(radians({lat2})))) AS __g_su2, cos(atan({1 - _F!r} * tan(radians({lat2})))) AS __g_cu2, "
            f"radians({lon2} - {lon1}) AS __g_L FROM ({src}) __src")
    return (f"WITH RECURSIVE __g_it AS ("
            f"SELECT *, 0 AS __g_n, __g_L AS __g_lam FROM ({prep}) __p "
            f"UNION ALL SELECT * REPLACE (__g_n + 1 AS __g_n, {lam_new} AS __g_lam) FROM __g_it WHERE __g_n < {iterations}) "
            f"SELECT COLUMNS(lambda c: NOT starts_with(c, '__g')), "
            f"CASE WHEN NOT __g_ok THEN NULL WHEN {ss} = 0 THEN 0.0 "
            f"ELSE {_B!r} * {big_a} * ({sig} - {dsig}) END AS {out} "
            f"FROM __g_it WHERE __g_n = {iterations}")


PEAK_MONTHS = f"""
WITH counted AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crime_total
  FROM (SELECT {parse_date('date_occ')} AS d FROM {INCIDENTS}) x WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT year, month, crime_total,
  CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS month_rank FROM counted)
WHERE month_rank <= 3 ORDER BY year, crime_total DESC, month
"""

PEAK_MONTHS_SQL = f"""
WITH counted AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crime_total
  FROM (SELECT {parse_date('date_occ')} AS d FROM {INCIDENTS}) x WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT year, month, crime_total FROM (SELECT *,
  row_number() OVER (PARTITION BY year ORDER BY crime_total DESC, month) AS n FROM counted)
WHERE n <= 3 ORDER BY year, crime_total DESC, month
"""

STREET_BY_PART_OF_DAY = f"""
SELECT {part_of_day()} AS part_of_day, count(*) AS incident_count
FROM {INCIDENTS} i WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC, 1
"""

_SELECTED_ZIPS = f"""
  (SELECT zip_code, income FROM (SELECT zip_code, {income()} AS income FROM zip_incomes)
     ORDER BY income DESC NULLS LAST, zip_code LIMIT 3)
  UNION ALL
  (SELECT zip_code, income FROM (SELECT zip_code, {income()} AS income FROM zip_incomes)
     ORDER BY income ASC NULLS FIRST, zip_code LIMIT 3)
"""

DESCENT_BY_INCOME_EXTREMES = f"""
WITH sel AS ({_SELECTED_ZIPS}),
pts AS (SELECT g.lat, g.lon FROM geocodes g JOIN sel ON TRY_CAST(g.zipcode AS INTEGER) = sel.zip_code)
SELECT {descent('i.vict_descent')} AS vict_descent, count(*) AS incident_count
FROM incidents_2010_2019 i JOIN pts ON i.lat = pts.lat AND i.lon = pts.lon
WHERE i.vict_descent IS NOT NULL AND year({parse_date('i.date_occ')}) = 2015
GROUP BY 1 ORDER BY 2 DESC, 1
"""

_FIREARM_ROWS = f"""
SELECT dr_no, area, CAST(year({parse_date('date_rptd')}) AS INTEGER) AS year,
       CAST(month({parse_date('date_rptd')}) AS INTEGER) AS month, lat, lon
FROM {INCIDENTS} i
WHERE {VALID_COORDS} AND {FIREARM} AND {parse_date('date_rptd')} IS NOT NULL
"""

_ASSIGNED = with_distance(
    f"SELECT f.*, s.division, s.x, s.y FROM ({_FIREARM_ROWS}) f JOIN police_stations s ON f.area = s.prec",
    "lat", "lon", "y", "x", "distance")

_NEAREST_PER_ROW = f"""
SELECT dr_no, area, year, lat, lon, min(d) AS nearest_km FROM (
  {with_distance(f"SELECT f.*, s.x, s.y FROM (SELECT *, row_number() OVER () AS rid FROM ({_FIREARM_ROWS})) f "
                 "CROSS JOIN police_stations s",
                 "lat", "lon", "y", "x", "d")}
) GROUP BY rid, dr_no, area, year, lat, lon
"""

_NEAREST = f"""
WITH per_row AS ({_NEAREST_PER_ROW})
SELECT r.dr_no, r.area, r.year, r.lat, r.lon, m.min_distance, s.division
FROM per_row r
JOIN (SELECT dr_no, min(nearest_km) AS min_distance FROM per_row WHERE dr_no IS NOT NULL GROUP BY dr_no) m
  ON r.dr_no = m.dr_no
JOIN police_stations s ON r.area = s.prec
"""

ASSIGNED_DISTANCE_BY_YEAR = f"""
SELECT year, round(avg(distance), 3) AS average_distance, count(*) AS incident_count
FROM ({_ASSIGNED}) GROUP BY year ORDER BY year
"""

ASSIGNED_DISTANCE_BY_DIVISION = f"""
SELECT division, round(avg(distance), 3) AS average_distance, count(*) AS incident_count
FROM ({_ASSIGNED}) GROUP BY division ORDER BY incident_count DESC, division
"""

NEAREST_DISTANCE_BY_YEAR = f"""
SELECT year, round(avg(min_distance), 3) AS average_distance, count(*) AS incident_count
FROM ({_NEAREST}) GROUP BY year ORDER BY year
"""

NEAREST_DISTANCE_BY_DIVISION = f"""
SELECT division, round(avg(min_distance), 3) AS average_distance, count(*) AS incident_count
FROM ({_NEAREST}) GROUP BY division ORDER BY incident_count DESC, division
"""

_OCC = parse_date('date_occ')
_RPTD = parse_date('date_rptd')
_INCOMES = f"(SELECT zip_code, community, {income()} AS income FROM zip_incomes)"

COUNT_INCIDENTS_BY_EXTRACT = """
SELECT 'incidents_2010_2019' AS source, count(*) AS row_count FROM incidents_2010_2019
UNION ALL SELECT 'incidents_2020_on', count(*) FROM incidents_2020_on
UNION ALL SELECT 'all', (SELECT count(*) FROM incidents_2010_2019) + (SELECT count(*) FROM incidents_2020_on)
"""

MONTHLY_COUNTS_BY_AREA = f"""
SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT area, {_OCC} AS d FROM {INCIDENTS} i) WHERE d IS NOT NULL GROUP BY ALL
"""

PEAK_MONTHS_BY_AREA = f"""
SELECT * FROM (SELECT area, year, month, crime_total,
  CAST(rank() OVER (PARTITION BY area, year ORDER BY crime_total DESC) AS INTEGER) AS month_rank
  FROM (SELECT area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crime_total
        FROM (SELECT area, {_OCC} AS d FROM {INCIDENTS} i) WHERE d IS NOT NULL GROUP BY ALL))
WHERE month_rank <= 3
"""

PART_OF_DAY_BY_PREMISE = f"""
SELECT premis_desc, {part_of_day()} AS part_of_day, count(*) AS incident_count FROM {INCIDENTS} i GROUP BY ALL
"""

PART_OF_DAY_BY_YEAR = f"""
SELECT CAST(year({_OCC}) AS INTEGER) AS year, {part_of_day()} AS part_of_day, count(*) AS incident_count
FROM {INCIDENTS} i WHERE premis_desc = 'STREET' GROUP BY ALL
"""

FIREARM_SHARE_BY_AREA_YEAR = f"""
SELECT area, year, count(*) AS incident_count, count(*) FILTER (WHERE f) AS firearm_count,
       (count(*) FILTER (WHERE f))::DOUBLE / count(*) AS firearm_share
FROM (SELECT area, CAST(year({_RPTD}) AS INTEGER) AS year, coalesce({FIREARM}, false) AS f FROM {INCIDENTS} i)
WHERE year IS NOT NULL GROUP BY area, year
"""

STATION_MONTHLY_LOAD = f"""
SELECT s.division, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT area, {_RPTD} AS d FROM {INCIDENTS} i) x JOIN police_stations s ON x.area = s.prec
WHERE d IS NOT NULL GROUP BY ALL
"""

MOCODE_FREQUENCY = f"""
SELECT mocode, count(*) AS occurrences, count(DISTINCT rid) AS incident_rows FROM (
  SELECT rid, unnest(regexp_split_to_array(mocodes, '[[:space:]]+')) AS mocode
  FROM (SELECT row_number() OVER () AS rid, mocodes FROM {INCIDENTS} i WHERE mocodes IS NOT NULL))
WHERE mocode <> '' GROUP BY mocode
"""

BUSIEST_DIVISIONS_TOP_N = f"""
SELECT division, incident_count, CAST(row_number() OVER (ORDER BY incident_count DESC, division) AS INTEGER) AS position
FROM (SELECT s.division, count(*) AS incident_count FROM {INCIDENTS} i JOIN police_stations s ON i.area = s.prec
      WHERE {FIREARM} GROUP BY s.division)
ORDER BY position LIMIT 20
"""

DESCENT_BY_ZIP = f"""
SELECT TRY_CAST(g.zipcode AS INTEGER) AS zip_code, {descent('i.vict_descent')} AS vict_descent, count(*) AS incident_count
FROM {INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
WHERE i.vict_descent IS NOT NULL AND TRY_CAST(g.zipcode AS INTEGER) IS NOT NULL GROUP BY ALL
"""

INCIDENTS_BY_INCOME_BAND = f"""
SELECT CASE WHEN z.zip_code IS NULL THEN 'no income row' WHEN z.income IS NULL THEN 'unknown'
            WHEN z.income < 40000 THEN 'low' WHEN z.income < 80000 THEN 'middle'
            WHEN z.income < 120000 THEN 'upper' ELSE 'high' END AS income_band, count(*) AS incident_count
FROM {INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
LEFT JOIN {_INCOMES} z ON TRY_CAST(g.zipcode AS INTEGER) = z.zip_code GROUP BY 1
"""

_DELAYS = f"(SELECT area, occ, rptd, CAST(rptd - occ AS INTEGER) AS delay FROM (SELECT area, {_OCC} AS occ, {_RPTD} AS rptd FROM {INCIDENTS} i) WHERE occ IS NOT NULL AND rptd IS NOT NULL)"

REPORT_DELAY_BY_YEAR = f"""
SELECT CAST(year(occ) AS INTEGER) AS year, count(*) AS incident_count, avg(delay)::DOUBLE AS mean_delay_days,
       max(delay) AS max_delay_days, (count(*) FILTER (WHERE delay > 30))::DOUBLE / count(*) AS late_share,
       count(*) FILTER (WHERE delay < 0) AS negative_count
FROM {_DELAYS} GROUP BY 1
"""

LATE_REPORTS_BY_AREA = f"""
SELECT area, CAST(year(rptd) AS INTEGER) AS year, count(*) AS late_count, max(delay) AS max_delay_days
FROM {_DELAYS} WHERE delay > 365 GROUP BY ALL
"""

CLEAN_INCOMES = f"SELECT zip_code, community, income FROM {_INCOMES}"

INCOME_EXTREME_ZIPS = f"""
SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY income DESC NULLS LAST, zip_code) AS INTEGER) AS position, zip_code, income
FROM {_INCOMES} QUALIFY position <= 3
UNION ALL
SELECT 'bottom', CAST(row_number() OVER (ORDER BY income ASC NULLS FIRST, zip_code) AS INTEGER) AS position, zip_code, income
FROM {_INCOMES} QUALIFY position <= 3
"""

REVERSE_GEOCODE_INCIDENTS = f"""
SELECT i.dr_no, i.lat, i.lon, g.zipcode FROM {INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
"""

INCIDENT_STATION_DISTANCE = "SELECT dr_no, area, distance_km FROM (" + with_distance(
    f"SELECT i.dr_no, i.area, i.lat, i.lon, s.y, s.x FROM {INCIDENTS} i JOIN police_stations s ON i.area = s.prec",
    "lat", "lon", "y", "x", "distance_km") + ")"

NEAREST_STATION_PER_INCIDENT = f"""
SELECT dr_no, area, CAST(arg_min(prec, struct_pack(d := d, p := prec)) AS INTEGER) AS nearest_prec, min(d) AS nearest_km FROM (
  {with_distance(f"SELECT r.*, s.prec, s.x, s.y FROM (SELECT dr_no, area, lat, lon, row_number() OVER () AS rid FROM {INCIDENTS} i WHERE {VALID_COORDS}) r CROSS JOIN police_stations s",
                 "lat", "lon", "y", "x", "d")}
) GROUP BY rid, dr_no, area
"""

INCIDENT_TIMESTAMPS = f"""
SELECT dr_no, {parse_timestamp('date_occ')} AS occurred_at, {parse_timestamp('date_rptd')} AS reported_at,
       CAST(epoch({parse_timestamp('date_occ')}) AS BIGINT) AS occurred_epoch,
       strftime({parse_timestamp('date_occ')}, '%Y-%m-%d %H:%M:%S') AS occurred_text
FROM {INCIDENTS} i
"""

LOAD_INCIDENTS = f"""
SELECT * REPLACE ({_RPTD} AS date_rptd, {_OCC} AS date_occ) FROM {INCIDENTS} i
"""


_COLS = ("dr_no, date_rptd, date_occ, time_occ, area, area_name, rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, "
         "mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc, weapon_used_cd, weapon_desc, status, "
         "status_desc, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4, location, cross_street, lat, lon")

DUPLICATE_INCIDENT_IDS = f"""
WITH t AS (SELECT {_COLS}, 'old' AS src FROM incidents_2010_2019 UNION ALL SELECT {_COLS}, 'new' FROM incidents_2020_on)
SELECT dr_no, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM t t2 WHERE t2.dr_no IS NOT DISTINCT FROM t1.dr_no)) AS distinct_versions,
       bool_or(src = 'old') AND bool_or(src = 'new') AS in_both
FROM t t1 GROUP BY dr_no HAVING count(*) >= 2
"""

DISTINCT_INCIDENTS = f"SELECT DISTINCT {_COLS} FROM {INCIDENTS} i"

MERGE_INCIDENT_EXTRACTS = f"""
WITH v AS (SELECT DISTINCT {_COLS} FROM {INCIDENTS} i)
SELECT dr_no, date_rptd, date_occ, area, status, lat, lon FROM v
WHERE dr_no IN (SELECT dr_no FROM v GROUP BY dr_no HAVING count(*) = 1)
"""

_TIME_BAD = "(time_occ IS NULL OR time_occ % 100 > 59 OR floor(time_occ / 100) > 23)"
_COORD_BAD = "(lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0)"

QUARANTINE_INVALID_INCIDENTS = f"""
SELECT dr_no, reasons FROM (SELECT dr_no, list_filter([
  CASE WHEN {_OCC} IS NULL THEN 'bad_occ_date' END,
  CASE WHEN {_RPTD} IS NULL THEN 'bad_rptd_date' END,
  CASE WHEN {_RPTD} < {_OCC} THEN 'rptd_before_occ' END,
  CASE WHEN {_TIME_BAD} THEN 'bad_time' END,
  CASE WHEN {_COORD_BAD} THEN 'bad_coordinates' END,
  CASE WHEN vict_age < 0 OR vict_age > 110 THEN 'bad_age' END], lambda x: x IS NOT NULL) AS reasons
  FROM {INCIDENTS} i) WHERE len(reasons) > 0
"""


def _quality_row(table: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS row_count,
  count(*) FILTER (WHERE {_OCC} IS NULL) AS bad_occ_date,
  count(*) FILTER (WHERE {_RPTD} IS NULL) AS bad_rptd_date,
  count(*) FILTER (WHERE {_COORD_BAD}) AS zero_or_null_coordinates,
  count(*) FILTER (WHERE vict_descent IS NULL) AS null_descent,
  count(*) FILTER (WHERE {_RPTD} < {_OCC}) AS rptd_before_occ,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT dr_no FROM {table} GROUP BY dr_no HAVING count(*) >= 2)) AS repeated_ids
FROM {table} i"""


DATA_QUALITY_SUMMARY = _quality_row("incidents_2010_2019") + "\nUNION ALL" + _quality_row("incidents_2020_on")


def _conflicts(kind: str, code: str, desc: str) -> str:
    return f"""
SELECT '{kind}' AS code_kind, CAST({code} AS INTEGER) AS code,
       list_sort(list_distinct(list({desc}) FILTER (WHERE {desc} IS NOT NULL))) AS descriptions, count(*) AS row_count
FROM {INCIDENTS} i WHERE {code} IS NOT NULL GROUP BY {code}
HAVING count(DISTINCT {desc}) + max(CASE WHEN {desc} IS NULL THEN 1 ELSE 0 END) >= 2"""


CRIME_CODE_DESCRIPTION_CONFLICTS = " UNION ALL ".join([
    _conflicts("crime", "crm_cd", "crm_cd_desc"), _conflicts("premise", "premis_cd", "premis_desc"),
    _conflicts("weapon", "weapon_used_cd", "weapon_desc")])

PREMISE_TEXT_VARIANTS = f"""
SELECT normal, list_sort(list_distinct(list(premis_desc))) AS variants, count(*) AS row_count
FROM (SELECT premis_desc, upper(trim(regexp_replace(premis_desc, '[[:space:]]+', ' ', 'g'))) AS normal
      FROM {INCIDENTS} i WHERE premis_desc IS NOT NULL)
GROUP BY normal HAVING count(DISTINCT premis_desc) >= 2
"""

ENRICH_INCOME_ZIP = f"""
WITH sel AS ({_SELECTED_ZIPS})
SELECT i.dr_no, i.lat, i.lon, g.zipcode, sel.zip_code, sel.income
FROM incidents_2010_2019 i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
JOIN sel ON TRY_CAST(g.zipcode AS INTEGER) = sel.zip_code
"""

ENRICH_ASSIGNED_STATION = f"""
SELECT i.dr_no, i.area, i.date_rptd, i.lat, i.lon, s.fid, s.division, s.x, s.y
FROM {INCIDENTS} i JOIN police_stations s ON i.area = s.prec
"""

ENRICH_NEAREST_DISTANCE = f"SELECT dr_no, year, area, lat, lon, min_distance, division FROM ({_NEAREST})"

_ZIP_BY_LOCATION = """(SELECT lat, lon, CASE WHEN count(DISTINCT TRY_CAST(zipcode AS INTEGER)) = 1
  THEN min(TRY_CAST(zipcode AS INTEGER)) END AS zip_code FROM geocodes GROUP BY lat, lon)"""

_FULL_BASE = f"""
SELECT i.dr_no, {_OCC} AS occ_date, {_RPTD} AS rptd_date, z.zip_code, inc.income, s.division, i.lat, i.lon, s.x, s.y,
       row_number() OVER () AS rid
FROM {INCIDENTS} i LEFT JOIN {_ZIP_BY_LOCATION} z ON i.lat = z.lat AND i.lon = z.lon
LEFT JOIN {_INCOMES} inc ON z.zip_code = inc.zip_code
LEFT JOIN police_stations s ON i.area = s.prec
"""

INCIDENT_ENRICHMENT_FULL = f"""
WITH base AS ({with_distance(_FULL_BASE, "lat", "lon", "y", "x", "assigned_km")}),
near AS (SELECT rid, min(d) AS nearest_km FROM ({with_distance(
    f"SELECT b.rid, b.lat, b.lon, s.y AS sy, s.x AS sx FROM ({_FULL_BASE}) b CROSS JOIN police_stations s", "lat", "lon", "sy", "sx", "d")})
    GROUP BY rid)
SELECT dr_no, occ_date, rptd_date, zip_code, income, division,
       CASE WHEN {VALID_COORDS} THEN assigned_km END AS assigned_km,
       CASE WHEN {VALID_COORDS} THEN near.nearest_km END AS nearest_km
FROM base LEFT JOIN near USING (rid)
"""


_VALID_WITH_STATION = f"""
SELECT i.area, i.lat, i.lon, s.division, s.y, s.x, row_number() OVER () AS rid
FROM {INCIDENTS} i JOIN police_stations s ON i.area = s.prec WHERE {VALID_COORDS}
"""

NEAREST_VS_ASSIGNED_MISMATCH = f"""
WITH a AS ({with_distance(_VALID_WITH_STATION, "lat", "lon", "y", "x", "assigned_km")}),
n AS (SELECT rid, min(d) AS nearest_km FROM ({with_distance(
    f"SELECT v.rid, v.lat, v.lon, s.y AS sy, s.x AS sx FROM ({_VALID_WITH_STATION}) v CROSS JOIN police_stations s",
    "lat", "lon", "sy", "sx", "d")}) GROUP BY rid)
SELECT division, count(*) AS incident_count, count(*) FILTER (WHERE nearest_km < assigned_km) AS mismatched_count,
       (count(*) FILTER (WHERE nearest_km < assigned_km))::DOUBLE / count(*) AS mismatched_share,
       avg(assigned_km - nearest_km) FILTER (WHERE nearest_km < assigned_km) AS mean_extra_km
FROM a JOIN n USING (rid) GROUP BY division
"""

DIVISION_DISTANCE_PERCENTILES = f"""
SELECT division, count(*) AS incident_count,
       max(CASE WHEN pos = ceil(n * 0.5) THEN distance END) AS p50_km,
       max(CASE WHEN pos = ceil(n * 0.9) THEN distance END) AS p90_km
FROM (SELECT division, distance, row_number() OVER (PARTITION BY division ORDER BY distance) AS pos,
             count(*) OVER (PARTITION BY division) AS n FROM ({_ASSIGNED}))
GROUP BY division
"""

MONTHLY_FIREARM_DISTANCE_TREND = f"""
SELECT year, month, avg(distance) AS average_distance, count(*) AS incident_count FROM ({_ASSIGNED}) GROUP BY year, month
"""

HEAVY_HITTER_CRIME_CODES = f"""
SELECT crm_cd, count(*) AS approx_count FROM {INCIDENTS} i GROUP BY crm_cd
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {INCIDENTS} j)
"""


_NEWER = "incidents_2020_on"

STREAM_DAILY_COUNTS_BY_AREA = f"""
SELECT area, d AS report_date, count(*) AS incident_count
FROM (SELECT area, {_RPTD} AS d FROM {_NEWER} i) WHERE d IS NOT NULL GROUP BY ALL
"""

STREAM_PEAK_MONTHS = f"""
SELECT * FROM (SELECT year, month, crime_total,
  CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS month_rank
  FROM (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS crime_total
        FROM (SELECT {_OCC} AS d FROM {_NEWER} i) WHERE d IS NOT NULL GROUP BY ALL))
WHERE month_rank <= 3
"""

STREAM_PART_OF_DAY_COUNTS = f"""
SELECT {part_of_day()} AS part_of_day, count(*) AS incident_count FROM {_NEWER} i WHERE premis_desc = 'STREET' GROUP BY 1
"""

STREAM_ASSIGNED_DISTANCE_BY_YEAR = f"""
SELECT year, round(avg(distance), 3) AS average_distance, count(*) AS incident_count FROM ({with_distance(
    f"SELECT CAST(year({_RPTD}) AS INTEGER) AS year, i.lat, i.lon, s.y, s.x FROM {_NEWER} i "
    f"JOIN police_stations s ON i.area = s.prec WHERE {VALID_COORDS} AND {FIREARM} AND {_RPTD} IS NOT NULL",
    "lat", "lon", "y", "x", "distance")}) GROUP BY year
"""

STREAM_DEDUP_INCIDENTS = f"""
SELECT dr_no, count(*) AS row_count, min({_RPTD}) AS first_report_date FROM {_NEWER} i
WHERE dr_no IS NOT NULL GROUP BY dr_no
"""

STREAM_WEEKLY_REPORT_WINDOWS = f"""
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, area, count(*) AS incident_count
FROM (SELECT area, {_RPTD} AS d FROM {_NEWER} i) WHERE d IS NOT NULL GROUP BY ALL
"""

STREAM_DISTRICT_SESSIONS = f"""
WITH days AS (SELECT rpt_dist_no, d, count(*) AS n FROM (SELECT rpt_dist_no, {_OCC} AS d FROM {_NEWER} i)
              WHERE d IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY rpt_dist_no ORDER BY d) > 2 THEN 0
                          WHEN lag(d) OVER (PARTITION BY rpt_dist_no ORDER BY d) IS NULL THEN 1 ELSE 0 END AS first_row,
                  CASE WHEN d - lag(d) OVER (PARTITION BY rpt_dist_no ORDER BY d) > 2 THEN 1 ELSE 0 END AS gap FROM days),
numbered AS (SELECT *, sum(first_row + gap) OVER (PARTITION BY rpt_dist_no ORDER BY d ROWS UNBOUNDED PRECEDING) AS sid
             FROM marked)
SELECT rpt_dist_no, min(d) AS session_start, max(d) AS session_end, sum(n)::BIGINT AS incident_count
FROM numbered GROUP BY rpt_dist_no, sid
"""

STREAM_LATE_REPORT_ALERTS = f"""
SELECT dr_no, area, occ_date, rptd_date, CAST(rptd_date - occ_date AS INTEGER) AS delay_days
FROM (SELECT dr_no, area, {_OCC} AS occ_date, {_RPTD} AS rptd_date FROM {_NEWER} i)
WHERE rptd_date - occ_date > 365
"""

INCREMENTAL_LOAD_INCIDENTS = f"SELECT dr_no, {_RPTD} AS date_rptd, {_OCC} AS date_occ, area, lat, lon FROM {INCIDENTS} i"


TOP_CRIME_CODES_PER_AREA = f"""
SELECT * FROM (SELECT area, crm_cd, count(*) AS incident_count,
  CAST(rank() OVER (PARTITION BY area ORDER BY count(*) DESC) AS INTEGER) AS code_rank
  FROM {INCIDENTS} i GROUP BY area, crm_cd) WHERE code_rank <= 5
"""

WEAPON_GROUP_BY_YEAR = f"""
SELECT CAST(year({_OCC}) AS INTEGER) AS year,
  CASE WHEN weapon_used_cd IS NULL THEN 'none' WHEN weapon_used_cd BETWEEN 100 AND 199 THEN 'firearm'
       WHEN weapon_used_cd BETWEEN 200 AND 299 THEN 'cutting' WHEN weapon_used_cd BETWEEN 300 AND 399 THEN 'blunt'
       WHEN weapon_used_cd BETWEEN 400 AND 499 THEN 'bodily force' WHEN weapon_used_cd BETWEEN 500 AND 599 THEN 'other'
       ELSE 'unlisted' END AS weapon_group, count(*) AS incident_count
FROM {INCIDENTS} i WHERE {_OCC} IS NOT NULL GROUP BY ALL
"""

VICTIM_AGE_BAND_BY_SEX = f"""
SELECT CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'minor' WHEN vict_age BETWEEN 18 AND 34 THEN '18-34'
            WHEN vict_age BETWEEN 35 AND 54 THEN '35-54' WHEN vict_age BETWEEN 55 AND 120 THEN '55+'
            WHEN vict_age = 0 THEN 'unknown' ELSE 'invalid' END AS age_band, vict_sex, count(*) AS incident_count
FROM {INCIDENTS} i GROUP BY ALL
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH c AS (SELECT area, CAST(year({_OCC}) AS INTEGER) AS year, count(*) AS incident_count
           FROM {INCIDENTS} i WHERE {_OCC} IS NOT NULL GROUP BY ALL)
SELECT c.area, c.year, c.incident_count, p.incident_count AS prev_count, c.incident_count - p.incident_count AS change
FROM c LEFT JOIN c p ON p.area = c.area AND p.year = c.year - 1
"""

ZIP_INCIDENT_INCOME = f"""
WITH inc AS {_INCOMES},
pairs AS (SELECT TRY_CAST(g.zipcode AS INTEGER) AS zip_code FROM {INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon)
SELECT inc.zip_code, inc.income,
       CAST(CASE WHEN inc.income IS NOT NULL THEN 1 + (SELECT count(*) FROM inc i2 WHERE i2.income > inc.income) END AS INTEGER) AS income_rank,
       (SELECT count(*) FROM pairs WHERE pairs.zip_code = inc.zip_code) AS incident_count
FROM inc
"""

UNMATCHED_COORDINATES = f"""
SELECT area, count(*) AS valid_count, count(*) FILTER (WHERE NOT matched) AS unmatched_count,
       count(DISTINCT CASE WHEN NOT matched THEN (lat, lon) END) AS unmatched_locations
FROM (SELECT i.area, i.lat, i.lon, EXISTS (SELECT 1 FROM geocodes g WHERE g.lat = i.lat AND g.lon = i.lon) AS matched
      FROM {INCIDENTS} i WHERE {VALID_COORDS})
GROUP BY area
"""

ZIP_WITHOUT_INCOME = f"""
SELECT g.zipcode, count(*) AS incident_count
FROM {INCIDENTS} i JOIN geocodes g ON i.lat = g.lat AND i.lon = g.lon
WHERE TRY_CAST(g.zipcode AS INTEGER) IS NULL
   OR TRY_CAST(g.zipcode AS INTEGER) NOT IN (SELECT zip_code FROM zip_incomes WHERE zip_code IS NOT NULL)
GROUP BY g.zipcode
"""


REPEAT_LOCATION_INCIDENTS = f"""
WITH days AS (SELECT area, lat, lon, d, count(*) AS n FROM (SELECT area, lat, lon, {_OCC} AS d FROM {INCIDENTS} i WHERE {VALID_COORDS})
              WHERE d IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, CASE WHEN d - lag(d) OVER (PARTITION BY area, lat, lon ORDER BY d) <= 30 THEN n ELSE n - 1 END AS repeats
           FROM days),
per_loc AS (SELECT area, lat, lon, sum(n) AS n, sum(repeats) AS repeats FROM marked GROUP BY ALL)
SELECT area, sum(n)::BIGINT AS incident_count, sum(repeats)::BIGINT AS repeat_count,
       sum(repeats)::DOUBLE / sum(n) AS repeat_share, count(*) FILTER (WHERE repeats > 0) AS repeat_locations
FROM per_loc GROUP BY area
"""


_CODES = "list_sort(list_distinct(list_filter(string_split_regex(mocodes, '\\s+'), lambda c: c <> '')))"
_CODED = f"(SELECT row_number() OVER () AS rid, crm_cd, {_CODES} AS codes FROM {INCIDENTS} i WHERE mocodes IS NOT NULL)"

MOCODE_PAIRS_BY_OFFENCE = f"""
WITH r AS (SELECT * FROM {_CODED} WHERE len(codes) > 0),
one AS (SELECT rid, crm_cd, unnest(codes) AS code FROM r),
n AS (SELECT crm_cd, count(*) AS n FROM r GROUP BY 1),
c AS (SELECT crm_cd, code, count(*) AS n FROM one GROUP BY 1, 2),
p AS (SELECT a.crm_cd, a.code AS code_a, b.code AS code_b, count(*) AS pair_count
      FROM one a JOIN one b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2, 3)
SELECT p.crm_cd, code_a, code_b, pair_count, ca.n AS count_a, cb.n AS count_b, n.n::DOUBLE * pair_count / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.crm_cd = p.crm_cd AND ca.code = code_a JOIN c cb ON cb.crm_cd = p.crm_cd AND cb.code = code_b
JOIN n ON n.crm_cd = p.crm_cd
"""

WEEKLY_OFFENCE_SPIKES = f"""
WITH w AS (SELECT area, crm_cd, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS incident_count
           FROM (SELECT area, crm_cd, {_OCC} AS d FROM {INCIDENTS} i) WHERE d IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT w.*, CASE WHEN week_start >= (SELECT min(week_start) FROM w) + 56 THEN coalesce((SELECT sum(o.incident_count)
        FROM w o WHERE o.area = w.area AND o.crm_cd = w.crm_cd AND o.week_start < w.week_start
          AND o.week_start >= w.week_start - 56), 0) / 8 END AS baseline_mean FROM w)
SELECT *, coalesce(incident_count >= 5 AND incident_count > baseline_mean + 3 * sqrt(baseline_mean), false) AS is_spike FROM b
"""


def _release_level(level: int, keys: str) -> str:
    """Rows still held back before a level (``r<level>``) with the size of their group in it."""
    return f"g{level} AS (SELECT *, count(DISTINCT dr_no) OVER (PARTITION BY {keys}) AS n FROM r{level})"


ANONYMISED_VICTIM_RELEASE = f"""
WITH r1 AS (SELECT dr_no, area, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'minor' WHEN vict_age BETWEEN 18 AND 34 THEN '18-34'
       WHEN vict_age BETWEEN 35 AND 54 THEN '35-54' WHEN vict_age BETWEEN 55 AND 120 THEN '55+'
       WHEN vict_age = 0 THEN 'unknown' ELSE 'invalid' END AS age_band, vict_sex,
  CASE WHEN vict_descent IS NOT NULL THEN {descent()} END AS descent
  FROM (SELECT *, {_RPTD} AS d FROM {INCIDENTS} i)),
{_release_level(1, 'area, year, month, age_band, vict_sex, descent')},
r2 AS (SELECT * EXCLUDE (n) FROM g1 WHERE n < 5), {_release_level(2, 'area, year, age_band, vict_sex, descent')},
r3 AS (SELECT * EXCLUDE (n) FROM g2 WHERE n < 5), {_release_level(3, 'area, year, age_band, vict_sex')},
r4 AS (SELECT * EXCLUDE (n) FROM g3 WHERE n < 5), {_release_level(4, 'area, year')}
SELECT DISTINCT 1 AS level, area, year, month, age_band, vict_sex, descent, n AS incident_count FROM g1 WHERE n >= 5
UNION ALL SELECT DISTINCT 2, area, year, NULL, age_band, vict_sex, descent, n FROM g2 WHERE n >= 5
UNION ALL SELECT DISTINCT 3, area, year, NULL, age_band, vict_sex, NULL, n FROM g3 WHERE n >= 5
UNION ALL SELECT DISTINCT 4, area, year, NULL, NULL, NULL, NULL, n FROM g4 WHERE n >= 5
"""

REPAIR_INCIDENT_COORDINATES = f"""
WITH i AS (SELECT dr_no, upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS address, lat, lon,
             {VALID_COORDS} AS valid FROM {INCIDENTS} i),
p AS (SELECT address, lat, lon, count(*) AS n FROM i WHERE valid AND address <> '' GROUP BY 1, 2, 3),
b AS (SELECT *, count(*) OVER (PARTITION BY address) - 1 AS other_pairs,
        row_number() OVER (PARTITION BY address ORDER BY n DESC, lat, lon) AS place FROM p)
SELECT i.dr_no, i.address, b.lat, b.lon, coalesce(b.n, 0) AS support, coalesce(other_pairs, 0) AS other_pairs
FROM i LEFT JOIN b ON i.address = b.address AND place = 1 WHERE NOT coalesce(i.valid, false)
"""

_PLACED_BY_INCOME = f"""
SELECT row_number() OVER () AS rid, q.quintile, i.lat, i.lon, s.y, s.x
FROM {INCIDENTS} i JOIN {_ZIP_BY_LOCATION} z ON i.lat = z.lat AND i.lon = z.lon
JOIN quintiles q ON q.zip_code = z.zip_code JOIN police_stations s ON s.prec = i.area
WHERE i.lat <> 0 AND i.lon <> 0
"""

POLICE_DISTANCE_BY_INCOME = f"""
WITH quintiles AS (SELECT *, CAST(5 * (row_number() OVER (ORDER BY income, zip_code) - 1) // count(*) OVER () + 1 AS INTEGER)
                     AS quintile FROM {_INCOMES} WHERE income IS NOT NULL),
rows AS MATERIALIZED ({_PLACED_BY_INCOME}),
a AS (SELECT quintile, count(*) AS n, avg(km) AS km FROM ({with_distance("SELECT * FROM rows", "lat", "lon", "y", "x", "km")}) GROUP BY 1),
m AS (SELECT quintile, avg(km) AS km FROM (SELECT rid, quintile, min(km) AS km FROM ({with_distance(
    "SELECT r.rid, r.quintile, r.lat, r.lon, s.y, s.x FROM rows r CROSS JOIN police_stations s", "lat", "lon", "y", "x", "km")})
    GROUP BY 1, 2) GROUP BY 1)
SELECT quintile, count(*) AS zip_count, min(income) AS min_income, max(income) AS max_income,
       coalesce(any_value(a.n), 0) AS incident_count, any_value(a.km) AS assigned_km, any_value(m.km) AS nearest_km
FROM quintiles LEFT JOIN a USING (quintile) LEFT JOIN m USING (quintile) GROUP BY quintile
"""

_EVERY_STATION = with_distance(
    f"SELECT p.area, p.lat, p.lon, p.n, s.prec, s.y, s.x FROM (SELECT area, lat, lon, count(*) AS n FROM {INCIDENTS} i "
    f"WHERE {VALID_COORDS} AND area IN (SELECT prec FROM police_stations) GROUP BY ALL) p CROSS JOIN police_stations s",
    "lat", "lon", "y", "x", "km")

STATION_WORKLOAD_BALANCE = f"""
WITH d AS ({_EVERY_STATION}),
e AS (SELECT *, min(km) FILTER (WHERE prec = area) OVER w AS own,
             row_number() OVER (PARTITION BY area, lat, lon ORDER BY km, prec <> area, prec) AS place
      FROM d WINDOW w AS (PARTITION BY area, lat, lon)),
t AS (SELECT prec, coalesce(sum(n) FILTER (WHERE prec = area), 0) AS assigned_count,
             coalesce(sum(n) FILTER (WHERE prec <> area AND km < own), 0) AS nearer_count,
             coalesce(sum(n) FILTER (WHERE prec <> area AND place = 1), 0) AS gained_count,
             coalesce(sum(n) FILTER (WHERE prec = area AND place > 1), 0) AS lost_count FROM e GROUP BY prec)
SELECT s.prec, s.division, coalesce(assigned_count, 0), coalesce(nearer_count, 0), coalesce(gained_count, 0), coalesce(lost_count, 0),
       coalesce(assigned_count + gained_count - lost_count, 0) FROM police_stations s LEFT JOIN t USING (prec)
"""

_ARREST = "coalesce(status IN ('AA', 'JA'), false)"

ADJUSTED_ARREST_RATES = f"""
WITH c AS (SELECT dr_no, area, crm_cd, CAST(year({_RPTD}) AS INTEGER) AS year, max(CAST({_ARREST} AS INTEGER)) AS arrest
           FROM {INCIDENTS} i WHERE {_RPTD} IS NOT NULL GROUP BY ALL),
u AS (SELECT crm_cd, year, avg(arrest) AS usual FROM c GROUP BY ALL)
SELECT area, year, count(*) AS case_count, sum(arrest) AS arrest_count, sum(usual) AS expected_arrests,
       CASE WHEN sum(usual) > 0 THEN sum(arrest) / sum(usual) END AS arrest_ratio
FROM c JOIN u USING (crm_cd, year) GROUP BY area, year
"""

SIMILAR_SOLVED_CASES = f"""
WITH i AS (SELECT dr_no, crm_cd, status, {_OCC} AS day, {_CODES} AS codes FROM {INCIDENTS} i),
s AS (SELECT dr_no, bool_or({_ARREST}) AS solved, bool_or(status = 'IC') AS open FROM i GROUP BY dr_no),
k AS (SELECT dr_no, crm_cd, max(day) AS day, list_distinct(flatten(list(codes) FILTER (WHERE codes IS NOT NULL))) AS codes,
             any_value(solved) AS solved, any_value(open) AS open FROM i JOIN s USING (dr_no) GROUP BY dr_no, crm_cd),
m AS (SELECT o.dr_no, o.crm_cd, p.dr_no AS solved_dr_no, p.day, len(list_intersect(o.codes, p.codes)) AS shared,
             shared::DOUBLE / (len(o.codes) + len(p.codes) - shared) AS similarity
      FROM k o JOIN k p ON o.crm_cd = p.crm_cd AND p.solved AND o.open AND NOT o.solved)
SELECT dr_no, crm_cd, row_number() OVER (PARTITION BY dr_no, crm_cd ORDER BY similarity DESC, day DESC NULLS LAST, solved_dr_no)
       AS match_rank, solved_dr_no, similarity FROM m WHERE shared > 0 QUALIFY match_rank <= 3
"""

NEAR_REPEAT_RISK = f"""
WITH e AS (SELECT row_number() OVER () AS rid, * FROM (
    SELECT DISTINCT dr_no, crm_cd, {_OCC} AS day, lat, lon FROM {INCIDENTS} i WHERE {VALID_COORDS} AND {_OCC} IS NOT NULL)),
p AS (SELECT a.crm_cd, abs(a.day - b.day) AS days, greatest(abs(round(10000 * a.lat) - round(10000 * b.lat)),
             abs(round(10000 * a.lon) - round(10000 * b.lon))) AS steps FROM e a JOIN e b ON a.crm_cd = b.crm_cd AND a.rid < b.rid),
q AS (SELECT crm_cd, CASE WHEN steps = 0 THEN 0 WHEN steps <= 20 THEN 1 WHEN steps <= 40 THEN 2 END AS d,
             CASE WHEN days <= 7 THEN 1 WHEN days <= 14 THEN 2 END AS t FROM p),
r AS (SELECT crm_cd, db, tb, count(*) FILTER (WHERE d = db AND t = tb) AS observed,
             (count(*) FILTER (WHERE d = db))::DOUBLE * count(*) FILTER (WHERE t = tb) / count(*) AS expected
      FROM q, (SELECT unnest([0, 1, 2]) AS db), (SELECT unnest([1, 2]) AS tb) GROUP BY ALL)
SELECT *, CASE WHEN expected > 0 THEN observed / expected END AS risk_ratio FROM r
"""

PROJECTED_MONTH_COUNTS = f"""
WITH r AS (SELECT year(o) * 12 + month(o) - 1 AS m, year(p) * 12 + month(p) - 1 AS p
           FROM (SELECT {_OCC} AS o, {_RPTD} AS p FROM {INCIDENTS} i) WHERE p >= o),
c AS (SELECT m, p - m AS lag, (SELECT max(p) FROM r) - m AS age, count(*) AS n FROM r GROUP BY m, p),
g AS (SELECT j, coalesce(sum(n) FILTER (WHERE lag <= j + 1) / nullif(sum(n) FILTER (WHERE lag <= j), 0), 1) AS growth
      FROM c JOIN (SELECT unnest(range((SELECT max(age) FROM c))) AS j) ON age > j GROUP BY j),
t AS (SELECT m, age, sum(n) AS n FROM c GROUP BY m, age)
SELECT m // 12 AS year, m % 12 + 1 AS month, n AS reported_count, n * coalesce(product(growth), 1) AS projected_count
FROM t LEFT JOIN g ON j >= age GROUP BY m, age, n
"""

_ON_EARTH = f"({VALID_COORDS} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
_LOCATION_ZIPS = f"""
WITH v AS (SELECT lat, lon, CAST(left(zipcode, 5) AS INTEGER) AS zip_code, count(*) AS n FROM geocodes
           WHERE {_ON_EARTH} AND regexp_full_match(zipcode, '[0-9]{{5}}(-[0-9]{{4}})?') GROUP BY ALL),
k AS (SELECT lat, lon, zip_code FROM v QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY n DESC, zip_code) = 1),
p AS (SELECT lat, lon, count(*) AS incident_count FROM {INCIDENTS} i WHERE {_ON_EARTH} GROUP BY lat, lon)
SELECT p.*, k.lat AS klat, k.lon AS klon, k.zip_code FROM p LEFT JOIN k
  ON (p.lat = k.lat AND p.lon = k.lon) OR NOT EXISTS (SELECT 1 FROM k o WHERE o.lat = p.lat AND o.lon = p.lon)
"""

COMPLETE_LOCATION_ZIPS = f"""
WITH d AS ({with_distance(_LOCATION_ZIPS, "lat", "lon", "klat", "klon", "km")}),
n AS (SELECT *, min(km) OVER (PARTITION BY lat, lon) AS least FROM d)
SELECT lat, lon, incident_count, zip_code, km AS distance_km FROM n WHERE klat IS NULL OR km < least + 0.001
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY klat, klon) = 1
"""

RAW_INCIDENTS = f"SELECT {_COLS} FROM {INCIDENTS} i"


# Statement per job name.
CHECKS = {
    "peak_months": PEAK_MONTHS,
    "peak_months_sql": PEAK_MONTHS_SQL,
    "street_by_part_of_day": STREET_BY_PART_OF_DAY,
    "street_by_part_of_day_rdd": STREET_BY_PART_OF_DAY,
    "descent_by_income_extremes": DESCENT_BY_INCOME_EXTREMES,
    "assigned_distance_by_year": ASSIGNED_DISTANCE_BY_YEAR,
    "assigned_distance_by_division": ASSIGNED_DISTANCE_BY_DIVISION,
    "nearest_distance_by_year": NEAREST_DISTANCE_BY_YEAR,
    "nearest_distance_by_division": NEAREST_DISTANCE_BY_DIVISION,
    "count_incidents_by_extract": COUNT_INCIDENTS_BY_EXTRACT,
    "monthly_counts_by_area": MONTHLY_COUNTS_BY_AREA,
    "peak_months_by_area": PEAK_MONTHS_BY_AREA,
    "part_of_day_by_premise": PART_OF_DAY_BY_PREMISE,
    "part_of_day_by_year": PART_OF_DAY_BY_YEAR,
    "firearm_share_by_area_year": FIREARM_SHARE_BY_AREA_YEAR,
    "station_monthly_load": STATION_MONTHLY_LOAD,
    "mocode_frequency": MOCODE_FREQUENCY,
    "busiest_divisions_top_n": BUSIEST_DIVISIONS_TOP_N,
    "descent_by_zip": DESCENT_BY_ZIP,
    "incidents_by_income_band": INCIDENTS_BY_INCOME_BAND,
    "report_delay_by_year": REPORT_DELAY_BY_YEAR,
    "late_reports_by_area": LATE_REPORTS_BY_AREA,
    "clean_incomes": CLEAN_INCOMES,
    "income_extreme_zips": INCOME_EXTREME_ZIPS,
    "reverse_geocode_incidents": REVERSE_GEOCODE_INCIDENTS,
    "incident_station_distance": INCIDENT_STATION_DISTANCE,
    "nearest_station_per_incident": NEAREST_STATION_PER_INCIDENT,
    "incident_timestamps": INCIDENT_TIMESTAMPS,
    "load_incidents": LOAD_INCIDENTS,
    "duplicate_incident_ids": DUPLICATE_INCIDENT_IDS,
    "distinct_incidents": DISTINCT_INCIDENTS,
    "merge_incident_extracts": MERGE_INCIDENT_EXTRACTS,
    "quarantine_invalid_incidents": QUARANTINE_INVALID_INCIDENTS,
    "data_quality_summary": DATA_QUALITY_SUMMARY,
    "crime_code_description_conflicts": CRIME_CODE_DESCRIPTION_CONFLICTS,
    "premise_text_variants": PREMISE_TEXT_VARIANTS,
    "enrich_income_zip": ENRICH_INCOME_ZIP,
    "enrich_assigned_station": ENRICH_ASSIGNED_STATION,
    "enrich_nearest_distance": ENRICH_NEAREST_DISTANCE,
    "incident_enrichment_full": INCIDENT_ENRICHMENT_FULL,
    "nearest_vs_assigned_mismatch": NEAREST_VS_ASSIGNED_MISMATCH,
    "division_distance_percentiles": DIVISION_DISTANCE_PERCENTILES,
    "monthly_firearm_distance_trend": MONTHLY_FIREARM_DISTANCE_TREND,
    "heavy_hitter_crime_codes": HEAVY_HITTER_CRIME_CODES,
    "stream_daily_counts_by_area": STREAM_DAILY_COUNTS_BY_AREA,
    "stream_peak_months": STREAM_PEAK_MONTHS,
    "stream_part_of_day_counts": STREAM_PART_OF_DAY_COUNTS,
    "stream_assigned_distance_by_year": STREAM_ASSIGNED_DISTANCE_BY_YEAR,
    "stream_dedup_incidents": STREAM_DEDUP_INCIDENTS,
    "stream_weekly_report_windows": STREAM_WEEKLY_REPORT_WINDOWS,
    "stream_district_sessions": STREAM_DISTRICT_SESSIONS,
    "stream_late_report_alerts": STREAM_LATE_REPORT_ALERTS,
    "incremental_load_incidents": INCREMENTAL_LOAD_INCIDENTS,
    "top_crime_codes_per_area": TOP_CRIME_CODES_PER_AREA,
    "weapon_group_by_year": WEAPON_GROUP_BY_YEAR,
    "victim_age_band_by_sex": VICTIM_AGE_BAND_BY_SEX,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE,
    "zip_incident_income": ZIP_INCIDENT_INCOME,
    "unmatched_coordinates": UNMATCHED_COORDINATES,
    "zip_without_income": ZIP_WITHOUT_INCOME,
    "repeat_location_incidents": REPEAT_LOCATION_INCIDENTS,
    "mocode_pairs_by_offence": MOCODE_PAIRS_BY_OFFENCE,
    "weekly_offence_spikes": WEEKLY_OFFENCE_SPIKES,
    "anonymised_victim_release": ANONYMISED_VICTIM_RELEASE,
    "repair_incident_coordinates": REPAIR_INCIDENT_COORDINATES,
    "police_distance_by_income": POLICE_DISTANCE_BY_INCOME,
    "station_workload_balance": STATION_WORKLOAD_BALANCE,
    "adjusted_arrest_rates": ADJUSTED_ARREST_RATES,
    "similar_solved_cases": SIMILAR_SOLVED_CASES,
    "near_repeat_risk": NEAR_REPEAT_RISK,
    "projected_month_counts": PROJECTED_MONTH_COUNTS,
    "complete_location_zips": COMPLETE_LOCATION_ZIPS,
    "street_by_part_of_day_batches": STREET_BY_PART_OF_DAY,
    "station_distance_by_sql_function": INCIDENT_STATION_DISTANCE,
    "station_distance_by_vectorised_udf": INCIDENT_STATION_DISTANCE,
    "assigned_station_by_broadcast": ENRICH_ASSIGNED_STATION,
    "assigned_station_by_sort_merge": ENRICH_ASSIGNED_STATION,
    "assigned_station_by_shuffle_hash": ENRICH_ASSIGNED_STATION,
    "assigned_station_by_nested_loop": ENRICH_ASSIGNED_STATION,
}
