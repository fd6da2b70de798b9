"""Classifying columns: parts of the day, descent labels, firearms, bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day as half-open hour ranges [start, end) with their labels
# (morning, afternoon, evening); every other hour, and a null time, is night.
PART_OF_DAY_RANGES = [(5, 12, "Πρωί"), (12, 17, "Απόγευμα"), (17, 21, "Βράδυ")]
NIGHT = "Νύχτα"

# Victim descent codes and their labels; any other code is Unknown.
DESCENT_LABELS = [
    (["B"], "Black"),
    (["W"], "White"),
    (["H", "L", "M"], "Hispanic/Latin/Mexican"),
]
UNKNOWN_DESCENT = "Unknown"

# Income bands as half-open ranges [low, high) of the yearly median income.
INCOME_BANDS = [(None, 40000, "low"), (40000, 80000, "middle"),
                (80000, 120000, "upper"), (120000, None, "high")]
UNKNOWN_INCOME = "unknown"
NO_INCOME_ROW = "no income row"

# Weapon codes whose decimal text starts with this prefix are firearms.
FIREARM_PREFIX = "1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(hhmm) -> Column:
    """Hour of an ``HHMM`` integer: divide by 100 and truncate."""
    return (_col(hhmm) / 100).cast("int")


def bucket(value, ranges, default) -> Column:
    """Label a value by the first half-open range ``[lo, hi)`` holding it."""
    value = _col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def part_of_day(time_occ, ranges=PART_OF_DAY_RANGES, default=NIGHT) -> Column:
    """Part of the day of an ``HHMM`` time; null or out-of-range is night."""
    return bucket(hour_of(time_occ), ranges, default)


def recode(code, mapping=DESCENT_LABELS, default=UNKNOWN_DESCENT) -> Column:
    """Map codes to labels, case-sensitively; anything else is ``default``."""
    code = _col(code)
    expr = None
    for codes, label in mapping:
        cond = code.isin(codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def descent_label(code) -> Column:
    return recode(code)


def has_code_prefix(code, prefix: str = FIREARM_PREFIX) -> Column:
    """True when an integer code written in decimal starts with ``prefix``.

    So prefix '1' matches 1, 10, 100-199 and 1000; a null code never matches.
    The null test is written out so that it reaches the Parquet reader.
    """
    code = _col(code)
    return code.isNotNull() & code.cast("string").startswith(prefix)


def is_firearm(code="weapon_used_cd") -> Column:
    return has_code_prefix(code, FIREARM_PREFIX)


def valid_coordinates(lat="lat", lon="lon") -> Column:
    """Both coordinates present and neither is zero (never null).

    Written as plain comparisons so that the scan can skip row groups.
    """
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def income_band(income) -> Column:
    income = _col(income)
    return F.when(income.isNull(), UNKNOWN_INCOME).otherwise(bucket(income, INCOME_BANDS, UNKNOWN_INCOME))


# Weapon groups as inclusive code ranges; a null code is 'none', others 'unlisted'.
WEAPON_GROUPS = [(100, 199, "firearm"), (200, 299, "cutting"), (300, 399, "blunt"),
                 (400, 499, "bodily force"), (500, 599, "other")]
NO_WEAPON = "none"
UNLISTED_WEAPON = "unlisted"

# Victim age bands as inclusive ranges; 0 means unknown, negative or null is invalid.
AGE_BANDS = [(1, 17, "minor"), (18, 34, "18-34"), (35, 54, "35-54"), (55, 120, "55+"), (0, 0, "unknown")]
INVALID_AGE = "invalid"


def inclusive_bucket(value, ranges, default, null_label=None) -> Column:
    """Label a value by the first inclusive range ``[lo, hi]`` holding it."""
    value = _col(value)
    expr = F.when(value.isNull(), F.lit(null_label if null_label is not None else default))
    for lo, hi, label in ranges:
        expr = expr.when((value >= lo) & (value <= hi), label)
    return expr.otherwise(default)


def weapon_group(code="weapon_used_cd") -> Column:
    return inclusive_bucket(code, WEAPON_GROUPS, UNLISTED_WEAPON, NO_WEAPON)


def age_band(age="vict_age") -> Column:
    return inclusive_bucket(age, AGE_BANDS, INVALID_AGE, INVALID_AGE)
