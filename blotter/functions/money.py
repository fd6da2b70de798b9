"""Currency text to whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_currency(c) -> Column:
    """``'$52,345'`` to 52345; cents are truncated; other text gives null.

    Every '$' and ',' is removed, the rest is read as an exact decimal and
    truncated toward zero, so ``'$33,887.50'`` is 33887 and ``'---'`` null.
    """
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.regexp_replace(c, r"[$,]", "")
    return cleaned.try_cast("decimal(38,18)").try_cast("int")
