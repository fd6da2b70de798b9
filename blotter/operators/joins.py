"""Equi-joins with a caller-chosen physical strategy.

A strategy is one of Spark's join hints.  Spark silently ignores a hint it
does not know, so names are validated here first.  Every strategy returns
the same rows; only the physical operator differs:

* ``broadcast`` - broadcast hash join, if the hinted side has at most
  ``BROADCAST_ROWS`` rows and ``BROADCAST_BYTES``; beyond that Spark chooses,
* ``merge`` - sort-merge join,
* ``shuffle_hash`` - shuffled hash join,
* ``shuffle_replicate_nl`` - Cartesian product filtered by the condition;
  quadratic, so only sensible against a small side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")

# A side with more rows, or more bytes of text, is never broadcast by a hint.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 256 << 20

# Physical plan operator chosen by each strategy.
PLAN_NODES = {
    "broadcast": "BroadcastHashJoin",
    "merge": "SortMergeJoin",
    "shuffle_hash": "ShuffledHashJoin",
    "shuffle_replicate_nl": "CartesianProduct",
}


def validate_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
    return strategy


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is small enough to be sent to every executor, by its rows written as text."""
    size = F.octet_length(F.to_json(F.struct("*"))).cast("bigint")
    found = df.limit(BROADCAST_ROWS + 1).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes")).first()
    return found["rows"] <= BROADCAST_ROWS and (found["bytes"] or 0) <= BROADCAST_BYTES


def join_with_strategy(left: DataFrame, right: DataFrame, on, strategy: str | None = None,
                       how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right``, hinting ``right`` with the strategy.

    With no strategy, Catalyst chooses (broadcasting a side only when its
    estimated size is under the session's broadcast threshold).  The same
    holds for ``broadcast`` when ``right`` turns out to be too large for it.
    """
    if strategy is not None:
        validate_strategy(strategy)
    if strategy is None or strategy == "broadcast" and not fits_broadcast(right):
        return left.join(right, on, how)
    return left.join(right.hint(strategy), on, how)


def join_on_coordinates(points: DataFrame, geocodes: DataFrame, strategy: str | None = None,
                        lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Reverse-geocode by exact equality of both coordinates.

    No rounding or tolerance; a coordinate listed twice in ``geocodes``
    pairs twice; null coordinates never match.
    """
    return join_with_strategy(points, geocodes, [lat, lon], strategy)


def zip_as_int(zipcode) -> Column:
    """ZIP text read as a plain integer; other text (``90001-1234``) is null."""
    zipcode = F.col(zipcode) if isinstance(zipcode, str) else zipcode
    return zipcode.try_cast("int")
