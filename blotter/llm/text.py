"""Definitions that the text operators share: words, tables, intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.workspace import fresh_dir

#: A word is a run of characters other than the six ASCII white-space characters.
SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filled(column: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a text; empty for a text without one."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and values drawn once stay the same.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``, at most ``most`` of them; rows with about equal ``n`` stay or go together.

    Numbers of rows by the logarithm of ``n`` show where to stop, so no task sorts or sends more than what is kept.
    """
    counts = materialise(counts, "word-counts")
    level = F.floor(F.log2("n") * 8)
    least, total = 0, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    return counts.where(level >= least)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
