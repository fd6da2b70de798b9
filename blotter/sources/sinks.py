"""Writers: replace a table folder with a DataFrame's rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    CSV output gets a header row; every row and the full text of every
    cell are written.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the written table (cuts the lineage).

    The returned DataFrame reads the files written now; a later run that
    replaces the folder makes it stale, as with any replaced table, so read
    the folder again after a rerun.
    """
    write_table(df, path, fmt)
    reader = spark.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def latest_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The rows and the number of the last version stored at ``path``; (None, 0) if there is none."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    number = stored.agg(F.max("version")).first()[0]
    return (stored.where(F.col("version") == number).drop("version"), number) if number else (None, 0)


def add_version(spark: SparkSession, df: DataFrame, path: str, number: int) -> DataFrame:
    """Store ``df`` beside the earlier versions, which it may read, and return the stored rows.

    A version appears when all its rows are written.  Earlier ones stay until
    the storage's own retention removes them.
    """
    df.withColumn("version", F.lit(number)).write.mode("append").partitionBy("version").parquet(path)
    return spark.read.parquet(path).where(F.col("version") == number).drop("version")
