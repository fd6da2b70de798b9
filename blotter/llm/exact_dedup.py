"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of (digest, keep_id), bucketed and sorted by
digest.  A batch of documents is reduced to one row per digest, joined to the
index by a sort-merge anti-join that leaves the index where it lies, and the
digests seen for the first time are appended.  A later batch therefore costs
its own size plus one ordered read of the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import filled, materialise, table
from blotter.sources.workspace import fresh_dir

#: Runs of white space that are not yet a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(filled(text), UNEVEN_SPACE, " "), 256)


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> str:
    """Register the index stored at ``path``, which may be new, and return its table name.

    ``buckets`` must stay the same for one path; it defaults to the session's
    shuffle partitions, with which the anti-join moves neither side.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the copies among ``docs`` and everything indexed before; add the new texts to the index.

    Returns one row per input row: id, keep_id (the document that stays),
    group_size (rows of this batch with the text), kept, text_sha256.

    - Of equal texts in one batch the smallest id stays; a text that the index
      already holds keeps its earlier owner, whatever the ids.
    - Rows that repeat an id and its text are the same document and share its
      verdict.  A null id stays only where no copy has an id.
    - Null, empty and white-space-only texts: null equals empty; white space
      alone equals one space.
    - An empty input gives an empty result and leaves the index as it was.

    Only digests move between executors.  Counts are combined before the
    shuffle, and the rows of a much-copied text meet its verdict in a plain
    join of stored tables, whose large partitions Spark splits.
    """
    spark = docs.sparkSession
    rows = materialise(docs.select(F.col(id_col).alias("id"), F.unhex(text_digest(text_col)).alias("digest")),
                       "digests")
    # Stored, because Spark would otherwise join single rows before it counts them.
    groups = materialise(rows.groupBy("digest").agg(F.min("id").alias("first_id"),
                                                    F.count(F.lit(1)).alias("group_size")), "digest-groups")
    known = spark.table(index).hint("merge")
    found = materialise(groups.join(known, "digest", "left"), "known-digests")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    (groups.join(known, "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
     .repartition(buckets, "digest").write.insertInto(index))
    copied = (found.where((F.col("group_size") > 1) | F.col("keep_id").isNotNull())
              .select("digest", F.coalesce("keep_id", "first_id").alias("keep_id"), "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (rows.join(copied, "digest", "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns; of rows repeating one id and text, one."""
    digest = "digest_" + uuid.uuid4().hex
    stay = (deduplicate(docs, index, id_col, text_col).where("kept")
            .groupBy(F.col("text_sha256").alias(digest), F.col(id_col).alias(digest + "_id"))
            .agg(F.count(F.lit(1)).alias(digest + "_rows")))
    marked = docs.withColumn(digest, text_digest(text_col))
    joined = marked.join(stay.withColumnRenamed(digest, digest + "_key"),
                         (F.col(digest) == F.col(digest + "_key"))
                         & F.col(id_col).eqNullSafe(F.col(digest + "_id")))
    once = joined.where(F.col(digest + "_rows") == 1)
    repeated = joined.where(F.col(digest + "_rows") > 1).dropDuplicates([digest])
    return once.unionByName(repeated).select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, over a new index."""
    return deduplicate(table(spark, folder, "documents"), open_index(spark, fresh_dir(spark, "digest-index")))
