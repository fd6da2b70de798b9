"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position from the hash of its id.  A
source's budget becomes a threshold on that position: a histogram of tokens by
source and hash bucket shows in which bucket the budget is reached, only that
bucket is split further, and the documents below the threshold are taken by a
filter.  Nothing is sorted, and a larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import SPACE, filled, materialise, table

#: Bits of the position that each of the two histograms resolves.
BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(filled(text), F.lit(f"[^{SPACE}]+")).cast("long")


def target_sizes(sources: DataFrame, weights=(1, 2, 3), most_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): shares of the total by weight.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at ``most_repeats`` times the source's size, and the rest is shared
    again by weight.  In the order of the level at which sources stop, running
    sums give the final level directly, without repeated rounds.  One row per
    source is sorted here, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights)))
    ranked = sources.withColumn("weight", weight).withColumn("cap", most_repeats * F.col("source_size"))
    stops = F.col("cap") / F.col("weight")
    before = Window.orderBy(stops, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left).withColumn("stops", stops)
    # The first source that does not stop below its level sets the level of all after it.
    level = F.min(F.when(F.col("stops") >= F.col("level"), F.struct("stops", "level"))).over(everything)["level"]
    return (levels.withColumn("final", level)
            .withColumn("target", F.least(F.col("weight") * F.coalesce("final", F.lit(0.0)), F.col("cap")))
            .select("source", "source_size", "target"))


def position(document: Column, seed: int) -> Column:
    """A document's fixed place between 0 and 2 ** (2 * BUCKET_BITS)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), document), 64 - 2 * BUCKET_BITS)


def measured(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Id, source, size and position of every document: the only reading of the texts."""
    return materialise(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        position(F.col(id_col), seed).alias("position")), "document-sizes")


def thresholds(sized: DataFrame, weights, most_repeats: float) -> DataFrame:
    """Per source: source_size, target, whole (copies that every document gets) and the threshold for one more."""
    coarse = F.shiftright("position", BUCKET_BITS).alias("bucket")
    histogram = materialise(sized.groupBy("source", coarse).agg(F.sum("size").alias("mass")), "size-histogram")
    targets = target_sizes(histogram.groupBy("source").agg(F.sum("mass").alias("source_size")), weights, most_repeats)
    whole = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    budgets = materialise(targets.withColumn("whole", whole)
                          .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-budgets")
    # The bucket in which each source's budget is reached, and what remains of the budget there.
    boundary = (_running(histogram, "bucket").alias("h")
                .join(budgets.alias("b"), F.col("h.source").eqNullSafe(F.col("b.source")))
                .where((F.col("reached") - F.col("mass") < F.col("budget")) & (F.col("reached") >= F.col("budget")))
                .select("h.source", "bucket", (F.col("budget") - F.col("reached") + F.col("mass")).alias("rest")))
    boundary = materialise(boundary, "mix-boundaries")
    fine = (sized.alias("s").join(boundary.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source"))
                                  & (F.shiftright("position", BUCKET_BITS) == F.col("bucket")))
            .groupBy("s.source", "position").agg(F.sum("size").alias("mass"), F.first("rest").alias("rest")))
    # Inside it, positions are taken as long as that brings the sum nearer to the budget.
    inner = (_running(fine, "position").where(F.col("reached") - F.col("mass") / 2 <= F.col("rest"))
             .groupBy("source").agg((F.max("position") + 1).alias("inside")))
    found = (budgets.alias("b")
             .join(boundary.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")), "left")
             .join(inner.alias("i"), F.col("b.source").eqNullSafe(F.col("i.source")), "left")
             .select("b.source", "source_size", "target", "whole",
                     F.coalesce("inside", F.shiftleft("bucket", BUCKET_BITS), F.lit(0)).alias("threshold")))
    return materialise(found, "mix-thresholds")


def copies() -> Column:
    return F.col("whole") + F.when(F.col("position") < F.col("threshold"), 1).otherwise(0)


def mix(docs: DataFrame, weights=(1, 2, 3), most_repeats: float = 3.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: id, source, size (words), source_size,
    target (words wanted of its source), copies, taken (size times copies).
    A source's taken words miss its target by at most about half of one
    document, the one at the threshold.  The same input and seed give the same
    mix, however the data is partitioned.

    Null texts have size 0; a null source is a source of its own; rows that
    repeat an id are taken or left together; a source without any word gets
    target 0.  An empty input gives an empty result.
    """
    sized = measured(docs, id_col, text_col, source_col, seed)
    limits = thresholds(sized, weights, most_repeats)
    return (sized.alias("s").join(limits.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .withColumn("copies", copies())
            .select(F.col("id").alias(id_col), F.col("s.source").alias(source_col), "size", "source_size", "target",
                    "copies", (F.col("size") * F.col("copies")).alias("taken")))


def mixed(docs: DataFrame, weights=(1, 2, 3), most_repeats: float = 3.0, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """The mix itself: each input row as often as ``mix`` takes it, with all its columns.

    Texts stay where they are: only the few rows of thresholds travel.
    """
    limits = thresholds(measured(docs, id_col, text_col, source_col, seed), weights, most_repeats)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("own"),
                       position(F.col(id_col), seed).alias("position"))
    taken = rows.join(limits, F.col("own").eqNullSafe(F.col("source"))).withColumn("copies", copies().cast("int"))
    return (taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def _running(histogram: DataFrame, by: str) -> DataFrame:
    """Running sum of mass in bucket order; a source has at most 2**BUCKET_BITS rows."""
    order = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    return histogram.withColumn("reached", F.sum("mass").over(order))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents with weights 1, 2, 3 in turn, each document at most three times."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken",
                                                         "source", "copies")
