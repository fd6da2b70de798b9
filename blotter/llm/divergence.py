"""How far the sources of each language differ in their words.

Tasks count words with Arrow's own text and grouping functions and send only
partial counts.  The counts of one word in all sources of a language then lie
in one row, and tasks turn blocks of such rows into probabilities and add up
the divergences of all pairs of sources.  All arithmetic is on whole numbers,
so the result does not depend on the order or the size of the blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import small
from blotter.llm.text import filled, materialise, table

#: A term is a run of ASCII letters and characters beyond ASCII; all else separates terms.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A task sends its partial counts when it holds this many.
HELD_COUNTS = 400_000
#: Words compared at once.
BLOCK_TERMS = 2048
#: The terms of one language are dealt over this many groups, which different tasks compare.
TERM_GROUPS = 256
#: Probabilities are whole numbers of this unit.
UNIT = 10**9

COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_batch(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term, by language and source."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), pattern=SEPARATORS)
    terms = pc.list_flatten(pieces)
    real = pc.not_equal(terms, "")
    terms = terms.filter(real).dictionary_encode()
    each = pa.table({"row": pc.list_parent_indices(pieces).filter(real), "term": terms.indices})
    by_row = each.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    by_group = pa.table({"lang": lang.indices.take(by_row["row"]), "source": source.indices.take(by_row["row"]),
                         "term": by_row["term"], "n": by_row["count_all"]}).group_by(
        ["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    return pa.table({"lang": lang.dictionary.take(by_group["lang"]), "source": source.dictionary.take(by_group["source"]),
                     "term": terms.dictionary.take(by_group["term"]), "n": by_group["n_sum"],
                     "docs": by_group["count_all"]})


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(
        ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in small(batches, 2):
        held.append(_count_batch(batch))
        if sum(map(len, held)) > HELD_COUNTS:
            held = [_merged(held)]
            if len(held[0]) > HELD_COUNTS // 2:
                yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from _merged(held).to_batches(max_chunksize=50_000)


def term_counts(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """One row per language and term found in at least ``least_docs`` of its documents: lang, term, n, counts.

    ``counts`` lists the sources that have the term, with their number of
    occurrences; ``n`` is their sum.
    """
    parts = docs.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS)
    return (parts.repartition("lang", "term")  # serves both groupings
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _probability(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)) by long division, three digits at a time."""
    rest, whole, share = count + 2, total + 2 * terms, np.zeros(np.broadcast(count, total).shape, dtype=np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whole part of the triangular discrimination (p - q)^2 / (p + q)."""
    return (p - q)**2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, the terms that a source uses more than its language; at the end, each pair's sum over all terms."""
    sums: dict[str, np.ndarray] = {}
    names: dict[str, list[str]] = {}

    def rows(lang: str, part: str, source: list, item: list, value: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(source), pa.string()), pa.array(source, pa.string()),
                                           pa.array([part] * len(source), pa.string()), pa.array(item, pa.string()),
                                           pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        places = defaultdict(list)
        for k, lang in enumerate(batch.column("lang").to_pylist()):
            places[lang].append(k)
        for lang, found in places.items():
            about = batch.slice(found[0], 1).to_pylist()[0]  # the same for all terms of the language
            names[lang] = [s["source"] for s in about["sources"]]
            column = {s: k for k, s in enumerate(names[lang])}
            totals = np.array([s["n"] for s in about["sources"]], dtype=np.int64)
            pairs = sums.setdefault(lang, np.zeros((len(totals), len(totals)), dtype=np.int64))
            for start in range(0, len(found), BLOCK_TERMS):
                block = batch.select(["term", "n", "counts"]).take(pa.array(found[start:start + BLOCK_TERMS]))
                lists = block.column("counts")
                at = pc.list_parent_indices(lists).to_numpy()
                held = pc.list_flatten(lists)
                which = np.array([column[s] for s in held.field("source").to_pylist()], dtype=np.int64)
                counts = np.zeros((len(block), len(totals)), dtype=np.int64)
                counts[at, which] = held.field("n").to_numpy()
                p = _probability(counts, totals, about["terms"])
                usual = _probability(block.column("n").to_numpy(), np.int64(about["total"]), about["terms"])[:, None]
                for k in range(len(totals)):
                    pairs[k] += _apart(p[:, [k]], p).sum(axis=0)
                row, source = np.nonzero((counts > 0) & (p > usual))
                terms = block.column("term").take(pa.array(row)).to_pylist()
                yield rows(lang, "term", [names[lang][k] for k in source], terms, _apart(p, usual)[row, source])
    for lang, pairs in sums.items():
        a, b = np.nonzero(~np.eye(len(pairs), dtype=bool))
        yield rows(lang, "pair", [names[lang][k] for k in a], [names[lang][k] for k in b], pairs[a, b])


def source_divergence(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set a source apart.

    Reads the columns text, lang and source; null counts as the empty text.
    Returns lang, source, part, item, value, rank.  Part ``pair`` has a row for
    every other source of the language, part ``term`` the ``most_terms`` terms
    that are most over-represented in the source.  Equal values are ranked by
    item.  A source without frequent terms is compared by its smoothed counts;
    a language without any has pairs of value 0.  No documents, no rows.
    """
    docs = docs.select(*[filled(c).alias(c) for c in ("lang", "source", "text")])
    terms = materialise(term_counts(docs, least_docs), "term-counts")
    used = (terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n")))
    sources = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"))
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources")))
    sources = materialise(sources, "source-totals")
    totals = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("total"))
    about = sources.join(totals, "lang").withColumn("dealt", F.explode(F.sequence(F.lit(0), F.lit(TERM_GROUPS - 1))))
    dealt = terms.withColumn("dealt", F.pmod(F.xxhash64("term"), F.lit(TERM_GROUPS)).cast("int"))
    found = materialise(dealt.join(about, ["lang", "dealt"]).mapInArrow(
        _compare, "lang string, source string, part string, item string, value bigint"), "divergences")
    every = (sources.select("lang", F.explode("sources.source").alias("source"), "sources")
             .select("lang", "source", F.explode("sources.source").alias("item")).where("source <> item"))
    pairs = (every.withColumn("value", F.lit(0).cast("bigint"))
             .unionByName(found.where("part = 'pair'").drop("part"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                                        F.row_number().over(best).alias("rank"))
    return ranked(pairs, "pair").unionByName(
        ranked(found.where("part = 'term'"), "term").where(F.col("rank") <= most_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(table(spark, folder, "documents"))
