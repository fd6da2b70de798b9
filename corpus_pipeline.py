"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage reads what the stage before wrote, so that a failed run can go on
from the last complete stage and no stage repeats another's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import exact_dedup, lexicon_bpe, quality_rules, shingle_join, source_mix
from blotter.llm.text import materialise, table
from blotter.sources.workspace import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from the labelled ones."""
    rules = quality_rules.fit(docs, table(spark, folder, "labels"))
    return quality_rules.kept(docs, rules)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.without_copies(docs, exact_dedup.open_index(spark, fresh_dir(spark, "digest-index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near duplicates, the one with the smallest id."""
    dropped = shingle_join.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(materialise(dropped, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return source_mix.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and the text as the ids spell it."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], lexicon_bpe.TOKENIZER_FILE)
    lexicon = lexicon_bpe.build_lexicon(docs, tokenizer)
    encoded = materialise(lexicon_bpe.encode(docs.drop("n_chars"), lexicon, keep_text=False), "encoded")
    return lexicon_bpe.decode(encoded, lexicon).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
