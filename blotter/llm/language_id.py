"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of the letters in its
words.  The models live together in arrays sorted by n-gram hash, one column
per language.  Spark counts and weighs the n-grams, and workers map the arrays
from files.  A text's language is the
one whose model needs the fewest bits per letter.  Words repeat, so a worker
scores each word once and remembers it.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from blotter.llm.batches import small, with_text_columns
from blotter.llm.text import held_out, materialise, table

ORDER = 5
DISCOUNT = 0.75
UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}+")
#: Words remembered by a worker; the memory starts anew beyond that.
REMEMBERED = 500_000
#: Odd multiplier of the polynomial n-gram hash.
BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER characters that end at each letter of each word and at the word's end, as code points.

    Positions before the word are 0 and the end is 1.  Also returns the number of windows per word.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    letters = np.frombuffer("\1".join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.arange(len(letters))
    columns = [np.where(at - back >= starts, letters[np.maximum(at - back, 0)], 0) for back in range(ORDER - 1, -1, -1)]
    return np.stack(columns, 1).astype(np.uint64), sizes


def hashes(windows: np.ndarray, n: int, context: bool = False) -> np.ndarray:
    """Hash of the last ``n`` characters of each window, or of the ``n`` before the last."""
    part = windows[:, ORDER - 1 - n:ORDER - 1] if context else windows[:, ORDER - n:]
    value = np.full(len(windows), n + 1 + 16 * context, np.uint64)
    for k in range(n):
        value = (value + part[:, k]) * BASE
        value ^= value >> np.uint64(29)
    return value.view(np.int64)  # as Spark's columns have them


@dataclass
class LanguageModels:
    """Languages, and the name of the files with their log-probabilities of n-grams and log-weights of backing off."""

    name: str
    languages: list[str]
    lowest: np.ndarray
    limits: np.ndarray | None = None  # bits per letter above which a text is rejected, by language

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, end included, under each language."""
        (grams, log_p), (contexts, log_back) = _opened(self.name, len(self.languages))
        windows, sizes = letter_windows(words)
        total = np.zeros((len(windows), len(self.languages)), np.float32)
        left = np.arange(len(windows))
        for n in range(ORDER, 0, -1):
            at, known = _find(grams, hashes(windows[left], n))
            total[left[known]] += log_p[at[known]]
            left = left[~known]
            if n > 1 and len(left):
                at, seen = _find(contexts, hashes(windows[left], n - 1, context=True))
                total[left[seen]] += log_back[at[seen]]
        total[left] += self.lowest
        return np.add.reduceat(total, np.cumsum(sizes) - sizes, axis=0) if len(words) else total


def _find(table_: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table_, wanted), len(table_) - 1)
    return at, table_[at] == wanted


@functools.lru_cache(maxsize=1)
def _opened(name: str, languages: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Mapped keys and values of the n-grams and of the contexts."""
    return [(np.asarray(np.memmap(SparkFiles.get(f"{name}-{part}-keys"), np.int64, "r")),
             np.asarray(np.memmap(SparkFiles.get(f"{name}-{part}-values"), np.float32, "r")).reshape(-1, languages))
            for part in ("grams", "contexts")]


def _columns(n: int) -> list[str]:
    """Hashes that an n-gram determines: its own, its context's, and those of the shorter n-grams at its end."""
    return [name for k in range(n, 0, -1) for name in ([f"gram{k}", f"context{k}"] if k > 1 else ["gram1"])]


def window_counts(words: DataFrame) -> DataFrame:
    """How often each language has each ORDER-gram, from rows of lang, word and n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 1):
            windows, sizes = letter_windows(batch.column(1).to_pylist())
            owner = pa.array(np.repeat(np.arange(len(batch)), sizes))
            made = [hashes(windows, k - (kind == "context"), kind == "context")
                    for kind, k in ((name[:-1], int(name[-1])) for name in _columns(ORDER))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(2).take(owner), *map(pa.array, made)],
                                             ["lang", "n", *_columns(ORDER)])

    schema = "lang string, n bigint, " + ", ".join(f"{name} bigint" for name in _columns(ORDER))
    return (words.select("lang", "word", "n").mapInArrow(run, schema)
            .groupBy("lang", *_columns(ORDER)).agg(F.sum("n").alias("n")))


def fit(words: DataFrame) -> LanguageModels | None:
    """Interpolated Kneser-Ney models from rows of lang, word and n, how often it occurs; None without rows.

    The highest order uses counts, lower ones the number of different
    characters seen before an n-gram.  For every n-gram known to any language
    all languages get their probability, backing off where they never saw it.
    """
    found = materialise(window_counts(words), "letter-windows")
    languages = sorted(r["lang"] for r in found.select("lang").distinct().collect())
    if not languages:
        return None
    each = lambda make: F.array(*[make(k) for k in range(len(languages))])
    kinds = each(lambda k: F.sum(F.when(F.col("count")[k] > 0, 1.0).otherwise(0.0)))
    counts = {ORDER: materialise(found.groupBy(*_columns(ORDER)).agg(
        each(lambda k: F.sum(F.when(F.col("lang") == languages[k], F.col("n")).otherwise(0)).cast("double"))
        .alias("count")), "letter-counts")}
    for n in range(ORDER - 1, 0, -1):
        counts[n] = materialise(counts[n + 1].groupBy(*_columns(n)).agg(kinds.alias("count")), "letter-counts")

    # From single characters upwards, so that each order can build on the one below.
    discounted = lambda k: F.greatest(F.col("count")[k] - DISCOUNT, F.lit(0.0)) / F.greatest(F.col("total")[k], F.lit(1.0))
    sums = [each(lambda k: F.sum(F.col("count")[k])).alias("total"), kinds.alias("kinds")]
    share = each(lambda k: F.when(F.col("total")[k] > 0, DISCOUNT * F.col("kinds")[k] / F.greatest(F.col("total")[k], F.lit(1.0)))
                 .otherwise(1.0)).alias("share")  # goes to the order below
    alphabet = counts[1].count() + 1
    first = counts[1].agg(*sums).select("total", share).first()
    lowest = np.array(first["share"]) / alphabet
    below = materialise(counts[1].withColumn("total", F.array(*map(F.lit, first["total"]))).select(
        F.col("gram1").alias("key"), each(lambda k: discounted(k) + float(lowest[k])).alias("p")), "letter-models")
    grams, contexts = [below], []
    for n in range(2, ORDER + 1):
        heads = materialise(counts[n].groupBy(f"context{n}").agg(*sums).select(f"context{n}", "total", share), "letter-contexts")
        below = materialise(
            counts[n].join(heads, f"context{n}").join(below.withColumnRenamed("key", f"gram{n - 1}"), f"gram{n - 1}")
            .select(F.col(f"gram{n}").alias("key"),
                    each(lambda k: discounted(k) + F.col("share")[k] * F.col("p")[k]).alias("p")), "letter-models")
        grams.append(below)
        contexts.append(heads.select(F.col(f"context{n}").alias("key"), F.col("share").alias("p")))
    name = f"languages-{uuid.uuid4().hex}"
    for part, tables in (("grams", grams), ("contexts", contexts)):
        send_sorted(functools.reduce(DataFrame.union, tables), f"{name}-{part}")
    return LanguageModels(name, languages, np.log(lowest).astype(np.float32))


def send_sorted(rows: DataFrame, name: str) -> None:
    """Hand keys, and logarithms of p, to all executors as two files in the order of the keys.

    The driver holds a few thousand rows at a time.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.log(batch.column(1).flatten().to_numpy()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).to_numpy().tobytes()], pa.binary()),
                                              pa.array([values.tobytes()], pa.binary())], ["keys", "values"])

    folder = tempfile.mkdtemp()  # only the source of addFile, which sends the files to every executor
    paths = [os.path.join(folder, f"{name}-{part}") for part in ("keys", "values")]
    with open(paths[0], "wb") as keys, open(paths[1], "wb") as values:
        for row in rows.select("key", "p").orderBy("key").mapInArrow(pack, "keys binary, values binary").toLocalIterator():
            keys.write(row["keys"])
            values.write(row["values"])
    for path in paths:
        rows.sparkSession.sparkContext.addFile(path)


def chosen_documents(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by hash; all of a language that has no more."""
    shares = {r["lang"]: per_language / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not shares:
        return docs.select("lang", "text")
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    return docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 40)) / (1 << 40) < share).select("lang", "text")


def train(docs: DataFrame, per_language: int = 5_000, calibration_rows: int = 2000) -> LanguageModels | None:
    """Models from documents with text and lang; None if no document has both.

    They learn from every word of about ``per_language`` documents of each
    language.  That bounds the models, which every executor holds, and leaves a
    rare language all of its documents.  Limits for rejection come from at most ``calibration_rows`` documents,
    chosen by the hash of their text: 1.15 times the bits per letter that 99%
    of a language's documents stay below.
    """
    labelled = materialise(chosen_documents(docs.where("lang is not null and text is not null"), per_language),
                           "language-samples")
    models = fit(labelled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                 .where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    if models is None:
        return None
    sample = labelled.orderBy(F.xxhash64("text"), "text").limit(calibration_rows).select("lang", "text").collect()
    bits = Identifier(models).identify([r["text"] for r in sample])[2]
    models.limits = np.array([1.15 * np.quantile([b for b, r in zip(bits, sample) if r["lang"] == x] or [np.inf], 0.99)
                              for x in models.languages])
    return models


class Identifier:
    """Models and the words that this worker has scored."""

    def __init__(self, models: LanguageModels):
        self.models, self.rows = models, {}
        self.scores = np.zeros((0, len(models.languages)), np.float32)

    def identify(self, texts: list[str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: language, posterior probability, bits per letter, rejected."""
        words = [LETTERS.findall(t.lower()) for t in texts]
        new = list({w for parts in words for w in parts if w not in self.rows})
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows, self.scores = {}, self.scores[:0]
            new = list({w for parts in words for w in parts})
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.vstack([self.scores, self.models.word_scores(new)])
        total = np.stack([self.scores[np.fromiter(map(self.rows.__getitem__, parts), np.int64, len(parts))]
                          .sum(0, dtype=float) for parts in words]) if words else self.scores[:0]
        letters = np.array([sum(map(len, parts)) + len(parts) for parts in words])
        best = total.argmax(1)
        share = 1 / np.exp(np.maximum(total - total.max(1, keepdims=True), -700)).sum(1)
        bits = -total.max(1) / np.log(2) / np.maximum(letters, 1)
        none = letters == 0
        limits = np.full(len(self.models.languages), np.inf) if self.models.limits is None else self.models.limits
        return ([UNKNOWN if n else self.models.languages[b] for b, n in zip(best, none)],
                np.where(none, 0.0, share), bits, none | (bits > limits[best]))


#: The identifier that this worker uses, by the name of its models; scored words last from task to task.
_IN_USE: dict[str, Identifier] = {}


def identify_language(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (posterior with equal priors), bits_per_letter and rejected, from the text alone.

    lang_pred is a learned language, or ``und`` for null texts and texts
    without a letter, with score 0.  ``rejected`` marks texts that even the
    best model fits worse than nearly all documents it learned from: another
    language, or no language.  Without models everything is ``und``.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("bits_per_letter", DoubleType()), StructField("rejected", BooleanType())]
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits_per_letter": F.lit(0.0),
                                 "rejected": F.lit(True)})

    def compute(texts: list[str]) -> list:
        if models.name not in _IN_USE:
            _IN_USE.clear()
            _IN_USE[models.name] = Identifier(models)
        return list(_IN_USE[models.name].identify(texts))

    return with_text_columns(docs, text_col, fields, compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with models that never saw the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = train(docs.where(~held_out(F.col("doc_id"))))
    return (identify_language(docs.select("doc_id", "text"), models)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_letter",
                    "rejected"))
