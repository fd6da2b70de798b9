"""Quality filtering by fixed limits and a learned decision list.

Text statistics are Spark expressions.  A decision list is learned from the
statistics of labelled documents by sequential covering: a rule is grown one
threshold at a time until it covers almost only bad documents, pruned on rows
held back from growing, kept if it still holds there, and the documents it
covers are set aside before the next rule.  The list becomes one ordered
``CASE WHEN`` expression, so judging documents needs no Python.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import SPACE, bind, filled, held_out, table, words

#: Words in a window whose second occurrence counts as repetition.
WINDOW = 8

#: What a learned rule may test: name and SQL expression over the statistics.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the column ``stats``, a struct of counts over the whole text; a null text counts as empty.

    word_chars: code points in words.  n_symbols: characters of ``#*$%&|<>``.
    n_dup_lines: lines with a word that equal an earlier line.  n_repeat_words:
    words inside windows of eight words that occur at least twice.
    """
    text = filled(text_col)
    count = lambda kept: F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")
    lines = bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")), lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    counted = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.withColumn("stats", bind(F.struct(counted.alias("w"), lines.alias("l")), lambda s: F.struct(
        *[s["w"][n].alias(n) for n in ("n_words", "word_chars", "n_distinct_words", "n_repeat_words")],
        *[s["l"][n].alias(n) for n in ("n_lines", "n_dup_lines")],
        count("#*$%&|<>").alias("n_symbols"), count("A-Z").alias("n_capitals"),
        count("0-9").alias("n_digits"), count("!").alias("n_exclamations"))))


def repeated_words(w: Column) -> Column:
    """Number of words covered by windows of WINDOW words that occur at least twice, the first included.

    Window hashes come from doubling: two words, four, eight.  Only texts with
    an equal pair of hashes go on to the positions: sorted by hash, a window
    with an equal neighbour is repeated, and each such window covers the words
    up to the next one, eight at most.
    """
    def pairs(step: int):
        left = lambda h: F.greatest(F.size(h) - step, F.lit(0))
        return lambda h: F.zip_with(F.slice(h, 1, left(h)), F.slice(h, step + 1, left(h)),
                                    lambda a, b: F.xxhash64(a, b))

    hashes = F.transform(w, lambda x: F.xxhash64(x))
    step = 1
    while step < WINDOW:
        hashes = bind(hashes, pairs(step))
        step *= 2

    def shifted(a: Column, fill: Column) -> Column:
        return F.concat(F.slice(a, 2, F.size(a)), F.array(fill))

    def covered(positions: Column) -> Column:
        gaps = F.zip_with(positions, shifted(positions, F.lit(2**31 - 1)),
                          lambda here, following: F.least(following - here, F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def positions(by_hash: Column) -> Column:
        nothing = F.struct(F.lit(None).cast("long").alias("hash"), F.lit(-1).alias("at"))
        following = shifted(by_hash, nothing)
        earlier = F.concat(F.array(nothing), F.slice(by_hash, 1, F.size(by_hash) - 1))
        twice = F.zip_with(F.zip_with(by_hash, following, lambda a, b: F.struct(
            a["at"].alias("at"), a["hash"].alias("hash"), a["hash"].eqNullSafe(b["hash"]).alias("same"))), earlier,
            lambda a, b: F.when(a["same"] | a["hash"].eqNullSafe(b["hash"]), a["at"]))
        return F.sort_array(F.array_compact(twice))

    def count(h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bind(bind(by_hash, positions), covered))

    return F.when(F.size(w) <= WINDOW, 0).otherwise(bind(hashes, count)).cast("long")


def base_failed() -> Column:
    """Fixed limits: fewer than 20 words, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, values: np.ndarray, names: list[str]) -> np.ndarray:
        column = values[:, names.index(self.feature)]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def learn_rules(values: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.95,
                least_covered: int = 10, seed: int = 5) -> list[list[Condition]]:
    """Rules that each cover bad rows, in the order found; none if nothing separates them.

    A rule is accepted only if at least ``precision`` of the rows it covers are
    bad, among those held back for pruning as well as overall, and it covers
    ``least_covered`` bad rows.
    """
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), bool), []
    while (bad & left).sum() >= least_covered:
        rule = _pruned(_grown(values[left & ~held], bad[left & ~held], names), values[left & held], bad[left & held],
                       names)
        covered = left & _covers(rule, values, names)
        shares = [bad[covered & part].mean() if (covered & part).any() else 0.0 for part in (held, ~held)]
        if not rule or min(shares) < precision or (bad & covered).sum() < least_covered:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covers(rule: list[Condition], values: np.ndarray, names: list[str]) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(values), bool), *[c.covers(values, names) for c in rule]])


def _grown(values: np.ndarray, bad: np.ndarray, names: list[str], most_conditions: int = 4) -> list[Condition]:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    rule, inside = [], np.ones(len(bad), bool)
    while len(rule) < most_conditions and (bad & inside).any() and (~bad & inside).any():
        before, best = np.log2(bad[inside].mean()), (0.0, None)
        for k, name in enumerate(names):
            order = np.argsort(values[inside, k], kind="stable")
            column, hits = values[inside, k][order], np.cumsum(bad[inside][order])
            ends = np.flatnonzero(np.diff(column) > 0)  # between unequal neighbours
            if not len(ends):
                continue
            for above in (False, True):
                p = hits[-1] - hits[ends] if above else hits[ends]
                n = len(column) - 1 - ends if above else ends + 1
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    middle = float(column[ends[at]] + column[ends[at] + 1]) / 2
                    best = (gain[at], Condition(name, above, middle))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].covers(values, names)
    return rule


def _pruned(rule: list[Condition], values: np.ndarray, bad: np.ndarray, names: list[str]) -> list[Condition]:
    """Drop final conditions as long as the rule does at least as well on the rows held back."""
    def worth(r):
        covered = _covers(r, values, names)
        return (2 * bad[covered].mean() - 1) if covered.any() else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])


def verdict(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that rejects a row of statistics; null where none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(functools.reduce(lambda a, b: a & b, [c.column() for c in rule]), number).otherwise(found)
    return found


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_col: str = "doc_id",
        text_col: str = "text") -> list[list[Condition]]:
    """Learn rules from labelled documents that pass the fixed limits.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored; of
    several labels the lowest counts).  At most ``sample_rows`` documents,
    chosen by the hash of their id, are measured and reach the driver.
    """
    sample = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = (with_statistics(texts.join(F.broadcast(sample), "doc_id"))  # sample_rows pairs of numbers at most
            .select("quality", "stats.*")
            .select(base_failed(), F.col("quality") == 0, *[F.expr(f).cast("double") for f in FEATURES.values()])
            .collect())
    data = np.array(sorted(r for r in rows if not r[0]), float)
    return learn_rules(data[:, 2:], data[:, 1] == 1, list(FEATURES)) if len(data) else []


def judge(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """Add ``verdict``: the counts, base_failed, rule (number of the rule that rejects the text, else null), kept.

    All rows and other columns stay.  Null and empty texts have no words and
    fail the fixed limits.  Without rules only the fixed limits apply.  Equal
    texts are judged alike.
    """
    judged = with_statistics(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    judged = (judged.select("row", "stats.*").withColumn("base_failed", base_failed())
              .withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
    fields = [c for c in judged.columns if c != "row"]
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "verdict"],
                         F.struct(*fields).alias("verdict"))


def kept(docs: DataFrame, rules: list[list[Condition]], text_col: str = "text") -> DataFrame:
    """The input rows that pass, with all their columns."""
    judged = judge(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), rules)
    # Unlike a filter, which Spark would evaluate on its own below, this computes the verdict once.
    once = judged.select("row", F.explode(F.when(F.col("verdict.kept"), F.array(F.lit(1)))))
    return once.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document, with rules learned from the labelled ones outside the held-out quarter."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, fit(docs, labels)).select(
        "doc_id", *[f"verdict.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "rule")])
