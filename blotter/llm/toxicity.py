"""Toxicity scores from a small convolutional text classifier.

Words are hashed to rows of an embedding table, and so are their beginnings,
which inflected forms share.  Filters of several widths slide over the words, and the strongest response of each filter anywhere in the
text feeds a logistic output.  Training and scoring are numpy; a gradient
passes only through the positions of the strongest responses.  All labelled
documents take part in training: they are dealt into shares, every share
improves a copy of the model, and Spark averages the changes, round by round.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from blotter.llm.batches import with_text_columns
from blotter.llm.text import held_out, materialise, table

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Bytes of a word's beginning that has an embedding of its own.
STEM = 4
#: Weights by name; all are kept in one matrix of rows of DIMENSIONS numbers.
SHAPES = {"embedding": (BUCKETS, DIMENSIONS), "out": (FILTERS * len(WIDTHS),), "bias": (1,),
          **{f"filter{w}": (w, DIMENSIONS, FILTERS) for w in WIDTHS}}
#: Documents and bytes of text of a share, about.
SHARE_ROWS, SHARE_BYTES = 5000, 32 << 20
#: Times that the shares' changes are averaged.
ROUNDS = 8
#: Changes travel as whole multiples of this, so that their sums do not depend on their order.
UNIT = 2.0 ** -30
#: Empty positions after each text, so that no filter sees two texts.
PADDING = max(WIDTHS)
#: ASCII letters in lower case, digits as they are, other ASCII as a space; bytes of other letters stay.
PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its beginning (0 is the padding after each text), and where each text starts."""
    split = [t.encode().translate(PLAIN).split() for t in texts]
    starts = np.cumsum([0, *[len(w) + PADDING for w in split]])[:-1].astype(np.int64)
    ids = np.zeros((sum(len(w) + PADDING for w in split), 2), np.int32)
    for start, words in zip(starts, split, strict=True):
        for k, keys in enumerate((words, [w[:STEM] for w in words])):
            ids[start:start + len(words), k] = np.fromiter(map(zlib.crc32, keys), np.uint32, len(words)) % (BUCKETS - 1) + 1
    return ids, starts


def packed_words(texts: list[str]) -> list[bytes]:
    """What ``word_buckets`` gives for each text, in two bytes a bucket."""
    ids, starts = word_buckets(texts)
    return [part.tobytes() for part in np.split(ids.astype(np.uint16), starts[1:])] if texts else []


def unpacked_words(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What ``word_buckets`` gives for the texts together."""
    ids = np.frombuffer(b"".join(packed), np.uint16).reshape(-1, 2).astype(np.int32)
    return ids, np.cumsum([0, *[len(p) // 4 for p in packed]])[:-1].astype(np.int64)


class Classifier:
    """Embeddings, one filter bank per width, and the output layer."""

    def __init__(self, matrix: np.ndarray | None = None, seed: int = 3):
        """A copy of the model with these weights, or a new one."""
        rows = {name: -(-int(np.prod(shape)) // DIMENSIONS) for name, shape in SHAPES.items()}
        self.matrix = np.zeros((sum(rows.values()), DIMENSIONS), np.float32) if matrix is None else matrix.copy()
        self.weights, start = {}, 0
        for name, shape in SHAPES.items():
            part = self.matrix[start:start + rows[name]].reshape(-1)
            self.weights[name] = part[:int(np.prod(shape))].reshape(shape)
            start += rows[name]
        if matrix is None:
            draw = np.random.default_rng(seed)
            for name, weights in self.weights.items():
                weights[:] = -2 if name == "bias" else draw.normal(0, 0.3, weights.shape)
            self.weights["embedding"] /= 30  # small at first, so that words never seen in training hardly respond
            self.weights["embedding"][0] = 0

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return self.weights["embedding"][ids[..., 0]] + self.weights["embedding"][ids[..., 1]]

    def responses(self, embedded: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at each position."""
        total = embedded @ self.weights[f"filter{width}"][0]
        for k in range(1, width):
            total[:-k] += embedded[k:] @ self.weights[f"filter{width}"][k]
        return total

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of the label for each text; an empty text gets the model's answer to no response."""
        return self.score_words(*word_buckets(texts))

    def score_words(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The same for texts that are word buckets already."""
        embedded = self.embed(ids)
        pooled = np.hstack([np.maximum.reduceat(self.responses(embedded, w), starts) for w in WIDTHS])
        return _sigmoid(np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"]).astype(float)

    def fit(self, texts: list[str], labels: np.ndarray, updates: int = 600) -> Classifier:
        """Learn from these texts; without any the model stays as it is."""
        return self.learn(*word_buckets(texts), labels, updates) if texts else self

    def learn(self, ids: np.ndarray, starts: np.ndarray, labels: np.ndarray, updates: int, batch: int = 64,
              rate: float = 0.01, blanked: float = 0.4, seed: int = 4) -> Classifier:
        """Minimise the log loss with Adam, in about ``updates`` steps but at least one pass over all texts.

        A share ``blanked`` of the words, drawn anew each time, is left out, so
        that the model learns every telling word and not only the strongest.
        """
        ends = np.append(starts[1:], len(ids))
        draw = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(max(1, round(updates / -(-len(starts) // batch)))):
            order = draw.permutation(len(starts))
            for begin in range(0, len(order), batch):
                step += 1
                rows = order[begin:begin + batch]
                part = np.concatenate([ids[starts[r]:ends[r]] for r in rows])
                part[draw.random(len(part)) < blanked] = 0
                first = np.cumsum([0, *(ends[rows] - starts[rows])])[:-1]
                self._update(self._gradient(part, first, labels[rows].astype(np.float32)), moments, rate, step)
        return self

    def _gradient(self, ids: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
        ends, pooled, places, embedded = np.append(starts[1:], len(ids)), [], [], self.embed(ids)
        for width in WIDTHS:
            response = self.responses(embedded, width)
            at = np.stack([s + response[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
            places.append(at)
            pooled.append(response[at, np.arange(FILTERS)])
        values = np.maximum(np.hstack(pooled), 0)
        error = (_sigmoid(values @ self.weights["out"] + self.weights["bias"]) - labels) / len(labels)
        gradient = {"out": values.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.weights["out"] * (values > 0)
        rows, parts = [], []
        for k, width in enumerate(WIDTHS):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            bank, change = self.weights[f"filter{width}"], np.zeros_like(self.weights[f"filter{width}"])
            for j in range(width):
                word = ids[np.minimum(places[k] + j, len(ids) - 1)]
                change[j] = np.einsum("nf,nfd->df", own, self.embed(word))
                part = (own[:, :, None] * bank[j].T).reshape(-1, DIMENSIONS)
                for column in (0, 1):
                    rows.append(word[..., column].ravel())
                    parts.append(part)
            gradient[f"filter{width}"] = change
        touched, back_to = np.unique(np.concatenate(rows), return_inverse=True)
        change = np.zeros((len(touched), DIMENSIONS), np.float32)
        np.add.at(change, back_to, np.concatenate(parts))
        gradient["embedding"] = (touched[touched > 0], change[touched > 0])
        return gradient

    def _update(self, gradient: dict, moments: dict, rate: float, step: int) -> None:
        for name, change in gradient.items():
            rows, change = change if isinstance(change, tuple) else (slice(None), change)
            first, second = moments[name]
            first[rows] = 0.9 * first[rows] + 0.1 * change
            second[rows] = 0.999 * second[rows] + 0.001 * change ** 2
            self.weights[name][rows] -= (rate * first[rows] / (1 - 0.9 ** step)
                                         / (np.sqrt(second[rows] / (1 - 0.999 ** step)) + 1e-8))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_thresholds(scores: np.ndarray, labels: np.ndarray, langs: list, least_positive: int = 20,
                    counts: np.ndarray | None = None) -> dict:
    """For each language the threshold with the best F1; key None holds that of all rows together.

    Each entry stands for ``counts`` documents, or one.  Languages with fewer
    than ``least_positive`` positive documents use the common threshold.
    """
    counts = np.ones(len(scores), np.int64) if counts is None else counts

    def best(s: np.ndarray, y: np.ndarray, n: np.ndarray) -> float:
        order = np.argsort(-s)
        hits, s = np.cumsum((y * n)[order]), s[order]
        last = np.append(s[:-1] > s[1:], True)  # equal scores stay together
        at = int(np.argmax(np.where(last, 2 * hits / (np.cumsum(n[order]) + max(1, hits[-1])), -1)))
        return float(s[at] + (s[at + 1] if at + 1 < len(s) else 0)) / 2

    groups = {lang: np.array([x == lang for x in langs]) for lang in set(langs) - {None}}
    found = {lang: best(scores[own], labels[own], counts[own]) for lang, own in groups.items()
             if (labels * counts)[own].sum() >= least_positive}
    return found | {None: best(scores, labels, counts) if labels.any() else 0.5}


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents with ``words``, the buckets of their words, in place of the text.

    Only the buckets are shuffled, and labels are never sent whole to every
    executor.  ``aside`` marks the fifth of the texts that chooses thresholds,
    ``place`` orders the documents at random, and ``bytes`` is the text's size.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    placed = docs.where("doc_id is not null").select(
        "doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("place"), F.octet_length("text").alias("bytes"),
        (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("aside"))
    packed = with_text_columns(placed, "text", [StructField("words", BinaryType())], lambda texts: [packed_words(texts)],
                               keep_text=False)
    return packed.join(known.hint("merge"), "doc_id").drop("doc_id")


def packed_shares(labelled: DataFrame, shares: int) -> DataFrame:
    """Deal documents (words, toxic, place) into ``shares`` rows, each with the word buckets of its documents."""
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        ids, starts = unpacked_words(rows["words"].to_pylist())
        packed = (ids.astype(np.uint16), starts, rows["toxic"].to_numpy().astype(np.int8))
        return pa.table([pa.array([x.tobytes()], pa.binary()) for x in packed], ["ids", "starts", "toxic"])

    return (labelled.select("words", "toxic", "place").groupBy(F.pmod("place", F.lit(shares)).alias("share"))
            .applyInArrow(pack, "ids binary, starts binary, toxic binary"))


def improved(model: Classifier, shares: DataFrame, seed: int) -> Classifier:
    """The model after each share has trained a copy of it: every row of weights moves by the mean of its changes."""
    shared = shares.sparkSession.sparkContext.broadcast(model.matrix)  # a fixed size, about 2 MB
    moves = [f"move{k}" for k in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, starts, toxic in zip(*batch.columns, strict=True):
                own = Classifier(shared.value).learn(
                    np.frombuffer(ids.as_py(), np.uint16).reshape(-1, 2).astype(np.int32),
                    np.frombuffer(starts.as_py(), np.int64), np.frombuffer(toxic.as_py(), np.int8),
                    SHARE_ROWS // 64, seed=seed)
                change = np.rint((own.matrix - shared.value).astype(float) / UNIT).astype(np.int64)
                changed = np.flatnonzero(change.any(1))
                yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, change[changed].T.copy())], ["row", *moves])

    changes = shares.mapInArrow(run, "row bigint, " + ", ".join(f"{m} bigint" for m in moves))
    mean = changes.groupBy("row").agg(*[(F.sum(m) / F.count(m) * UNIT).alias(m) for m in moves]).toArrow()
    after = Classifier(model.matrix)
    after.matrix[mean["row"].to_numpy()] += np.stack([mean[m].to_numpy() for m in moves], 1).astype(np.float32)
    shared.unpersist()
    return after


def train(docs: DataFrame, labels: DataFrame) -> tuple[Classifier, dict]:
    """Fit on all labelled documents: a model and its thresholds by language.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (null is
    ignored).  A fifth of the texts serves only to choose the thresholds.  The
    model stays untrained when the other documents do not have both labels.
    """
    labelled = materialise(labelled_words(docs, labels), "labelled-words")
    fitted = labelled.where(~F.col("aside"))
    found = {r["toxic"]: r for r in fitted.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).collect()}
    if len(found) < 2:
        return Classifier(), {None: 0.5}
    size = max(sum(r["n"] for r in found.values()) / SHARE_ROWS, sum(r["bytes"] for r in found.values()) / SHARE_BYTES)
    shares = materialise(packed_shares(fitted, max(1, round(size))), "training-shares")
    model = Classifier()
    for k in range(ROUNDS):
        model = improved(model, shares, seed=k)
    rest = (_with_scores(labelled.where("aside"), model, "words", unpacked_words)
            .groupBy("lang", "toxic", F.round("score", 3).alias("score")).count().toPandas())
    if rest.empty:
        return model, {None: 0.5}
    return model, best_thresholds(rest["score"].to_numpy(), rest["toxic"].to_numpy(), rest["lang"].tolist(),
                                  counts=rest["count"].to_numpy())


def _with_scores(docs: DataFrame, model: Classifier, text_col: str, read: Callable = word_buckets) -> DataFrame:
    """Add ``score``, with ``read`` turning values of ``text_col`` into word buckets."""
    shared = docs.sparkSession.sparkContext.broadcast(model.matrix)  # a fixed size, about 2 MB
    return with_text_columns(docs, text_col, [StructField("score", DoubleType())],
                             lambda texts: [Classifier(shared.value).score_words(*read(texts))])


def score_toxicity(docs: DataFrame, model: Classifier, thresholds: dict, text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """Add ``score`` (0 to 1, from the text alone) and ``toxic`` (score at or above the language's threshold).

    Null and empty texts get the score of a text without any response.  Null
    and unknown languages use the common threshold.  All rows and columns
    stay; repeated texts score alike.
    """
    limit = F.lit(thresholds[None])
    for lang, threshold in thresholds.items():
        limit = F.when(F.col(lang_col) == lang, threshold).otherwise(limit) if lang is not None else limit
    return _with_scores(docs, model, text_col).withColumn("toxic", F.col("score") >= limit)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, *train(docs.where(~held_out(F.col("doc_id"))), labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")
