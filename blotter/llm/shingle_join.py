"""Near-duplicate groups: Jaccard similarity of word shingles, searched with signature trees.

Documents that can be similar are brought together by keys from minimum
hashes.  Inside a group a signature tree holds one bitmap per document and, in
its nodes, the union of the bitmaps and the range of set sizes below.  Two
nodes are compared before what they hold: if their unions share too few bits
for any two documents to be similar enough, or everything below is connected
already, the pair is dropped.  What remains is compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from blotter.llm.batches import with_text_columns
from blotter.llm.text import materialise, table

SHINGLE = 5
#: Two documents link when PERCENT of their union is shared.
PERCENT = 75
#: A key is made of KEY_HASHES minimum hashes; documents at the threshold share none of KEYS keys with a
#: probability of (1 - 0.75 ** KEY_HASHES) ** KEYS, below one in a million.
KEY_HASHES, KEYS = 4, 40
#: Keys compared first.  They connect nearly all copies, so that few groups are left for the other keys.
FIRST_KEYS = 4
#: Documents compared in one task at once; larger groups are cut into blocks, and all blocks are compared.
BLOCK = 256
BITMAP_BITS, FANOUT = 2048, 8

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~IS_SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    value = np.where(inside, mixed((LOWER[data] + np.uint64(1)) * MULTIPLIER + at.astype(np.uint64)), np.uint64(0))
    return mixed(np.add.reduceat(value, starts))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of a shorter text, one hash of all its words."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total * MULTIPLIER + words[k:len(words) - width + 1 + k])
    return np.unique(total)


def minimum_keys(shingles: np.ndarray) -> np.ndarray:
    """KEYS keys, each of KEY_HASHES minimum hashes of the set."""
    draw = np.random.default_rng(2024)
    factors = draw.integers(1, 2**63, (KEYS, KEY_HASHES), np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.arange(1, KEYS + 1, dtype=np.uint64)
    least = np.full((KEYS * KEY_HASHES, 1), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        products = factors.reshape(-1, 1) * shingles[start:start + 1024]
        least = np.minimum(least, products.min(1, keepdims=True))
    for k in range(KEY_HASHES):
        keys = mixed(keys * MULTIPLIER + least.reshape(KEYS, KEY_HASHES)[:, k])
    return keys.view(np.int64)


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share at least PERCENT of their union."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= PERCENT * (len(both) - shared)


class SignatureTree:
    """Bitmaps of sets and, level by level, their unions with the sizes and labels below."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        for k, s in enumerate(sets):
            bits[k, (s % np.uint64(BITMAP_BITS)).astype(int)] = True
        sizes = np.array([len(s) for s in sets])
        # Every bit that a partner lacks stands for an element that it lacks, and it may lack a quarter at most.
        needed = bits.sum(1) - (100 - PERCENT) * sizes / 100
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), needed, sizes, sizes, labels, labels)]
        while len(self.levels[-1][0]) > 1:
            joins = (np.bitwise_or, np.minimum, np.minimum, np.maximum, np.minimum, np.maximum)
            starts = np.arange(0, len(self.levels[-1][0]), FANOUT)
            self.levels.append(tuple(join.reduceat(x, starts) for join, x in zip(joins, self.levels[-1], strict=True)))

    def level(self, k: int) -> tuple[np.ndarray, ...]:
        """Level ``k`` above the sets; the root stands for all levels above it."""
        return self.levels[min(k, len(self.levels) - 1)]


def possible(one: SignatureTree, other: SignatureTree, level: int, pairs: np.ndarray) -> np.ndarray:
    """Those node pairs of a level below which an unconnected link is possible."""
    a = [x[pairs[:, 0]] for x in one.level(level)]
    b = [x[pairs[:, 1]] for x in other.level(level)]
    shared = np.bitwise_count(a[0] & b[0]).sum(1)
    return pairs[(shared >= a[1]) & (shared >= b[1])
                 & (100 * a[3] >= PERCENT * b[2]) & (100 * b[3] >= PERCENT * a[2])
                 & ((a[4] != a[5]) | (b[4] != b[5]) | (a[4] != b[4]))]


def links_between(sets: list[np.ndarray], labels: np.ndarray, split: int = 0) -> list[tuple[int, int]]:
    """Links that connect all similar sets, without those that connect nothing new.

    Sets with equal labels are connected already.  With ``split``, only the
    first ``split`` sets are compared with the others.
    """
    labels = np.unique(labels, return_inverse=True)[1]
    one = SignatureTree(sets[:split] if split else sets, labels[:split] if split else labels)
    other = SignatureTree(sets[split:], labels[split:]) if split else one
    pairs = np.zeros((1, 2), int)
    for level in range(max(len(one.levels), len(other.levels)) - 1, -1, -1):
        pairs = possible(one, other, level, pairs)
        if level:  # on to the children of both
            down = np.array([level < len(t.levels) for t in (one, other)])
            steps = np.stack(np.divmod(np.arange(FANOUT ** 2), FANOUT), 1)
            pairs = np.unique((pairs[:, None] * np.where(down, FANOUT, 1) + steps * down).reshape(-1, 2), axis=0)
            pairs = pairs[(pairs < [len(t.level(level - 1)[0]) for t in (one, other)]).all(1)]
            pairs = pairs if split else pairs[pairs[:, 0] <= pairs[:, 1]]
    pairs = pairs[(pairs[:, 0] != pairs[:, 1]) | (split > 0)] + [0, split]
    found: list[tuple[int, int]] = []
    while len(pairs := pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]):
        # One pair for each document; then those that became connected drop out.
        tried = np.unique(pairs[:, 1], return_index=True)[1]
        for i, j in pairs[tried]:
            if labels[i] != labels[j] and linked(sets[i], sets[j]):
                found.append((i, j))
                labels[labels == labels[j]] = labels[i]
        pairs = np.delete(pairs, tried, axis=0)
    return found


def connected(links: DataFrame) -> DataFrame:
    """(id, label) for every document in ``links`` (a, b): label is the smallest id that it reaches.

    Each round first points the larger neighbours of a document to the
    smallest one around it, then its smaller neighbours, until all point
    straight to the smallest.  The number of rounds grows with the logarithm of
    the longest chain.  Every round is written to shared storage, and a
    document with very many links meets its smallest neighbour in a join whose
    large partitions Spark splits.
    """
    edges = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = materialise(both.groupBy("a").agg(F.min("b").alias("least")), "links")
        edges = materialise(both.join(least, "a").where("b > a")
                            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "links")
        least = materialise(edges.groupBy("a").agg(F.min("b").alias("least")), "links")
        edges = materialise(edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), "least")
                            .union(least).distinct().toDF("a", "b"), "links")
        further = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if further.union(edges.groupBy("a").count().where("count > 1").select("a")).isEmpty():
            return edges.toDF("id", "label")


def compare(tasks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) found by comparing the documents of each task.

    ``tasks`` has task, side, id and label: documents of side 0 are compared
    with those of side 1, or with each other where there is no side 1.  Tasks
    are small, so many of them are handed to Python together.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        sets = {i: shingle_set(t) for i, t in rows.drop_duplicates("id")[["id", "text"]].itertuples(index=False)}
        for _, own in rows.drop_duplicates(["task", "id"]).groupby("task"):
            # Copies have mostly the same smallest shingle and so stand side by side in the tree.
            own = own.assign(first=[sets[i][0] for i in own["id"]]).sort_values(["side", "first"])
            ids, sides = own["id"].to_numpy(), own["side"].to_numpy()
            split = int((sides == 0).sum()) if sides.any() else 0
            if len(ids) > 1 and split < len(ids) and (split or not sides.any()):
                found += [(ids[i], ids[j]) for i, j in
                          links_between([sets[i] for i in ids], own["label"].to_numpy(), split)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    tasks = materialise(tasks, "comparisons")
    bundles = tasks.count() // (4 * BLOCK) + 1
    return materialise(tasks.join(texts, "id").withColumn("bundle", F.pmod(F.xxhash64("task"), F.lit(bundles)))
                       .groupBy("bundle").applyInPandas(run, "a bigint, b bigint"), "links")


def grouped(members: DataFrame, impure: str) -> DataFrame:
    """Members (key, id, label) of groups that satisfy ``impure``, with the group's size.

    Groups that hold the same documents under several keys are returned once.
    """
    groups = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lowest"),
                                         F.max("label").alias("highest"), F.bit_xor(F.xxhash64("id")).alias("held"))
              .where(f"n > 1 and {impure}").groupBy("n", "held").agg(F.min("key").alias("key")))
    return members.join(materialise(groups.select("key", "n"), "groups"), "key")


def first_tasks(members: DataFrame) -> DataFrame:
    """Groups as tasks; larger ones in blocks, each compared only with itself."""
    block = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("n") / BLOCK))
    return grouped(members, "true").select(F.concat_ws(":", "key", block, block).alias("task"),
                                           F.lit(0).alias("side"), "id", "label")


def remaining_tasks(members: DataFrame) -> DataFrame:
    """Tasks that compare all documents of a group that are not yet connected.

    In a large group nearly all documents carry one label by now.  The others
    are compared with all blocks, their own included.
    """
    rows = materialise(grouped(members, "lowest <> highest"), "groups")
    small = rows.where(F.col("n") <= BLOCK).select(
        F.concat_ws(":", "key", F.lit(0), F.lit(0)).alias("task"),
        F.lit(0).alias("side"), "id", "label")
    counts = rows.where(F.col("n") > BLOCK).groupBy("key", "n", "label").count()
    main = materialise(counts.groupBy("key", "n").agg(F.max(F.struct("count", "label")).alias("main"))
                       .select("key", F.col("main.label").alias("main"),
                               F.ceil(F.col("main.count") / BLOCK).alias("blocks"),
                               F.ceil((F.col("n") - F.col("main.count")) / BLOCK).alias("others")), "groups")
    large = rows.where(F.col("n") > BLOCK).join(main, "key")
    draw = F.xxhash64("id", "key")
    at = F.when(F.col("label") == F.col("main"), F.pmod(draw, "blocks")).otherwise(
        F.col("blocks") + F.pmod(draw, "others"))
    # Block x of the others meets every block y up to its own number; the main blocks come first.
    own_row = F.when(F.col("at") >= F.col("blocks"),
                     F.transform(F.sequence(F.lit(0).cast("bigint"), "at"), lambda y: F.struct(F.col("at").alias("x"), y.alias("y"))))
    later = F.sequence(F.greatest("blocks", F.col("at") + 1), F.col("blocks") + F.col("others") - 1)
    own_column = F.when(F.greatest("blocks", F.col("at") + 1) < F.col("blocks") + F.col("others"),
                        F.transform(later, lambda x: F.struct(x.alias("x"), F.col("at").alias("y"))))
    none = F.array().cast("array<struct<x:bigint,y:bigint>>")
    pairs = F.concat(F.coalesce(own_row, none), F.coalesce(own_column, none))
    return small.union(large.withColumn("at", at).withColumn("pair", F.explode(pairs)).select(
        F.concat_ws(":", "key", "pair.x", "pair.y").alias("task"), (F.col("at") != F.col("pair.x")).cast("int").alias("side"),
        "id", "label"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose shingle sets are linked, directly or through others.

    Returns one row per input row: id, n_shingles, component_id (the smallest
    id in its group).  Texts without a word, null ones included, have no
    shingles and link with nothing; equal sets always link.  Rows that repeat
    an id are one document; a null id is a document alone.  An empty input
    gives an empty result.

    Equal sets are first reduced to one document.  Texts then travel only for
    documents that share a key with another, and after the first few keys only
    for groups that are not connected yet.
    """
    fields = [StructField("n_shingles", LongType()), StructField("set_id", StringType()),
              StructField("keys", ArrayType(LongType()))]

    def prepare(texts: list[str]) -> list:
        sets = [shingle_set(t) for t in texts]
        return [[len(s) for s in sets],
                [hashlib.blake2b(s.tobytes(), digest_size=16).hexdigest() if len(s) else None for s in sets],
                [minimum_keys(s) if len(s) else None for s in sets]]

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    prints = materialise(with_text_columns(texts, "text", fields, prepare).drop("text"), "shingle-keys")
    sets = materialise(prints.where("set_id is not null and id is not null").groupBy("set_id")
                       .agg(F.min("id").alias("first_id"), F.first("keys").alias("keys")), "shingle-sets")
    members = sets.select(F.col("first_id").alias("id"), F.posexplode("keys").alias("nr", "key"))
    members = members.withColumn("label", F.col("id"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = materialise(members.join(materialise(shared, "groups"), "key"), "shared-keys")
    candidates = materialise(texts.join(shared.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    links = compare(first_tasks(shared.where(F.col("nr") < FIRST_KEYS)), candidates)
    labels = connected(links)
    labelled = materialise(shared.drop("label").join(labels, "id", "left")
                           .withColumn("label", F.coalesce("label", "id")), "shared-keys")
    links = links.union(compare(remaining_tasks(labelled), candidates))
    final = connected(links).withColumnRenamed("id", "first_id")
    owners = materialise(sets.select("set_id", "first_id").join(final, "first_id", "left")
                         .select("set_id", F.coalesce("label", "first_id").alias("label")), "shingle-sets")
    return (prints.join(owners, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("label", "id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
