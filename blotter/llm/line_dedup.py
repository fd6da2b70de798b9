"""Removes long lines that many documents repeat, such as notices and boilerplate.

Most lines occur once, so they should not be shuffled only to find that out.
Two Bloom filters tell them apart: one holds the hashes seen once, the other
those seen twice.  Tasks fill a pair of filters each, and pairs are merged
piece by piece.  Only lines that the second filter knows are suspected
repeats; these are counted exactly by their digests, and only documents that
hold one are joined with what they lose.

The filters grow with the number of lines up to ``MOST_BITS``.  Beyond that
more lines are suspected and counted for nothing; the result is the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from blotter.llm.batches import small
from blotter.llm.text import materialise, table

#: White space that does not count at the ends of a line.
SPACE_BYTES = b"\x20\x09\x0A\x0B\x0C\x0D"
#: Bits of a filter for each line, and the most bits altogether (64 MB), which bounds what is broadcast.
LINE_BITS, MOST_BITS = 8, 1 << 29
#: Filters travel in pieces of this many bytes.
PIECE = 1 << 16


def line_digests(text: str, least_chars: int) -> list[bytes | None]:
    """A 128-bit digest of each line's key, or None for a line whose key is shorter than ``least_chars`` code points.

    The key is the line without white space at its ends, with A-Z in lower case.
    """
    found: list[bytes | None] = []
    for line in text.encode().lower().split(b"\n"):  # bytes change only ASCII letters
        key = line.strip(SPACE_BYTES)
        long = len(key) >= least_chars and (len(key) >= 4 * least_chars
                                            or len(key.decode()) >= least_chars)
        found.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return found


def bit_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bit masks of each hash in a filter: two bits, from its lower and its upper half."""
    halves = np.stack([hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)]) % np.uint64(bits)
    return (halves >> np.uint64(3)).astype(np.int64), np.uint8(1) << (halves & np.uint64(7)).astype(np.uint8)


def holds(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at, mask = bit_places(hashes, len(bloom) * 8)
    return ((bloom[at] & mask) != 0).all(axis=0)


def add_seen(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Add hashes to the filter of those seen once, and those that it holds already to the filter of those seen twice."""
    values, counts = np.unique(hashes, return_counts=True)
    again = (counts > 1) | holds(once, values)
    for bloom, chosen in ((once, values), (twice, values[again])):
        np.bitwise_or.at(bloom, *bit_places(chosen, len(bloom) * 8))


def merge_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Twice-seen pieces from sorted parts: seen twice in one part, or once in two."""
    piece, once, twice = None, None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([zlib.compress(twice, 1)])],
                                              ["piece", "twice"])
    for batch in batches:
        for row in batch.to_pylist():
            new_once, new_twice = (np.frombuffer(zlib.decompress(row[c]), np.uint8) for c in ("once", "twice"))
            if row["piece"] != piece:
                if piece is not None:
                    yield done()
                piece, once, twice = row["piece"], new_once.copy(), new_twice.copy()
            else:
                twice |= new_twice | (once & new_once)
                once |= new_once
    if piece is not None:
        yield done()


def twice_seen(hashes: DataFrame, bits: int) -> np.ndarray:
    """The Bloom filter of all values that occur twice or more in the lists of column ``hashes``."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            add_seen(once, twice, batch.column("hashes").flatten().to_numpy().view(np.uint64))
        size = min(PIECE, bits // 8)
        for piece in np.flatnonzero(once.reshape(-1, size).any(axis=1)):
            part = slice(piece * size, (piece + 1) * size)
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), *[
                pa.array([zlib.compress(f[part], 1)]) for f in (once, twice)]], ["piece", "once", "twice"])

    parts = hashes.select("hashes").mapInArrow(fill, "piece int, once binary, twice binary")
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge_pieces, "piece int, twice binary")
    found = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():  # MOST_BITS at most
        part = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        found[row["piece"] * len(part):(row["piece"] + 1) * len(part)] = part
    return found


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _long_lines(texts: DataFrame, least_chars: int) -> DataFrame:
    """For each small batch of texts, the hashes of their long lines, each once for a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 0):
            found = [d for t in batch.column(0).to_pylist() for d in set(line_digests(t or "", least_chars)) if d]
            yield pa.RecordBatch.from_arrays([pa.array([_hashes(found).view(np.int64)], pa.list_(pa.int64()))], ["hashes"])

    return texts.mapInArrow(run, "hashes array<bigint>")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40,
                        least_docs: int = 5) -> DataFrame:
    """The documents without lines that ``least_docs`` of them share, but for the document with the largest id.

    Lines are equal when they differ only in ASCII case and in white space at
    their ends; shorter ones than ``least_chars`` code points always stay.
    Every input row and column comes back, with the text shortened (null as
    the empty text) and with ``n_lines`` before and ``n_dropped``, which
    replace columns of these names.  Each row counts as a document, also when
    ids repeat; all rows with the largest id keep their lines, and so do all
    rows where no document with the line has an id.
    """
    spark = docs.sparkSession
    hashes = materialise(_long_lines(docs.select(text_col), least_chars), "line-hashes")
    lines = hashes.agg(F.sum(F.size("hashes"))).first()[0] or 0
    bits = min(MOST_BITS, 1 << max(10, int(lines * LINE_BITS).bit_length()))
    known = spark.sparkContext.broadcast(twice_seen(hashes, bits))

    rest = docs.drop("n_lines", "n_dropped")
    at = rest.columns.index(text_col)
    width = len(rest.columns)
    row_id, suspects, lost_lines = "row to shorten", "suspected lines", "lost lines"
    marked_schema = StructType([*rest.schema, StructField("n_lines", LongType()),
                                StructField(suspects, ArrayType(BinaryType()))])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, at):
            found = [line_digests(t or "", least_chars) for t in batch.column(at).to_pylist()]
            each = [sorted({d for d in digests if d}) for digests in found]
            again = iter(holds(known.value, _hashes([d for digests in each for d in digests])).tolist())
            doubted = [[d for d in digests if next(again)] for digests in each]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(map(len, found)), pa.int64()),
                                              pa.array(doubted, pa.list_(pa.binary()))], marked_schema.names)

    marked = materialise(rest.mapInArrow(mark, marked_schema).withColumn(row_id, F.monotonically_increasing_id()),
                         "marked-documents")
    doubted = marked.select(row_id, F.col(id_col).alias("id"), F.explode(suspects).alias("digest"))
    repeated = materialise(doubted.groupBy("digest").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keep_id"))
                           .where(F.col("docs") >= least_docs).select("digest", "keep_id"), "repeated-lines")
    losses = materialise(doubted.join(repeated, "digest").where(~F.col("id").eqNullSafe(F.col("keep_id")))
                       .groupBy(row_id).agg(F.collect_list("digest").alias(lost_lines)), "lost-lines")

    final_schema = StructType([*[StructField(f.name, StringType()) if f.name == text_col else f for f in rest.schema],
                               StructField("n_lines", LongType()), StructField("n_dropped", LongType())])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, at):
            texts, dropped = [], []
            for text, lost in zip(batch.column(at).to_pylist(), batch.column(lost_lines).to_pylist(), strict=True):
                lines = text.split("\n")
                if gone := set(lost or ()):
                    lines = [x for x, d in zip(lines, line_digests(text, least_chars), strict=True) if d not in gone]
                texts.append("\n".join(lines))
                dropped.append(text.count("\n") + 1 - len(lines))
            columns = [pa.array(texts, pa.string()) if k == at else batch.column(k) for k in range(width)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("n_lines"), pa.array(dropped, pa.int64())],
                                             final_schema.names)

    whole = (marked.where(F.size(suspects) == 0).drop(row_id, suspects)
             .withColumns({text_col: F.coalesce(text_col, F.lit("")), "n_dropped": F.lit(0).cast("bigint")}))
    # What documents lose grows with them, so it is never broadcast.
    doubted_rows = marked.where(F.size(suspects) > 0).drop(suspects).join(losses.hint("merge"), row_id, "left")
    return whole.unionByName(doubted_rows.drop(row_id).mapInArrow(shorten, final_schema))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of the text that is left."""
    left = drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
