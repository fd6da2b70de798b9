"""Byte-pair encoding through a memory-mapped lexicon of frequent words.

The corpus's frequent words are compiled into a minimal acyclic automaton:
words share prefixes and suffixes, and the number of words passed on a word's
path is its index into a table of token ids.  Executors memory-map the files,
so the Python workers of one machine share the pages.  Words outside the
lexicon are merged exactly, many at a time.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from blotter.llm.batches import small, with_text_columns
from blotter.llm.text import filled, materialise, most_frequent, table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Unicode white space, which separates words.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{WHITE}]+")
#: Characters that str.split() takes for white space although they are not.
SEPARATORS = re.compile("[\x1c-\x1f]")
NO_MERGE = np.iinfo(np.int32).max
#: Longer pieces are merged one by one.
MATRIX_SYMBOLS = 48
#: Words remembered by a worker; the memory starts anew beyond that.
REMEMBERED = 100_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merger:
    """The tokenizer's own rules: splitting a word into pieces and merging a piece's bytes by rank."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.pieces = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + end] for c in letters], np.int64)
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        left, right, merged = np.array(pairs, np.int64).T
        order = np.argsort(left << 32 | right, kind="stable")
        self.keys, self.rank, self.merged = (left << 32 | right)[order], order.astype(np.int32), merged[order]
        # The same for each pair of bytes, inside a piece (first) and at its end.
        self.of_bytes = [self.ranks(*np.broadcast_arrays(self.inner[:, None], right)) for right in (self.inner, self.final)]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; NO_MERGE where the pair never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], NO_MERGE), self.merged[at]

    def _byte_ranks(self, raw: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ranks`` of neighbouring bytes in rows of ``n`` bytes each; the last column has no neighbour."""
        rank, merged = np.full(raw.shape, NO_MERGE, np.int32), np.zeros(raw.shape, np.int64)
        for own, at_end in zip(self.of_bytes, (False, True), strict=True):
            ahead = n[:, None] - 2 - np.arange(raw.shape[1] - 1)
            row, column = np.nonzero(ahead == 0 if at_end else ahead > 0)
            pair = raw[row, column], raw[row, column + 1]
            rank[row, column], merged[row, column] = own[0][pair], own[1][pair]
        return rank, merged

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids (int32, packed) of each lower-case word."""
        # Most words are ASCII letters only, which are one piece.
        pieces = [None if w.isascii() and w.isalpha() else self.pieces.findall(w) for w in words]
        distinct = list({p for w, parts in zip(words, pieces, strict=True) for p in ((w,) if parts is None else parts)})
        ids = dict(zip(distinct, self._merge([p.encode() for p in distinct]), strict=True))
        return [ids[w] if parts is None else b"".join([ids[p] for p in parts]) for w, parts in zip(words, pieces, strict=True)]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        result: list[bytes] = [b""] * len(pieces)
        short: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if len(piece) > MATRIX_SYMBOLS:
                result[k] = self._merge_long(piece)
            else:
                short.setdefault((len(piece) + 3) // 4 * 4, []).append(k)  # similar lengths together
        for width, members in short.items():
            for start in range(0, len(members), 20_000):
                part = members[start:start + 20_000]
                for k, ids in zip(part, self._merge_matrix([pieces[k] for k in part], width), strict=True):
                    result[k] = ids
        return result

    def _merge_matrix(self, pieces: list[bytes], width: int) -> list[bytes]:
        """One row per piece; every pass merges each row's leftmost pair of lowest rank."""
        n = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        symbols = np.where(np.arange(width) < n[:, None], self.inner[raw], -1)
        symbols[np.arange(len(n)), n - 1] = self.final[raw[np.arange(len(n)), n - 1]]
        symbols = np.hstack([symbols, np.full((len(n), 1), -1)])
        rank, merged = self._byte_ranks(raw, n)
        active, columns = np.arange(len(n)), np.arange(width + 1)
        while len(active):
            best = rank[active].argmin(1)
            going = rank[active, best] < NO_MERGE
            active, best = active[going], best[going]
            if not len(active):
                break
            symbols[active, best] = merged[active, best]
            follow = np.minimum(columns + (columns > best[:, None]), width)
            symbols[active] = np.take_along_axis(symbols[active], follow, 1)
            for table_ in (rank, merged):
                table_[active] = np.take_along_axis(table_[active], np.minimum(follow[:, :-1], width - 1), 1)
            rank[active, width - 1] = NO_MERGE
            for at in (np.maximum(best - 1, 0), best):
                at = np.minimum(at, width - 1)
                rank[active, at], merged[active, at] = self.ranks(symbols[active, at], symbols[active, at + 1])
        kept = symbols >= 0
        packed, ends = symbols[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece: a queue of pairs over a linked list, in n log n steps."""
        symbols = [*self.inner[list(piece[:-1])].tolist(), int(self.final[piece[-1]])]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        rank, merged = (x.tolist() for x in self.ranks(np.array(symbols[:-1]), np.array(symbols[1:])))
        queue = [(r, k, symbols[k], symbols[k + 1], m) for k, (r, m) in enumerate(zip(rank, merged)) if r < NO_MERGE]
        heapq.heapify(queue)
        while queue:
            _, k, left, right, result = heapq.heappop(queue)
            following = after[k]
            if symbols[k] != left or following < 0 or symbols[following] != right:
                continue
            symbols[k], symbols[following], after[k] = result, -1, after[following]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0:
                    r, m = self.ranks(np.array([symbols[a]]), np.array([symbols[b]]))
                    if r[0] < NO_MERGE:
                        heapq.heappush(queue, (int(r[0]), a, symbols[a], symbols[b], int(m[0])))
        return np.array([s for s in symbols if s >= 0], "<i4").tobytes()


def minimal_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton of sorted distinct words, as arrays.

    ``keys`` holds state * 256 + byte of every edge in order, ``targets`` its
    target state and ``passed`` how many words sort before those that take it;
    ``accepts`` marks states that end a word.  The sum of ``passed`` along a
    word's path is its place in ``words``.
    """
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}

    def settle(node: list) -> int:
        """The number of the state with these edges, which equal suffixes share."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    path: list[list] = [[False, []]]  # the nodes of the latest word: accepts, settled edges
    latest = b""
    for word in [*words, b""]:
        common = len(os.path.commonprefix([latest, word]))
        while len(path) > common + 1:
            target = settle(path.pop())
            path[-1][1].append((latest[len(path) - 1], target))
        path.extend([False, []] for _ in word[common:])
        if word:
            path[-1][0] = True
        latest = word
    start = settle(path[0])
    reach = np.zeros(len(states), np.int64)  # words that end at or after a state; targets come first
    keys, targets, passed = [], [], []
    for state, (accepts, edges) in enumerate(states):
        count = int(accepts)
        for label, target in edges:
            keys.append(state * 256 + label)
            targets.append(target)
            passed.append(count)
            count += int(reach[target])
        reach[state] = count
    return {"keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64),
            "passed": np.array(passed, np.int64), "accepts": np.array([a for a, _ in states], bool),
            "start": np.array([start], np.int64)}


def find_words(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """Place of each word in the lexicon, -1 where it has none; all words advance together, byte by byte."""
    place = np.zeros(len(words), np.int64)
    if not len(automaton["keys"]):
        return place - 1
    n = np.array([len(w) for w in words], np.int64)
    offsets = np.cumsum(n) - n
    data = np.frombuffer(b"".join(words), np.uint8)
    state, going, step = np.full(len(words), automaton["start"][0]), np.arange(len(words)), 0
    while len(going):
        ended = n[going] == step
        place[going[ended & ~automaton["accepts"][state[going]]]] = -1
        going = going[~ended]
        key = state[going] * 256 + data[offsets[going] + step]
        edge = np.minimum(np.searchsorted(automaton["keys"], key), len(automaton["keys"]) - 1)
        known = automaton["keys"][edge] == key
        place[going[~known]] = -1
        going, edge, step = going[known], edge[known], step + 1
        state[going] = automaton["targets"][edge]
        place[going] += automaton["passed"][edge]
    return place


def frequent_words(docs: DataFrame, text_col: str, most: int) -> list[str]:
    """The most frequent lower-case words of all documents, up to ``most``."""
    counts = (docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"\s+")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rows = most_frequent(counts.where("word <> '' and length(word) < 100 and n > 1"), most)
    return [r["word"] for r in rows.select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer: str, text_col: str = "text", most_words: int = 60_000) -> str:
    """Compile the corpus's frequent words and hand the files to all executors; returns the lexicon's name.

    ``most_words`` bounds the lexicon.  It affects speed only: any other word
    is merged to the same ids.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = json.load(file)
    lexicon = sorted({w.encode() for w in frequent_words(docs, text_col, most_words)})
    ids = Merger(definition).encode_words([w.decode() for w in lexicon])
    arrays = minimal_automaton(lexicon) | {
        "ids": np.frombuffer(b"".join(ids), "<i4"), "ends": np.cumsum([0, *[len(x) // 4 for x in ids]])}
    name = f"lexicon-{uuid.uuid4().hex}"
    folder = tempfile.mkdtemp()  # only the source of addFile, which sends the files to every executor
    for key, array in arrays.items():
        np.save(os.path.join(folder, f"{name}-{key}.npy"), array)
    with open(os.path.join(folder, f"{name}-tokenizer.json"), "w", encoding="utf-8") as file:
        json.dump(definition, file)
    for file_name in sorted(os.listdir(folder)):
        docs.sparkSession.sparkContext.addFile(os.path.join(folder, file_name))
    return name


class Lexicon:
    """The mapped files of one lexicon, and the ids of words met lately."""

    def __init__(self, path: str):
        """``path`` is what the names of the lexicon's files start with."""
        with open(f"{path}-tokenizer.json", encoding="utf-8") as file:
            definition = json.load(file)
        self.merger = Merger(definition)
        self.arrays = {key: np.asarray(np.load(f"{path}-{key}.npy", mmap_mode="r"))
                       for key in ("keys", "targets", "passed", "accepts", "start", "ids", "ends")}
        added = {x["content"]: x["id"] for x in definition["added_tokens"]}
        self.added = {text: np.array([i], "<i4").tobytes() for text, i in added.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}
        self.frequent: dict[str, bytes] = {}  # those of the lexicon, which stay known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self._words(t) for t in texts]
        new = list({w for parts in split for w in parts if w not in self.known})
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = self.frequent.copy()
                new = list({w for parts in split for w in parts if w not in self.known})
            place = find_words(self.arrays, [w.encode() for w in new])
            ids, ends = self.arrays["ids"], self.arrays["ends"]
            for k in np.flatnonzero(place >= 0).tolist():
                self.frequent[new[k]] = ids[ends[place[k]]:ends[place[k] + 1]].tobytes()
            self.known.update(self.frequent)
            unseen = [new[k] for k in np.flatnonzero(place < 0)]
            self.known.update(zip(unseen, self.merger.encode_words(unseen), strict=True))
            self.known.update(self.added)
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]

    def _words(self, text: str) -> list[str]:
        """Normalised words, with the tokenizer's special tokens as words of their own."""
        if "<|" in text:
            parts = self.marks.split(text)
            return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._plain_words(part))]
        return self._plain_words(text)

    @staticmethod
    def _plain_words(text: str) -> list[str]:
        # Lower-casing is by character: a final sigma is not special.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return WORDS.findall(text) if SEPARATORS.search(text) else text.split()


@functools.lru_cache(maxsize=1)
def _opened(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


@functools.lru_cache(maxsize=1)
def _token_names(name: str) -> pa.Array:
    """The string of each token id."""
    with open(SparkFiles.get(f"{name}-tokenizer.json"), encoding="utf-8") as file:
        definition = json.load(file)
    tokens = definition["model"]["vocab"] | {x["content"]: x["id"] for x in definition["added_tokens"]}
    names = {i: token for token, i in tokens.items()}
    return pa.array([names.get(i) for i in range(max(names) + 1)])


def encode(docs: DataFrame, lexicon: str, text_col: str = "text", ids_col: str = "token_ids",
           keep_text: bool = True) -> DataFrame:
    """Add ``ids_col``, the token ids of the whole text; an existing column of that name is replaced.

    Null and empty texts give no ids.  The strings of special tokens inside a
    text become those tokens.  All columns and rows stay as they are, but for
    the text without ``keep_text``.
    """
    def ids(texts: list[str]) -> list[pa.Array]:
        packed = _opened(lexicon).encode(texts)
        ends = np.cumsum([0, *[len(p) // 4 for p in packed]], dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), "<i4"))]

    return with_text_columns(docs, text_col, [StructField(ids_col, ArrayType(IntegerType()))], ids, keep_text)


def decode(encoded: DataFrame, lexicon: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``: the tokens' strings joined by spaces, as the vocabulary spells them.  Null ids give ``""``.

    Decode stored ids rather than the plan of ``encode``: in one stage the two would keep twice as many Python
    processes in memory.
    """
    rest = encoded.drop(text_col)
    at = rest.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _token_names(lexicon)
        for batch in small(batches, at):
            ids = batch.column(at)
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(
                pc.fill_null(pc.list_value_length(ids), 0)).cast(pa.int32())])
            spelled = pc.binary_join(pa.ListArray.from_arrays(offsets, pc.take(names, ids.flatten())), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, spelled], [*batch.schema.names, text_col])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField(text_col, StringType())]))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    ``tokenizer`` is the path of the tokenizer's definition; by default the
    word tokenizer in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = table(spark, folder, "documents").select("doc_id", filled("text").alias("text"))
    lexicon = build_lexicon(docs, tokenizer)
    encoded = materialise(encode(docs, lexicon, keep_text=False), "token-ids")
    decoded = decode(encoded, lexicon)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
