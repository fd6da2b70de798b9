"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for other spellings.

The model scores whole spans (how many digits, which marks, whether a checksum
holds) for each kind of data.  Dynamic programming over a passage chooses
boundaries and kinds jointly, with spans of a bounded number of tokens.  It is
trained on passages generated here, which spell each kind in many ways.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from blotter.llm.batches import with_text_columns
from blotter.llm.text import table

KINDS = ("email", "ip", "card", "phone")
#: Tokens in the longest span that the model considers.
LONGEST = 16
#: Log-odds by which a span must beat leaving its tokens out.
MARGIN = 2.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starts only at the first digit of a run: if that fails, so do the others.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
#: What makes a place in a text worth a look.  Most texts have none.
DIGIT, SIGNS = re.compile("[0-9]"), re.compile(r"[0-9@(\[]+")
SPELLED_SIGN = re.compile(r"[(\[](?:at|dot)[)\]]", re.IGNORECASE)
SPELLED_DOT = re.compile(r"[Dd](?<=\s[Dd])[Oo][Tt](?=\s)")
#: A second word that is no at-sign: the address starts later.
SECOND_WORD = re.compile(r"[^\s@(\[]+\s+(?!at\b|[(\[]at[)\]]|@)\w")
#: Two numbers with fractions, such as coordinates, which are none of the kinds.
DECIMALS = re.compile(r"[0-9]\.[0-9]+[ ,;/]+-?[0-9]+\.[0-9]")
#: How the digits of cards are grouped.
CARD_GROUPS = [[4, 4, 4, 4], [16], [4, 6, 5], [15], [13], [19], [4, 4, 4, 4, 3]]
#: Words looked at on either side of a sign.
AROUND = 3


def luhn(digits: str) -> bool:
    """Whether the last digit fits the card checksum."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost non-overlapping matches of each kind's fixed pattern that pass its test, in linear time."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found["email"].append((start, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
        free = max(free, 0)
    if not DIGIT.search(text):
        return found
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found["card"] = [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)]
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def span_features(span: str, before: str, after: str) -> list[float]:
    """What the model sees of a candidate: properties of the whole span, the word before it and the signs after it."""
    digits = re.sub("[^0-9]", "", span)
    groups = re.findall("[0-9]+", span)
    letters = sum(c.isalpha() for c in span)
    lower = span.lower()
    at = bool(re.search(r"@|[(\[]at[)\]]|\sat\s", lower))
    dot = bool(re.search(r"[^\W_](\.|\s*[(\[]dot[)\]]\s*|\s+dot\s+)[a-z]{2,}$", lower))
    return [1.0, at, dot, at and dot and bool(re.match(r"[a-z0-9]", lower)), len(re.findall(r"@|\bat\b", lower)) > 1,
            len(groups) == 4 and not letters and all(int(g[:4]) <= 255 for g in groups),
            span.count(".") == 3 and len(groups) == 4,
            13 <= len(digits) <= 19 and luhn(digits), 13 <= len(digits) <= 19, 9 <= len(digits) <= 12,
            span[0] in "+(", bool(re.fullmatch(r"[+(]?[0-9][0-9 ().\-/]*[0-9]", span)), len(groups) >= 3,
            letters == 0, letters > 0, min(len(digits), 20) / 20, len(span) > 40, span[0].isalnum() or span[0] in "+(",
            span[-1].isalnum(), bool(re.search(r"(phone|tel|call|mobile|fax)\W*$", before.lower())),
            bool(re.search(r"(mail|contact|write)\W*$", before.lower())), "://" in span or "=" in span,
            bool(re.search(r"\b(com|org|net|edu|gov|info|[a-z]{2})$", lower)), bool(SECOND_WORD.match(lower)),
            len(groups) > 1 and all(len(g) == 3 for g in groups[1:]), len(groups) > 1 and len(groups[-1]) < 3,
            [len(g) for g in groups] in CARD_GROUPS, [len(g) for g in groups[-3:]] == [3, 3, 4],
            ":" in span, digits[:3] in ("978", "979") and len(digits) == 13,
            bool(re.match("[-./:,][0-9]", after))]


def candidates(passage: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], np.ndarray]:
    """Tokens of a passage, its candidate spans as (first, last + 1) token, and their features."""
    tokens = [m.span() for m in TOKEN.finditer(passage)]
    spans = [(a, b) for a in range(len(tokens)) for b in range(a + 1, min(a + LONGEST, len(tokens)) + 1)
             # A span starts and ends at the edge of a written word and holds a digit or an at-sign of some kind.
             if (a == 0 or tokens[a - 1][1] < tokens[a][0] or passage[tokens[a][0] - 1] in "(<[\"':;,")
             and (passage[tokens[b - 1][1] - 1].isalnum())
             and (b == len(tokens) or not passage[tokens[b][0]].isalnum() or tokens[b - 1][1] < tokens[b][0])
             and re.search(r"[0-9@]|\bat\b", passage[tokens[a][0]:tokens[b - 1][1]], re.IGNORECASE)
             and not DECIMALS.search(passage, tokens[a][0], tokens[b - 1][1])]
    rows = [span_features(passage[tokens[a][0]:tokens[b - 1][1]], passage[max(0, tokens[a][0] - 12):tokens[a][0]],
                          passage[tokens[b - 1][1]:tokens[b - 1][1] + 2]) for a, b in spans]
    return tokens, spans, np.array(rows, float)


def best_segmentation(n_tokens: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """(candidate, kind) pairs with the highest total score that do not overlap; tokens left out score 0."""
    by_end: dict[int, list[int]] = {}
    for k, (_, end) in enumerate(spans):
        by_end.setdefault(end, []).append(k)
    best, choice = [0.0], [None]
    for end in range(1, n_tokens + 1):
        top, chosen = best[-1], None
        for k in by_end.get(end, ()):
            kind = int(scores[k].argmax())
            if (value := best[spans[k][0]] + scores[k, kind]) > top:
                top, chosen = value, (k, kind)
        best.append(top)
        choice.append(chosen)
    found, end = [], n_tokens
    while end:
        if choice[end]:
            found.append(choice[end])
            end = spans[choice[end][0]][0]
        else:
            end -= 1
    return found[::-1]


def span_marginals(n_tokens: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each (candidate, kind), from sums over all segmentations forwards and backwards."""
    forward, backward = np.full(n_tokens + 1, -np.inf), np.full(n_tokens + 1, -np.inf)
    forward[0] = backward[n_tokens] = 0
    total = np.logaddexp.reduce(scores, axis=1) if len(spans) else np.zeros(0)
    order = sorted(range(len(spans)), key=lambda k: spans[k][1])
    at = 0
    for end in range(1, n_tokens + 1):
        forward[end] = forward[end - 1]
        while at < len(order) and spans[order[at]][1] == end:
            forward[end] = np.logaddexp(forward[end], forward[spans[order[at]][0]] + total[order[at]])
            at += 1
    order.sort(key=lambda k: -spans[k][0])
    at = 0
    for start in range(n_tokens - 1, -1, -1):
        backward[start] = backward[start + 1]
        while at < len(order) and spans[order[at]][0] == start:
            backward[start] = np.logaddexp(backward[start], backward[spans[order[at]][1]] + total[order[at]])
            at += 1
    ends = np.array(spans, int).reshape(-1, 2)
    return np.exp(forward[ends[:, 0], None] + scores + backward[ends[:, 1], None] - forward[n_tokens])


def generated_passage(draw: random.Random) -> tuple[str, tuple[int, int, int] | None]:
    """An invented passage around one invented item of personal data, or around something that resembles it."""
    word = lambda: "".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    kind = draw.choice([0, 0, 1, 2, 3, 3, None, None, None])
    if kind == 0:
        at, dot = draw.choice([("@", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", ".")])
        item = f"{word()}{draw.choice(['', '.' + word(), number(2)])}{at}{word()}{dot}{draw.choice(['com', 'org', 'net'])}"
    elif kind == 1:
        item = draw.choice([".", ".", " . "]).join(str(draw.randint(1, 255)) for _ in range(4))
    elif kind == 2:
        digits = draw.choice("3456") + number(14)
        digits += next(d for d in "0123456789" if luhn(digits + d))
        item = draw.choice(["", " ", "-", "."]).join(digits[k:k + 4] for k in range(0, 16, 4))
    elif kind == 3:
        a, b, c, gap = number(3), number(3), number(4), draw.choice([" ", "-", "."])
        item = draw.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}{gap}{b}{gap}{c}", f"00{number(2)} {a} {b} {c}"])
    else:
        item = draw.choice([f"{number(4)}", f"version {number(1)}.{number(1)}.{number(2)}", f"{number(2)}:{number(2)}",
                            f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:{number(2)}:{number(2)}",
                            f"20{number(2)}-0{number(1)}-1{number(1)}", f"{word()}={number(6)}{word()}{number(9)}",
                            f"{number(3)},{number(3)},{number(3)}", f"{word()}{number(8)}", number(16), number(10),
                            f"{word()} at {word()} {number(2)}", f"{word()} dot {word()}", f"token {number(20)}",
                            f"{word()} at {word()} dot {word()}", f"{draw.randint(1, 9)} {number(3)} {number(3)} {number(3)}",
                            f"978-{number(1)}-{number(3)}-{number(5)}-{number(1)}", f"{number(1)}-{number(3)}-{number(5)}-{number(1)}",
                            f"{number(2)}.{number(4)} {number(3)}.{number(4)}", f"{number(2)}.{number(4)}, -{number(3)}.{number(4)}",
                            f"{number(3)} {number(3)}", f"pages {number(3)}-{number(3)}", f"https://{word()}.com/{number(4)}"])
    before = " ".join([word() for _ in range(draw.randint(0, 3))] + draw.choice([[], [], ["call"], ["mail"]]))
    before += " " if before else ""
    text = before + item + draw.choice([" ", ", ", ". "]) + word()
    return text, None if kind is None else (len(before), len(before) + len(item), kind)


@functools.lru_cache(maxsize=1)
def train(passages: int = 1200, epochs: int = 12, rate: float = 0.3, seed: int = 11) -> np.ndarray:
    """Weights by feature and kind that maximise the likelihood of generated passages."""
    draw, data = random.Random(seed), []
    for _ in range(passages):
        text, item = generated_passage(draw)
        tokens, spans, features = candidates(text)
        truth = np.zeros((len(spans), len(KINDS)))
        for k, (a, b) in enumerate(spans):
            if item and (tokens[a][0] - (text[tokens[a][0] - 1:tokens[a][0]] == "(" and item[0] < tokens[a][0]),
                         tokens[b - 1][1]) == item[:2]:
                truth[k, item[2]] = 1
        if len(spans) and (item is None or truth.any()):
            data.append((len(tokens), spans, features, truth))
    weights = np.zeros((data[0][2].shape[1], len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(epochs):
        for n_tokens, spans, features, truth in data:
            expected = span_marginals(n_tokens, spans, features @ weights)
            gradient = features.T @ (truth - expected) - 1e-4 * weights
            squares += gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
        draw.shuffle(data)
    return weights


def passages(text: str) -> list[tuple[int, int]]:
    """Stretches of a few words around digits, at-signs and their spelled forms; close ones are one."""
    places = [m.span() for m in SIGNS.finditer(text) if m[0].strip("([") or SPELLED_SIGN.match(text, m.end() - 1)]
    places += [m.span() for m in SPELLED_DOT.finditer(text)]
    def after(end: int) -> int:
        for _ in range(AROUND):
            end = text.find(" ", end + 1) if text.find(" ", end + 1) >= 0 else len(text)
        return end

    places.sort()
    found: list[tuple[int, int]] = []
    k = 0
    while k < len(places):
        start, end = places[k][0], after(places[k][1])
        for _ in range(AROUND):
            start = max(text.rfind(" ", 0, max(start - 1, 0)), 0)
        while k + 1 < len(places) and places[k + 1][1] <= end:
            while k + 1 < len(places) and places[k + 1][1] <= end:
                k += 1
            end = max(end, after(places[k][1]))  # the last sign inside has words after it as well
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
        k += 1
    return found


def find_spans(text: str, weights: np.ndarray) -> tuple[dict, list[tuple[str, int, int]]]:
    """Pattern matches by kind, and spans that only the model finds."""
    base = pattern_spans(text)
    taken = sorted(s for spans in base.values() for s in spans)
    starts, reached = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    added = []
    for begin, finish in passages(text):
        tokens, spans, features = candidates(text[begin:finish])
        if spans:
            for k, kind in best_segmentation(len(tokens), spans, features @ weights - MARGIN):
                start, end = begin + tokens[spans[k][0]][0], begin + tokens[spans[k][1] - 1][1]
                if reached[bisect_left(starts, end)] <= start:  # no match that starts before its end reaches into it
                    added.append((KINDS[kind], start, end))
    return base, added


def detect(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the personal data of each text: counts by kind, ``base_spans`` and ``spans``.

    Spans read ``kind:start:end`` (code points, end exclusive), joined by
    commas, by kind and then start.  ``base_spans`` and the counts hold the
    fixed patterns' matches; ``spans`` adds what the model finds elsewhere.
    Null, empty and clean texts have no spans.  All rows and columns stay.
    """
    weights = train()
    fields = [*[StructField(f"n_{kind}", LongType()) for kind in KINDS],
              StructField("base_spans", StringType()), StructField("spans", StringType())]

    def compute(texts: list[str]) -> list:
        rows = []
        for text in texts:
            base, added = find_spans(text, weights)
            plain = [(KINDS.index(kind), *span) for kind in KINDS for span in base[kind]]
            every = sorted(plain + [(KINDS.index(kind), start, end) for kind, start, end in added])
            spell = lambda spans: ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)
            rows.append((*[len(base[kind]) for kind in KINDS], spell(plain), spell(every)))
        return list(zip(*rows))

    return with_text_columns(docs, text_col, fields, compute)


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = detect(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base_spans", 256).alias("base_sha256"),
                        "spans")
