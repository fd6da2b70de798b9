"""Whitening, source divergence and repeated lines against plain Python versions on small rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import divergence, line_dedup, whitening

# ------------------------------------------------------------------ whitening

VECTORS = "vec_id bigint, embedding array<float>, whitened string, id int"


def vectors(spark, values):
    """Rows with two extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(values)], VECTORS)


def test_whitening_matches_an_eigenvalue_solution(spark):
    draw = np.random.default_rng(5)
    values = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * [9, 1, 1, 1, 1, .3]).astype(np.float32)
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    df = vectors(spark, [*values.tolist(), *odd, values[0].tolist()]).repartition(3)
    rows = whitening.whole_vectors(df, "vec_id", "embedding", offset=1_000_000)
    model = whitening.fit(rows, components=4)
    x = np.floor(np.vstack([values, values[:1]]).astype(float) * 64) + 1_000_000
    assert model.count == len(x) and model.totals.tolist() == x.sum(axis=0).astype(int).tolist()
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.variances == pytest.approx(variances[::-1][:4], rel=1e-11)
    assert model.total_variance == pytest.approx(variances.sum(), rel=1e-11)
    assert np.abs(model.axes @ axes[:, ::-1])[:, :4] == pytest.approx(np.eye(4), abs=1e-9)
    assert whitening.identity_error(rows, model) < 1e-10
    got = {r["id"]: r for r in whitening.whiten(rows, model).collect()}
    assert len(got) == 301
    for at, vec_id in ((5, 5), (0, 306)):
        apart = [len(x) * int(a) - int(s) for a, s in zip(x[at], x.sum(axis=0))]
        assert got[vec_id]["deviation"] == sum(a * a for a in apart)
        assert got[vec_id]["whitened"] == pytest.approx(centred[at] @ model.axes.T / np.sqrt(model.variances), rel=1e-9)


def test_dependent_dimensions_have_no_variance_left(spark):
    draw = np.random.default_rng(6)
    free = draw.integers(-50, 50, size=(200, 3))
    values = np.column_stack([free, free[:, 0], free[:, 1] - free[:, 2], np.full(200, 7)]).astype(float)
    rows = whitening.whole_vectors(vectors(spark, values.tolist()), "vec_id", "embedding", steps=1)
    model = whitening.fit(rows)
    expected = np.linalg.eigvalsh(np.cov(values.T, bias=True))[::-1][:3]
    assert model.variances[:3] == pytest.approx(expected, rel=1e-9) and not model.variances[3:].any()
    assert whitening.identity_error(rows, model) < 1e-9
    assert [x is None for x in whitening.whiten(rows, model).first()["whitened"]] == [False] * 3 + [True] * 3


@pytest.mark.parametrize("values", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_whitening_without_variance(spark, scratch, values):
    vectors(spark, values).write.parquet(f"{scratch}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, scratch).collect()
    assert len(rows) == (2 * len(values) if values and values[0] else 0)
    assert all(r["whitened"] is None and r["deviation"] == 0 and r["explained"] == 0 for r in rows)


# ----------------------------------------------------------- source divergence

def plain_divergence(docs, least_docs):
    docs = [tuple(x or "" for x in d) for d in docs]
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
    rows = set()
    for lang in found | {d[0]: 0 for d in docs}:
        kept = [t for t, n in found[lang].items() if n >= least_docs]
        groups = {s: counts[lang, s] for s in {d[1] for d in docs if d[0] == lang}}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept}
        apart = lambda p, q: (p - q)**2 // (p + q)
        p = {s: share(c) for s, c in groups.items()}
        usual = share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-apart(p[s][t], usual[t]), t) for t in kept if groups[s][t] and p[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return rows


def test_divergence_matches_plain_counting(spark):
    draw = np.random.default_rng(7)
    names = ["the", "The", "été", "É", "日本", "a1b", "x_y", "don't", "zebra", "ß", "q\x00r", "~", *map(chr, range(97, 112))]
    docs = [(["en", "de", None][k % 3], ["web", "book", "", None, "news"][draw.integers(5)],
             " ".join(draw.choice(names, size=draw.integers(0, 12)))) for k in range(150)]
    docs += [("en", "empty", None), ("fr", "alone", "rare word"), ("fr", "other", "x " * 50_000), ("", "web", "")]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, n int, term string")
    got = divergence.source_divergence(df.repartition(5), least_docs=4).collect()
    assert {tuple(r) for r in got} == plain_divergence(docs, 4) and len(got) == len(set(got))
    assert divergence.source_divergence(df.limit(0)).count() == 0


def test_counts_are_the_same_when_tasks_send_them_early(spark, monkeypatch):
    docs = [("en", "ab"[k % 2], f"w{chr(97 + k % 9)} all") for k in range(60)]
    df = spark.createDataFrame(docs, "lang string, source string, text string").coalesce(1)
    batch = df.toArrow().to_batches()[0]
    monkeypatch.setattr(divergence, "HELD_COUNTS", 3)
    parts = list(divergence._count_terms(iter([batch, batch])))
    total = Counter()
    for part in parts:
        for row in part.to_pylist():
            total[row["source"], row["term"]] += row["n"]
    assert len(parts) > 1 and total["a", "all"] == 60 and sum(total.values()) == 240


# -------------------------------------------------------------- repeated lines

def plain_lines(docs, least_chars, least_docs):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(list)
    for k, text in docs:
        for found in {key(x) for x in (text or "").split("\n")}:
            holders[found].append(k)
    rows = set()
    for k, text in docs:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs
                or k == max(holders[key(x)])]
        rows.add((k, "\n".join(keep), len(lines), len(lines) - len(keep)))
    return rows


def test_repeated_lines_match_plain_counting(spark):
    draw = np.random.default_rng(8)
    notice, accents = "All Rights reserved, whatever you may think about it.", "é" * 40
    pool = [notice, f"  {notice.upper()}\t", accents, "é" * 39, "É" * 40, "short", "", " ", f"\x0b{notice}\r",
            *[f"Line {k} is long enough to be looked at by this operator" for k in range(40)]]
    texts = ["\n".join(draw.choice(pool, size=draw.integers(0, 8))) for _ in range(120)]
    texts += [None, "", "\n\n", notice, "\n".join([notice] * 5000), "x" * 200_000]
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(7, *d, "x") for d in docs], "n_lines int, doc_id bigint, text string, lost string")
    got = line_dedup.drop_repeated_lines(df.repartition(4))
    assert {tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()} == plain_lines(docs, 40, 5)
    assert set(got.columns) == {"doc_id", "text", "lost", "n_lines", "n_dropped"} and got.count() == len(docs)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_equal_and_missing_ids(spark):
    line = "This line is found in every document of the table."
    make = lambda ids: spark.createDataFrame([(k, line) for k in ids], "doc_id bigint, text string")
    left = lambda ids: sorted((r["doc_id"] or 0, r["text"]) for r in line_dedup.drop_repeated_lines(make(ids)).collect())
    assert left([1, 2, 3, 9, 9, None]) == [(0, ""), (1, ""), (2, ""), (3, ""), (9, line), (9, line)]
    assert left([None] * 6) == [(0, line)] * 6


def test_small_filters_change_nothing(spark, monkeypatch):
    docs = [(k, "\n".join(f"line {j} of those that some documents share, or none" for j in range(k, 2 * k + 1)))
            for k in range(40)]
    monkeypatch.setattr(line_dedup, "MOST_BITS", 1 << 10)
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(6)
    got = line_dedup.drop_repeated_lines(df).select("doc_id", "text", "n_lines", "n_dropped")
    assert {tuple(r) for r in got.collect()} == plain_lines(docs, 40, 5)


def test_filter_knows_every_value_seen_twice(spark):
    draw = np.random.default_rng(9)
    lists = [draw.integers(-2**62, 2**62, size=500).tolist() for _ in range(8)]
    lists[6][:50], lists[7][:50] = lists[0][:50], lists[6][50:100]
    df = spark.createDataFrame([(x,) for x in lists], "hashes array<bigint>").repartition(5)
    bloom = line_dedup.twice_seen(df, 1 << 17)
    held = lambda x: line_dedup.holds(bloom, np.array(x, np.int64).view(np.uint64))
    assert held(lists[0][:50]).all() and held(lists[6][50:100]).all()
    assert held(lists[3]).mean() < 0.05


def test_digest_of_the_text_that_is_left(spark, scratch):
    spark.createDataFrame([(1, "a\nb", "x")], "doc_id bigint, text string, lang string").write.parquet(
        f"{scratch}/documents.parquet")
    row = line_dedup.document_lines(spark, scratch).first()
    assert tuple(row) == (1, 2, 0, hashlib.sha256(b"a\nb").hexdigest())
