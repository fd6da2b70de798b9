"""Encoding, page text, personal data, near duplicates and classifiers on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import language_id, lexicon_bpe, page_text, pii_spans, shingle_join, toxicity
from blotter.plans.enrichment import physical_plan

TEXTS = ["Hello World's it'll 123 ΑΣ ΣΑΣ. İ ß é é \x1c a\x1fb \x85x don't", None, "", " ",
         "a <|endoftext|>b<|startoftext|><|x|>", "ab" * 3000, "the cat the cat", "日本語 😀😀 ١٢٣ ½ x​y", "the the"]


def frame(spark, texts, name="text"):
    """Texts with ids and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1.5) for k, t in enumerate(texts)],
                                 f"doc_id bigint, {name} string, spans string, score double")


def test_tokens_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], lexicon_bpe.TOKENIZER_FILE)
    library, docs = Tokenizer.from_file(path), frame(spark, TEXTS)
    lexicon = lexicon_bpe.build_lexicon(docs, path)
    rows = lexicon_bpe.decode(lexicon_bpe.encode(docs, lexicon), lexicon).orderBy("doc_id").collect()
    for text, row in zip(TEXTS, rows):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert list(row["token_ids"]) == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert lexicon_bpe.encode(docs.limit(0), lexicon).count() == 0


def test_frequent_words_stay_known_when_the_memory_starts_anew(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], lexicon_bpe.TOKENIZER_FILE)
    library, texts = Tokenizer.from_file(path), ["often seen often seen", "rarely, it's éa b2c", "often again"]
    lexicon = lexicon_bpe.Lexicon(SparkFiles.get(lexicon_bpe.build_lexicon(frame(spark, texts), path)))
    monkeypatch.setattr(lexicon_bpe, "REMEMBERED", 3)
    looked_up, find = [], lexicon_bpe.find_words
    monkeypatch.setattr(lexicon_bpe, "find_words", lambda automaton, words: looked_up.extend(words) or find(automaton, words))
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(lexicon.encode([text])[0], "<i4").tolist() == expected
    assert looked_up.count(b"often") == 1


def test_automaton_finds_exactly_its_words():
    draw = random.Random(2)
    words = sorted({"".join(draw.choice("abc") for _ in range(draw.randint(1, 7))).encode() for _ in range(500)})
    automaton = lexicon_bpe.minimal_automaton(words[::2])
    assert lexicon_bpe.find_words(automaton, words[::2]).tolist() == list(range(len(words[::2])))
    assert (lexicon_bpe.find_words(automaton, words[1::2]) == -1).all()


def test_page_text_keeps_the_article_only(spark):
    # Made up for the test: a page with everything that is not its article.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a>Home"
            "</a></li></ul></nav><div class='cookie-notice'>We use cookies, lots of them, on every page you read.</div>"
            "<article><h1>Big &amp; small</h1><p><b>First   part,\n long enough to count as text.<div class=ad>Buy!</div>"
            "<p>Second.</p></article><aside>More</aside><section id='comments'><p>I disagree with all of this text"
            "</p></section><form>Name</form><footer>&copy; 2024</footer><script>var a='</p>';</script></body></html>")
    pages = [page, None, "", "plain", "<p>open", "<nav>never closed<article><p>x</p></article>", "<" * 1000]
    rows = page_text.extract(frame(spark, pages, "html")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:6]] == [
        "Big & small\nFirst part, long enough to count as text.\nSecond.", "", "", "plain", "open", "x"]


def test_page_text_keeps_short_and_linked_lines_of_the_article():
    # Made-up pages.
    long = "A long paragraph that tells the whole story in more than eighty characters, as articles do."
    parts = f"<p>{long}</p><ul><li><a>One</a></li><li><a>Two</a></li><li><a>Three</a></li></ul><p>The end.</p>"
    lines = f"{long}\nOne\nTwo\nThree\nThe end."
    assert page_text.main_text(f"<article>{parts}</article><p>Other</p>") == lines
    advert = "<div class=ad>Buy!</div>"
    page = f"<body><div><a>Home</a></div><div><h1>Title</h1>{advert}{parts[:-15]}{advert}<p>The end.</p></div></body>"
    assert page_text.main_text(page) == f"Title\n{lines}"


def test_elements_without_end_tags_end_with_what_contains_them():
    # Made-up pages.
    assert page_text.main_text("<article><p>A</p><p class=ad>Buy<p>B</p><p>C</p></article>") == "A\nB\nC"
    assert page_text.main_text("<article><ul><li>A<li class=ad>Buy<ul><li>now</ul><li>B</ul><p>C</article>") == "A\nB\nC"
    assert page_text.main_text("<div><div><p class=ad>Buy</div><p>B</div>") == "B"


def test_patterns_match_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choice("a1.@-+ 25é(") for _ in range(60))
        found = pii_spans.pattern_spans(text)
        assert found["email"] == [m.span() for m in email.finditer(text)]
        assert found["ip"] == [m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_the_model_adds_other_spellings_and_leaves_clean_text(spark):
    # Invented contact data.
    texts = ["call (555) 123-4567 now", "mail 4111 1111 1111 1111 to a.b@c.org", "version 3.0 of 2020, pages 12-14",
             None, "", "1 " * 2000]
    rows = pii_spans.detect(frame(spark, texts)).orderBy("doc_id").collect()
    assert rows[0]["spans"] == "phone:5:19" and rows[0]["n_phone"] == 0
    assert rows[1]["spans"] == "email:28:37,card:5:24" == rows[1]["base_spans"]
    assert [r["spans"] for r in rows[2:5]] == ["", "", ""]


@pytest.mark.parametrize("address", ["john (at) example (dot) com", "John (AT) example (DOT) com", "john[At]example[Dot]com",
                                     "john at example DOT com", "john at example\ndot\ncom", "john at example\r\ndot\tcom"])
def test_spelled_addresses_are_found_in_any_case_and_over_lines(address):
    # Invented contact data.
    _, added = pii_spans.find_spans(f"please mail {address} today", pii_spans.train())
    assert added == [("email", 12, 12 + len(address))]


@pytest.mark.parametrize("text", ["about 3 120 455 890 people", "see ISBN 978-0-306-40615-7 in print", "at 34.0522 118.2437 on the map",
                                  "look at example dot product now", "1 250 000 000 euros", "on 2024-05-06 12:30:45 it rained"])
def test_numbers_and_phrases_that_are_no_personal_data(text):
    assert pii_spans.find_spans(text, pii_spans.train())[1] == []


def test_spans_of_passages_not_trained_on():
    draw, right, found, there = random.Random(77), 0, 0, 0
    for _ in range(1000):
        text, item = pii_spans.generated_passage(draw)
        base, added = pii_spans.find_spans(text, pii_spans.train())
        got = {*added, *((kind, *span) for kind in base for span in base[kind])}
        want = {(pii_spans.KINDS[item[2]], *item[:2])} if item else set()
        right, found, there = right + len(got & want), found + len(got), there + len(want)
    assert right > 0.93 * found and right > 0.97 * there


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 8)  # so that groups take several blocks
    draw, texts = random.Random(4), [None, "", " ", "a b", "A  b", "a b c"]
    for _ in range(25):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(5, 120))]
        for _ in range(draw.choice([1, 2, 3, 30])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"w{draw.randint(0, 400)}"
            texts.append(" ".join(copy))
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    rows = shingle_join.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), x) for s, x in zip(sets, label)]


def test_long_chains_are_connected(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["label"] for r in shingle_join.connected(links).collect()} == {0}


def test_toxicity_finds_telling_words_in_unseen_texts():
    draw = random.Random(5)
    filler = [f"w{k}" for k in range(2000)]
    make = lambda bad: " ".join(draw.choices(filler, k=80) + (draw.choices(["foulen", "foulish", "vile"], k=3) if bad else []))
    labels = np.array([k % 2 for k in range(2000)])
    model = toxicity.Classifier().fit([make(x) for x in labels], labels, updates=300)
    scores = model.score([make(x) for x in labels[:600]] + ["", "foulest!"])
    assert ((scores[:600] > 0.5) == labels[:600]).mean() > 0.97 and scores[601] > 0.5
    assert toxicity.best_thresholds(scores[:600], labels[:600], ["en"] * 600)["en"] == pytest.approx(0.5, abs=0.49)


def test_toxicity_learns_from_every_labelled_document(spark):
    # Made-up words, each in one document only: a document that takes no part in training cannot be told.
    word = lambda k: "".join(chr(97 + k // 26 ** j % 26) for j in range(4))
    rows = [(k, word(k * 37), "en", k % 2) for k in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model, _ = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = model.score([r[1] for r in rows])
    assert np.mean((scores > 0.5) == [r[3] for r in rows]) > 0.85  # four fifths, and half of the rest by chance


def test_toxicity_shuffles_word_buckets_instead_of_texts(spark):
    texts = ["One two, three", None, "", "four"]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(4)], "doc_id bigint, toxic int")
    labelled = toxicity.labelled_words(docs, labels)
    assert "text" not in labelled.columns and "SortMergeJoin" in physical_plan(labelled)
    got = sorted((r["toxic"], r["bytes"] or 0, bytes(r["words"])) for r in labelled.collect())
    assert got == sorted((k % 2, len(t or ""), toxicity.packed_words([t or ""])[0]) for k, t in enumerate(texts))
    whole = toxicity.word_buckets([t or "" for t in texts])
    assert all(map(np.array_equal, toxicity.unpacked_words(toxicity.packed_words([t or "" for t in texts])), whole))


def test_thresholds_do_not_part_equal_scores():
    scores, labels, counts = np.array([0.9, 0.0, 0.0]), np.array([1, 1, 0]), np.array([30, 1, 500])
    assert toxicity.best_thresholds(scores, labels, ["en"] * 3, counts=counts) == {"en": 0.45, None: 0.45}


def test_languages_of_unseen_texts(spark):
    # Made-up words from the letter pairs of two invented languages.
    draw = random.Random(6)
    word = lambda parts: "".join(draw.choices(parts, k=3))
    text = lambda lang: " ".join(word(["ka", "to", "ri"] if lang == "x" else ["sch", "ung", "ber"]) for _ in range(30))
    rows = [(k, text("xy"[k % 2]), "xy"[k % 2]) for k in range(60)] + [(99, None, "x"), (98, "text", None)]
    models = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    got = language_id.identify_language(frame(spark, [text("x"), text("y"), None, "12 !", "qqq www zzz"]), models)
    rows = got.orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["x", "y", "und", "und"]
    assert rows[4]["rejected"] and not rows[0]["rejected"] and all(0 <= r["score"] <= 1 for r in rows)
    assert language_id.train(frame(spark, []).withColumn("lang", F.lit("x"))) is None


def test_rare_languages_and_long_words_are_learned(spark):
    # Made-up words: many different ones of a common language, and one long run of letters of a rare one.
    draw = random.Random(7)
    word = lambda parts, k: "".join(draw.choices(parts, k=k))
    common = [" ".join(word("abcdefghij", 9) for _ in range(4000)) for _ in range(45)]
    rows = [(text, "x") for text in common] + [(word(["ση", "μα", "το"], 300), "y")]
    models = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    got = language_id.identify_language(frame(spark, [word(["ση", "μα", "το"], 20), common[0][:200]]), models)
    assert [r["lang_pred"] for r in got.orderBy("doc_id").collect()] == ["y", "x"]


def test_probabilities_match_plain_kneser_ney(spark):
    # Made-up words of two languages.
    counts = {"x": {"kato": 3, "tori": 1, "ka": 2, "rito": 1}, "y": {"schung": 2, "berung": 1, "kato": 1}}
    rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
    models = language_id.fit(spark.createDataFrame(rows, "lang string, word string, n bigint"))

    order, discount = language_id.ORDER, language_id.DISCOUNT
    windows = lambda word: [("^" * order + word + "$")[k - order + 1:k + 1] for k in range(order, order + len(word) + 1)]
    known = {c for words in counts.values() for word in words for c in word + "$"}

    def probability(lang, gram):
        seen = {}
        for word, n in counts[lang].items():
            for w in windows(word):
                seen[w] = seen.get(w, 0) + n
        p = 1 / (len(known) + 1)
        tables = [seen]
        while len(tables) < order:  # below the highest order, different characters seen before count
            lower = {}
            for w in tables[0]:
                lower[w[1:]] = lower.get(w[1:], 0) + 1
            tables.insert(0, lower)
        for n, table in enumerate(tables, 1):
            end = gram[order - n:]
            heads = {w: c for w, c in table.items() if w[:-1] == end[:-1]}
            if heads:
                total = sum(heads.values())
                p = max(table.get(end, 0) - discount, 0) / total + discount * len(heads) / total * p
        return p

    words = ["kato", "schung", "rischto", "b", "qx"]
    expected = [[sum(np.log(probability(lang, w)) for w in windows(word)) for lang in models.languages] for word in words]
    assert models.word_scores(words) == pytest.approx(np.array(expected), rel=1e-4)


def test_languages_learn_from_a_bounded_number_of_documents(spark):
    rows = [(k, f"text {k}", "x") for k in range(4000)] + [(k, "selten", "y") for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r["lang"]: r["count"] for r in language_id.chosen_documents(docs, 1000).groupBy("lang").count().collect()}
    assert got["y"] == 5 and 850 < got["x"] < 1150
    assert language_id.chosen_documents(docs.limit(0), 10).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)], [(0, 1), (1, 1)], [(7000, 1), (7001, 0), (0, 1)],
                                    [(0, None), (1, 0)]])
def test_every_document_is_scored_with_few_labels(spark, labels):
    docs = frame(spark, ["good words", "bad words", None, ""]).drop("score").withColumn("lang", F.lit("en"))
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    for rows in (docs, docs.limit(0)):
        scores = [r["score"] for r in toxicity.score_toxicity(rows, *toxicity.train(rows, known)).collect()]
        assert len(scores) == rows.count() and all(0 <= s <= 1 for s in scores)


STORY = "A long paragraph that tells the whole story in more than eighty characters, as articles do."


@pytest.mark.parametrize("page, text", [
    ("<article><header class='entry-header'><h1>Title</h1></header><p>{0}</p></article>", "Title\n{0}"),
    ("<div class='content with-sidebar'><h1>Title</h1><p>{0}</p></div><div class='site-sidebar'>More</div>", "Title\n{0}"),
    ("<article><p>{0}</p><section class='social-history'><p>{0}</p></section></article>", "{0}\n{0}"),
    ("<body><a>Home</a> | <a>News</a><h1>Title</h1><p>{0}</p><p>The end.</p><p>&copy; 2024 Us</p></body>", "Title\n{0}\nThe end."),
    ("<div class=post><header class='post-header'><h1>Title</h1></header><p>{0}</p></div><header>Us</header>", "Title\n{0}"),
    ("<div><p>{0}</p></div><div class='comments-area'><p>{0}</p></div><div id=cookie-notice2><p>{0}</p></div>", "{0}")])
def test_class_names_drop_only_what_they_declare(page, text):
    # Made-up pages.
    assert page_text.main_text(page.format(STORY)) == text.format(STORY)


def test_window_sums_match_plain_addition():
    draw = random.Random(8)
    weights = [draw.randrange(200) for _ in range(50)]
    plain = [sum(w for j, w in enumerate(weights) if abs(j - k) <= page_text.REACH) for k in range(50)]
    assert page_text.window_sums(weights) == plain and page_text.window_sums([]) == []


def test_spellings_between_many_plain_addresses_are_found():
    # Invented contact data.
    text = " ".join(f"write to user{k}@example.org; john (at) example (dot) com; thanks." for k in range(300))
    base, added = pii_spans.find_spans(text, pii_spans.train())
    assert len(base["email"]) == len(added) == 300
    assert all(text[a:b] == "john (at) example (dot) com" for _, a, b in added)
