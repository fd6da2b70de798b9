"""The whole pipeline over a small corpus that the test makes up."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import lexicon_bpe


def test_clean_documents_reach_the_end_once_and_copies_do_not(spark, scratch):
    draw = random.Random(6)
    text = lambda n: " ".join("".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
                              for _ in range(n))
    clean = {k: text(draw.randint(60, 200)) for k in range(1, 41)}
    near = {100 + k: clean[k] + " and one more" for k in range(1, 6)}
    exact = {200 + k: clean[k].replace(" ", "  ") for k in range(6, 16)}
    low = {300: None, 301: "", 302: "too short", 303: "the same words again " * 50}
    docs = [(k, t, "en", "web", len(t or "")) for group in (clean, near, exact, low) for k, t in group.items()]
    draw.shuffle(docs)
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    labels = [(k, int(k < 300), 0) for k in (*range(1, 30), *low)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(clean)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], lexicon_bpe.TOKENIZER_FILE))
    for r in rows:
        ids = library.encode(clean[r["doc_id"]], add_special_tokens=False).ids
        assert list(r["token_ids"]) == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
        # This tokenizer's decoded text has its parts apart and marks the ends of words.
        assert r["decoded"].replace(" ", "").replace("</w>", " ").strip() == clean[r["doc_id"]]
