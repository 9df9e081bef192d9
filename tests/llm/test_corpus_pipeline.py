"""All stages of the corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline


def _documents():
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(4000)]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n)) + "."
    text = lambda n: "\n".join(line(12) for _ in range(n))
    passage = text(6)
    rows = [(k, text(12), f"s{k % 3}") for k in range(30)]
    rows += [(30, rows[3][1], "s0"), (31, rows[3][1] + "\nand more words.", "s1")]          # an exact and a near copy
    rows += [(32, text(6) + "\n" + passage, "s2"), (33, passage + "\n" + text(6), None)]      # a shared passage
    rows += [(34, passage, "s0")]                                                            # nothing but the passage
    rows += [(35, None, "s0"), (36, "", None), (37, " \n\t\n ", "s1"), (38, "too short", "s1")]
    return [(k, x, "en", source, len(x or ""), "extra", None) for k, x, source in rows], passage


def test_every_stage_keeps_what_it_should(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows, passage = _documents()
    # Extra columns, one of them with a name that operators use themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, kept int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "kept"]
        left = docs.collect()
        assert all(r.text.strip() and r.n_chars == len(r.text) for r in left), name
        seen[name] = {r.doc_id: r.text for r in left}
    assert set(seen["quality rules"]) == set(range(35))
    # The passage stays where it came first; a copy of a whole document is such a run of lines too.
    assert sum(passage in text for text in seen["line dedup"].values()) == 1
    assert {0, 1, 2, 3, 32, 33} - {33} <= set(seen["line dedup"]) and 34 not in seen["line dedup"]
    assert set(range(30)) <= set(seen["near duplicates"]) and 30 not in seen["near duplicates"]
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= set(seen["near duplicates"])
    assert pieces.count() > 0


def test_an_empty_table(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
