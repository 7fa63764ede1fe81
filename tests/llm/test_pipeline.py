"""The corpus pipeline on made-up documents with planted junk, shared lines and copies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars int, kept boolean, ids string"


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, tmp_path):
    rng = np.random.default_rng(2)
    clean = [(i, f"{prose(i, 80)}\nShared footer", "en", f"s{i % 3}") for i in range(60)]
    copies = [(100 + i, clean[i][1], "en", "s0") for i in range(5)]
    junk = [(200, "too short", "en", "s0"), (201, "a b c d e " * 50, "en", "s1"), (202, None, None, None), (203, "", "en", "s2"), (204, None, "en", "s0")]
    long = [(300, " ".join("".join(rng.choice(list("klmnop"), 6)) for _ in range(30_000)), "de", None)]
    rows = [(*r, None if r[1] is None else len(r[1]), None, "x") for r in clean + copies + junk + long]
    docs = spark.createDataFrame(rows, DOCS)
    left = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left.append(stage(spark, left[-1], "").cache())
        assert left[-1].columns == docs.columns, name
    ids = [sorted(r[0] for r in df.select("doc_id").distinct().collect()) for df in left]
    good = [r[0] for r in clean + copies + long]
    assert ids[1] == good and ids[2] == good
    assert left[2].where(F.col("text").contains("Shared footer")).isEmpty()
    assert left[2].where("n_chars != length(text)").isEmpty()
    assert len(ids[3]) == len(clean) + 1 and {i % 100 for i in ids[3] if i < 200} == set(range(60))
    assert set(ids[4]) <= set(ids[3])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in tokens.select("doc_id").collect()} <= set(good) and tokens.where("n_tokens < 80").isEmpty() and not tokens.isEmpty()


def test_tables_without_documents_or_character_counts(spark):
    for columns in (DOCS, "doc_id long, text string, lang string, source string"):
        docs = spark.createDataFrame([], columns)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, "").isEmpty()
