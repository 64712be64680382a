"""The corpus pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns, name
        assert docs.count() > 0.6 * before, name
    assert corpus_pipeline.STAGES[4][1](spark, docs, base).filter("n_pieces > 0").count() == docs.count()


def test_stages_take_odd_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    long = "many different words stand in this text " + " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "en", "a", None, 5), (2, long + " end", "en", "a", 3, 5), (3, None, None, None, None, None),
            (None, "", "en", None, 0, 1), (None, long, "en", "b", 0, 1), (4, "short one", "de", "b", 9, 1),
            (4, "short one", "de", "b", 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
    by_name = dict(corpus_pipeline.STAGES)
    kept = by_name["near_copies"](spark, docs, base)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect() if (r.text or "")[:4] != "many") == [
        (0, ""), (3, ""), (4, "short one")]
    assert kept.filter("text like 'many%'").count() == 1
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, base).count() <= 3 * len(rows), name


def test_one_of_each_pair_at_the_threshold_stays(spark, data_root):
    # Made-up texts: 8 and 9 words have 4 and 5 sequences of five words, of which 4 are shared.
    pairs = [[f"w{i}x{k}" for k in range(9)] for i in range(3000)]
    rows = [(2 * i + more, " ".join(words[:8 + more]), "en", "s") for i, words in enumerate(pairs) for more in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_root).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 6000, 2))
