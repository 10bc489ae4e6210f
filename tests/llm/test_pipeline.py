"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_exact_copies_go_and_every_text_stays(spark):
    """One doc_id may hold several texts, and rows may lack a doc_id, a text or both."""
    rows = [(7, "A a"), (7, "B"), (9, "a A"), (9, "a A"), (None, "c"), (None, "C"), (None, "b"), (1, None), (2, ""), (3, "É"), (4, "é")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, kept string, n int")
    kept = corpus_pipeline.distinct_texts(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect())
    assert found == [(0, "c"), (2, ""), (3, "é"), (4, "é"), (7, "b"), (9, "a a")]
    assert corpus_pipeline.distinct_texts(spark, docs.limit(0), "").collect() == []
