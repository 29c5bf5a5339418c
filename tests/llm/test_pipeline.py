"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark, documents):
    docs = documents(["Some plain text", None, "", "12 + 3", "\u00e9"])
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 4]
