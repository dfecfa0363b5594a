"""Documents without any language label still go through the corpus stages."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_language_labels_are_kept(spark, out_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "é", None), (3, "12 #", None), (4, None, None)], "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, out_dir)
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == {1, 2}
