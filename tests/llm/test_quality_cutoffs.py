"""Cutoffs of the quality rules where labelled documents are few."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyworks.llm import quality_rules


def test_languages_with_few_labels_have_working_rules(spark):
    # Made-up documents: four languages with 300 good labels each, and ten with 40.
    sizes = {f"l{i}": 300 for i in range(4)} | {f"rare{i}": 40 for i in range(10)}
    good, noisy = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i} ###" for i in range(60))
    rows = [(lang, good, 1) for lang, size in sizes.items() for _ in range(size)] + [(lang, noisy, None) for lang in [*sizes, "unlabelled"]]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string, quality int")
    got = quality_rules.apply_quality_rules(docs, docs.select("doc_id", "quality")).join(docs.select("doc_id", "quality"), "doc_id")
    assert got.where(F.col("kept") != F.col("quality").isNotNull()).count() == 0


def test_a_rule_that_good_documents_break_does_not_switch_off_the_others(spark):
    # Good documents of this made-up language are full of symbols; bad ones repeat their lines.
    rows = [(True, 30, 0)] * 400 + [(False, 30, 2)] * 20
    measured = spark.createDataFrame([("x", good, symbols, 100, lines, 10, 0, 100) for good, symbols, lines in rows],
                                     "lang string, good boolean, n_symbols long, word_chars long, n_dup_lines long, n_lines long, n_repeat_words long, n_words long")
    got = quality_rules.safe_cutoffs(measured, "lang", "good").first()
    assert (got.symbols, got.repeated_lines, got.repeated_words) == (0.3, 0.02, 0.3)
