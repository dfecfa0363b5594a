"""Turn raw documents into training tokens: five stages, each over all that the one before kept.

``run(spark, data_dir)`` applies :data:`STAGES` to the documents table. Every stage is written as
Parquet in the shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.decontamination import benchmark_matches
from tallyworks.llm.language import UNKNOWN, model_of, predict_languages
from tallyworks.llm.pieces import encode_documents
from tallyworks.llm.repeated_passages import cut_repeated_passages
from tallyworks.llm.similar_documents import group_similar
from tallyworks.session import materialize

#: Text that a worker cuts at once. It is less than usual, as workers still hold the models of earlier stages.
PASSAGE_BLOCK_BYTES = 2 << 20


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and correct the language of the others.

    Where no labels teach the model a language, only documents without a letter are dropped.
    """
    model = model_of(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id, one stays; documents without an id all stay.
    """
    groups = materialize(group_similar(docs))
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(single)
    return kept.select(docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents that consist of them."""
    left = cut_repeated_passages(docs, block_bytes=PASSAGE_BLOCK_BYTES).where("n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def no_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining documents as vocabulary pieces."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", unrepeated_passages),
    ("benchmark texts", no_benchmark_texts),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is that of the last one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
