"""Corpus preparation from raw documents to a training mix.

``STAGES`` are applied in order.  Each takes the session, the documents that the stage
before it kept and the folder of tables; all but the last return the columns of documents.
A document without a doc_id passes the stages that compare documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.contamination import contaminated_documents
from ledgerflow.llm.exact_copies import group_copies
from ledgerflow.llm.language import UNDETERMINED, predict_language, train_language_model
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.near_copies import near_copies
from ledgerflow.llm.queries import held_out, source_weights
from ledgerflow.llm.tables import stored


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the doc_ids in ``dropped``, which is stored first so that its size is known."""
    return docs.join(stored(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told: those with any letter."""
    model = train_language_model(docs.where(~held_out()).select("doc_id", "text", "lang"))
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    judged = predict_language(docs.select("text", rest), model)
    return judged.where(F.col("lang_pred") != UNDETERMINED).select("text", "rest.*").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the largest doc_id, of each group of identical texts."""
    return _without(docs, group_copies(docs).where("doc_id <> keep_id"), "exact-copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each class of near copies."""
    return _without(docs, near_copies(docs).where("doc_id <> class_id"), "near-copies")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    found = contaminated_documents(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _without(docs, found.where("n_hit > 0"), "contaminated")


def mixed_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``, the number of times it takes each."""
    copies = mix_sources(docs, source_weights).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(copies.where("copies > 0"), "doc_id")


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark text", without_benchmark_text),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
