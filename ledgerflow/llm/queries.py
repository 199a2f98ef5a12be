"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder, reads whole tables and returns
its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import collocations, contamination, exact_copies, host_rules, language, licenses, main_text, mixing, near_copies, \
    quality, url_templates


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out():
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = _table(spark, base_dir, "documents")
    spans = licenses.find_licenses(docs)
    phrase = F.col("template") < len(licenses.PHRASES)

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    found = spans.groupBy("doc_id").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    return (docs.select("doc_id", licenses.count_words(F.col("text")).alias("n_words"))
            .join(found, "doc_id", "left").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


#: Known parts of the web: path below a host and its subdomains, and whether to keep it.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's url, by rule or else by its path template."""
    return url_templates.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their runs of five words."""
    return near_copies.near_copies(_table(spark, base_dir, "documents"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical documents, each with the one that stays."""
    found = exact_copies.group_copies(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out())
    model = quality.train_quality_model(docs, _table(spark, base_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2 and 1, repeating over the ordered sources."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return (language.predict_language(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents holding ten consecutive words of a benchmark item, or a whole shorter item."""
    found = contamination.contaminated_documents(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_by_host_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it and its source pass the rules."""
    judged = host_rules.judge_by_host(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(_table(spark, base_dir, "documents"))
