"""Exact de-duplication by content-defined chunk recipes.

A text is cut where its own characters say so, and each chunk gets an identifier.  The
ordered list of identifiers is the text's recipe.  Chunks of equal identifier are
compared byte for byte once, so equal recipes mean equal texts, and only the short
recipes take part in the comparison of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: Chunks hold this many characters, apart from the last one.
MIN_CHUNK, MAX_CHUNK = 512, 8192


def _cut_class(remainder: int) -> str:
    """Character class of every eighth code point below U+0250, as a regular expression."""
    return "[" + "".join(f"\\x{{{c:x}}}" for c in range(remainder, 0x250, 8)) + "]"


#: A chunk ends after two characters of given classes, which about one place in 64 has.
CHUNK_PATTERN = (f"(?s).{{{MIN_CHUNK}}}.{{0,{MAX_CHUNK - MIN_CHUNK - 2}}}?{_cut_class(4)}{_cut_class(1)}"
                 f"|.{{{MAX_CHUNK}}}|.+")


def chunks(text: Column) -> Column:
    """Content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def group_copies(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose texts are identical; a null text is empty.

    Returns one row per row of ``docs``: doc_id, keep_id (the largest doc_id of the group),
    group_size and text_sha256.  A row whose doc_id is null is never the one that stays,
    unless its group has no other.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cut = texts.select("doc_id", "text", chunks(F.col("text")).alias("chunks"))
    recipes = stored(cut.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe")), "recipes")
    # Identifiers that stand for two different chunks; there are hardly ever any.
    unsure = (cut.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk")
              .groupBy("id").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
              .where("low <> high").select("id"))
    # A text that holds such a chunk is told apart by its digest as well.
    doubtful = stored(recipes.select("text_sha256", F.explode(F.array_distinct("recipe")).alias("id")).distinct()
                      .join(unsure, "id", "left_semi").select(F.col("text_sha256").alias("digest")).distinct(), "doubtful")
    keyed = (recipes.join(doubtful, F.col("text_sha256") == F.col("digest"), "left")
             .select("doc_id", "text_sha256", "recipe", F.coalesce("digest", F.lit("")).alias("digest")))
    # Stored, so that Spark sees the size of both sides and can split a large group of copies.
    groups = stored(keyed.groupBy("recipe", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    alone = F.col("group_size").isNull()
    return keyed.join(groups, ["recipe", "digest"], "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
