"""License scan by diagonal voting.

Every run of three words of a document is joined with the places where the license
templates have the same three words.  Hits with the same offset between document and
template lie on one diagonal.  Each diagonal counts its hits.  Neighbouring diagonals are
merged, since a word may have been added or left out, and a span counts when its hits cover
enough of the template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words per hash.
GRAM = 3
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Template:
    """A license text to look for.

    ``share`` is the part of its word runs that a span must hold; 1 asks for the exact phrase.
    """

    label: str
    text: str
    share: float = 1.0


#: Short names that identify a license wherever they stand.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Notices that may be worded a little differently.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files", 0.6),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except "
                         "in compliance with the license", 0.6),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3", 0.6),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", 0.6),
    Template("cc-by-sa", "cc by sa"),
    Template("all-rights-reserved", "all rights reserved"),
)


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits, A-Z in lower case, and of characters outside ASCII."""
    spaced = F.translate(text, _UPPER + _SEPARATORS, _UPPER.lower() + " " * len(_SEPARATORS))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")


def _grams(words: Column) -> Column:
    """Hash of the run of ``GRAM`` words that begins at each word."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM))))


def template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Places of every word run in the templates; its size depends on the templates alone."""
    rows = [(k, t.label, t.text, t.share) for k, t in enumerate(templates)]
    return (spark.createDataFrame(rows, "template int, label string, text string, share double")
            .withColumn("known", words(F.col("text"))).withColumn("runs", F.size("known") - GRAM + 1)
            .select("template", "label", "share", "runs", "known", F.posexplode(_grams(F.col("known"))).alias("at", "gram"))
            .where(F.col("at") < F.col("runs")).withColumn("known", F.slice("known", F.col("at") + 1, GRAM)))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                  max_shift: int = 2) -> DataFrame:
    """Spans of ``docs`` (doc_id, text) that match a license template.

    Diagonals at most ``max_shift`` words apart are merged, except where the exact phrase is
    asked for.  Returns doc_id, template, label, first_word and last_word (where the span's
    first and last hit begin, from 0) and share (part of the template's word runs found).
    Rows with the same doc_id count as one document; null and empty texts match nothing.
    """
    places = F.broadcast(template_grams(docs.sparkSession, templates))
    hits = (docs.select("doc_id", words(F.col("text").cast("string")).alias("words"))
            .select("doc_id", "words", F.posexplode(_grams(F.col("words"))).alias("place", "gram"))
            .join(places, "gram").where(F.slice("words", F.col("place") + 1, GRAM) == F.col("known"))
            .select("doc_id", "template", "label", "share", "runs", "place", "at"))
    diagonals = (hits.groupBy("doc_id", "template", "label", "share", "runs", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count_distinct("at").alias("votes")))
    in_doc = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    begins = (F.col("diagonal") - F.lag("diagonal").over(in_doc) <= max_shift) & (F.col("share") < 1)
    spans = (diagonals.withColumn("begins", (~F.coalesce(begins, F.lit(False))).cast("int"))
             .withColumn("span", F.sum("begins").over(in_doc))
             .groupBy("doc_id", "template", "label", "share", "runs", "span")
             .agg(F.min("low").alias("first_word"), F.max("high").alias("last_word"),
                  F.least(F.sum("votes") / F.first("runs"), F.lit(1.0)).alias("found")))
    return spans.where("found >= share").select(
        "doc_id", "template", "label", "first_word", "last_word", F.col("found").alias("share"))
