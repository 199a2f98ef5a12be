"""Phrases whose words keep company, mined from relations of where phrases stand (SETM).

The corpus is written once as a relation of words and their places, sorted by place.  Longer phrases
come from merging the places of shorter ones: a phrase of k words starts where a frequent phrase of
k - 1 words starts and another starts one place later, in the same piece of text.  The places of
each length are stored, counted by phrase, and cut down to frequent phrases before the next length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.words import mix, text_blocks

#: A-Z become a-z, a tab becomes a space, and what ends a piece of text becomes a line feed.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_OCCURRENCES = "lang string, vocabulary string, words binary, starts binary, size long"
#: Phrases fall into this many buckets by hash.  A filter has a bit for each, 8 MB in all.
BUCKETS, _SEGMENT = 1 << 26, 1 << 16


def _words(text: bytes) -> pa.DictionaryArray:
    """All words of a folded text, and a line feed where a piece ends.

    Arrow cuts the text: as Python objects, the words would take ten times its room.
    """
    found = pc.split_pattern(pa.array([text.replace(b"\n", b" \n ")], pa.large_binary()), " ").flatten()
    return found.filter(pc.greater(pc.binary_length(found), 0)).cast(pa.binary()).dictionary_encode()


def _relation(lang: str, vocabulary: str, words: np.ndarray, starting: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": [lang], "vocabulary": [vocabulary], "words": [words.astype(np.int32).tobytes()],
                                       "starts": [np.packbits(starting).tobytes()], "size": [int(starting.sum())]})


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Relation of all words of ``docs`` (lang, text) in order of their places, a few megabytes of text a row.

    ``vocabulary`` has a word a line, ``words`` points into it (32-bit numbers), and -1 ends a piece.
    ``starts`` has a bit for each place, set where a phrase, here a word, starts, and ``size`` counts them.  A null text has no
    words, and a null language is ``und``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, max_bytes=4 << 20):
            langs = np.array(rows.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                text = b"\n".join(texts[i] for i in np.flatnonzero(langs == lang)).translate(_FOLD)
                found = _words(text)
                vocabulary, words = found.dictionary.cast(pa.string()).to_pylist(), found.indices.to_numpy(zero_copy_only=False)
                if "\n" in vocabulary:
                    at = vocabulary.index("\n")
                    vocabulary[at], words = "", np.where(words == at, -1, words)
                yield _relation(lang, "\n".join(vocabulary), words, words >= 0)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string")) \
        .mapInArrow(read, _OCCURRENCES)


def _each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, vocabulary, words and starting places of each row."""
    for batch in batches:
        for lang, vocabulary, words, starts, _ in zip(*batch.columns):
            words, starts = np.frombuffer(words.as_buffer(), np.int32), np.frombuffer(starts.as_buffer(), np.uint8)
            yield (lang.as_py(), np.array(vocabulary.as_py().split("\n"), object), words,
                   np.flatnonzero(np.unpackbits(starts, count=len(words))))


def _buckets(lang: str, vocabulary: np.ndarray, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The bucket of the phrase at each of ``starts``."""
    codes = hash_array(vocabulary, categorize=False)
    out = np.full(len(starts), hash_array(np.array([lang], object), categorize=False))
    for k in range(length):
        out = mix(out + codes[words[starts + k]])
    return (out % np.uint64(BUCKETS)).astype(np.int64)


def _held(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets // 8] >> (buckets % 8).astype(np.uint8) & 1).astype(bool)


def full_buckets(occurrences: DataFrame, length: int, min_count: int) -> np.ndarray:
    """A bit for each bucket with ``min_count`` phrases or more: no other phrase can be that frequent.

    Each task adds up its own buckets first; sums stop at ``min_count``.
    """
    kind = np.min_scalar_type(2 * min_count)

    def add(sums: np.ndarray, at: np.ndarray, more: np.ndarray) -> None:
        sums[at] = np.minimum(sums[at] + np.minimum(more, min_count).astype(kind), min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, kind)
        for row in _each_row(batches):
            add(sums, *np.unique(_buckets(*row, length), return_counts=True))
        for segment, part in enumerate(sums.reshape(-1, _SEGMENT)):
            at = np.flatnonzero(part)
            if len(at):
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "at": [at.astype(np.uint16).tobytes()],
                                                  "sums": [part[at].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for segment, parts in groupby(rows, key=lambda row: row["segment"]):
            sums = np.zeros(_SEGMENT, kind)
            for part in parts:
                add(sums, np.frombuffer(part["at"], np.uint16), np.frombuffer(part["sums"], kind))
            bits = np.packbits(sums >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits]})

    counted = occurrences.mapInArrow(count, "segment int, at binary, sums binary")
    merged = counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, bits binary")
    out = np.zeros((BUCKETS // _SEGMENT, _SEGMENT // 8), np.uint8)
    for row in merged.collect():
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def count_phrases(occurrences: DataFrame, length: int, min_count: int) -> DataFrame:
    """Phrases of ``length`` words that stand in the relation ``min_count`` times or more, per language."""
    shared = occurrences.sparkSession.sparkContext.broadcast(full_buckets(occurrences, length, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words, starts in _each_row(batches):
            buckets = _buckets(lang, vocabulary, words, starts, length)
            held = _held(shared.value, buckets)
            starts, buckets = starts[held], buckets[held]
            # Number the different phrases, one word after the other.
            first, group = np.arange(min(len(starts), 1)), np.zeros(len(starts), np.int64)
            for k in range(length):
                _, first, group = np.unique(group * len(vocabulary) + words[starts + k], return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(first), pa.string()),
                "phrase": pa.array([" ".join([vocabulary[w] for w in words[at:at + length]]) for at in starts[first]], pa.string()),
                "bucket": pa.array(buckets[first], pa.int64()), "times": pa.array(np.bincount(group, minlength=len(first)), pa.int64())})

    counted = occurrences.mapInArrow(count, "lang string, phrase string, bucket long, times long")
    return counted.groupBy("lang", "phrase").agg(F.first("bucket").alias("bucket"), F.sum("times").alias("times")) \
        .where(F.col("times") >= min_count)


def extend_occurrences(occurrences: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Places of phrases of ``length`` + 1 words whose two parts of ``length`` words are both in ``frequent``.

    The semi-join goes by bucket, so that what tasks need of ``frequent`` has a fixed size.  A rare
    phrase that passes is counted with the others and dropped then.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bucket") % 64).cast("int"))
    found = frequent.groupBy(F.floor(F.col("bucket") / 64).alias("at")).agg(F.bit_or(bit).alias("set")).toArrow()
    bits = np.zeros(BUCKETS // 64, "<i8")
    bits[found["at"].to_numpy()] = found["set"].to_numpy()
    shared = occurrences.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words, starts in _each_row(batches):
            starts = starts[_held(shared.value, _buckets(lang, vocabulary, words, starts, length))]
            # The list is sorted: a place stays if the next one is there too, which is in the same piece.
            starts = starts[:-1][np.diff(starts) == 1]
            longer, covered = np.zeros((2, len(words)), bool)
            longer[starts] = True
            for k in range(length + 1):
                covered[starts + k] = True
            # Only words of these phrases are kept; starts of different stretches stay at least two places apart.
            used, words = np.unique(words[covered], return_inverse=True)
            yield _relation(lang, "\n".join(vocabulary[used]), words, longer[covered])

    return occurrences.mapInArrow(extend, _OCCURRENCES)


def _part(first: Column | int, size: Column | int) -> Column:
    """Words ``first`` (from 1) to ``first + size - 1`` of a phrase."""
    return F.array_join(F.slice("words", first, size), " ")


def find_collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, top: int = 2_000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose parts mostly occur together.

    Words are cut at spaces and tabs, pieces at line ends and ``.,;:!?``; A-Z count as a-z.  A phrase
    with ``a`` places, at least ``min_count``, is cut where ``a / (l + r)`` is least, ``l`` and ``r`` being
    the places of its two parts.  It is dropped if a longer phrase holds it at ``covered`` percent of its
    places or more.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, two
    million times that least ratio, in whole numbers.
    """
    places = stored(word_occurrences(docs), "occurrences-1")
    totals = places.groupBy("lang").agg(F.sum("size").alias("n"))
    counts = [stored(count_phrases(places, 1, min_count), "phrases-1")]
    for length in range(1, longest):
        places = stored(extend_occurrences(places, counts[-1], length), f"occurrences-{length + 1}")
        counts.append(stored(count_phrases(places, length + 1, min_count), f"phrases-{length + 1}"))
    frequent = counts[0].withColumn("size", F.lit(1))
    for length, more in enumerate(counts[1:], 2):
        frequent = frequent.unionByName(more.withColumn("size", F.lit(length)))
    candidates = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))

    cuts = candidates.select("lang", "phrase", "times", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("lang", "phrase", "times", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.floor(F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(times AS DECIMAL(19, 0))) DIV (l + r)")).cast("long")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("times").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: _part(first, size))))
    holders = candidates.where("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "times") \
        .groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    left = best.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order).cast("long")) \
        .where(F.col("rank") <= top).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
