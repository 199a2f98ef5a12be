"""Benchmark decontamination over a positional inverted index of the corpus.

The index is cut by document into segments.  A segment lists, for each word, the
positions at which it stands.  A phrase is found in a segment by taking the
positions of its rarest word, shifting them by the word's place in the phrase, and
intersecting them with the shifted lists of its other words, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.words import hash_words, text_blocks

INDEX_SCHEMA = ("segment long, doc_ids array<long>, n_words array<int>, "
                "terms binary, term_sizes binary, positions binary")
MATCH_SCHEMA = ("segment long, row int, doc_id long, n_words long, items array<string>, "
                "starts array<int>, ends array<int>")


def build_index(docs: DataFrame, segment_bytes: int = 1 << 20) -> DataFrame:
    """Positional inverted index of ``docs`` (doc_id, text), one row per segment.

    A segment covers at most ``segment_bytes`` of text, or a single longer text.  ``terms``
    holds the sorted word hashes, ``term_sizes`` the length of each word's list, and
    ``positions`` all lists one after the other.  Positions count on through the segment,
    with one position left free after each document, so that no phrase runs across two.
    Null texts have no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, max_bytes=segment_bytes):
            words, first = hash_words(texts)
            sizes = np.diff(first)
            place = (np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)).astype(np.int32)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([0], pa.int64()),
                "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "n_words": pa.array([sizes], pa.list_(pa.int32())),
                "terms": pa.array([terms.tobytes()], pa.binary()),
                "term_sizes": pa.array([counts.astype(np.int32).tobytes()], pa.binary()),
                "positions": pa.array([place[order].tobytes()], pa.binary())})

    segments = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, INDEX_SCHEMA)
    return segments.withColumn("segment", F.monotonically_increasing_id())


@dataclass
class Phrases:
    """Word sequences to look for: hashes padded with 0 to equal width, lengths, and item ids."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def item_windows(items: list[tuple[str, str | None]], width: int | None) -> Phrases:
    """All runs of ``width`` words of the items' texts (id, text); a shorter item is one run.

    With ``width`` None every item is one run.  Items without words have none.
    """
    words, first = hash_words([(text or "").encode() for _, text in items])
    sizes = np.diff(first)
    longest = int(sizes.max(initial=0)) if width is None else width
    runs = np.where(sizes > 0, np.maximum(sizes - longest, 0) + 1, 0)
    owner = np.repeat(np.arange(len(items)), runs)
    start = first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    lengths = np.minimum(sizes[owner], longest)
    grid = np.arange(longest)
    table = np.append(words, np.uint64(0))[np.where(grid < lengths[:, None], start[:, None] + grid, len(words))]
    return Phrases(table, lengths, np.array([i for i, _ in items], object)[owner])


def _search(segment: dict, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, document number and start in the document of every match in a segment."""
    terms, counts = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["term_sizes"], np.int32)
    positions = np.frombuffer(segment["positions"], np.int32)
    if not len(terms) or not len(phrases.lengths):
        return (np.empty(0, np.int64),) * 3
    width = phrases.words.shape[1]
    used = np.arange(width) < phrases.lengths[:, None]
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    alive = np.flatnonzero(((terms[term] == phrases.words) | ~used).all(1))
    term, used = term[alive], used[alive]
    rarest = np.argsort(np.where(used, counts[term], np.iinfo(np.int32).max), axis=1, kind="stable")
    list_begins = np.cumsum(counts) - counts
    lists = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, counts) + positions
    # Candidates: the list of each phrase's rarest word, shifted to the phrase's start.
    anchor = np.take_along_axis(term, rarest[:, :1], 1)[:, 0]
    sizes = counts[anchor]
    phrase = np.repeat(np.arange(len(alive)), sizes)
    at = positions[np.repeat(list_begins[anchor] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(phrase))].astype(np.int64)
    doc_ends = np.cumsum(np.array(segment["n_words"], np.int64) + 1) - 1
    doc_begins = np.append(0, doc_ends[:-1] + 1)
    doc = np.searchsorted(doc_ends, at, "right")
    start = at - rarest[phrase, 0]
    for k in range(1, width):
        column = rarest[phrase, k]
        key, place = term[phrase, column].astype(np.int64) << 32, start + column
        found = np.searchsorted(lists, key + np.maximum(place - slack, doc_begins[doc]))
        held = lists[np.minimum(found, len(lists) - 1)]
        keep = ~used[phrase, column] | (found < len(lists)) & (held <= key + np.minimum(place + slack, doc_ends[doc] - 1))
        phrase, start, doc = phrase[keep], start[keep], doc[keep]
    return alive[phrase], doc, start - doc_begins[doc]


def find_phrases(index: DataFrame, shared: Broadcast[Phrases], slack: int = 0) -> DataFrame:
    """Matches of the phrases ``shared`` with all tasks in every document of ``index``.

    With ``slack`` 0 a match is the exact phrase.  Otherwise it is a proximity match: every
    word stands at most ``slack`` positions from its place relative to the phrase's rarest
    word, in the same document.  Returns a row for each document, also without a match:
    the distinct items matched, and the matched word ranges (end exclusive), merged.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            # Segments are large: only one at a time is copied out of the batch.
            for (segment,) in (batch.slice(i, 1).to_pylist() for i in range(batch.num_rows)):
                sizes = np.array(segment["n_words"], np.int64)
                phrase, doc, start = _search(segment, phrases, slack)
                items, starts, ends = ([[] for _ in sizes] for _ in range(3))
                for d, item in sorted(set(zip(doc.tolist(), phrases.items[phrase].tolist()))):
                    items[d].append(item)
                low = np.maximum(start - slack, 0)
                high = np.minimum(start + phrases.lengths[phrase] + slack, sizes[doc])
                order = np.argsort(low, kind="stable")
                for d, a, b in zip(doc[order].tolist(), low[order].tolist(), high[order].tolist()):
                    if ends[d] and a <= ends[d][-1]:
                        ends[d][-1] = max(ends[d][-1], b)
                    else:
                        starts[d].append(a)
                        ends[d].append(b)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([segment["segment"]] * len(sizes), pa.int64()),
                    "row": pa.array(np.arange(len(sizes)), pa.int32()),
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "n_words": pa.array(sizes, pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "starts": pa.array(starts, pa.list_(pa.int32())),
                    "ends": pa.array(ends, pa.list_(pa.int32()))})

    return index.mapInArrow(search, MATCH_SCHEMA)


def contaminated_documents(docs: DataFrame, items: DataFrame, width: int | None = 10, slack: int = 0,
                           bytes_per_pass: int = 4 << 20) -> DataFrame:
    """Documents of ``docs`` (doc_id, text) with what they share with ``items`` (item_id, text).

    Looks for all runs of ``width`` words of each item; see :func:`item_windows` and
    :func:`find_phrases`.  The index is searched for about ``bytes_per_pass`` of items at a
    time, and only these are in memory, so that any number of items fits.  Returns one row per row of
    ``docs``: doc_id, n_words, n_hit (words inside any match) and items (matched ids,
    sorted; an item without an id counts under the empty string).
    """
    index = stored(build_index(docs), "word-index")
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // bytes_per_pass))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(item_windows([tuple(r) for r in part], width))
        matches = find_phrases(index, shared, slack)
        if passes > 1:  # stored, so that the phrases can be given up before the next pass
            matches = stored(matches, "matches")
            shared.destroy()
        found = matches if found is None else found.unionByName(matches)
    spans = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words")),
        lambda a, x: F.struct(
            F.greatest(a.reach, x.ends).alias("reach"),
            (a.words + F.greatest(F.lit(0), x.ends - F.greatest(a.reach, x.starts))).alias("words")),
        lambda a: a.words)
    return found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("segment", "row")
