"""Near copies: an n-gram Jaccard join over MinHash prefixes.

Every text gets a signature of minimum hashes over its word n-grams, cut into one prefix for
each tree.  Texts that share a prefix in any tree are candidates.  The length of the prefixes
is the longest at which pairs at the threshold meet with the wanted probability.

Texts with equal n-gram sets are joined as one.  Every pair of other texts that share a prefix
is verified on the full n-gram sets, and verified pairs form classes.  Large groups are cut
into parts that are compared two by two, each in a task of its own, which returns the number
of links of each text and what they connect, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.llm.words import hash_words, mix, text_blocks

#: N-grams in a part of a group; two parts are compared in memory at a time.
PART_GRAMS = 200_000
#: Texts in such a part: what a comparison holds grows with the square of their number.
PART_TEXTS = 1_000
#: N-grams that are columns of a matrix at a time when texts are compared.
COLUMNS = 4_096


def matching_depth(threshold: float, trees: int, longest: int, recall: float) -> int:
    """Longest prefix, up to ``longest``, at which pairs of similarity ``threshold`` meet in one
    of the trees with probability ``recall``; 1 if none reaches it."""
    depth = longest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' runs of ``width`` words, and where each text's runs begin.

    A text of fewer words, but not none, has one run of all its words.
    """
    words, first = hash_words(texts)
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    begins = np.append(0, np.cumsum(counts))
    start = np.repeat(first[:-1] - begins[:-1], counts) + np.arange(begins[-1])
    ends = np.repeat(first[1:], counts)
    words = np.append(words, np.zeros(width, np.uint64))
    found = np.zeros(len(start), np.uint64)
    for k in range(width):
        word = np.where(start + k < ends, words[start + k], np.uint64(0))
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + word)
    return found, begins


def sketches(docs: DataFrame, width: int, trees: int, depth: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, content, size and prefixes.

    ``content`` identifies the set of n-grams and is null for texts without words; ``size`` is
    the number of n-grams with repeats.  ``prefixes`` has a value for each tree, equal for texts that share a
    prefix of ``depth`` there.
    """
    factors = mix(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, max_bytes=2 << 20):
            grams, begins = shingles(texts, width)
            filled = np.flatnonzero(np.diff(begins))
            starts = begins[filled]
            prefixes = np.zeros((len(filled), trees), np.uint64)
            for k, factor in enumerate(factors if len(filled) else ()):
                low = mix(np.minimum.reduceat((grams * factor) >> np.uint64(20), starts) + np.uint64(k))
                prefixes[:, k // depth] = mix(prefixes[:, k // depth] + low)
            content: list[bytes | None] = [None] * len(texts)
            sizes = np.zeros(len(texts), np.int64)
            keys = [np.empty(0, np.int64)] * len(texts)
            for j, i in enumerate(filled.tolist()):
                unique = np.unique(grams[begins[i]:begins[i + 1]])
                content[i] = np.array([unique.sum(), mix(unique).sum(), len(unique)], np.uint64).tobytes()
                sizes[i], keys[i] = begins[i + 1] - begins[i], prefixes[j].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(content, pa.binary()), pa.array(sizes), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "content", "size", "prefixes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, content binary, size long, prefixes array<long>")


def shared_grams(grams: np.ndarray, begins: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of n-grams that each text of ``left`` shares with each of ``right``.

    Text i has the distinct n-grams from ``begins[i]`` to ``begins[i + 1]``.
    """
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    _, column, uses = np.unique(grams, return_inverse=True, return_counts=True)
    repeated = uses > 1
    kept = repeated[column]
    text, column = text[kept], (np.cumsum(repeated) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(repeated.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        has = np.zeros((len(begins) - 1, min(COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        has[text[a:b], column[a:b] - first] = 1
        common += has[left] @ has[right].T
    return common


def connected(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    first = np.full(len(links), -1)
    for i in range(len(links)):
        reached = np.array([i]) if first[i] < 0 else np.empty(0, np.int64)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(links[reached].any(axis=0) & (first < 0))
    return first


def compared(parts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Verify all pairs between two parts of a group, or within one if both are the same.

    ``parts`` has tree, low and high (the two parts) and texts, an array of doc_id, part,
    prefixes and text.  Returns for each text with a link its doc_id, root, the smallest
    doc_id that its links connect it with here, and n, the number of its links.  A pair that
    meets in several trees is counted in the first of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tree, low, high = (batch.column(c)[k].as_py() for c in ("tree", "low", "high"))
                rows = pa.RecordBatch.from_struct_array(batch.column("texts")[k].values)
                ids, part = (rows.column(c).to_numpy() for c in ("doc_id", "part"))
                keys = rows.column("prefixes").flatten().to_numpy().reshape(len(ids), -1)
                left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
                if not len(left) or not len(right):
                    continue
                grams, ends = shingles(rows.column("text").cast(pa.binary()).to_pylist(), width)
                sets = [np.unique(grams[a:b]) for a, b in zip(ends, ends[1:])]
                begins = np.append(0, np.cumsum([len(s) for s in sets]))
                common = shared_grams(np.concatenate(sets), begins, left, right)
                sizes = np.diff(begins)
                either = sizes[left][:, None] + sizes[right] - common
                similar = (common + 1e-9 >= threshold * either) & (ids[left][:, None] != ids[right])
                counted = similar.copy()
                for earlier in range(tree):
                    counted &= keys[left, earlier][:, None] != keys[right, earlier]
                links = np.zeros((len(ids), len(ids)), bool)
                links[np.ix_(left, right)] = similar
                links |= links.T
                n = np.zeros(len(ids), np.int64)
                n[left] += counted.sum(axis=1)
                if low != high:
                    n[right] += counted.sum(axis=0)
                order = np.argsort(ids)
                root = np.empty(len(ids), np.int64)
                root[order] = ids[order][connected(links[np.ix_(order, order)])]
                linked = links.any(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (ids, root, n)], names=["doc_id", "root", "n"])

    return parts.select("tree", "low", "high", "texts").mapInArrow(compare, "doc_id long, root long, n long")


def classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b), as doc_id and class_id, the smallest doc_id in it.

    Every round gives each document the smallest class among its neighbours, and then the
    class of that class, so that long chains shrink quickly.
    """
    links = links.where("a <> b")
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = stored(edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("class_id")), "classes")
    while True:
        near = edges.join(found, edges.b == found.doc_id).groupBy("a").agg(F.min("class_id").alias("near"))
        lower = (found.join(near, found.doc_id == near.a)
                 .select("doc_id", F.col("class_id").alias("before"), F.least("class_id", "near").alias("class_id")))
        jump = found.select(F.col("doc_id").alias("id"), F.col("class_id").alias("further"))
        moved = stored(lower.join(jump, lower.class_id == jump.id, "left").select(
            "doc_id", "before", F.least("class_id", "further").alias("class_id")), "classes")
        found = moved.select("doc_id", "class_id")
        if moved.where("before <> class_id").isEmpty():
            return found


def near_copies(docs: DataFrame, width: int = 5, threshold: float = 0.8, trees: int = 20, longest: int = 8,
                recall: float = 0.999) -> DataFrame:
    """Classes of near copies in ``docs`` (doc_id, text).

    Two texts are linked if their sets of ``width``-word runs have a Jaccard similarity of at
    least ``threshold``; a class is what links connect.  Returns one row per row of ``docs``:
    doc_id, class_id (smallest doc_id of the class) and n_links (number of other texts that it
    is linked to, where documents with the same n-grams are one text, and one more if such a
    document has a smaller doc_id).  Texts without words stand alone.  Rows with the same
    doc_id are taken for one document.  A pair just at the threshold is found with a
    probability of ``recall`` or more, a closer one with a higher one.
    """
    depth = matching_depth(threshold, trees, longest, recall)
    sketched = stored(sketches(docs, width, trees, depth), "sketches")
    same = stored(sketched.where("content IS NOT NULL").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.max("size").alias("size"), F.first("prefixes").alias("prefixes")), "contents")
    members = stored(same.select("first_id", "size", F.posexplode("prefixes").alias("tree", "prefix")), "forest")
    # Texts that meet in several trees without any others are compared in the first only.
    mark = F.bit_xor(F.xxhash64("first_id"))
    groups = members.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.min("first_id").alias("low_id"), F.max("first_id").alias("high_id"), mark.alias("mark"),
        F.ceil(F.greatest(F.sum("size") / PART_GRAMS, F.count("*") / PART_TEXTS)).cast("int").alias("n_parts")).where("n > 1")
    groups = groups.groupBy("n", "low_id", "high_id", "mark").agg(F.min(F.struct("tree", "prefix", "n_parts")).alias("group"))
    met = stored(members.join(groups.select("group.*"), ["tree", "prefix"]).select(
        F.col("first_id").alias("doc_id"), "tree", "prefix", "n_parts",
        F.pmod(F.xxhash64("first_id", "tree"), F.col("n_parts")).cast("int").alias("part")), "prefix-groups")

    wanted = stored(same.select(F.col("first_id").alias("doc_id"), "prefixes").join(
        met.select("doc_id").distinct(), "doc_id", "left_semi"), "wanted")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(wanted, "doc_id").dropDuplicates(["doc_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    parts = (met.withColumn("other", other).join(texts, "doc_id")
             .groupBy("tree", "prefix", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .agg(F.collect_list(F.struct("doc_id", "part", "prefixes", "text")).alias("texts")))
    links = stored(compared(parts, width, threshold), "links")
    found = classes(links.select(F.col("root").alias("a"), F.col("doc_id").alias("b")))

    ends = links.groupBy(F.col("doc_id").alias("a")).agg(F.sum("n").alias("n"))
    copies = same.select("content", "first_id").join(found, F.col("first_id") == found.doc_id, "left").join(
        ends, F.col("first_id") == ends.a, "left").select(
        "content", "first_id", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n", F.lit(0)).alias("n"))
    return sketched.select("doc_id", "content").join(stored(copies, "copies"), "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("n", F.lit(0)) + (F.col("doc_id") != F.coalesce("first_id", "doc_id")).cast("int")).alias("n_links"))
