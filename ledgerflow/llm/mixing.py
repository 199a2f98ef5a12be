"""Mixing sources to target weights by balanced sampling (the cube method).

Each source is taken a fractional number of times.  The whole copies are certain; the
fraction is every document's probability of one more copy.  The flight phase moves
these probabilities to 0 or 1 along directions that change neither the number of
documents nor the number of words taken.  It runs in blocks of bounded size; what
stays fractional, two documents a block at most, is gathered in fewer blocks until one
block a source is left, where the landing decides the last two documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: At most this many sources go to every executor; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000
#: Documents of a block that wait for the landing, which evens out what longer ones leave.
HELD = 64
_EDGE = 1e-9


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Targets that add up to all sizes, in proportion to the weights.

    No target exceeds ``most`` times its size: the excess goes to the others by weight.
    """
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def _move(p: list[float], direction: list[float], chance: float) -> list[float]:
    """Move the probabilities along ``direction``, one way or the other, until one is 0 or 1."""
    ahead = min((1 - x if d > 0 else x) / abs(d) for x, d in zip(p, direction) if d)
    back = min((x if d > 0 else 1 - x) / abs(d) for x, d in zip(p, direction) if d)
    step = ahead if chance * (ahead + back) < back else -back
    moved = [x + step * d for x, d in zip(p, direction)]
    return [0.0 if x < _EDGE else 1.0 if x > 1 - _EDGE else x for x in moved]


def balance(p: np.ndarray, size: np.ndarray, chances: np.ndarray, land: bool) -> np.ndarray:
    """Move probabilities ``p`` to 0 or 1, keeping their sum and that of ``p * size``.

    An eighth of the documents, at most about ``HELD``, wait with the two that stay fractional,
    and so do those that hold a large part of the wanted words.
    With ``land`` these are settled too, from the longest to the shortest, each so that the
    words taken come nearest to the wanted ones.  ``chances`` are random numbers, one a document.
    """
    done = p.copy()
    open_ = np.flatnonzero((p > 0) & (p < 1)).tolist()
    held, large = max(8, len(open_) // HELD), (p * size).sum() / 8
    waiting = [i for j, i in enumerate(open_) if j % held == 0 or size[i] > large]
    active: list[int] = []
    for i in (i for j, i in enumerate(open_) if j % held and size[i] <= large):
        active.append(i)
        if len(active) == 3:
            a, b, c = (float(size[k]) for k in active)
            direction = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
            done[active] = _move([done[k] for k in active], direction, chances[i])
            active = [k for k in active if 0 < done[k] < 1]
    excess = 0.0
    for i in sorted(active + waiting, key=lambda k: -size[k]) if land else []:
        more, less = excess + (1 - done[i]) * size[i], excess - done[i] * size[i]
        taken = (abs(more), chances[i]) < (abs(less), done[i])
        excess, done[i] = more if taken else less, float(taken)
    return done


def sample_copies(units: DataFrame, block_rows: int = 5_000) -> DataFrame:
    """Decide on whole copies for ``units`` (doc_id, source, size, rate).

    ``rate`` is the wanted number of copies, the same throughout a source.  Returns the
    same rows with ``copies`` in place of ``rate``: its whole part or one more.  Every
    source takes nearly ``rate`` times its documents and its words.  Reruns agree.
    """
    schema = "doc_id long, source string, size long, whole long, p double"

    def flight(level: int, land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["order", "doc_id", "size"], kind="stable")
            chances = np.random.default_rng([level, int(rows["order"].iloc[0]) & 0xFFFFFFFF]).random(len(rows))
            rows["p"] = balance(rows["p"].to_numpy(float), rows["size"].to_numpy(), chances, land)
            return rows[["doc_id", "source", "size", "whole", "p"]]
        return run

    left = units.select("doc_id", "source", "size", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("p"))
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    decided, level, blocks = None, 0, 2 * most
    while True:
        blocks = max(1, min(-(-most // block_rows), blocks // 2))
        rows = left.withColumn("order", F.xxhash64("doc_id", F.lit(level)))
        moved = stored(rows.groupBy("source", F.pmod("order", F.lit(blocks)).alias("block"))
                       .applyInPandas(flight(level, blocks == 1), schema), f"mix-level-{level}")
        fixed = moved.where("p IN (0, 1)")
        decided = fixed if decided is None else decided.unionByName(fixed)
        if blocks == 1:
            return decided.select("doc_id", "source", "size", (F.col("whole") + F.col("p").cast("long")).alias("copies"))
        left, most, level = moved.where("p NOT IN (0, 1)"), 2 * HELD * blocks, level + 1


def mix_sources(docs: DataFrame, weights: Callable[[list[str | None]], list[float]],
                most_copies: int = 3) -> DataFrame:
    """Mix ``docs`` (doc_id, source, text) to the targets that ``weights`` gives the sources.

    ``weights`` gets the sources by code point, null last.  The size of a document is its
    number of words between white space (0 if null); all targets together are the size of
    all documents, and none exceeds ``most_copies`` times its source.  Returns one row per
    row of ``docs``: doc_id, source, size, source_size, target and copies.
    """
    units = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    totals = sorted(units.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, weights([r.source for r in totals]), most_copies)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, r["size"], t, min(t / max(r["size"], 1), float(most_copies))) for r, t in zip(totals, targets)],
        "name string, source_size long, target double, rate double")
    plan = F.broadcast(plan) if len(totals) <= MAX_BROADCAST_SOURCES else plan
    of_source = F.col("source").eqNullSafe(F.col("name"))
    copies = sample_copies(units.join(plan, of_source).select("doc_id", "source", "size", "rate"))
    return copies.join(plan, of_source).select("doc_id", "source", "size", "source_size", "target", "copies")
