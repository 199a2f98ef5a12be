"""Running aggregates in arrival order that scale past one task.

A running value "over all rows with seq up to this one" is naturally a window
ordered by ``seq``.  Without a partition (stream time) or with a hot partition
(one company holding a third of the rows) such a window puts everything in one
task.  Here the order column is cut into ``blocks`` contiguous ranges of about
equal row count (approximate quantiles of the order column, read from that one
column only).  Each (key, block) is aggregated on its own, an exclusive prefix
over the blocks of a key is computed on that small table, and a window inside
each (key, block) adds the rows of the block.  Every task then holds at most one
block of one key.

The split points are a bounded list (``blocks - 1`` numbers), so bringing them
to the driver is safe; blocks are assigned with a binary search (``Bucketizer``).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.id_lists import with_ids_so_far

BLOCK = "_block"


# Rows that one task holds of a running aggregate, at any size of the table.
ROWS_PER_BLOCK = 1_000_000


def default_blocks(df: DataFrame) -> int:
    """Blocks of about ``ROWS_PER_BLOCK`` rows.

    Counting the order column of a Parquet scan reads only row-group metadata.
    """
    return max(1, -(-df.count() // ROWS_PER_BLOCK))


def seq_splits(df: DataFrame, col: str = "seq", blocks: int | None = None) -> list[float]:
    """Split points cutting ``col`` into ``blocks`` ranges whose row counts differ by a fifth at most.

    Pass the narrowest DataFrame that carries ``col`` (the raw table): only that
    column is read.
    """
    n = blocks or default_blocks(df)
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    points = df.select(F.col(col).cast("double").alias(col)).approxQuantile(col, probs, 0.1 / n)
    return sorted(set(p for p in points if p is not None))


def assign_blocks(df: DataFrame, splits: list[float], col: str = "seq",
                  out: str = BLOCK) -> DataFrame:
    """Add the block number of ``col``; blocks are contiguous, ordered ranges."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_x"
    bounds = [float("-inf"), *splits, float("inf")]
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=bounds, inputCol=tmp, outputCol=out,
                          handleInvalid="keep").transform(staged)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def running_max(df: DataFrame, splits: list[float], value: str, out: str,
                order: str = "seq") -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows with ``order`` up to this row's.

    The per-block maxima form a table of at most ``len(splits) + 1`` rows, so
    broadcasting their prefix back is bounded by the block count, not the data.
    """
    b = assign_blocks(df, splits, order)
    per_block = b.groupBy(BLOCK).agg(F.max(value).alias("_bmax"))
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(BLOCK, F.max("_bmax").over(before).alias("_before"))
    inside = Window.partitionBy(BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = b.join(F.broadcast(prefix), BLOCK)
    run = F.max(value).over(inside)
    return joined.withColumn(out, F.when(F.col("_before").isNull(), run)
                             .otherwise(F.greatest(F.col("_before"), run))) \
                 .drop(BLOCK, "_before")


def first_reaching(points: DataFrame, queries: DataFrame, splits_by_value: list[float],
                   value: str, seq: str, query_value: str, out: str) -> DataFrame:
    """For each query row (keyed by a deterministic ``_qid``), the smallest ``seq`` among points with ``value`` >= its
    ``query_value``; ``points`` must be non-decreasing in ``value`` along ``seq``.

    Points and queries are merged in value order (points after queries of equal
    value) and a suffix minimum of ``seq`` is taken, split into value blocks the
    same way as :func:`running_max`.
    """
    p = points.select(F.col(value).alias("_v"), F.lit(1).alias("_kind"),
                      F.col(seq).alias("_pseq"),
                      F.lit(None).cast(queries.schema["_qid"].dataType).alias("_qid"))
    q = queries.select(F.col(query_value).alias("_v"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("long").alias("_pseq"), F.col("_qid"))
    merged = assign_blocks(p.unionByName(q).withColumn("_vn", F.unix_micros("_v")),
                           splits_by_value, "_vn")
    per_block = merged.groupBy(BLOCK).agg(F.min("_pseq").alias("_bmin"))
    # Suffix minima as running minima in reverse order: a frame that starts at
    # the current row and runs to the end is recomputed for every row, while a
    # frame growing from the start is updated incrementally.
    after = Window.orderBy(F.col(BLOCK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_block.select(BLOCK, F.min("_bmin").over(after).alias("_after"))
    inside = Window.partitionBy(BLOCK) \
        .orderBy(F.col("_v").desc(), F.col("_kind").desc(), F.col("_pseq").desc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    # least() skips nulls: a block with no later point leaves only the inside value.
    res = merged.join(F.broadcast(suffix), BLOCK).select(
        "_qid", "_kind", F.least(F.col("_after"), F.min("_pseq").over(inside)).alias(out))
    res = res.where(F.col("_kind") == 0).drop("_kind")
    return res


def running_totals(df: DataFrame, keys: list[str], splits: list[float], order: str = "seq",
                   count_as: str | None = None, sums: dict[str, str] | None = None,
                   ids: tuple[str, str] | None = None) -> DataFrame:
    """Per-key running count, sums and ordered id lists, split into seq blocks.

    ``sums`` maps output name -> input column; ``ids`` is (input column, output
    name) and keeps nulls and duplicates in ``order``.  Null keys are values of
    their own (keys are compared as one struct).
    """
    sums = sums or {}
    kcol = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    b = assign_blocks(df.withColumn("_key", kcol), splits, order)

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(src).alias(f"_s_{name}") for name, src in sums.items()]
    per_block = b.groupBy("_key", BLOCK).agg(*aggs)
    before = Window.partitionBy("_key").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(
        "_key", BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pn"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_ps_{name}") for name in sums])

    inside = Window.partitionBy("_key", BLOCK).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    outs = [(F.col("_pn") + F.count(F.lit(1)).over(inside)).alias(count_as or "_count")]
    for name, src in sums.items():
        run = F.sum(src).over(inside)
        outs.append(F.when(F.col(f"_ps_{name}").isNull(), run)
                    .otherwise(F.col(f"_ps_{name}") + run).alias(name))
    result = b.join(prefix, ["_key", BLOCK]).select(*df.columns, *outs)
    if ids:
        result = with_ids_so_far(result, keys, count_as or "_count", *ids)
    names = [*df.columns, *([count_as] if count_as else []), *sums, *([ids[1]] if ids else [])]
    return result.select(*names)
