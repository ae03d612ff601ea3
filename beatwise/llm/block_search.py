"""Searching blocks of vectors for the highest inner products, best blocks first.

An index keeps vectors in blocks and knows, for any query, the highest score that a block can
hold.  The search starts in the query's home block, then visits the others in the order of
these bounds, more of them in each round, and a query drops out once its k-th score so far is above the bounds of all blocks that are left.

One more coordinate turns scores into distances, for which the triangle inequality gives
bounds: it lifts every indexed vector to the length of the longest one and is zero for queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.llm.staging import staged

SCALE = 256
#: Vectors in a block of an index, and queries that meet a block in one task.
BLOCK, QUERIES = 1024, 1024
#: Blocks that a query visits in the first round, and how this number grows from round to round.
FIRST, GROWTH = 8, 100


def whole_vectors(vectors: DataFrame, **more: Column) -> DataFrame:
    """Vectors with components floor(256 x) as doubles, one ``row`` number each, and more columns.

    Rows without an id and vectors that are null or hold null or non-finite components are left out.
    """
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
    usable &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    columns = [c.alias(name) for name, c in more.items()]
    return vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"), *columns
    )


def extent(base: DataFrame) -> tuple[float, int, int]:
    """The largest squared length, the largest number of components, and the number of vectors."""
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest, width, count = base.agg(F.max(length), F.max(F.size("v")), F.count("*")).first()
    return longest or 0.0, width or 0, count


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(column) * width:
        return flat.reshape(len(column), width)
    out, end = np.zeros((len(column), width), flat.dtype), 0
    for row, size in zip(out, column.value_lengths().to_pylist()):
        row[:size] = flat[end : end + size]
        end += size
    return out


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Indexed vectors with the coordinate that makes them all equally long."""
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])


def flat(x: np.ndarray) -> np.ndarray:
    """Queries with the same coordinate, which is zero for them."""
    return np.column_stack([x, np.zeros(len(x))])


def score_bound(away: Column, longest: float) -> Column:
    """The highest score of the query ``v`` with vectors that are at least ``away`` from it."""
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    return (longest + square - F.pow(F.greatest(away, F.lit(0.0)), 2)) / 2 + 1e-6 * (1 + longest)


def cut_blocks(keyed: DataFrame, key: str) -> DataFrame:
    """Vectors with a ``block``: up to ``BLOCK`` neighbours by distance (``away``) of the same ``key``."""
    place = F.row_number().over(Window.partitionBy("part", key).orderBy("away", "row")) - 1
    return (
        keyed.repartitionByRange(key, "away", "row")
        .withColumn("part", F.spark_partition_id())
        .withColumn("block", F.xxhash64("part", key, F.floor(place / BLOCK)))
        .drop("part")
    )


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest finite scores, ties to the smaller id."""
    near = np.flatnonzero(scores > -np.inf)
    if len(near) > k:
        near = near[scores[near] >= np.partition(scores[near], len(near) - k)[len(near) - k]]
    return near[np.lexsort((rows[near], ids[near], -scores[near]))][:k]


def search_blocks(blocks: DataFrame, queries: DataFrame, home: DataFrame, bounds: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` highest scores of every query: ``query, row, vec_id, score, rank``.

    ``blocks`` holds ``block, row, vec_id, label, v``.  ``queries`` holds ``query``, its own ``row``,
    which is no candidate, and ``v``; ``low`` and ``high`` limit the scores, and ``alike`` asks for
    candidates with the query's ``label`` (true) or another one (false); null limits nothing.
    ``home`` names a ``block`` per ``query`` to start with.  ``bounds`` holds, per ``query`` and
    ``block`` that may matter, ``best``, the highest score possible there.  Ties go to the smaller
    ``vec_id``.
    """
    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            rows, ids = block.column("row").to_numpy(), block.column("vec_id").to_numpy()
            labels = block.column("label").to_numpy()
            scores = matrix(asked.column("v"), width) @ matrix(block.column("v"), width).T
            for one, own in zip(asked.drop_columns(["v"]).to_pylist(), scores):
                out = rows == one["row"]
                if one["alike"] is not None:
                    out |= (labels == one["label"]) != one["alike"]
                if one["low"] is not None:
                    out |= (own < one["low"]) | (own > one["high"])
                own[out] = -np.inf
                found += [(one["query"], rows[i], ids[i], own[i]) for i in _best(own, ids, rows, k)]
        columns = np.array(found, object).reshape(-1, 4).T
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query", "row", "vec_id", "score"])

    queries = staged(queries, "queries")
    groups = max(1, -(-queries.count() // QUERIES))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))

    def visit(due: DataFrame, top: DataFrame | None) -> DataFrame:
        """The best so far once the blocks that are due have been searched too."""
        due = due.withColumn("group", F.pmod(F.xxhash64("query"), F.lit(groups)))
        met = due.select(F.col("block").alias("at"), F.col("group").alias("by")).distinct()
        held = blocks.select("block", "row", "vec_id", "label", "v").join(met, F.col("block") == F.col("at")).drop("block")
        found = due.join(queries, "query").groupBy("block", "group").cogroup(held.groupBy("at", "by")).applyInArrow(
            search, "query long, row long, vec_id long, score long"
        )
        found = found if top is None else found.unionByName(top.drop("rank"))
        return staged(found.withColumn("rank", rank).where(F.col("rank") <= k), "top")

    def open_(pairs: DataFrame) -> DataFrame:
        """The pairs whose block may still hold one of the query's best."""
        reached = top.where(F.col("rank") == k).select("query", F.col("score").alias("reached"))
        return pairs.join(reached, "query", "left").where("reached is null or best >= reached").drop("reached")

    home = staged(home.select("query", "block"), "home")
    top = visit(home, None)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("best"), "block"))
    left = open_(bounds.select("query", "block", "best")).join(home, ["query", "block"], "left_anti")
    left = staged(left.withColumn("place", place), "bounds")
    most, start, end = left.agg(F.max("place")).first()[0] or 0, 0, FIRST
    while start < most:
        due = staged(open_(left.where((F.col("place") > start) & (F.col("place") <= end))).select("query", "block"), "due")
        if not due.limit(1).count():
            break
        top = visit(due, top)
        start, end = end, end * GROWTH
    return top
