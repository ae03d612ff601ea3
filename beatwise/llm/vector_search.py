"""Exact search for the highest inner products with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, and stored in blocks sorted by
that key.  By the triangle inequality, a vector within radius r of a query has a distance to the
pivot within r of the query's own.  The search starts at the query's own place in every pivot's
order and widens these annuli block by block, until the vectors found so far are closer than
any that a wider annulus could add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.block_search import cut_blocks, distances, extent, flat, lifted, matrix, score_bound, search_blocks, whole_vectors
from beatwise.llm.staging import staged, table

#: Vectors that pivots are chosen from, and how many pivots.
SAMPLE, PIVOTS = 4096, 32


def choose_pivots(sample: np.ndarray, count: int = PIVOTS, passes: int = 5) -> np.ndarray:
    """Cluster centres of a sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:count].copy()
    for _ in range(passes):
        nearest = distances(sample, pivots).argmin(1)
        for i in np.unique(nearest):
            pivots[i] = sample[nearest == i].mean(0)
    return pivots


def top_products(vectors: DataFrame, wanted: Column, k: int = 5) -> DataFrame:
    """For each row that meets ``wanted``, the ``k`` other rows with the highest inner product.

    Components count as floor(256 x).  Rows without an id, and vectors that are null or hold null or
    non-finite components, take no part.  Ties go to the smaller ``vec_id``; a repeated row is a
    candidate like any other.  With fewer than ``k`` other rows, all are returned.
    """
    base = staged(whole_vectors(vectors, wanted=F.coalesce(wanted, F.lit(False)), label=F.lit(None).cast("int")), "vectors")
    longest, width, _ = extent(base)
    drawn = base.select("v").orderBy(F.xxhash64("row"), "row").limit(SAMPLE).toArrow().column("v")
    pivots = choose_pivots(lifted(matrix(drawn, width), longest))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = distances(lifted(matrix(batch.column("v"), width), longest), pivots)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])], [*batch.schema.names, "pivot", "away"]
            )

    fields = "row long, vec_id long, v array<double>, wanted boolean, label int, pivot int, away double"
    blocks = staged(cut_blocks(staged(base.mapInArrow(key, fields), "keyed"), "pivot"), "index")
    annuli = staged(blocks.groupBy("block", "pivot").agg(F.min("away").alias("nearest"), F.max("away").alias("farthest")), "annuli")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distances of the queries to all pivots."""
        for batch in batches:
            to = distances(flat(matrix(batch.column("v"), width)), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(to), pa.list_(pa.float64()))], [*batch.schema.names, "to"])

    asked = blocks.where("wanted").select(F.col("row").alias("query"), "row", "vec_id", "label", "v", "block")
    free = {name: F.lit(None).cast(kind) for name, kind in (("alike", "boolean"), ("low", "long"), ("high", "long"))}
    measured = asked.select("query", "v").mapInArrow(measure, "query long, v array<double>, to array<double>")
    away = F.greatest(F.col("to") - F.col("farthest"), F.col("nearest") - F.col("to"))
    bounds = measured.select("query", "v", F.posexplode("to").alias("pivot", "to")).join(annuli, "pivot").select(
        "query", "block", score_bound(away, longest).alias("best")
    )
    found = search_blocks(blocks, asked.drop("vec_id", "block").withColumns(free), asked, bounds, k, width)
    return found.join(asked.select("query", F.col("vec_id").alias("query_id")), "query").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings of ``folder`` for the neighbours of every fiftieth id."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
