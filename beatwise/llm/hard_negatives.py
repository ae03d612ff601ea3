"""Hard negatives for contrastive training: other-label vectors close to an anchor, yet not too close.

The index is a multiway hyperplane tree.  Every node has a few split points, and a vector
belongs to the subtree of the nearest one.  Each split point stores the smallest and the largest
distance to the vectors of every sibling subtree, over all vectors.  A search for scores between
two limits is an annulus around the anchor: a subtree drops out if, seen from any split
point, its range of distances cannot meet the annulus.  What is left is compared exactly.

Split points come from a bounded sample and so does the tree's size; leaves grow with the data
and are kept in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.block_search import BLOCK, cut_blocks, distances, extent, flat, lifted, matrix, score_bound, search_blocks, whole_vectors
from beatwise.llm.staging import staged

#: Vectors that split points are chosen from, split points of a node, and levels of nodes.
SAMPLE, SPLITS, LEVELS = 8192, 8, 3
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LEAST, MOST = 30, 90


def spread_points(sample: np.ndarray, count: int = SPLITS) -> np.ndarray:
    """Points of the sample that lie far from each other, chosen one after another."""
    chosen = [0]
    away = distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class SplitTree:
    """Nodes by number, each with its split points; child ``i`` of node ``n`` is ``n * SPLITS + i + 1``.

    A subtree with at most ``least`` vectors of the sample is a leaf.
    """

    def __init__(self, sample: np.ndarray, least: float = SPLITS, levels: int = LEVELS):
        self.least = max(least, SPLITS)
        self.points: dict[int, np.ndarray] = {}
        self.ranges: dict[int, np.ndarray] = {}
        self._grow(0, sample, levels)

    def _grow(self, node: int, sample: np.ndarray, levels: int) -> None:
        points = spread_points(sample)
        self.points[node] = points
        near = distances(sample, points).argmin(1)
        for i in range(len(points)):
            if levels > 1 and (near == i).sum() > self.least:
                self._grow(node * SPLITS + i + 1, sample[near == i], levels - 1)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """Leaf of every vector, distance to its last split point, and (node, nearest split, distances) on the way."""
        leaf, last, seen = np.zeros(len(x), np.int64), np.zeros(len(x)), []
        for node, points in self.points.items():  # parents come before their children
            here = np.flatnonzero(leaf == node)
            if len(here):
                away = distances(x[here], points)
                near = away.argmin(1)
                leaf[here], last[here] = node * SPLITS + near + 1, away[np.arange(len(here)), near]
                seen.append((node, near, away))
        return leaf, last, seen

    def open_leaves(self, query: np.ndarray, nearest: float, farthest: float) -> Iterator[tuple[int, float, float]]:
        """Leaves that may hold vectors in the annulus: number, least distance, and distance of their split point."""
        todo = [(0, 0.0)]
        while todo:
            node, least = todo.pop()
            to = distances(query[None], self.points[node])[0]
            low, high = self.ranges[node]
            from_ = np.maximum(least, np.maximum(to[:, None] - high, low - to[:, None]).max(0))
            upto = (to[:, None] + high).min(0)
            for i in np.flatnonzero((from_ <= farthest) & (upto >= nearest)):
                child = node * SPLITS + int(i) + 1
                if child in self.points:
                    todo.append((child, float(from_[i])))
                else:
                    yield child, float(from_[i]), float(to[i])


def build_index(base: DataFrame, longest: float, width: int, count: int) -> tuple[SplitTree, DataFrame]:
    """The tree with its ranges, and all vectors in blocks of their leaves."""
    drawn = base.select("v").orderBy(F.xxhash64("row"), "row").limit(SAMPLE).toArrow().column("v")
    tree = SplitTree(lifted(matrix(drawn, width), longest), len(drawn) * BLOCK / count) if count else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, last, _ = tree.place(lifted(matrix(batch.column("v"), width), longest))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(last)], [*batch.schema.names, "leaf", "away"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of distances from each split point to each sibling subtree."""
        for batch in batches:
            rows = []
            for node, near, away in tree.place(lifted(matrix(batch.column("v"), width), longest))[2]:
                for i in np.unique(near):
                    rows += [(node, j, i, d.min(), d.max()) for j, d in enumerate(away[near == i].T)]
            columns = np.array(rows, np.float64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.astype(np.int64)) for c in columns[:3]), *map(pa.array, columns[3:])], ["node", "point", "subtree", "low", "high"]
            )

    placed = base.mapInArrow(place, "row long, vec_id long, v array<double>, label int, leaf long, away double")
    blocks = staged(cut_blocks(staged(placed, "leaves"), "leaf"), "index")
    ranges = base.select("v").mapInArrow(measure, "node long, point long, subtree long, low double, high double")
    if tree:
        tree.ranges = {node: np.stack([np.full((len(p), len(p)), np.inf), np.full((len(p), len(p)), -np.inf)]) for node, p in tree.points.items()}
        for r in ranges.groupBy("node", "point", "subtree").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            tree.ranges[r["node"]][:, r["point"], r["subtree"]] = r["low"], r["high"]
    return tree, blocks


def mine_hard_negatives(vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, every: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the closest other-label vectors in the score window.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``; an anchor's positives are the
    rows of its label with the highest inner products.  Negatives score between 30 and 90 percent
    of the positive.  Components count as floor(256 x).  Rows without an id or a label, and vectors
    that are null or hold null or non-finite components, take no part.  Ties go to the smaller
    ``vec_id``; repeated rows are candidates and anchors like any others.  An anchor without
    positives, and a positive without negatives in the window, have no rows.
    """
    base = staged(whole_vectors(vectors.where("label is not null"), label=F.col("label").cast("int")), "vectors")
    longest, width, count = extent(base)
    tree, blocks = build_index(base, longest, width, count)
    leaves = staged(blocks.groupBy("leaf", "block").agg(F.min("away").alias("nearest"), F.max("away").alias("farthest")), "leaf-blocks")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            x, low, high = matrix(batch.column("v"), width), batch.column("low").to_pylist(), batch.column("high").to_pylist()
            for i, q in enumerate(flat(x)):
                scores = (-np.inf if low[i] is None else low[i] - 1, np.inf if high[i] is None else high[i] + 1)
                farthest, nearest = (np.sqrt(max(longest + q @ q - 2 * s, 0)) for s in scores)
                rows += [(i, *leaf) for leaf in tree.open_leaves(q, nearest - 1e-3, farthest + 1e-3)]
            at, leaf, least, to = np.array(rows, np.float64).reshape(-1, 4).T
            at = pa.array(at.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(leaf.astype(np.int64)), pa.array(least), pa.array(to)], ["query", "v", "leaf", "least", "to"]
            )

    def search(queries: DataFrame, home: DataFrame, k: int) -> DataFrame:
        met = queries.select("query", "v", "low", "high").mapInArrow(descend, "query long, v array<double>, leaf long, least double, to double")
        away = F.greatest("least", F.col("to") - F.col("farthest"), F.col("nearest") - F.col("to"))
        bounds = met.join(leaves, "leaf").select("query", "block", score_bound(away, longest).alias("best"))
        return search_blocks(blocks, queries, home, bounds, k, width)

    anchors = staged(blocks.where(F.col("vec_id") % every == 0).select("row", "vec_id", "label", "v", "block"), "anchors")
    free = {"low": F.lit(None).cast("long"), "high": F.lit(None).cast("long")}
    own = anchors.select(F.col("row").alias("query"), "row", "label", "v", F.lit(True).alias("alike"), "block").withColumns(free)
    close = search(own.drop("block"), own, positives).select(
        F.col("query").alias("anchor"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("nth")
    )
    limits = {"low": F.ceil(F.col("positive_score") * LEAST / 100), "high": F.floor(F.col("positive_score") * MOST / 100)}
    pairs = anchors.join(close, F.col("row") == F.col("anchor")).withColumns(limits).where("low <= high")
    pairs = staged(pairs.withColumns({"query": F.col("anchor") * positives + F.col("nth") - 1, "alike": F.lit(False)}), "pairs")
    found = search(pairs.select("query", "row", "label", "v", "alike", "low", "high"), pairs, negatives)
    names = pairs.select("query", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score")
    return found.join(names, "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
