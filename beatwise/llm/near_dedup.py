"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its five-word shingles.  One permutation scatters the shingles
over a circle; a second one orders the circle's places, and shifting it by 0, 1, 2, ...
places yields all coordinates of the signature.  Documents that agree in a band of
coordinates meet, and those whose whole signatures are alike are candidates.  Without that
second look a common line would chain unrelated documents into clusters that grow faster
than the corpus.

Candidates are gathered into clusters, and similarity is confirmed inside a cluster on
the full sets.  A large cluster is split into blocks that share some anchor documents:
most members find each other there.  The few that are not in the cluster's main component
afterwards are then compared with every block, so no link is lost and no task holds more
than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm.components import connected_components
from beatwise.llm.staging import staged, table

SHINGLE = 5
#: Least Jaccard similarity of linked documents, in percent.
SIMILAR = 75
#: Of two documents with that similarity, one pair in 200,000 shares none of the bands.
BANDS, ROWS = 32, 4
#: Candidates agree in so many of the coordinates; of two documents with that similarity, fewer
#: than one pair in a million doesn't.
ALIKE = 70
#: Of a band that more documents share, only those that share a second band as well meet.
CROWD = 1024
#: Documents whose shingles a task holds at once.
SLICE = 1000
#: A cluster is split once it has more than so many shingles and documents a block.
BLOCK_SHINGLES, BLOCK_DOCS = 16_000, 64
ANCHORS = 16

def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, in UTF-8.

    The methods of ``bytes`` treat exactly these characters and leave all others alone.
    """
    return (text or "").encode().lower().split()


def _mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes; a text with fewer words is one shingle."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(rolled)]
    return np.unique(_mix(rolled))


def signature(found: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Smallest place of the set on the circle under each shift of the second permutation."""
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    places = (_mix(found) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), 512):
        order = (places[at : at + 512] + shifts) * np.uint32(0x9E3779B1)
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x85EBCA77)
        order ^= order >> np.uint32(13)
        order *= np.uint32(0xC2B2AE3D)
        np.minimum(lowest, order.min(1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key per band, different for equal values in different bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in lowest.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _digest(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sizes, digests, bands, signatures = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            lowest = signature(found)
            sizes.append(len(found))
            digests.append(_digest(found))
            bands.append(band_keys(lowest) if len(found) else [])
            signatures.append(lowest.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("doc_id", "row", "text_hash")), pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary()),
            ],
            ["doc_id", "row", "text_hash", "n_shingles", "digest", "bands", "signature"],
        )


def alike(signatures: np.ndarray) -> np.ndarray:
    """For each row of coordinates the first row that it is alike with, directly or through others."""
    first, left = np.arange(len(signatures)), np.arange(len(signatures))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = (signatures[left] == signatures[reached.pop()]).sum(1) >= ALIKE
            reached.extend(left[near])
            first[left[near]] = root
            left = left[~near]
    return first


def _alike_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the documents with like signatures among the ``members`` of each row."""
    for batch in batches:
        members = batch.column("members")
        sizes = members.value_lengths().to_numpy()
        members = members.flatten()
        nodes = members.field("node").to_numpy()
        signatures = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint8).reshape(len(nodes), -1)
        starts = sizes.cumsum() - sizes
        first = np.repeat(starts, sizes)
        near = np.concatenate([
            (signatures[at : at + SLICE] == signatures[first[at : at + SLICE]]).sum(1) >= ALIKE for at in range(0, len(nodes), SLICE)
        ])
        first = np.where(near, first, np.arange(len(nodes)))
        for i in np.flatnonzero((np.add.reduceat(near, starts, dtype=np.int64) < sizes) & (sizes > 2)):
            own = slice(starts[i], starts[i] + sizes[i])
            first[own] = starts[i] + alike(signatures[own])
        joined = np.flatnonzero(first != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[first[joined]])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full sets of the candidates; rows that merely share a candidate's id and hash go."""
    for batch in _slices(batches):
        found = [shingles(x.as_py()) for x in batch.column("text")]
        same = [i for i, x in enumerate(found) if _digest(x) == batch.column("digest")[i].as_py()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(same, pa.int64())) for c in ("node", "cluster")), pa.array([len(found[i]) for i in same], pa.int64()), pa.array([found[i].tobytes() for i in same], pa.binary())],
            ["node", "cluster", "n", "shingles"],
        )


def link_block(block: pa.Table) -> pa.Table:
    """Links that join the components of one block, from the rows marked ``visits``."""
    nodes, labels = (block.column(c).to_numpy() for c in ("node", "label"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in block.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    ends = sizes.cumsum()
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    mark, part = np.zeros(codes.max() + 1, np.int64), np.unique(labels, return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(block.column("visits").to_numpy(zero_copy_only=False)):
        if (part == part[i]).all():
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[codes], ends - sizes)
        mark[own] = 0
        near = np.flatnonzero((part != part[i]) & (100 * common >= SIMILAR * (sizes[i] + sizes - common)))
        for j in near:
            if part[j] != part[i]:
                links.append((nodes[i], nodes[j]))
                part[part == part[j]] = part[i]
    return pa.table(np.array(links, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _links(blocks: DataFrame) -> DataFrame:
    columns = ("cluster", "block", "node", "label", "shingles", "visits")
    return staged(blocks.select(*columns).groupBy("cluster", "block").applyInArrow(link_block, "a long, b long"), "links")


def _confirmed(sets: DataFrame) -> DataFrame:
    """Links between similar members of each cluster, enough to connect its components."""
    size = sets.groupBy("cluster").agg(F.sum("n").alias("all"), F.count("*").alias("docs"))
    blocks = F.greatest(F.lit(1), F.least(F.ceil(F.col("all") / BLOCK_SHINGLES), F.ceil(F.col("docs") / BLOCK_DOCS)))
    place = F.xxhash64("node")
    sets = sets.join(size.select("cluster", blocks.cast("int").alias("blocks")), "cluster").withColumn("block", F.pmod(place, "blocks").cast("int"))
    elsewhere = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != F.col("block")))

    split = sets.where("blocks > 1")
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy("place"))
    anchors = split.select("cluster", "node", place.alias("place")).withColumn("rank", rank).where(F.col("rank") <= ANCHORS)
    anchors = split.join(anchors.select("node"), "node", "left_semi").withColumn("block", elsewhere)
    links = _links(sets.unionByName(anchors).withColumn("label", F.col("node")).withColumn("visits", F.lit(True)))

    part = connected_components(links)
    split = staged(
        split.join(part, "node", "left").withColumn("label", F.coalesce("label", "node")), "split-clusters"
    )
    main = split.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", "count").alias("main"))
    visitors = split.join(main, "cluster").where("label != main").drop("main").withColumn("block", elsewhere)
    more = _links(split.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True))))
    return part.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more)


def _shared(keys: DataFrame) -> DataFrame:
    """Rows (``node``, ``key``) whose key other nodes have too, with their number and the smallest node."""
    sizes = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    return staged(keys.join(sizes, "key"), "shared-keys")


def _gathered(crowd: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges of the groups that fill crowded bands, and the rows of ``crowd`` outside them.

    Documents alike with the smallest one of a crowded band are in one group with it.  Where a group
    has most of a band, the others that meet it in two bands are joined to it unseen.
    """
    known = nodes.select("node", "signature")
    pivots = known.select(F.col("node").alias("pivot"), F.col("signature").alias("first"))
    both = F.array(F.struct(F.col("pivot").alias("node"), F.col("first").alias("signature")), F.struct("node", "signature"))
    met = crowd.select("node", "pivot").where("node != pivot").distinct().join(known, "node").join(pivots, "pivot")
    part = connected_components(met.select(both.alias("members")).mapInArrow(_alike_members, "a long, b long"))
    placed = crowd.join(part, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = placed.groupBy("key", "label", "n").count().where(2 * F.col("count") > F.col("n")).select("key", F.col("label").alias("main"))
    others = staged(placed.join(main, "key", "left").where("main is null or label != main").select("node", "key", "main"), "others")
    visits = others.where("main is not null").groupBy("node", "main").count().where("count > 1")
    return part.select(F.col("node").alias("a"), F.col("label").alias("b")).union(visits.select("node", "main")), others.select("node", "key")


def candidates(nodes: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that join the documents (``node``, ``bands``, ``signature``) that may be similar.

    Documents that share a band meet.  Where more than ``CROWD`` do, most of them are usually copies of
    one text, which are gathered first.  The others meet those that share a second band with them; if
    these are still too many, all of them are joined unseen.
    """
    bands = _shared(nodes.select("node", F.explode("bands").alias("key")))
    gathered, others = _gathered(bands.where(F.col("n") > CROWD), nodes)
    second = F.explode(F.filter("bands", lambda x: x != F.col("key"))).alias("second")
    pairs = others.join(nodes, "node").select("node", "key", second)
    pairs = _shared(pairs.select("node", F.xxhash64(F.least("key", "second"), F.greatest("key", "second")).alias("key")).distinct())
    # A large group shares many bands, and in most of them the same smallest node, the pivot.  Gathered by
    # pivot, a document is compared and joined once and not for each band.
    met = bands.where(F.col("n") <= CROWD).union(pairs.where(F.col("n") <= CROWD)).select("node", "pivot").distinct()
    members = met.join(nodes.select("node", "signature"), "node").groupBy("pivot").agg(F.sort_array(F.collect_list(F.struct("node", "signature"))).alias("members"))
    unseen = pairs.where((F.col("n") > CROWD) & (F.col("node") != F.col("pivot"))).select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    joined = members.select("members").mapInArrow(_alike_members, "a long, b long").union(unseen).union(gathered)
    # A document of a large group meets others in many bands.  One edge for it and one between
    # each two of those it met first join the same documents with far fewer rows.
    met, least = joined.groupBy("a").agg(F.collect_set("b").alias("met")), F.array_min("met")
    edge = F.transform("met", lambda b: F.struct(F.when(b == least, F.col("a")).otherwise(b).alias("a"), least.alias("b")))
    return met.select(F.explode(edge).alias("edge")).select("edge.*").distinct()


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of :func:`near_copies` and ``text_hash``, which tells rows without an id apart."""
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    numbered = hashed.withColumn("row", F.monotonically_increasing_id())
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = staged(
        numbered.mapInArrow(_features, f"doc_id {kind}, row long, text_hash long, n_shingles long, digest binary, bands array<long>, signature binary"), "features"
    )
    copies = features.where("digest is not null").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    nodes = staged(
        features.join(copies.drop("n"), "digest", "left").withColumn("node", F.coalesce("first", "row")).drop("first"), "nodes"
    )
    near = candidates(nodes.where("row = node").select("node", "bands", "signature"))
    clusters = connected_components(near).withColumnRenamed("label", "cluster")

    clustered = nodes.where("row = node").join(clusters, "node").select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "node", "digest", "cluster"
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    sets = staged(
        hashed.join(clustered, same).select("text", "node", "cluster", "digest")
        .mapInArrow(_sets, "node long, cluster long, n long, shingles binary").dropDuplicates(["node"]),
        "shingle-sets",
    )
    parts = connected_components(_confirmed(sets))
    joined = nodes.drop("bands", "digest", "signature").join(parts, "node", "left").withColumn("part", F.coalesce("label", "node"))
    joined = staged(joined.select("doc_id", "text_hash", "n_shingles", "part"), "parts")
    least = joined.groupBy("part").agg(
        F.min("doc_id").alias("least"), F.min("text_hash").alias("least_hash"), F.count("*").alias("n")
    ).where("n > 1")
    component = F.coalesce("least", "doc_id")
    first = F.col("doc_id").isNotNull() | (F.coalesce("least_hash", "text_hash") == F.col("text_hash"))
    return joined.join(least, "part", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component.eqNullSafe(F.col("doc_id")) & first).alias("kept"), "text_hash"
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """Component of every document of (``doc_id``, ``text``) under near-duplicate links.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    0.75.  ``component_id`` is the smallest ``doc_id`` that links reach and ``kept`` marks
    that document.  Where no document of a component has an id, ``component_id`` is null and
    the text with the smallest hash is kept.  Null texts and texts without words have no
    shingles and no links.  Fully repeated rows share a component, and all with its smallest
    id are kept.
    """
    return _grouped(docs).drop("text_hash")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows that share both id and text stay or go together.
    """
    kept = _grouped(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("doc.text") == F.col("kept_hash"))
    return docs.select(F.struct("*").alias("doc")).join(kept, same, "left_semi").select("doc.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all documents of ``folder``."""
    return near_copies(table(spark, folder, "documents"))
