"""Removing passages that occurred before, byte by byte, with suffix arrays.

A byte goes if it lies in a string of ``span`` bytes that also starts earlier in the corpus.  Equal
strings must meet to be found, so texts are dealt to shards by content: the smallest hash of the
short strings within a window names the shard, and neighbouring windows with the same one
travel as one piece.  Pieces whose hash occurs once have no equal anywhere and stay at home.  Of
pieces that are equal as a whole, the first one travels for all.  Each shard then sorts the suffixes
of its pieces, and equal windows stand side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table
from beatwise.llm.suffix_sort import sorted_suffixes

SPAN = 100
#: Bytes of the short strings whose smallest hash names a window's shard.
ANCHOR = 48
#: Windows of a piece at most, so that the first and the last one cover it.
PIECE = SPAN - ANCHOR + 1
#: Bytes of text that are hashed at once, and that a shard sorts.
STRETCH, SHARD_BYTES = 1 << 19, 8_000_000
#: A hash with more different pieces is dealt on by whole windows, so no shard outgrows the others.
CROWD = 20_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _join(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return _mix(x * np.uint64(0x9E3779B97F4A7C15) + y)


def smallest_hashes(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of every ``PIECE`` neighbouring hashes, and whether it comes first and once more among them."""
    least, width = h, 1
    while 2 * width <= PIECE - 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = least[PIECE - width :]
    return np.minimum(least[: len(rest)], rest), h[: len(rest)] == np.minimum(least[1 : len(rest) + 1], rest)


def pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest anchor hash, in texts that follow each other and end at ``ends``.

    Gives each one's start, number of windows, that hash, a hash of the whole, and whether windows of
    the piece may equal each other, as in a line that repeats.
    """
    count = len(text) - SPAN + 1
    h = _mix(text.astype(np.uint64) + np.uint64(1))
    for width in (1, 2, 4, 8, 16):
        h = _join(h[:-width], h[width:])
    least, tied = smallest_hashes(_join(h[: 32 - ANCHOR], h[ANCHOR - 32 :]))
    inside = np.ones(count, bool)
    for end in ends.tolist():
        inside[max(end - SPAN + 1, 0) : end] = False
    runs = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
    length = np.diff(runs, append=count)
    runs, length = runs[inside[runs]], length[inside[runs]]
    parts = -(-length // PIECE)
    start = np.repeat(runs, parts) + PIECE * (np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts))
    size = np.minimum(np.repeat(runs + length, parts) - start, PIECE)
    first, last = (_join(_join(h[at], h[at + 32]), _join(h[at + 64], h[at + SPAN - 32])) for at in (start, start + size - 1))
    seen = np.append(0, tied.cumsum(dtype=np.int32))
    return start, size, least[start], _join(_join(first, last), size.astype(np.uint64)), seen[start + size] > seen[start]


def _stretches(docs: np.ndarray, texts: Iterator[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Numbers, places and texts of documents, or of overlapping parts of long ones, in groups of about ``STRETCH`` bytes."""
    group, size = [], 0
    for doc, text in zip(docs.tolist(), texts):
        for at in range(0, len(text) - SPAN + 1, STRETCH):
            group.append((doc, at, text[at : at + STRETCH + SPAN - 1]))
            size += len(group[-1][2])
            if size >= STRETCH:
                yield tuple(zip(*group))
                group, size = [], 0
    if group:
        yield tuple(zip(*group))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts; those equal to an earlier one of the batch come merged and without a hash."""
    for batch in batches:
        batch = batch.sort_by("doc")  # so that the first of equal pieces is the earliest
        found = []
        for docs, places, texts in _stretches(batch.column(0).to_numpy(), ((x.as_py() or "").encode() for x in batch.column(1))):
            ends = np.cumsum([len(x) for x in texts])
            start, *rest = pieces(np.frombuffer(b"".join(texts), np.uint8), ends)
            of = np.searchsorted(ends, start, "right")
            found.append((np.array(docs)[of], start - np.append(0, ends)[of] + np.array(places)[of], *rest))
        if not found:
            continue
        doc, start, size, key, whole, tied = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((whole, key))
        equal = (key[order][1:] == key[order][:-1]) & (whole[order][1:] == whole[order][:-1])
        copied = np.zeros(len(doc), bool)
        copied[order[1:][equal]] = True
        first, copy = np.flatnonzero(~copied), np.flatnonzero(copied)
        runs = np.flatnonzero(np.append(True, (doc[copy][1:] != doc[copy][:-1]) | (start[copy][1:] != (start + size)[copy][:-1])))[: len(copy)]
        merged = np.add.reduceat(size[copy], runs) if len(copy) else copy
        at = np.append(first, copy[runs])
        known = np.arange(len(at)) >= len(first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[at]), pa.array(start[at]), pa.array(np.append(size[first], merged)), *(pa.array(x[at].view(np.int64), mask=known) for x in (key, whole)), pa.array(tied[at])],
            ["doc", "start", "n", "key", "whole", "tied"],
        )


def _carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each piece; pieces of a crowded hash are dealt on window by window."""
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = text.as_py().encode()
            for x in found:
                start, end = x["start"], x["start"] + x["n"]
                if x["crowded"]:
                    windows = ((at, text[at : at + SPAN]) for at in range(start, end))
                    rows += [(int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little", signed=True), doc, at, 1, w) for at, w in windows]
                else:
                    rows.append((x["key"], doc, start, x["n"], text[start : end + SPAN - 1]))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())], ["key", "doc", "start", "n", "bytes"]
        )


def _sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occurred before, from the sorted suffixes of all pieces of a shard."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    shard = pa.Table.from_batches(held).sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start, size = (shard.column(c).to_numpy() for c in ("doc", "start", "n"))
    text = np.frombuffer(b"".join(x.as_py() for x in shard.column("bytes")), np.uint8)
    ends = (size + SPAN - 1).cumsum()
    begins = ends - size - SPAN + 1
    # Pieces lie in the order of the corpus, so the earliest of equal windows is the first in the text.
    window, again = np.zeros(len(text) + 1, np.int8), np.zeros(len(text), bool)
    window[begins] = 1
    window[begins + size] -= 1
    window = window[:-1].cumsum(dtype=np.int8).view(bool)
    for suffixes in sorted_suffixes(text, SPAN):
        at, group = suffixes >> 8, ((suffixes & 255) < SPAN).cumsum()
        kept = window[at]
        at, group = at[kept], group[kept]
        if len(at):
            runs = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            earliest = np.repeat(np.minimum.reduceat(at, runs), np.diff(runs, append=len(at)))
            again[at[at != earliest]] = True
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    piece = np.searchsorted(ends, edges[:, 0], "right")
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc[piece]), pa.array(start[piece] + edges[:, 0] - begins[piece]), pa.array(edges[:, 1] - edges[:, 0])], ["doc", "start", "n"]
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text once the strings that start at its marked windows are gone."""
    for batch in batches:
        rows = []
        for text, marked in zip(batch.column(1), batch.column(2)):
            text = (text.as_py() or "").encode()
            kept, end, runs, removed = hashlib.sha256(), 0, 0, 0
            for start, stop in sorted((x["start"], x["start"] + x["n"] + SPAN - 1) for x in marked.as_py() or ()):
                if start > end or not runs:
                    kept.update(text[end:start])
                    runs, end = runs + 1, start
                removed += max(stop - end, 0)
                end = max(stop, end)
            kept.update(text[end:])
            rows.append((len(text), removed, runs, kept.hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with ``doc``, a number in the order of ``doc_id``, and the same without repeated rows.

    Where ids are whole and unique, they serve as the numbers.
    """
    whole = docs.schema["doc_id"].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint")
    repeated = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").limit(1).count()
    if whole and not repeated:
        numbered = docs.select("doc_id", F.col("doc_id").cast("long").alias("doc"), "text")
        return numbered, numbered
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    order = [F.col("doc_id").isNull(), "doc_id", "text_hash"]
    laid = hashed.select("doc_id", "text_hash").distinct().repartitionByRange(*order)
    laid = staged(laid.withColumn("part", F.spark_partition_id()), "document-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = laid.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    numbers = laid.join(before, "part").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), place.alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    numbered = staged(hashed.join(numbers, same).select("doc_id", "doc", "text"), "numbered")
    return numbered, numbered.dropDuplicates(["doc"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of windows (``doc, start, n``) whose ``SPAN`` bytes also start earlier, for texts with unique ``doc``."""
    cut = staged(texts.select("doc", "text").mapInArrow(_cut, "doc long, start long, n long, key long, whole long, tied boolean"), "pieces")
    same = Window.partitionBy("key").orderBy("whole", "doc", "start")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = cut.where("key is not null").select(
        "*",
        F.count("*").over(every).alias("met"),
        (F.col("tied") | (F.first("whole").over(every) != F.last("whole").over(every))).alias("varied"),
        F.coalesce(F.lag("whole").over(same) == F.col("whole"), F.lit(False)).alias("copied"),
    )
    met = staged(met.where("copied or varied").select("doc", "start", "n", "key", "copied", (F.col("met") > CROWD).alias("crowded")), "met")
    open_ = met.where("not copied")
    load = open_.agg(F.sum(F.col("n") + SPAN)).first()[0] or 0
    found = open_.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "n", "crowded")).alias("found"))
    carried = texts.select("doc", "text").join(found, "doc").select("doc", "text", "found")
    carried = carried.mapInArrow(_carry, "key long, doc long, start long, n long, bytes binary")
    again = carried.repartition(load // SHARD_BYTES + 1, "key").mapInArrow(_sort_shard, "doc long, start long, n long")
    copies = cut.where("key is null").unionByName(met.where("copied"), allowMissingColumns=True)
    return copies.select("doc", "start", "n").union(staged(again, "again"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document without the passages that occurred before.

    A text is its UTF-8 bytes, null none.  A byte goes if a string of 100 bytes covers it that also
    starts earlier: in a document with a smaller ``doc_id`` (null last), or earlier in the same one.
    Of texts that share an id, the one with the smaller hash counts as earlier; fully repeated rows
    count as one document and get the same result.  Other columns are ignored, and an empty table
    gives no rows.
    """
    numbered, unique = _numbered(docs)
    marked = repeated_windows(unique).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("marked"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.join(marked, "doc", "left").select("doc_id", "text", "marked").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 100 bytes and more from all documents of ``folder``."""
    return remove_repeats(table(spark, folder, "documents"))
