"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words, which makes an expected number of copies for
each of its documents.  Laid end to end within the source, these expectations cover an
interval; the integers in it, shifted by one random offset, are the copies to emit.
Documents are laid out by size, so every stretch of sizes is sampled alike and the words
taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Expected copies are whole multiples of 1 / UNIT, so sums are exact in any order.
UNIT_BITS = 28
UNIT = 1 << UNIT_BITS
#: Random offsets drawn per source; the one whose words come nearest to the target is used.
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Target size of each source: the total shared by weight, at most thrice its own size.

    Sources take the weights in the order of their names, null last.  What a full source
    cannot take is shared again among the others.
    """
    names = sorted(sizes, key=lambda x: (x[0] is None, x[0] or ""))
    open_ = {name: (weights[i % len(weights)], MOST_COPIES * size) for i, (name, size) in enumerate(names)}
    left, targets = float(sum(size for _, size in names)), {}
    while open_:
        unit = left / sum(w for w, _ in open_.values())
        full = {name: float(most) for name, (w, most) in open_.items() if w * unit >= most}
        if not full:
            return targets | {name: w * unit for name, (w, _) in open_.items()}
        targets |= full
        left -= sum(full.values())
        open_ = {name: x for name, x in open_.items() if name not in full}
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix by source weights takes.

    Size is the number of words.  Null and empty texts have size 0; a source without any
    words has target 0 and gives no copies.  Null is a source of its own.  Repeated rows are
    sampled each on their own.  The same table and seed give the same mix, however it is
    partitioned.  The driver holds one row per source.
    """
    sizes = staged(
        docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    targets = share_targets([(r["source"], r["size"]) for r in totals], weights)
    rows = [
        (r["source"], r["size"], targets[r["source"]], round(UNIT * targets[r["source"]] / r["size"]) if r["size"] else 0)
        for r in totals
    ]
    sources = docs.sparkSession.createDataFrame(rows, "name string, source_size long, target double, expected long")
    order = ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    laid = staged(
        sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .repartitionByRange("source", *order)
        .withColumn("stretch", F.spark_partition_id()),
        "stretches",
    )
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laid.groupBy("source", "stretch")
        .agg(F.sum("expected").alias("sum"))
        .select(F.col("source").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    )
    upto = Window.partitionBy("source", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = staged(
        laid.withColumn("run", F.sum("expected").over(upto))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
        .select("doc_id", "source", "size", "source_size", "target", "expected", (F.col("start") + F.col("run")).alias("end")),
        "ends",
    )
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(UNIT)) for i in range(OFFSETS)]
    off = [F.abs(F.sum(_copies(x) * F.col("size")) - F.first("target")).alias("off") for x in offsets]
    drawn = ends.groupBy("source").agg(*[x.alias(f"off_{i}") for i, x in enumerate(off)])
    best = F.array_min(F.array(*[F.struct(F.col(f"off_{i}").alias("off"), x.alias("offset")) for i, x in enumerate(offsets)]))
    chosen = drawn.select(F.col("source").alias("of"), best["offset"].alias("offset"))
    copies = _copies(F.col("offset"))
    return ends.join(F.broadcast(chosen), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The documents of a mix, each as often as it is taken, with all their columns.

    Rows that share an id are taken equally often.
    """
    copies = mix_sources(docs, weights, seed).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    whole = docs.select(F.struct("*").alias("doc"))
    taken = whole.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def _copies(offset: Column) -> Column:
    """Integers that a document's interval crosses once it is shifted by ``offset``."""
    end = F.col("end") + offset
    return F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("expected"), UNIT_BITS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of ``folder`` by source, with weights 5, 2 and 1 in turn."""
    return mix_sources(table(spark, folder, "documents"))
