"""Exact deduplication by merging sorted digest runs in a tree.

Every input task turns its documents into one sorted run of digests that holds, per
digest, the document to keep and the number of copies.  In each round, a fixed number of
runs meet and are merged, so copies disappear level by level and a text that fills a
third of the corpus reaches each merge as one row per run.  The digest is part of the
shuffle key: no task ever holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table

#: Runs merged into one per round.
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest_columns() -> list[Column]:
    """Length of the text, and length and digest of what is left of it without white space."""
    text = F.coalesce("text", F.lit(""))
    squeezed = F.regexp_replace(text, WHITE_SPACE, "")
    return [F.length(text).alias("n_chars"), F.length(squeezed).alias("n_squeezed"), F.sha2(squeezed, 256).alias("text_sha256")]


def text_digests(docs: DataFrame) -> DataFrame:
    """Digest, length and run of every document, and a number for each row."""
    return docs.select(
        "doc_id",
        *digest_columns(),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: the document to keep (``best``) and the group's size.

    Equal digests count as copies only if the lengths agree too.
    """
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row").alias("best")
    runs = digests.select("run", "text_sha256", "n_squeezed", best, F.lit(1).cast("long").alias("group_size"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        left = -(-left // fan_in)
        runs = runs.groupBy(
            F.floor(F.col("run") / fan_in).cast("int").alias("run"), "text_sha256", "n_squeezed"
        ).agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        if left == 1:
            return runs.drop("run")


def find_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """For every document, which one of its exact copies stays.

    Texts are equal when they agree after removing ASCII white space; null counts as
    empty.  The longest original text stays, among those the smallest ``doc_id`` (null
    last).  Of fully repeated rows just one has ``kept`` set.  Other columns are ignored.
    """
    digests = staged(text_digests(docs), "digests")
    groups = merge_runs(digests, fan_in).where("group_size > 1")
    joined = digests.join(groups, ["text_sha256", "n_squeezed"], "left")
    copied = F.col("group_size").isNotNull()
    return joined.select(
        "doc_id",
        F.when(copied, F.col("best.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(copied, F.col("best.row") == F.col("row")).otherwise(True).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    length, _, digest = digest_columns()
    groups = merge_runs(staged(text_digests(docs), "digests"))
    kept = staged(groups.select("best.doc_id", (-F.col("best.shortness")).alias("n_chars"), "text_sha256"), "kept")
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (length == kept["n_chars"]) & (digest == kept["text_sha256"])
    left = docs.join(kept, same, "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return left.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest") if repeated else left


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of ``folder``."""
    return find_copies(table(spark, folder, "documents"))
