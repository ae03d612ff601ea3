"""From raw documents to packed training sequences, stage by stage.

Each stage reads what its predecessor wrote, so a stopped run loses at most one stage and no
plan grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.llm.exact_dedup import drop_copies
from beatwise.llm.language_id import name_languages
from beatwise.llm.mixing import take_mix
from beatwise.llm.near_dedup import drop_near_copies
from beatwise.llm.packing import pack_documents
from beatwise.llm.staging import staged, table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (null, empty, no letters) and fill in ``lang`` where it is missing.

    Repeated rows stay as often as they came; other columns are passed on.
    """
    return name_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies: the longest original text, then the smallest id.

    Null texts count as empty; of repeated rows one stays; other columns are passed on.
    """
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Null texts and texts without words have no near copies and stay; other columns are passed on.
    """
    return drop_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights.

    Null is a source of its own.  Texts without words count for nothing and go.  Other columns are passed on.
    """
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences; a repeated row is packed each time it occurs."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_exact_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed_by_source),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
