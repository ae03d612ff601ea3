"""Cleaning of the street and outcome feeds into one row per incident.

Anti-social behaviour rows arrive without ids; each is its own incident and gets a
content-derived id.  Other rows are deduplicated per force and id with a total order,
so the survivor does not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions import norm_label, repeated_keys

ASB_LABEL = "anti-social behaviour"

CLEAN_STREET_COLUMNS = (
    "source", "crime_id", "month", "month_key", "lsoa_code", "crime_type", "last_outcome",
    "published",
)

CLEAN_OUTCOME_COLUMNS = ("source", "crime_id", "month_key", "outcome_type")

# Rows of one group of identical anti-social behaviour rows handled by one task.
ID_CHUNK_ROWS = 100_000


def _content(df: DataFrame):
    """Text that identifies a row's content exactly (NULL differs from empty)."""
    fields = [
        (F.unix_micros(F.col(c)) if dict(df.dtypes)[c] == "timestamp" else F.col(c)).alias(c)
        for c in df.columns
    ]
    return F.to_json(F.struct(*fields))


def assign_missing_ids(staged: DataFrame, chunk_rows: int = ID_CHUNK_ROWS, salt: str = "") -> DataFrame:
    """Give every id-less anti-social behaviour row an id of its own; drop other id-less rows.

    Identical rows are distinct incidents, so the id hashes the row's content and its
    ordinal among identical copies.  Copies are counted with a map-side-combined
    aggregation and ordinals are generated in chunks spread over tasks, so a group of
    identical rows of any size never lands on one task.  The ids are SHA-256 hex strings
    (64 characters) and are the same on a rerun over the same input.  An incremental
    load passes its own ``salt`` (its watermark), so a later copy of an identical row
    becomes a new incident with an id of its own.
    """
    cols = staged.columns
    has_id = staged.filter(F.col("crime_id").isNotNull())
    asb = staged.filter(F.col("crime_id").isNull() & (norm_label("crime_type") == ASB_LABEL))
    copies = asb.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = copies.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk_rows))),
    ).repartition("_chunk", *cols)
    numbered = chunked.withColumn(
        "_ordinal",
        F.explode(
            F.sequence(
                F.col("_chunk") * chunk_rows + 1,
                F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk_rows),
            )
        ),
    )
    return has_id.unionByName(numbered.withColumn("crime_id", _new_id(staged, salt, F.col("_ordinal"))).select(*cols))


def _new_id(staged: DataFrame, salt: str, ordinal):
    return F.sha2(F.concat_ws("|", F.lit("asb" + salt), _content(staged), ordinal.cast("string")), 256)


def _survivor_order():
    """Total order of a key's rows: located first, latest publication, then content."""
    return [
        F.col("lsoa_code").isNull().asc(),
        F.col("published").desc(),
        F.col("month").asc_nulls_last(),
        F.col("lsoa_code").asc_nulls_last(),
        F.col("crime_type").asc_nulls_last(),
        F.col("last_outcome").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
        F.col("latitude").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("lsoa_name").asc_nulls_last(),
        F.col("context").asc_nulls_last(),
    ]


def dedupe_incidents(with_ids: DataFrame) -> DataFrame:
    """Keep one row per (source, crime_id), then drop survivors without an area code.

    The survivor is the row with an ``lsoa_code`` first, then the latest ``published``,
    then the smallest month, area, type and outcome (NULLs last).  Filtering on
    location after ranking keeps an incident whose unlocated copy was published later.
    ``row_number() == 1`` is planned as a window group limit, which also trims each key
    to one row per task before the shuffle, so a heavily repeated id stays cheap.
    """
    w = Window.partitionBy("source", "crime_id").orderBy(*_survivor_order())
    return (
        with_ids.withColumn("_rank", F.row_number().over(w))
        .filter((F.col("_rank") == 1) & F.col("lsoa_code").isNotNull())
        .drop("_rank")
    )


def _row_key(staged: DataFrame):
    """Hash of a row's force and id or, without an id, of its content."""
    # Adding zero turns -0.0 into 0.0, which are equal but hash differently.
    content = [F.col(c) + 0.0 if kind == "double" else F.col(c) for c, kind in staged.dtypes]
    return F.when(F.col("crime_id").isNull(), F.xxhash64(*content)).otherwise(F.xxhash64("source", "crime_id"))


def repeated_rows(staged: DataFrame) -> DataFrame:
    """Keys of the staged rows that may have copies or other versions."""
    return repeated_keys(staged, _row_key(staged))


def clean_street_incidents(staged: DataFrame, salt: str = "", repeated: DataFrame | None = None) -> DataFrame:
    """Cleaned incidents with every staged column (see :data:`CLEAN_STREET_COLUMNS`).

    With the written :func:`repeated_rows` of the same table, only these rows are grouped and
    ranked.  All others survive as they are, without a shuffle or a sort.
    """
    if repeated is None:
        return dedupe_incidents(assign_missing_ids(staged, salt=salt))
    keyed = staged.withColumn("_key", _row_key(staged))
    once = keyed.join(repeated, "_key", "left_anti").select(*staged.columns)
    new_id = F.when(norm_label("crime_type") == ASB_LABEL, _new_id(staged, salt, F.lit(1)))
    once = once.withColumn("crime_id", F.coalesce("crime_id", new_id)).filter("crime_id is not null and lsoa_code is not null")
    return once.unionByName(clean_street_incidents(keyed.join(repeated, "_key", "left_semi").select(*staged.columns), salt))


def outcome_order():
    """Total order of an id's outcome updates, latest first."""
    return [
        F.col("month_key").desc_nulls_last(),
        norm_label("outcome_type").asc_nulls_last(),
        F.col("outcome_type").asc_nulls_last(),
    ]


def clean_outcomes(staged_outcomes: DataFrame) -> DataFrame:
    """Keep each (source, crime_id)'s latest outcome update.

    The survivor has the largest ``month_key``; updates without a valid month rank
    below every valid one; ties go to the smallest normalised label, then the smallest
    raw label.  The label is returned trimmed, in its raw case; ``raw_outcome_type`` keeps
    it as it came, so that updates merged later break ties in the same way.
    """
    w = Window.partitionBy("source", "crime_id").orderBy(*outcome_order())
    return (
        staged_outcomes.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(
            "source", "crime_id", "month_key", F.trim("outcome_type").alias("outcome_type"),
            F.col("outcome_type").alias("raw_outcome_type"),
        )
    )
