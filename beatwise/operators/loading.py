"""Encoding cleaned incidents into the incident dimension and the fact table.

Both forces go through the same functions; ``source`` (the force) is part of every
incident key until the combined load checks that ids are unique across forces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import digits_key, month_key, months_apart, norm_label, year_of

DIM_CRIME_COLUMNS = (
    "source", "crime_id", "crime_type_id", "first_outcome_id", "final_outcome_id",
    "crime_date", "outcome_date", "months_between",
)

FACT_COLUMNS = ("source", "crime_id", "crime_date", "lsoa_code", "borough_id", "weather_id", "pop_id")

# Columns of the internal incident table the marts read: the fact row with its
# incident's codes and the surviving street row's point.
INCIDENT_COLUMNS = FACT_COLUMNS + (
    "crime_type_id", "first_outcome_id", "final_outcome_id", "outcome_date", "months_between",
    "longitude", "latitude",
)


# Schemas of the partitioned tables as read back (the partition column comes last).
FACT_SCHEMA_DDL = (
    "source string, crime_id string, lsoa_code string, borough_id short, weather_id long, pop_id int, crime_date int"
)
INCIDENT_FACTS_SCHEMA_DDL = (
    "source string, crime_id string, lsoa_code string, borough_id short, weather_id long, pop_id int, "
    "crime_type_id int, first_outcome_id int, final_outcome_id int, outcome_date int, months_between int, "
    "longitude double, latitude double, crime_date int"
)


def _lookup(dictionary: DataFrame, id_col: str, name_col: str, key: str) -> DataFrame:
    return dictionary.select(norm_label(name_col).alias(key), F.col(id_col))


def incident_dates(df: DataFrame, crime_month: str = "month_key", outcome_month: str = "outcome_date") -> DataFrame:
    """Add ``crime_date``, ``outcome_date`` (``yyyymm`` keys) and ``months_between``.

    Inputs may be ``yyyy-MM`` text or keys already parsed; a malformed or missing month
    gives NULL keys.  ``months_between`` counts month boundaries (12 x year difference
    plus month difference) and is negative when the outcome month comes first.
    """
    def key(c: str) -> F.Column:
        return month_key(c) if dict(df.dtypes)[c] == "string" else F.col(c).cast("int")

    out = df.withColumn("crime_date", key(crime_month)).withColumn("outcome_date", key(outcome_month))
    return out.withColumn("months_between", months_apart("crime_date", "outcome_date"))


def attach_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join each cleaned incident to the cleaned outcome of the same force and id.

    Both inputs hold one row per (source, crime_id), so the join cannot fan out.
    """
    o = outcomes.select(
        "source", "crime_id", F.col("month_key").alias("outcome_date"), F.col("outcome_type")
    )
    return incidents.join(o, ["source", "crime_id"], "left")


def encode_incidents(
    incidents: DataFrame,
    outcomes: DataFrame,
    types: DataFrame,
    firsts: DataFrame,
    finals: DataFrame,
) -> DataFrame:
    """Cleaned incidents with their latest outcome and dictionary ids.

    ``first_outcome`` is the street row's outcome, or 'None'; ``final_outcome`` the
    matched outcome's label, or 'None'.  Labels match trimmed and lower-cased.  An
    incident whose type has no id is dropped; an outcome with no id gets 0.  The three
    dictionaries hold one row per label; read from their written tables, they fall
    under the planner's broadcast size threshold and are broadcast.
    """
    joined = incident_dates(attach_outcomes(incidents, outcomes)).select(
        "source",
        "crime_id",
        "crime_date",
        "outcome_date",
        "months_between",
        "lsoa_code",
        "longitude",
        "latitude",
        norm_label("crime_type").alias("_type"),
        norm_label(F.coalesce(F.col("last_outcome"), F.lit("None"))).alias("_first"),
        norm_label(F.coalesce(F.col("outcome_type"), F.lit("None"))).alias("_final"),
    )
    return (
        joined.join(_lookup(types, "crime_type_id", "crime_type", "_type"), "_type")
        .join(_lookup(firsts, "first_outcome_id", "first_outcome", "_first"), "_first", "left")
        .join(_lookup(finals, "final_outcome_id", "final_outcome", "_final"), "_final", "left")
        .select(
            "source",
            "crime_id",
            F.col("crime_type_id").cast("int").alias("crime_type_id"),
            F.coalesce("first_outcome_id", F.lit(0)).cast("int").alias("first_outcome_id"),
            F.coalesce("final_outcome_id", F.lit(0)).cast("int").alias("final_outcome_id"),
            F.col("crime_date").cast("int").alias("crime_date"),
            F.col("outcome_date").cast("int").alias("outcome_date"),
            F.col("months_between").cast("int").alias("months_between"),
            "lsoa_code",
            "longitude",
            "latitude",
        )
    )


def dim_crime(encoded: DataFrame) -> DataFrame:
    """The incident dimension: one row per incident with its codes and dates."""
    return encoded.select(*DIM_CRIME_COLUMNS)


def locate_incidents(encoded: DataFrame, geog: DataFrame, dates: DataFrame, borough: DataFrame) -> DataFrame:
    """Incidents inside the geography and calendar with their computed keys.

    ``weather_id`` is the crime month's digits then the borough grid's; ``pop_id`` the
    year's digits then the borough id's.  The keys are computed, not looked up, so a
    key without a dimension row stays and is reported by the foreign-key audit.  The
    geography, calendar and borough tables are small written dimensions, which the
    planner broadcasts after checking their size against its threshold.
    """
    grids = borough.select("borough_id", "grid_id")
    located = (
        encoded.join(geog.select("lsoa_code", "borough_id"), "lsoa_code")
        .join(dates.select(F.col("date_key").alias("crime_date")), "crime_date", "left_semi")
        .join(grids, "borough_id", "left")
    )
    return located.select(
        "source",
        "crime_id",
        "crime_date",
        "lsoa_code",
        F.col("borough_id").cast("short").alias("borough_id"),
        digits_key("crime_date", "grid_id", "long").alias("weather_id"),
        digits_key(year_of("crime_date"), "borough_id", "int").alias("pop_id"),
        "crime_type_id",
        "first_outcome_id",
        "final_outcome_id",
        "outcome_date",
        "months_between",
        "longitude",
        "latitude",
    )


def fact_crime(located: DataFrame) -> DataFrame:
    """The fact table: one row per located incident with its dimension keys."""
    return located.select(*FACT_COLUMNS)


def shared_ids(encoded: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Incident ids loaded under more than one force; they break the combined key.

    ``repeated`` may hold the hashes of the ids that occur more than once, so that only these are counted.
    """
    if repeated is not None:
        encoded = encoded.withColumn("_key", F.xxhash64("crime_id")).join(repeated, "_key", "left_semi")
    return (
        encoded.groupBy("crime_id")
        .agg(F.count_distinct("source").alias("forces"))
        .filter(F.col("forces") > 1)
        .select("crime_id")
    )
