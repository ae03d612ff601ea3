"""Staging of the raw street and outcome feeds.

Staging validates each raw row without dropping information: rows that cannot be
loaded are quarantined with a reason, and the outcome feed keeps rows whose month
cannot be parsed (they only lose their date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import blank_to_null, month_key

STAGED_STREET_COLUMNS = (
    "source", "crime_id", "month", "month_key", "lsoa_code", "lsoa_name", "crime_type",
    "last_outcome", "location", "longitude", "latitude", "context", "published",
)

STAGED_OUTCOME_COLUMNS = (
    "source", "crime_id", "month", "month_key", "month_valid", "outcome_type", "published",
)


def _street_reason(street: DataFrame):
    key = month_key("month")
    return (
        F.when(key.isNull(), F.lit("malformed month"))
        .when(F.coalesce(F.trim("crime_type"), F.lit("")) == "", F.lit("missing crime type"))
        .when(F.coalesce(F.trim("reported_by"), F.lit("")) == "", F.lit("missing force"))
    )


def stage_street(street: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw street feed into staged rows and quarantined rows.

    A row is valid when ``month`` is exactly ``yyyy-MM`` (month 01-12) and both
    ``crime_type`` and ``reported_by`` are non-blank.  Valid rows keep every repeat and
    gain ``source`` (the trimmed force) and ``month_key``; blank ``lsoa_code``,
    ``last_outcome`` and ``context`` become NULL.  Quarantined rows carry the raw
    columns plus ``reason``.  Both outputs together hold every input row once.
    """
    tagged = street.withColumn("reason", _street_reason(street))
    staged = tagged.filter(F.col("reason").isNull()).select(
        F.trim("reported_by").alias("source"),
        "crime_id",
        "month",
        month_key("month").alias("month_key"),
        blank_to_null("lsoa_code").alias("lsoa_code"),
        "lsoa_name",
        "crime_type",
        blank_to_null("last_outcome").alias("last_outcome"),
        "location",
        "longitude",
        "latitude",
        blank_to_null("context").alias("context"),
        "published",
    )
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return staged, quarantined


def stage_outcomes(outcomes: DataFrame) -> DataFrame:
    """Stage the raw outcome feed: one row per input row, none dropped.

    ``month_key`` is NULL when ``month`` is not exactly ``yyyy-MM`` with a valid month
    (NULL, ``2016-13``, ``2015/07`` and ``201507`` all fail); ``month_valid`` flags it.
    """
    key = month_key("month")
    return outcomes.select(
        F.trim("reported_by").alias("source"),
        "crime_id",
        "month",
        key.alias("month_key"),
        key.isNotNull().alias("month_valid"),
        "outcome_type",
        "published",
    )


def malformed_month_count(staged_outcomes: DataFrame) -> DataFrame:
    """One row: how many staged outcome rows have no valid month."""
    return staged_outcomes.agg(
        F.count_if(~F.col("month_valid")).alias("malformed_months"),
        F.count(F.lit(1)).alias("rows"),
    )
