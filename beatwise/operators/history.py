"""Where incidents and rows ended up: outcomes over time, and the fate of every raw row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions import norm_label
from beatwise.operators.cleaning import ASB_LABEL

KEY = ["source", "crime_id"]


def outcome_periods(staged_outcomes: DataFrame) -> DataFrame:
    """Every incident's outcomes as dated periods.

    The outcome of a month is the smallest label recorded for it; rows without a valid month don't
    count.  Successive recorded months with the same outcome are one period, which lasts until the
    next one begins.
    """
    monthly = (
        staged_outcomes.filter(F.col("month_key").isNotNull())
        .groupBy(*KEY, "month_key")
        .agg(F.min(norm_label("outcome_type")).alias("outcome_type"))
    )
    w = Window.partitionBy(*KEY).orderBy("month_key")
    first = F.lag("month_key").over(w).isNull() | ~F.lag("outcome_type").over(w).eqNullSafe(F.col("outcome_type"))
    return (
        monthly.withColumn("_starts", first)
        .filter("_starts")
        .withColumn("valid_to", F.lead("month_key").over(w))
        .select(
            *KEY, "outcome_type", F.col("month_key").alias("valid_from"), "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def _fates(rows: DataFrame, feed: str, fate, count=None) -> DataFrame:
    fate = F.lit(fate) if isinstance(fate, str) else fate
    count = F.count(F.lit(1)) if count is None else count
    return rows.groupBy(F.lit(feed).alias("feed"), "source", fate.alias("fate")).agg(count.cast("long").alias("rows"))


def street_fates(quarantined: DataFrame, staged: DataFrame, incidents: DataFrame, shared: DataFrame,
                 geog: DataFrame, dates: DataFrame) -> DataFrame:
    """Raw street rows per source and fate.

    Of the rows of an incident id one survives, so the others are counted rather than traced:
    identical rows need no telling apart, and a heavily repeated id is one row per task.
    ``incidents`` are the surviving located incidents, before shared ids are set aside.
    """
    has_id = F.col("crime_id").isNotNull()
    own_incident = ~has_id & (norm_label("crime_type") == ASB_LABEL)
    located = F.col("lsoa_code").isNotNull()
    per_id = staged.filter(has_id).groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max(located).alias("located"))
    no_id = F.when(~own_incident, "no_id").when(~located, "unlocated")
    without = staged.filter(~has_id).withColumn("_fate", no_id).filter(F.col("_fate").isNotNull())
    known = (
        incidents.join(shared.withColumn("_shared", F.lit(True)), "crime_id", "left")
        .join(geog.select("lsoa_code", "borough_id"), "lsoa_code", "left")
        .join(dates.select(F.col("date_key").alias("crime_date"), F.lit(True).alias("_dated")), "crime_date", "left")
    )
    fate = (
        F.when(F.col("_shared"), "shared_id").when(F.col("borough_id").isNull(), "outside_area")
        .when(F.col("_dated").isNull(), "outside_calendar").otherwise("loaded")
    )
    return reduce(DataFrame.unionByName, [
        _fates(quarantined.withColumn("source", F.trim("reported_by")), "street", "invalid"),
        _fates(without, "street", F.col("_fate")),
        _fates(per_id, "street", "superseded", F.sum(F.col("n") - 1)),
        _fates(per_id.filter(~F.col("located")), "street", "unlocated"),
        _fates(known, "street", fate),
    ])


def outcome_fates(staged: DataFrame, latest: DataFrame, incidents: DataFrame) -> DataFrame:
    """Raw outcome rows per source and fate; ``latest`` holds one surviving update per id."""
    attached = latest.select(*KEY).join(incidents.select(*KEY, F.lit(True).alias("_known")), KEY, "left")
    rows = staged.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    kept = latest.groupBy(F.col("source").alias("_of")).agg(F.count(F.lit(1)).alias("kept"))
    both = rows.join(kept, F.col("source").eqNullSafe(F.col("_of")))
    return _fates(both, "outcome", "superseded", F.sum(F.col("n") - F.col("kept"))).unionByName(
        _fates(attached, "outcome", F.when(F.col("_known"), "attached").otherwise("orphan"))
    )


def row_ledger(*fates: DataFrame) -> DataFrame:
    """One row per feed, source and fate that occurs; rows add up to the feeds' own."""
    rows = reduce(DataFrame.unionByName, fates)
    return rows.groupBy("feed", "source", "fate").agg(F.sum("rows").alias("rows")).filter("rows > 0")
