"""Borough-month marts: police efficiency, crime rates by category and the weather.

The fact is aggregated to borough-month counts first, in one pass with map-side
partial aggregation; the population, weather and borough dimensions are joined to the
few thousand aggregated rows afterwards, never to the incident rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import month_of, ratio, year_of
from beatwise.operators.categories import NO_CONSEQUENCE, PENALTY, WARNING

# Crime categories, the column stem each one uses in the marts, and its display name.
CATEGORY_COLUMNS = (("Theft", "theft"), ("Violent", "violent"), ("Antisocial", "asb"), ("Other", "other"))

WEATHER_MEASURES = ("temp", "rainfall", "sun_hours")

EFFICIENCY_HEADERS = {
    "borough": "Borough", "year": "Year", "month": "Month", "warning_ratio": "Warning Ratio",
    "penalty_ratio": "Penalty Ratio", "crimes_per_1000": "Crime Count per 1000pop",
    "temp": "Temp (C)", "rainfall": "Rainfall (mm)", "sun_hours": "Sunlight Hours",
}

TREND_HEADERS = {
    "borough": "Borough", "year": "Year", "month": "Month", "theft_rate": "Theft Count per 1000pop",
    "violent_rate": "Violent Count per 1000pop", "asb_rate": "Anti-social Count per 1000pop",
    "other_rate": "Other Count per 1000pop", "temp": "Temp (C)", "rainfall": "Rainfall (mm)",
    "sun_hours": "Sunlight Hours",
}


def categorised_incidents(incidents: DataFrame, type_cats: DataFrame, first_cats: DataFrame, final_cats: DataFrame) -> DataFrame:
    """Incident facts with their type, first-outcome and final-outcome categories."""
    return (
        incidents.join(type_cats.select("crime_type_id", "type_cat"), "crime_type_id", "left")
        .join(first_cats.select("first_outcome_id", "first_cat"), "first_outcome_id", "left")
        .join(final_cats.select("final_outcome_id", "final_cat"), "final_outcome_id", "left")
    )


def action_flags(first_cat="first_cat", final_cat="final_cat") -> tuple[F.Column, F.Column]:
    """(warning, penalty): the first outcome decides; the final one counts only after
    a first outcome of no consequence."""
    first, final = F.col(first_cat), F.col(final_cat)
    warning = (first == WARNING) | ((first == NO_CONSEQUENCE) & (final == WARNING))
    penalty = (first == PENALTY) | ((first == NO_CONSEQUENCE) & (final == PENALTY))
    return F.coalesce(warning, F.lit(False)), F.coalesce(penalty, F.lit(False))


def borough_month_counts(categorised: DataFrame) -> DataFrame:
    """Per borough and crime month: incidents, warnings, penalties and category counts.

    ``pop_id`` and ``weather_id`` depend only on the borough and month, so grouping by
    them as well keeps one row per borough-month.
    """
    warning, penalty = action_flags()
    aggs = [
        F.count(F.lit(1)).alias("crime_count"),
        F.count_if(warning).alias("warnings"),
        F.count_if(penalty).alias("penalties"),
    ] + [F.count_if(F.col("type_cat") == cat).alias(f"{stem}_count") for cat, stem in CATEGORY_COLUMNS]
    return categorised.groupBy("borough_id", "crime_date", "pop_id", "weather_id").agg(*aggs)


def _with_dims(counts: DataFrame, borough: DataFrame, population: DataFrame, weather: DataFrame | None) -> DataFrame:
    out = counts.join(population.select("pop_id", "population"), "pop_id").join(
        (borough.select("borough_id", F.col("borough_name").alias("borough"))), "borough_id"
    )
    if weather is not None:
        out = out.join(weather.select("weather_id", *WEATHER_MEASURES), "weather_id")
    return out.withColumn("year", year_of("crime_date")).withColumn("month", month_of("crime_date"))


def police_efficiency(counts: DataFrame, borough: DataFrame, population: DataFrame, weather: DataFrame) -> DataFrame:
    """Warning and penalty shares and crimes per 1,000 residents, beside the weather."""
    j = _with_dims(counts, borough, population, weather)
    return j.select(
        "borough",
        "year",
        "month",
        F.col("crime_count").cast("long").alias("crime_count"),
        ratio("warnings", "crime_count").alias("warning_ratio"),
        ratio("penalties", "crime_count").alias("penalty_ratio"),
        (ratio("crime_count", "population") * 1000).alias("crimes_per_1000"),
        *WEATHER_MEASURES,
    )


def efficiency_counts(counts: DataFrame, borough: DataFrame, population: DataFrame, weather: DataFrame) -> DataFrame:
    """Incidents, warnings and penalties behind each row of :func:`police_efficiency`."""
    rows = _with_dims(counts, borough, population, weather)
    return rows.select("borough", "year", "month", F.col("crime_count").alias("crimes"), "warnings", "penalties")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Borough-months whose counts differ between two states of the mart, with both states."""
    keys, values = ["borough", "year", "month"], ("crimes", "warnings", "penalties")
    before, after = (rows.select(*keys, *[F.col(v).alias(f"{state}_{v}") for v in values]) for rows, state in ((old, "old"), (new, "new")))
    change = F.when(F.col("old_crimes").isNull(), "added").when(F.col("new_crimes").isNull(), "removed").otherwise("revised")
    differs = ~F.struct(*[f"old_{v}" for v in values]).eqNullSafe(F.struct(*[f"new_{v}" for v in values]))
    columns = [f"{state}_{v}" for v in values for state in ("old", "new")]
    return before.join(after, keys, "full").filter(differs).select(*keys, change.alias("change"), *[F.col(c).cast("long").alias(c) for c in columns])


def mix_adjusted(categorised: DataFrame, borough: DataFrame) -> DataFrame:
    """Warnings and penalties per borough and year beside what its mix of crime types would give.

    Each incident is expected to draw an action as often as its crime type does that year in the whole
    city.
    """
    warning, penalty = action_flags()
    cells = categorised.groupBy("borough_id", year_of("crime_date").alias("year"), "crime_type_id").agg(
        F.count(F.lit(1)).alias("crimes"), F.count_if(warning | penalty).alias("actions")
    )
    city = cells.groupBy("year", "crime_type_id").agg(ratio(F.sum("actions"), F.sum("crimes")).alias("rate"))
    sums = cells.join(city, ["year", "crime_type_id"]).groupBy("borough_id", "year").agg(
        F.sum("crimes").alias("crimes"), F.sum("actions").alias("actions"), F.sum(F.col("crimes") * F.col("rate")).alias("expected")
    )
    names = borough.select("borough_id", F.col("borough_name").alias("borough"))
    return sums.join(names, "borough_id").select(
        "borough", "year", "crimes", "actions", "expected", ratio("actions", "expected").alias("efficiency_index")
    )


def category_counts(counts: DataFrame, borough: DataFrame, population: DataFrame) -> DataFrame:
    """Counts of the four categories per borough-month with population and weather key."""
    j = _with_dims(counts, borough, population, None)
    return j.select(
        "borough",
        "year",
        "month",
        *[F.col(f"{stem}_count").cast("long").alias(f"{stem}_count") for _, stem in CATEGORY_COLUMNS],
        F.col("crime_count").cast("long").alias("total_count"),
        F.col("population").cast("int").alias("population"),
        "weather_id",
    )


def weather_trend(counts: DataFrame, borough: DataFrame, population: DataFrame, weather: DataFrame) -> DataFrame:
    """Crimes per 1,000 residents in each category, beside the weather."""
    j = _with_dims(counts, borough, population, weather)
    return j.select(
        "borough",
        "year",
        "month",
        *[(ratio(f"{stem}_count", "population") * 1000).alias(f"{stem}_rate") for _, stem in CATEGORY_COLUMNS],
        *WEATHER_MEASURES,
    )


def weather_trend_long(trend: DataFrame) -> DataFrame:
    """One row per borough-month and category with its rate (NULL rates dropped)."""
    rates = [f"{stem}_rate" for _, stem in CATEGORY_COLUMNS]
    long = trend.unpivot(["borough", "year", "month", *WEATHER_MEASURES], rates, "_rate_col", "rate")
    names = F.col("_rate_col")
    cat = None
    for name, stem in CATEGORY_COLUMNS:
        cond = names == f"{stem}_rate"
        cat = F.when(cond, F.lit(name)) if cat is None else cat.when(cond, F.lit(name))
    return long.filter(F.col("rate").isNotNull()).select(
        "borough", "year", "month", cat.alias("cat"), "rate", *WEATHER_MEASURES
    )


def monthly_climatology(trend: DataFrame) -> DataFrame:
    """Unweighted mean of each rate and weather measure per calendar month."""
    cols = [f"{stem}_rate" for _, stem in CATEGORY_COLUMNS] + list(WEATHER_MEASURES)
    return trend.groupBy("month").agg(*[F.avg(c).alias(c) for c in cols])


def seasonal_change(climatology: DataFrame, rate_col: str, diff_col: str, wrap: dict[str, float] | None = None) -> DataFrame:
    """Relative change of a rate and of each weather mean from the previous calendar month.

    January's previous month is December of the same climatology unless ``wrap`` gives
    January's previous values explicitly (keys: the rate column and the weather columns).
    A previous value that is missing or 0 gives NULL.
    """
    cols = {rate_col: diff_col, "rainfall": "rain_diff", "temp": "temp_diff", "sun_hours": "sun_diff"}
    cur = climatology.select("month", *cols)
    prev = climatology.select(
        (F.col("month") % 12 + 1).alias("month"), *[F.col(c).alias(f"_p_{c}") for c in cols]
    )
    j = cur.join(prev, "month", "left")
    out = [F.col("month")]
    for c, d in cols.items():
        p = F.col(f"_p_{c}")
        if wrap is not None and c in wrap:
            p = F.when(F.col("month") == 1, F.lit(float(wrap[c]))).otherwise(p)
        out.append(F.try_divide(F.col(c) - p, F.when(p != 0, p)).alias(d))
    return j.select(*out)
