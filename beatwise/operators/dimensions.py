"""Dimensions of the warehouse: borough, geography, calendar, population, weather and
the label dictionaries.

The fixed extracts are small, but every operator is still a distributed DataFrame
function: nothing is collected except single scalars (a dictionary's largest id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions import digits_key, norm_label

CALENDAR_START = "2012-01-01"
CALENDAR_END = "2016-12-01"
POPULATION_YEARS = (2012, 2013, 2014, 2015, 2016)

# Weather variables of the gridded extract and the dimension column each one fills.
WEATHER_VARIABLES = {"temperature": "temp", "rainfall": "rainfall", "sunshine": "sun_hours"}


def dim_borough(boroughs: DataFrame) -> DataFrame:
    """Type the borough extract: short id, trimmed name, long weather grid id."""
    return boroughs.select(
        F.col("borough_id").cast("short").alias("borough_id"),
        F.trim("borough_name").alias("borough_name"),
        F.col("grid_id").cast("long").alias("grid_id"),
    )


def borough_part(lsoa_name) -> F.Column:
    """Borough part of an area name: every occurrence of its last five characters removed."""
    name = F.col(lsoa_name) if isinstance(lsoa_name, str) else lsoa_name
    return F.trim(F.replace(name, F.right(name, F.lit(5)), F.lit("")))


def geog_matches(lsoa_areas: DataFrame, borough: DataFrame) -> DataFrame:
    """Every (area, borough) pair whose names match, ignoring case and surrounding blanks."""
    areas = lsoa_areas.select("lsoa_code", norm_label(borough_part("lsoa_name")).alias("_name"))
    names = borough.select("borough_id", norm_label("borough_name").alias("_name"))
    return areas.join(names, "_name").select("lsoa_code", "borough_id")


def dim_geog(lsoa_areas: DataFrame, borough: DataFrame) -> DataFrame:
    """Map each census area to its borough; areas of no borough are absent.

    ``borough`` is the typed borough dimension (33 rows); the planner broadcasts it.
    A code matching two boroughs would appear twice and is caught by the key audit.
    """
    return geog_matches(lsoa_areas, borough)


def month_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """First-of-month dates from ``start`` through the month of ``end``.

    ``end`` is clamped to ``start``, so the first month is always present.
    """
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.to_date(F.lit(start)), "month"),
                F.greatest(F.trunc(F.to_date(F.lit(end)), "month"), F.trunc(F.to_date(F.lit(start)), "month")),
                F.expr("interval 1 month"),
            )
        ).alias("month_start")
    )


def season_of(month) -> F.Column:
    m = F.col(month) if isinstance(month, str) else month
    return (
        F.when(m.isin(3, 4, 5), "spr")
        .when(m.isin(6, 7, 8), "sum")
        .when(m.isin(9, 10, 11), "aut")
        .otherwise("win")
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar dimension: ``date_key`` (yyyymm), year, month and season."""
    spine = month_spine(spark, start, end)
    return spine.select(
        (F.year("month_start") * 100 + F.month("month_start")).cast("int").alias("date_key"),
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        season_of(F.month("month_start")).alias("season"),
    )


def population_long(population: DataFrame, years: Sequence[int] = POPULATION_YEARS) -> DataFrame:
    """One row per trimmed area name and year with a non-NULL population cell."""
    value_cols = [f"pop_{y}" for y in years]
    long = population.select(F.trim("bor_name").alias("bor_name"), *value_cols).unpivot(
        "bor_name", value_cols, "pop_column", "population"
    )
    return long.filter(F.col("population").isNotNull()).select(
        "bor_name",
        F.right(F.col("pop_column"), F.lit(4)).cast("int").alias("year"),
        F.col("population").cast("int").alias("population"),
    )


def dim_population(population: DataFrame, borough: DataFrame, years: Sequence[int] = POPULATION_YEARS) -> DataFrame:
    """Population per borough and year, keyed by year digits then borough id digits.

    Rows whose name matches no borough (zone and city totals) are dropped.
    """
    names = borough.select("borough_id", norm_label("borough_name").alias("_name"))
    long = population_long(population, years).withColumn("_name", norm_label("bor_name"))
    return long.join(names, "_name").select(
        digits_key("year", "borough_id", "int").alias("pop_id"),
        "year",
        "borough_id",
        "population",
    )


def weather_readings(grid_weather: DataFrame) -> DataFrame:
    """Numeric readings: ``date_key`` from the first seven characters of ``period``.

    Values are read after trimming; ``NA`` and empty values are ignored.
    """
    return grid_weather.select(
        F.regexp_replace(F.substring("period", 1, 7), "-", "").try_cast("int").alias("date_key"),
        F.col("grid_id").cast("long").alias("grid_id"),
        F.col("variable"),
        F.trim("value").try_cast("double").alias("value"),
    ).filter(
        F.col("value").isNotNull()
        & F.col("date_key").isNotNull()
        & F.col("variable").isin(*WEATHER_VARIABLES)
    )


def weather_cells(grid_weather: DataFrame) -> DataFrame:
    """Per month and grid: each variable's value and how many different numbers it has."""
    readings = weather_readings(grid_weather).distinct()
    aggs = []
    for variable, column in WEATHER_VARIABLES.items():
        v = F.when(F.col("variable") == variable, F.col("value"))
        aggs += [F.max(v).alias(column), F.count(v).alias(f"{column}_values")]
    return readings.groupBy("date_key", "grid_id").agg(*aggs)


def weather_conflicts(grid_weather: DataFrame) -> DataFrame:
    """Readings of a cell and variable that carry more than one different number."""
    readings = weather_readings(grid_weather).distinct()
    w = Window.partitionBy("date_key", "grid_id", "variable")
    return (
        readings.withColumn("values", F.count(F.lit(1)).over(w))
        .filter(F.col("values") > 1)
        .select("date_key", "grid_id", "variable", "value")
    )


def dim_weather(grid_weather: DataFrame, dates: DataFrame, borough: DataFrame) -> DataFrame:
    """One row per calendar month and borough grid with all three measures.

    Repeated readings of the same number count once; a cell where a variable has two
    different numbers is left out (see :func:`weather_conflicts`).
    """
    cells = weather_cells(grid_weather)
    consistent = F.lit(True)
    for column in WEATHER_VARIABLES.values():
        consistent = consistent & (F.col(f"{column}_values") == 1)
    grids = borough.select(F.col("grid_id").cast("long").alias("grid_id")).distinct()
    return (
        cells.filter(consistent)
        .join(dates.select("date_key"), "date_key", "left_semi")
        .join(grids, "grid_id", "left_semi")
        .select(
            digits_key("date_key", "grid_id", "long").alias("weather_id"),
            "date_key",
            "grid_id",
            *WEATHER_VARIABLES.values(),
        )
    )


def weather_scaffold(borough: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every calendar month key beside every distinct borough grid.

    The months are generated per grid row with ``sequence``, so the pairing needs no
    join; the result holds calendar months times grids rows.
    """
    months = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month")))
    grids = borough.select(F.col("grid_id").cast("long").alias("grid_id")).distinct()
    return grids.select("grid_id", months.alias("_m")).select(
        (F.year("_m") * 100 + F.month("_m")).cast("int").alias("date_key"), "grid_id"
    )


def filled_weather(grid_weather: DataFrame, scaffold: DataFrame) -> DataFrame:
    """The weather of every month and borough grid, gaps filled with that month's mean.

    A cell's value is known when all its numeric readings give the same number.  A gap takes the mean
    of the values known in that month over all cells, also those that serve no borough, or NULL when
    there are none.  ``filled`` names the measures that were gaps.
    """
    cells = weather_cells(grid_weather)
    known = {c: F.when(F.col(f"{c}_values") == 1, F.col(c)) for c in WEATHER_VARIABLES.values()}
    cells = cells.select("date_key", "grid_id", *[value.alias(c) for c, value in known.items()])
    means = cells.groupBy("date_key").agg(*[F.avg(c).alias(f"mean_{c}") for c in known])
    return scaffold.join(cells, ["date_key", "grid_id"], "left").join(means, "date_key", "left").select(
        digits_key("date_key", "grid_id", "long").alias("weather_id"),
        "date_key",
        "grid_id",
        *[F.coalesce(c, f"mean_{c}").alias(c) for c in known],
        F.array_compact(F.array(*[F.when(F.col(c).isNull(), c) for c in known])).alias("filled"),
    )


def label_dictionary(
    labels: DataFrame,
    label_col: str,
    id_col: str,
    name_col: str,
    existing: DataFrame | None = None,
    none_member: bool = False,
) -> DataFrame:
    """Give each distinct label an integer id, keeping ids already assigned.

    Labels compare trimmed and lower-cased.  A label is shown in its most frequent
    trimmed spelling, ties to the smallest.  New labels get ids after the largest
    existing id (from 1 when there is none), in ascending order of the compared form.
    With ``none_member`` NULL and ``none`` are not labels; the member ``(0, 'None')``
    stands for a missing label instead.  The distinct labels are few, so numbering
    them in one ordered window is cheap.
    """
    trimmed = F.trim(F.col(label_col))
    counted = (
        labels.select(trimmed.alias("_spelling"))
        .filter(F.col("_spelling").isNotNull() & (F.col("_spelling") != ""))
        .withColumn("_norm", F.lower("_spelling"))
        .groupBy("_norm", "_spelling")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if none_member:
        counted = counted.filter(F.col("_norm") != "none")
    shown = counted.groupBy("_norm").agg(
        F.min_by("_spelling", F.struct((-F.col("_n")).alias("n"), F.col("_spelling").alias("s"))).alias(name_col)
    )
    spark = labels.sparkSession
    existing_given = existing is not None
    if existing is None:
        existing = spark.createDataFrame([], f"{id_col} int, {name_col} string")
    existing = existing.select(F.col(id_col).cast("int").alias(id_col), F.col(name_col))
    if none_member:
        sentinel = spark.range(1).select(F.lit(0).alias(id_col), F.lit("None").alias(name_col))
        existing = existing.unionByName(sentinel.join(existing.select(id_col), id_col, "left_anti"))
    start = 0
    if existing_given:
        largest = existing.agg(F.max(id_col)).first()[0]
        start = 0 if largest is None else int(largest)
    new = shown.join(existing.select(norm_label(name_col).alias("_norm")), "_norm", "left_anti")
    numbered = new.select(
        (F.lit(start) + F.row_number().over(Window.orderBy("_norm"))).cast("int").alias(id_col),
        F.col(name_col),
    )
    return existing.unionByName(numbered)


def crime_type_dictionary(incidents: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dictionary of the cleaned incidents' crime types."""
    return label_dictionary(incidents, "crime_type", "crime_type_id", "crime_type", existing)


def first_outcome_dictionary(incidents: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dictionary of the cleaned incidents' outcome at publication, with member 0 'None'."""
    return label_dictionary(
        incidents, "last_outcome", "first_outcome_id", "first_outcome", existing, none_member=True
    )


def final_outcome_dictionary(outcomes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Dictionary of the cleaned outcomes' labels, with member 0 'None'."""
    return label_dictionary(
        outcomes, "outcome_type", "final_outcome_id", "final_outcome", existing, none_member=True
    )
