"""Query entry points for the load's own stages and for the audits.

Each function takes the session and the folder of raw extracts and returns a
DataFrame.  Staging needs the feed alone; later stages return what the warehouse load
wrote, so asking for several of them costs one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators import categories, dimensions, history, loading, quality
from beatwise.operators.cleaning import CLEAN_OUTCOME_COLUMNS, CLEAN_STREET_COLUMNS
from beatwise.plans.warehouse import PRIMARY_KEYS, Warehouse, open_warehouse
from beatwise.sources.raw import RAW_TABLES, RawTables
from beatwise.sources.staging import STAGED_OUTCOME_COLUMNS, STAGED_STREET_COLUMNS, malformed_month_count, stage_outcomes, stage_street
from beatwise.sources.storage import new_run_folder, write_table


def _staged_street(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    folder = new_run_folder(spark, "staged-street")
    staged, quarantined = stage_street(RawTables(spark, raw_dir).street_crimes)
    return write_table(staged, f"{folder}/staged"), write_table(quarantined, f"{folder}/quarantine")


def stage_street_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid street rows, repeats kept, as written (invalid ones quarantined)."""
    return _staged_street(spark, raw_dir)[0].select(*STAGED_STREET_COLUMNS)


def street_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Street rows that failed validation, with the reason."""
    return _staged_street(spark, raw_dir)[1]


def stage_outcome_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every outcome row with its parsed month key and validity flag.

    Also writes how many rows have no valid month.
    """
    folder = new_run_folder(spark, "staged-outcomes")
    staged = write_table(stage_outcomes(RawTables(spark, raw_dir).crime_outcomes), f"{folder}/staged")
    write_table(malformed_month_count(staged), f"{folder}/malformed-months")
    return staged.select(*STAGED_OUTCOME_COLUMNS)


def clean_street_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One located row per force and incident id."""
    return open_warehouse(spark, raw_dir).clean_street.select(*CLEAN_STREET_COLUMNS)


def clean_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each force and incident id's latest outcome."""
    return open_warehouse(spark, raw_dir).clean_outcomes.select(*CLEAN_OUTCOME_COLUMNS)


def build_dim_borough(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The borough dimension: typed ids, trimmed names, weather grid ids."""
    return open_warehouse(spark, raw_dir).dim_borough


def build_dim_geog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Census areas mapped to their borough by the borough part of the area name."""
    return open_warehouse(spark, raw_dir).dim_geog


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar dimension: month key, year, month and season."""
    return open_warehouse(spark, raw_dir).dim_date


def build_dim_population(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Population per borough and year, keyed by year then borough id digits."""
    return open_warehouse(spark, raw_dir).dim_population


def build_dim_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Temperature, rainfall and sunshine per calendar month and borough grid."""
    return open_warehouse(spark, raw_dir).dim_weather


def weather_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weather readings of one cell and variable with two different numbers."""
    return open_warehouse(spark, raw_dir).weather_conflicts


def build_crime_type_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer ids of the distinct crime type labels."""
    return open_warehouse(spark, raw_dir).dict_crime_type


def build_first_outcome_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer ids of the outcome labels at publication, with 0 for none."""
    return open_warehouse(spark, raw_dir).dict_first_outcome


def build_final_outcome_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Integer ids of the latest outcome labels, with 0 for none."""
    return open_warehouse(spark, raw_dir).dict_final_outcome


def fill_weather_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The weather dimension without gaps, written beside the one that leaves them out."""
    wh = open_warehouse(spark, raw_dir)
    scaffold = dimensions.weather_scaffold(wh.dim_borough, wh.settings.calendar_start, wh.settings.calendar_end)
    return wh.cached("dim_weather_filled", lambda: dimensions.filled_weather(wh.raw.grid_weather, scaffold))


def outcome_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every incident's outcomes as dated periods, written as a table of the warehouse."""
    wh = open_warehouse(spark, raw_dir)
    return wh.cached("outcome_history", lambda: history.outcome_periods(wh.staged_outcomes))


def load_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many raw rows of each feed were loaded, and why the others were not."""
    wh = open_warehouse(spark, raw_dir)
    return history.row_ledger(
        history.street_fates(wh.street_quarantine, wh.staged_street, wh.incidents_all, wh.shared_ids, wh.dim_geog, wh.dim_date),
        history.outcome_fates(wh.staged_outcomes, wh.clean_outcomes, wh.incidents_all),
    )


def load_dim_crime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every encoded incident of both forces (before ids shared by forces are set aside)."""
    return loading.dim_crime(open_warehouse(spark, raw_dir).incidents_all)


def _located_all(wh: Warehouse) -> DataFrame:
    return loading.locate_incidents(wh.incidents_all, wh.dim_geog, wh.dim_date, wh.dim_borough)


def load_fact_crime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows of every encoded incident inside the geography and calendar."""
    return loading.fact_crime(_located_all(open_warehouse(spark, raw_dir)))


def crime_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each crime type's analysis category."""
    return categories.crime_category(open_warehouse(spark, raw_dir).dict_crime_type)


def first_outcome_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each first-outcome label's category: No Consequence, Penalty Issued or Warning."""
    return categories.first_outcome_category(open_warehouse(spark, raw_dir).dict_first_outcome)


def final_outcome_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each final-outcome label's category: No Consequence, Penalty Issued or Warning."""
    return categories.final_outcome_category(open_warehouse(spark, raw_dir).dict_final_outcome)


# Audits of the raw extracts.

def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, raw_dir)
    return {name: raw.table(name) for name in RAW_TABLES}


def join_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Street ids whose join to the outcome feed does not give exactly one row."""
    raw = RawTables(spark, raw_dir)
    return quality.join_fanout(raw.street_crimes, raw.crime_outcomes)


def key_lookup(spark: SparkSession, raw_dir: str, crime_id: str | None = None) -> DataFrame:
    """All rows of one id; without an id, the id with the most rows in both feeds."""
    raw = RawTables(spark, raw_dir)
    street, outcomes = raw.street_crimes, raw.crime_outcomes
    target = crime_id if crime_id is not None else quality.most_repeated_id(street, outcomes)
    return quality.key_lookup(street, outcomes, target)


def row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each raw table."""
    return quality.row_counts(_raw(spark, raw_dir))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL count and share of every raw column."""
    return quality.null_profile(_raw(spark, raw_dir))


def max_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Longest value of every raw string column, trailing blanks ignored."""
    return quality.max_length(_raw(spark, raw_dir))


def duplicate_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per force and month: rows, exact repeats, missing and conflicting ids, unlocated rows, survivors."""
    wh = open_warehouse(spark, raw_dir)
    return quality.duplicate_profile(wh.raw.street_crimes, wh.clean_street)


def cross_force_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incident ids filed by more than one force."""
    return quality.cross_force_ids(RawTables(spark, raw_dir).street_crimes)


def late_arrivals(spark: SparkSession, raw_dir: str, late_after_months: int = 2) -> DataFrame:
    """Rows per publication month and delay from the incident month."""
    return quality.late_arrivals(RawTables(spark, raw_dir).street_crimes, late_after_months)


# Audits of the warehouse.

def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Duplicate or NULL keys of the ten keyed tables; incidents before quarantine."""
    wh = open_warehouse(spark, raw_dir)
    tables = {name: (wh.table(name), key) for name, key in PRIMARY_KEYS.items() if name not in ("dim_crime", "fact_crime")}
    tables["dim_crime"] = (wh.incidents_all, "crime_id")
    tables["fact_crime"] = (_located_all(wh), "crime_id")
    return quality.check_primary_keys(tables)


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """References without a parent row, for the warehouse's declared relations."""
    wh = open_warehouse(spark, raw_dir)
    b, dc, fc = wh.dim_borough, wh.dim_crime, wh.fact_crime
    return quality.check_foreign_keys([
        (wh.dim_geog, [("dim_geog.borough_id", "borough_id", b, "borough_id")]),
        (wh.dim_population, [("dim_population.borough_id", "borough_id", b, "borough_id")]),
        (wh.dim_weather, [("dim_weather.date_key", "date_key", wh.dim_date, "date_key")]),
        (dc, [
            ("dim_crime.crime_type_id", "crime_type_id", wh.dict_crime_type, "crime_type_id"),
            ("dim_crime.first_outcome_id", "first_outcome_id", wh.dict_first_outcome, "first_outcome_id"),
            ("dim_crime.final_outcome_id", "final_outcome_id", wh.dict_final_outcome, "final_outcome_id"),
        ]),
        (fc, [
            ("fact_crime.crime_date", "crime_date", wh.dim_date, "date_key"),
            ("fact_crime.lsoa_code", "lsoa_code", wh.dim_geog, "lsoa_code"),
            ("fact_crime.weather_id", "weather_id", wh.dim_weather, "weather_id"),
            ("fact_crime.pop_id", "pop_id", wh.dim_population, "pop_id"),
            ("fact_crime.crime_id", "crime_id", dc, "crime_id"),
        ]),
    ])


# Declared column rules of the warehouse: (table, column, rule, arguments).
COLUMN_RULES = (
    ("dim_borough", "grid_id", "not_null", ()),
    ("dim_geog", "borough_id", "not_null", ()),
    ("dim_date", "date_key", "not_null", ()),
    ("dim_date", "year", "not_null", ()),
    ("dim_date", "month", "not_null", ()),
    ("dim_date", "season", "not_null", ()),
    ("dim_population", "pop_id", "not_null", ()),
    ("dim_population", "year", "not_null", ()),
    ("dim_population", "borough_id", "not_null", ()),
    ("dim_population", "population", "not_null", ()),
    ("dim_borough", "borough_name", "width", (22,)),
    ("dim_geog", "lsoa_code", "width", (10,)),
    ("fact_crime", "lsoa_code", "width", (10,)),
    ("dict_crime_type", "crime_type", "width", (50,)),
    ("dict_first_outcome", "first_outcome", "width", (256,)),
    ("dict_final_outcome", "final_outcome", "width", (256,)),
    ("dim_crime", "crime_id", "width", (64,)),
    ("fact_crime", "crime_id", "width", (64,)),
    ("dim_population", "population", "range", (0, 2147483647)),
    ("dim_borough", "borough_id", "range", (0, 255)),
    ("dim_geog", "borough_id", "range", (0, 255)),
    ("dim_population", "borough_id", "range", (0, 255)),
)


def check_columns(spark: SparkSession, raw_dir: str, rules=COLUMN_RULES) -> DataFrame:
    """Violations of the warehouse's not-null, width and range rules, one row per rule."""
    wh = open_warehouse(spark, raw_dir)
    tables = {name: wh.table(name) for name in dict.fromkeys(r[0] for r in rules)}
    return quality.check_columns(tables, rules)


def unmapped_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents whose census area is not in the geography dimension."""
    wh = open_warehouse(spark, raw_dir)
    return quality.unmapped_locations(wh.incidents_all, wh.dim_geog)


def reconcile_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact and incident-dimension rows matched one to one on the incident key."""
    wh = open_warehouse(spark, raw_dir)
    return quality.reconcile_fact(wh.fact_crime, wh.dim_crime)


def grid_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Present versus expected cells of the weather dimension and both marts."""
    from beatwise.plans.marts import efficiency_mart, trend_mart

    wh = open_warehouse(spark, raw_dir)
    months = wh.dim_date.select("year", "month")
    grids = wh.dim_borough.select("grid_id")
    names = wh.dim_borough.select(F.col("borough_name").alias("borough"))
    frames = [
        quality.grid_coverage("dim_weather", wh.dim_weather, {"date_key": wh.dim_date, "grid_id": grids}),
        quality.grid_coverage("police_efficiency_mart", efficiency_mart(wh).select(F.struct("year", "month").alias("ym"), "borough"),
                              {"ym": months.select(F.struct("year", "month").alias("ym")), "borough": names}),
        quality.grid_coverage("weather_trend_mart", trend_mart(wh).select(F.struct("year", "month").alias("ym"), "borough"),
                              {"ym": months.select(F.struct("year", "month").alias("ym")), "borough": names}),
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def stream_late_rows(spark: SparkSession, raw_dir: str, allowed_days: int = 92) -> DataFrame:
    """Street rows published too long after their month (batch form of the late quarantine)."""
    return quality.late_rows(RawTables(spark, raw_dir).street_crimes, allowed_days)


