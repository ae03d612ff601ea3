"""The warehouse load: raw extracts to audited dimension, incident and fact tables.

Every stage is written to a table folder and read back, which cuts the lineage (a lost
executor recomputes from the last written stage, not from the raw files) and gives
later joins exact sizes.  Each table is replaced as a whole, so a rerun, or a restart
after a stop part-way, leaves the same tables and never appends twice.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions import repeated_keys
from beatwise.functions.frames import run_concurrently
from beatwise.operators import cleaning, dimensions, loading
from beatwise.operators.quality import primary_key_violations
from beatwise.sources.raw import RAW_TABLES, RawTables
from beatwise.sources.staging import stage_outcomes, stage_street
from beatwise.sources.storage import new_run_folder, write_table

WAREHOUSE_TABLES = (
    "dim_borough", "dim_geog", "dim_date", "dim_population", "dim_weather",
    "dict_crime_type", "dict_first_outcome", "dict_final_outcome",
    "dim_crime", "fact_crime", "quarantine_ids",
)

# Declared keys of the warehouse tables.
PRIMARY_KEYS = {
    "dim_borough": "borough_id",
    "dim_geog": "lsoa_code",
    "dim_date": "date_key",
    "dim_population": "pop_id",
    "dim_weather": "weather_id",
    "dict_crime_type": "crime_type_id",
    "dict_first_outcome": "first_outcome_id",
    "dict_final_outcome": "final_outcome_id",
    "dim_crime": "crime_id",
    "fact_crime": "crime_id",
}


_CACHE_LOCK = threading.Lock()


class WarehouseIntegrityError(RuntimeError):
    """Raised before writing when a dimension breaks a declared key or rule."""


@dataclass(frozen=True)
class WarehouseSettings:
    """Parameters of a load: the calendar span and the population years."""

    calendar_start: str = dimensions.CALENDAR_START
    calendar_end: str = dimensions.CALENDAR_END
    population_years: tuple[int, ...] = dimensions.POPULATION_YEARS
    published_until: str | None = None
    extract_format: str = "parquet"

    def feeds(self, raw: RawTables) -> tuple[DataFrame, DataFrame]:
        """The street and outcome feeds, cut at ``published_until`` (UTC) when set."""
        street, outcomes = raw.street_crimes, raw.crime_outcomes
        if self.published_until is not None:
            cut = F.lit(parse_utc(self.published_until))
            street, outcomes = street.filter(F.col("published") <= cut), outcomes.filter(F.col("published") <= cut)
        return street, outcomes


def parse_utc(value) -> datetime:
    """A timestamp given as text or datetime, read as UTC when it has no zone."""
    ts = datetime.fromisoformat(value) if isinstance(value, str) else value
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=timezone.utc)


@dataclass
class Warehouse:
    """A written warehouse folder and the raw folder it was loaded from."""

    spark: SparkSession
    root: str
    raw_dir: str
    settings: WarehouseSettings = field(default_factory=WarehouseSettings)
    derived: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """A table of this warehouse, or of the warehouse it was derived from.

        An incremental load writes only the tables it changes and names its parent
        folder for the rest.
        """
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                parent = self.parent() or self.parent("_unchanged")
                if parent is None:
                    raise
                return Warehouse(self.spark, parent, self.raw_dir, self.settings).table(name)
            # A partitioned table with no rows has no file to take a schema from.
            if name not in _PARTITIONED_SCHEMAS:
                raise
            return self.spark.createDataFrame([], _PARTITIONED_SCHEMAS[name])

    def parent(self, link: str = "_parent") -> str | None:
        """The folder of the warehouse this one adds rows to, or with ``_unchanged`` takes only whole tables from, if any."""
        try:
            row = self.spark.read.parquet(self.path(link)).first()
        except AnalysisException:
            return None
        return None if row is None else row[0]

    @property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.raw_dir, self.settings.extract_format)

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES or name in _STAGE_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def cached(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        """A table derived from the warehouse, written once under its folder and reused."""
        with _CACHE_LOCK:
            lock = self.derived.setdefault(("lock", name), threading.Lock())
        with lock:
            if name not in self.derived:
                write_table(build(), self.path(name), partition_by)
                self.derived[name] = True
        return self.table(name)


_PARTITIONED_SCHEMAS = {
    "fact_crime": loading.FACT_SCHEMA_DDL,
    "incident_facts": loading.INCIDENT_FACTS_SCHEMA_DDL,
}

# Intermediate tables written by the load besides the warehouse tables.
_STAGE_TABLES = (
    "staged_street", "street_quarantine", "staged_outcomes", "clean_street", "clean_outcomes",
    "weather_conflicts", "incidents_all", "shared_ids", "incident_facts", "street_keys", "outcome_keys",
)


def _doubtful(df: DataFrame, key: str) -> bool:
    null = df.filter(F.col(key).isNull()).select(F.lit(0).cast("long").alias("_key"))
    return bool(repeated_keys(df, F.xxhash64(key)).union(null).limit(1).collect())


def _audit(tables: dict[str, DataFrame]) -> None:
    """Raise when any of the tables has a duplicate or NULL key.

    The keys themselves are counted only where their hashes repeat or a key is NULL.
    """
    frames = [primary_key_violations(df, PRIMARY_KEYS[name], name) for name, df in tables.items() if _doubtful(df, PRIMARY_KEYS[name])]
    if not frames:
        return
    found = frames[0]
    for f in frames[1:]:
        found = found.unionByName(f)
    bad = found.limit(5).collect()
    if bad:
        raise WarehouseIntegrityError(f"key violations {[tuple(r) for r in bad]}")


def build_warehouse(
    spark: SparkSession, raw_dir: str, root: str, settings: WarehouseSettings = WarehouseSettings()
) -> Warehouse:
    """Load both forces from ``raw_dir`` into a warehouse written under ``root``.

    Dimensions are built and audited first; the feeds are staged, cleaned, encoded
    with the dictionaries and located.  An id filed by both forces breaks the incident
    key, so all its incidents go to ``quarantine_ids`` and leave ``dim_crime`` and
    ``fact_crime``.  The fact is written partitioned by ``crime_date``.  Tables that do
    not depend on each other are written concurrently.
    """
    wh = Warehouse(spark, root, raw_dir, settings)
    raw = wh.raw

    def put(df: DataFrame, name: str, part: str | None = None, audited: bool = False, gathered: bool = False):
        def task() -> DataFrame:
            if audited:
                _audit({name: df})
            return write_table(df, wh.path(name), part, gathered)

        return task

    def put_borough(df: DataFrame):
        def task() -> DataFrame:
            if df.filter(F.col("grid_id").isNull()).limit(1).collect():
                raise WarehouseIntegrityError("dim_borough: NULL grid_id")
            return put(df, "dim_borough", audited=True)()

        return task

    borough = dimensions.dim_borough(raw.boroughs)
    dates = dimensions.dim_date(spark, settings.calendar_start, settings.calendar_end)
    street_feed, outcome_feed = settings.feeds(raw)
    staged, quarantined_rows = stage_street(street_feed)
    written = run_concurrently({
        "dim_borough": put_borough(borough),
        "dim_date": put(dates, "dim_date", audited=True),
        "staged_street": put(staged, "staged_street"),
        "street_quarantine": put(quarantined_rows, "street_quarantine"),
        "staged_outcomes": put(stage_outcomes(outcome_feed), "staged_outcomes"),
        "weather_conflicts": put(dimensions.weather_conflicts(raw.grid_weather), "weather_conflicts"),
    })
    borough, dates = written["dim_borough"], written["dim_date"]

    def clean_street() -> DataFrame:
        staged = written["staged_street"]
        repeated = put(cleaning.repeated_rows(staged), "repeated_rows")()
        return put(cleaning.clean_street_incidents(staged, repeated=repeated), "clean_street")()

    geog = dimensions.dim_geog(raw.lsoa_areas, borough)
    pop = dimensions.dim_population(raw.borough_population, borough, settings.population_years)
    weather = dimensions.dim_weather(raw.grid_weather, dates, borough)
    written = run_concurrently({
        "dim_geog": put(geog, "dim_geog", audited=True),
        "dim_population": put(pop, "dim_population", audited=True),
        "dim_weather": put(weather, "dim_weather", audited=True),
        "clean_street": clean_street,
        "clean_outcomes": put(cleaning.clean_outcomes(written["staged_outcomes"]), "clean_outcomes"),
    })
    geog, clean, outs = written["dim_geog"], written["clean_street"], written["clean_outcomes"]

    def shared_ids() -> DataFrame:
        repeated = put(repeated_keys(clean, F.xxhash64("crime_id")), "repeated_ids")()
        return put(loading.shared_ids(clean, repeated), "shared_ids")()

    # Every cleaned incident has a type in the dictionary built from it, so the ids
    # shared by forces can be found from the cleaned incidents directly.
    written = run_concurrently({
        "dict_crime_type": put(dimensions.crime_type_dictionary(clean), "dict_crime_type", audited=True),
        "dict_first_outcome": put(dimensions.first_outcome_dictionary(clean), "dict_first_outcome", audited=True),
        "dict_final_outcome": put(dimensions.final_outcome_dictionary(outs), "dict_final_outcome", audited=True),
        "shared_ids": shared_ids,
    })
    types, firsts, finals = written["dict_crime_type"], written["dict_first_outcome"], written["dict_final_outcome"]
    shared = written["shared_ids"]

    encoded = put(loading.encode_incidents(clean, outs, types, firsts, finals), "incidents_all")()
    kept = encoded.join(shared, "crime_id", "left_anti")
    located = put(loading.locate_incidents(kept, geog, dates, borough), "incident_facts", "crime_date")()
    run_concurrently({
        "quarantine_ids": put(loading.dim_crime(encoded.join(shared, "crime_id", "left_semi")), "quarantine_ids"),
        "dim_crime": put(loading.dim_crime(kept), "dim_crime", audited=True),
        "fact_crime": put(loading.fact_crime(located), "fact_crime", "crime_date", audited=True, gathered=True),
    })
    return wh


_OPEN: dict[tuple, Warehouse] = {}
_OPEN_LOCK = threading.Lock()


def input_state(spark: SparkSession, raw_dir: str, extract_format: str = "parquet") -> tuple:
    """A fingerprint of the extracts' files, by name, size and time, without reading them."""
    paths = [f"{raw_dir.rstrip('/')}/{name}.{extract_format}" for name in RAW_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def open_warehouse(spark: SparkSession, raw_dir: str, settings: WarehouseSettings = WarehouseSettings()) -> Warehouse:
    """The session's warehouse for ``raw_dir``, loaded again whenever the extracts change."""
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), input_state(spark, raw_dir, settings.extract_format), settings)
    with _OPEN_LOCK:
        if key not in _OPEN:
            _OPEN[key] = build_warehouse(spark, raw_dir, new_run_folder(spark, "warehouse"), settings)
        return _OPEN[key]


def warehouse_row_counts(wh: Warehouse) -> DataFrame:
    """One row per written warehouse table with its row count."""
    frames = [
        wh.table(name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in WAREHOUSE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build every dimension, load both forces, audit and write; report row counts."""
    return warehouse_row_counts(open_warehouse(spark, raw_dir))
