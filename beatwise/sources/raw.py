"""Declared schemas of the raw extracts and a reader that applies them.

The extracts arrive as one Parquet dataset per table.  Reading with a declared schema
keeps every job independent of what a file happens to contain and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STREET_SCHEMA = _schema(
    ("crime_id", S), ("month", S), ("reported_by", S), ("falls_within", S),
    ("longitude", D), ("latitude", D), ("location", S), ("lsoa_code", S),
    ("lsoa_name", S), ("crime_type", S), ("last_outcome", S), ("context", S),
    ("published", TS),
)

OUTCOME_SCHEMA = _schema(
    ("crime_id", S), ("month", S), ("reported_by", S), ("falls_within", S),
    ("longitude", D), ("latitude", D), ("location", S), ("lsoa_code", S),
    ("lsoa_name", S), ("outcome_type", S), ("published", TS),
)

LSOA_SCHEMA = _schema(("lsoa_code", S), ("lsoa_name", S))

BOROUGH_SCHEMA = _schema(("borough_id", L), ("borough_name", S), ("grid_id", L))

POPULATION_YEARS = (2012, 2013, 2014, 2015, 2016)

POPULATION_SCHEMA = _schema(("bor_name", S), *[(f"pop_{y}", I) for y in POPULATION_YEARS])

WEATHER_SCHEMA = _schema(("period", S), ("grid_id", L), ("variable", S), ("value", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "street_crimes": STREET_SCHEMA,
    "crime_outcomes": OUTCOME_SCHEMA,
    "lsoa_areas": LSOA_SCHEMA,
    "boroughs": BOROUGH_SCHEMA,
    "borough_population": POPULATION_SCHEMA,
    "grid_weather": WEATHER_SCHEMA,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def read_staged(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read an extract with a declared schema, as Parquet or as delimited text.

    Delimited extracts have a header row; empty fields read as NULL and timestamps are
    parsed as ISO-8601 text.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").csv(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown extract format {fmt}")


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract ``{raw_dir}/{name}.{fmt}`` with its declared schema."""
    return read_staged(spark, f"{raw_dir.rstrip('/')}/{name}.{fmt}", RAW_SCHEMAS[name], fmt)


class RawTables:
    """The six raw extracts of one input folder, all Parquet or all delimited text."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.raw_dir, name, self.fmt)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name, self.fmt)
