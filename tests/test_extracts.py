"""Delimited extracts load into the same warehouse and marts as Parquet ones."""

from pyspark.sql import functions as F

from beatwise.operators import dimensions
from beatwise.plans import marts
from beatwise.plans.warehouse import WarehouseSettings, build_warehouse
from beatwise.sources.raw import RAW_TABLES, read_raw
from conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _empty_as_null(df):
    return df.select([
        F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in df.dtypes
    ])


def test_csv_extracts_round_trip_to_the_mart(spark, tmp_path):
    raw = data_dir("sf0.001")
    csv_dir = str(tmp_path / "csv")
    for name in RAW_TABLES:
        read_raw(spark, raw, name).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        ).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{csv_dir}/{name}.csv")
    for name in RAW_TABLES:
        # Delimited text has no empty string distinct from a missing value.
        back, orig = read_raw(spark, csv_dir, name, "csv"), _empty_as_null(read_raw(spark, raw, name))
        assert _same(_empty_as_null(back), orig), name
    from_csv = build_warehouse(spark, csv_dir, str(tmp_path / "wh"), WarehouseSettings(extract_format="csv"))
    mart_csv = marts.efficiency_mart(from_csv)
    assert _same(mart_csv, marts.police_efficiency_mart(spark, raw))


def test_weather_scaffold_pairs_every_month_with_every_grid(spark):
    borough = spark.createDataFrame([(1, "A", 7), (2, "B", 7), (3, "C", 8)], "borough_id short, borough_name string, grid_id long")
    cells = dimensions.weather_scaffold(borough, "2015-11-01", "2016-02-01")
    assert cells.count() == 8
    assert cells.filter(F.col("date_key") == 201601).count() == 2
