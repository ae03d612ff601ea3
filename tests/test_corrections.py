"""Corrected months, revised marts, outcome periods and streams over several micro-batches.

Rows that are added or changed here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from beatwise.operators import history, marts
from beatwise.plans import analysis, pipeline
from beatwise.plans.marts import forecast_next_year, mart_revisions, police_efficiency_mart
from beatwise.plans.warehouse import WarehouseSettings, open_warehouse
from beatwise.sources.raw import RAW_TABLES, read_raw
from conftest import data_dir

HARBOUR, OLD_TOWN, MONTH = "Harbour City Police", "Old Town Police", "2016-07"
TABLES = ("dim_crime", "fact_crime", "quarantine_ids", "dict_crime_type", "dict_first_outcome", "dict_final_outcome")


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _raw_with(spark, folder, street, scale="sf0.01"):
    """The extracts of a scale with another street feed."""
    os.makedirs(folder)
    for name in RAW_TABLES:
        if name != "street_crimes":
            os.symlink(os.path.join(data_dir(scale), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    street.write.parquet(f"{folder}/street_crimes.parquet")
    return str(folder)


def test_outcomes_become_periods(spark):
    rows = [
        ("F", "a", 201501, "Under investigation"), ("F", "a", 201503, " under Investigation"), ("F", "a", 201504, "Suspect charged"),
        ("F", "a", 201504, "Suspect charged"), ("F", "a", None, "Local resolution"), ("F", "b", None, "Local resolution"),
        ("G", "a", 201501, "B"), ("G", "a", 201501, "A"), ("G", "a", 201502, "B"), ("G", "a", 201601, "a"),
    ]
    staged = spark.createDataFrame(rows, "source string, crime_id string, month_key int, outcome_type string")
    assert sorted(map(tuple, history.outcome_periods(staged).collect()), key=str) == sorted([
        ("F", "a", "under investigation", 201501, 201504, False), ("F", "a", "suspect charged", 201504, None, True),
        ("G", "a", "a", 201501, 201502, False), ("G", "a", "b", 201502, 201601, False), ("G", "a", "a", 201601, None, True),
    ], key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laws_of_the_ledger_and_history(spark, scale):
    raw = data_dir(scale)
    wh = open_warehouse(spark, raw)
    ledger = pipeline.load_ledger(spark, raw).toPandas()
    for feed, name in (("street", "street_crimes"), ("outcome", "crime_outcomes")):
        assert ledger[ledger["feed"] == feed]["rows"].sum() == read_raw(spark, raw, name).count()
    assert ledger[ledger["fate"] == "loaded"]["rows"].sum() == wh.fact_crime.count()
    assert ledger[ledger["fate"] == "shared_id"]["rows"].sum() == wh.quarantine_ids.count()
    current = pipeline.outcome_history(spark, raw).filter("is_current").select("source", "crime_id", "outcome_type")
    latest = wh.clean_outcomes.filter("month_key is not null").select("source", "crime_id", F.lower(F.trim("outcome_type")).alias("outcome_type"))
    assert _same(current, latest)


def test_unfilled_weather_is_the_weather_dimension(spark):
    raw = data_dir("sf0.001")
    filled = pipeline.fill_weather_gaps(spark, raw)
    assert _same(filled.filter(F.size("filled") == 0).drop("filled"), open_warehouse(spark, raw).dim_weather)
    assert filled.filter("temp is null or rainfall is null or sun_hours is null").count() == 0


def test_expected_actions_add_up_to_the_citys(spark):
    years = analysis.mix_adjusted_efficiency(spark, data_dir("sf0.01")).groupBy("year").agg(F.sum("expected"), F.sum("actions")).collect()
    assert len(years) == 5
    for _, expected, actions in years:
        assert expected == pytest.approx(actions)


def test_revisions_are_added_removed_or_revised(spark):
    schema = "borough string, year int, month int, crimes long, warnings long, penalties long"
    old = spark.createDataFrame([("A", 2016, 1, 5, 1, 0), ("A", 2016, 2, 5, 1, 0), ("B", 2016, 1, 5, 1, 0)], schema)
    new = spark.createDataFrame([("A", 2016, 1, 5, 1, 0), ("A", 2016, 2, 5, 1, 1), ("C", 2016, 1, 7, 0, 0)], schema)
    assert sorted(map(tuple, marts.revisions(old, new).collect()), key=str) == sorted([
        ("A", 2016, 2, "revised", 5, 5, 1, 1, 0, 1), ("B", 2016, 1, "removed", 5, None, 1, None, 0, None),
        ("C", 2016, 1, "added", None, 7, None, 0, None, 0),
    ], key=str)


def test_nothing_is_revised_within_one_publication_time(spark):
    assert mart_revisions(spark, data_dir("sf0.001"), "2016-07-01T00:00:00", "2016-07-01T00:00:00").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_last_year(spark, scale):
    raw = data_dir(scale)
    wh = open_warehouse(spark, raw)
    cats = analysis.categorised(wh).join(wh.dim_borough, "borough_id").groupBy("borough_name", "type_cat", "crime_date").count()
    actual = {(r[0], r[1], r[2]): r[3] for r in cats.collect()}
    rows = forecast_next_year(spark, raw, 201512).collect()
    assert len({r[:3] for r in map(tuple, rows)}) == len(rows) == 33 * 4 * 12
    assert {r["date_key"] for r in rows} == set(range(201601, 201613))
    error = sum((r["forecast"] - actual.get(tuple(r)[:3], 0)) ** 2 for r in rows)
    naive = sum((actual.get((r[0], r[1], r[2] - 100), 0) - actual.get(tuple(r)[:3], 0)) ** 2 for r in rows)
    assert error < naive


@pytest.fixture(scope="module")
def late_claim(spark, tmp_path_factory):
    """A small extract in which a second force files known ids at the very end."""
    street = read_raw(spark, data_dir("sf0.001"), "street_crimes")
    late = F.lit("2017-12-01 00:00:00").cast("timestamp")
    claimed = street.filter("crime_id is not null and lsoa_code is not null and reported_by = 'Harbour City Police'").orderBy("published", "crime_id").limit(40)
    claimed = claimed.withColumns({"reported_by": F.lit(OLD_TOWN), "published": late})
    return _raw_with(spark, tmp_path_factory.mktemp("claims") / "raw", street.unionByName(claimed), "sf0.001")


def test_delimited_extracts_open(spark, tmp_path):
    for name in RAW_TABLES:
        rows = read_raw(spark, data_dir("sf0.001"), name)
        rows.write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{tmp_path}/{name}.csv")
    wh = open_warehouse(spark, str(tmp_path), WarehouseSettings(extract_format="csv"))
    assert _same(wh.fact_crime.drop("crime_id"), open_warehouse(spark, data_dir("sf0.001")).fact_crime.drop("crime_id"))
