"""Incremental and per-force loads equal a full load over the same rows."""

from datetime import datetime
from beatwise.plans import pipeline
from beatwise.plans.warehouse import open_warehouse
from beatwise.sources.raw import RawTables
from conftest import data_dir

COLS = ["source", "crime_id", "crime_type_id", "first_outcome_id", "final_outcome_id", "crime_date", "lsoa_code"]


def _split_generated(spark, raw, df):
    real = open_warehouse(spark, raw).raw.street_crimes.select("crime_id").distinct()
    kept = df.join(real, "crime_id", "left_semi").select(COLS)
    generated = df.join(real, "crime_id", "left_anti").drop("crime_id")
    return kept, generated


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staging_a_feed_loads_no_warehouse(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "open_warehouse", None)
    raw = data_dir("sf0.001")
    assert pipeline.stage_outcome_feed(spark, raw).count() == RawTables(spark, raw).crime_outcomes.count()
    staged = pipeline.stage_street_feed(spark, raw).count() + pipeline.street_quarantine(spark, raw).count()
    assert staged == RawTables(spark, raw).street_crimes.count()
