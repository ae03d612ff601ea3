"""Restarts, shared storage, time zones and changed inputs."""

import shutil
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.operators.quality import late_rows
from beatwise.plans.warehouse import input_state
from beatwise.sources.raw import read_raw
from beatwise.sources.storage import read_table


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_missing_table_reads_as_empty(spark, tmp_path, scheme):
    schema = T.StructType([T.StructField("id", T.LongType())])
    assert read_table(spark, f"{scheme}{tmp_path}/none", schema).count() == 0
    spark.range(3).write.parquet(f"{scheme}{tmp_path}/some")
    assert read_table(spark, f"{scheme}{tmp_path}/some", schema).count() == 3


def test_malformed_month_is_not_late(spark):
    street = spark.sql("select 'a' crime_id, 'F' reported_by, m month, timestamp'2017-01-01 00:00:00' published from values ('2016-13'), ('2016-01') t(m)")
    assert [r["month"] for r in late_rows(street).collect()] == ["2016-01"]


def test_input_state_follows_the_files(spark, tmp_path):
    folder = tmp_path / "raw"
    shutil.copytree(data_dir("sf0.001"), folder)
    before = input_state(spark, str(folder))
    assert input_state(spark, str(folder)) == before
    feed = folder / "street_crimes.parquet"
    rows = read_raw(spark, data_dir("sf0.001"), "street_crimes").limit(100).toPandas()
    feed.chmod(0o644)
    rows.to_parquet(feed)
    assert input_state(spark, str(folder)) != before
