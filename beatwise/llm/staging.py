"""Intermediate tables of the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.sources.storage import new_run_folder, write_table


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return the written table.

    Later jobs start from the files, so work that several of them need runs once and
    survives the loss of executors.
    """
    return write_table(df, new_run_folder(df.sparkSession, label))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
