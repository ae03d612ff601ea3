"""Writing and reading warehouse tables.

Tables are Parquet folders.  Writes replace a folder as a whole, so a rerun or a
restart after a failure leaves the same table rather than appending twice.  Reading a
table back after writing it cuts the lineage: later jobs start from the files, which
survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, taken from the session's ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach.  Only a local session
    with no setting gets a fresh folder of its own, which is also registered as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="beatwise-")
    sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Tables hold many hexadecimal ids, which this codec makes smaller than the default one does.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: str | None = None, gathered: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    A partitioned table is first rebalanced on the partition column: adaptive
    execution then cuts each value's rows into tasks of the advisory size, so a month
    of any volume becomes a few right-sized files instead of one file per task and
    value, and no task holds a whole month.  Rows that come from a table with the same partitions
    are ``gathered`` already and stay where they are.
    """
    if partition_by:
        (df if gathered else df.hint("rebalance", partition_by)).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(partition_by).parquet(path)
        try:
            return df.sparkSession.read.parquet(path)
        except AnalysisException:
            # No rows, so no partition folder: the table is empty.
            return df.sparkSession.createDataFrame([], df.schema)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, each cast to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the table at ``path``, cast by name to the declared schema."""
    cast_to_schema(df, schema).write.mode("append").option("compression", COMPRESSION).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table; with a schema, a missing folder reads as an empty table."""
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Define or replace a named view and return it as read through the catalogue."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def export_with_headers(df: DataFrame, path: str, headers: dict[str, str], fmt: str = "csv") -> DataFrame:
    """Write ``df`` under display headers for a reporting tool, replacing an earlier export.

    ``headers`` maps column names to display names in output order.
    """
    shown = df.select([F.col(c).alias(h) for c, h in headers.items()])
    writer = shown.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).option("inferSchema", False).csv(path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
