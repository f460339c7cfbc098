"""Reading and publishing tables.

Tables are Parquet folders addressed by path, so a job runs the same against a
local folder or shared cluster storage. Reads name the columns they need so the
scan's ``ReadSchema`` holds only those.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = [
    "source_id",
    "rate_date",
    "char_code",
    "num_code",
    "nominal",
    "name",
    "value",
    "loaded_at",
]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_raw_rates(spark: SparkSession, root: str, name: str = "rates_current") -> DataFrame:
    """The raw rate table: one row per (source_id, rate_date, char_code)."""
    return read_table(spark, root, name, RAW_COLUMNS)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a stored table in full and return it as read back from storage.

    A full overwrite matches how the marts are rebuilt on every run. Reading the
    files back cuts the lineage, so later steps never recompute the upstream plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` by name for SQL users without storing it (session scoped)."""
    df.createOrReplaceTempView(name)
    return df


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Where it is
    unset (a local session, tests) a private folder is made and registered, so
    ``DataFrame.checkpoint`` works the same way in both.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="ratemart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for the tables of one run."""
    return f"{shared_root(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that several later steps read."""
    path = f"{new_run_folder(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
