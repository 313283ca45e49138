"""The table lake: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid.schemas import LAKE_TABLES
from tripgrid.session import scratch_path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the lake ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name``; filters and projections push down into the Parquet scan.

    Known tables are read with their stored schema, so no job runs to infer it.
    """
    reader = spark.read
    if name in LAKE_TABLES:
        reader = reader.schema(LAKE_TABLES[name])
    return reader.parquet(table_path(root, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder, and read from there.

    Later uses don't compute it again, and lost executors lose nothing.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
