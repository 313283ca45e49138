"""External tables in Spark's catalog over Parquet and Avro folders."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripgrid.functions.dates import parse_day_sql
from tripgrid.session import AVRO


def new_name(purpose: str) -> str:
    """A table name that no other call gets."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_parquet(
    spark: SparkSession, name: str, schema: StructType, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Declare an external Parquet table over ``path``, partitioned by ``partition_by``.

    Fails if the name is taken, so frames over another table of that name stay valid.
    Partition folders that already exist stay invisible until ``recover_partitions``.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts} LOCATION '{_quote_path(path)}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition folders present under the table's location."""
    spark.sql(f"MSCK REPAIR TABLE {name}")


def typed_view(spark: SparkSession, table: str, view: str, retype: dict[str, str]) -> DataFrame:
    """A view of ``table`` with some columns read as another type.

    Values that do not convert become NULL; dates are read strictly as ``YYYY-MM-DD``.  File tables cannot change a column's
    type in place, so the typed form is a view over the stored one.
    """
    typed = lambda c: parse_day_sql(f"`{c}`", trim=False) if retype[c] == "date" else f"try_cast(`{c}` AS {retype[c]})"
    select = ", ".join(f"{typed(c)} AS `{c}`" if c in retype else f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT {select} FROM {table}")
    return spark.table(view)


def register_avro(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Declare an external Avro table over ``path`` exposing the columns of ``schema``; fails if the name is taken."""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING `{AVRO}` LOCATION '{_quote_path(path)}'")
