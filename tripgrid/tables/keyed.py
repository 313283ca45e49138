"""Keyed tables: catalog tables with a primary key, bulk upserts and column patches.

A keyed table is an external Parquet table in Spark's catalog whose key and
clustering order are recorded as table properties.  Every change writes a complete
new version folder under the table's root and then points the table at it
(``ALTER TABLE ... SET LOCATION``), because a Parquet table cannot be overwritten
while it is being read.  This assumes one writer at a time; a failed write leaves
the previous version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripgrid.tables.catalog import _ddl, _quote_path

KEY_PROP = "tripgrid.key"
CLUSTER_PROP = "tripgrid.clustering"
PARTITION_PROP = "tripgrid.partition_key"
VERSION_PROP = "tripgrid.version"
ROOT_PROP = "tripgrid.root"


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


class KeyedTable:
    """Handle on a keyed table in the catalog."""

    def __init__(self, spark: SparkSession, name: str, props: dict[str, str] | None = None):
        self.spark = spark
        self.name = name
        self._props_cache = dict(props) if props else None

    # -- definition -----------------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        key: Sequence[str],
        root: str,
        clustering: Sequence[str] = (),
        partition_key: Sequence[str] = (),
    ) -> "KeyedTable":
        """Create an empty table keyed by ``key``.

        ``partition_key`` names the columns whose rows are stored together and
        ``clustering`` the order inside them (``"col DESC"`` allowed).  Without them
        rows are stored in key order.
        """
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        # The first version folder does not exist yet; the table reads as empty.
        first = f"{root.rstrip('/')}/v0"
        props = {
            KEY_PROP: ",".join(key),
            CLUSTER_PROP: ";".join(clustering),
            PARTITION_PROP: ",".join(partition_key),
            VERSION_PROP: "0",
            ROOT_PROP: root.rstrip("/"),
        }
        prop_sql = ", ".join(f"'{k}'='{_quote_path(v)}'" for k, v in props.items())
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{_quote_path(first)}' "
            f"TBLPROPERTIES ({prop_sql})"
        )
        return cls(spark, name, props)

    def _props(self) -> dict[str, str]:
        if self._props_cache is None:
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            self._props_cache = {r["key"]: r["value"] for r in rows}
        return self._props_cache

    @property
    def key(self) -> list[str]:
        return [c for c in self._props()[KEY_PROP].split(",") if c]

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    # -- writing versions -------------------------------------------------------------
    def _order(self) -> list[Column]:
        props = self._props()
        order: list[Column] = []
        for item in [c for c in props.get(PARTITION_PROP, "").split(",") if c]:
            order.append(F.col(item).asc())
        for item in [c for c in props.get(CLUSTER_PROP, "").split(";") if c]:
            parts = item.split()
            expr = F.expr(parts[0])
            order.append(expr.desc() if len(parts) > 1 and parts[1].upper() == "DESC" else expr.asc())
        return order or [F.col(c).asc() for c in self.key]

    def _replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next version and point the table at it."""
        props = self._props()
        version = int(props[VERSION_PROP]) + 1
        # A unique folder per attempt: a retried change never meets the files of
        # an attempt that failed half-way, and readers keep the previous version.
        target = f"{props[ROOT_PROP]}/v{version}-{uuid.uuid4().hex[:8]}"
        order = self._order()
        # Range partitioning keeps neighbouring keys in contiguous, sorted files, so a
        # lookup skips the others, and splits a hot partition key over several files.
        stored = rows.select(*self.read().columns).repartitionByRange(*order).sortWithinPartitions(*order)
        stored.write.mode("errorifexists").parquet(target)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{_quote_path(target)}'")
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{VERSION_PROP}'='{version}')")
        props[VERSION_PROP] = str(version)
        self.spark.catalog.refreshTable(self.name)

    # -- maintenance --------------------------------------------------------------------
    def upsert(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Bulk-load ``rows``: per key the newest row wins and replaces the stored one.

        Among the loaded rows the highest ``order_by`` wins; any loaded row beats
        the stored one; remaining ties go to the greatest row values.  One partial-then-final aggregation per key; loading the
        same rows again changes nothing.
        """
        key = self.key
        current = self.read()
        columns = current.columns
        payload = [c for c in columns if c not in key]
        # Rank: loaded rows beat stored ones, then ``order_by``; rows that still
        # tie are told apart by their stored values (greatest wins, NULL lowest),
        # so the winner never depends on task order.
        filled = [F.col(c) if c in rows.columns else F.lit(None).cast(current.schema[c].dataType).alias(c) for c in columns]
        incoming = rows.select(*filled, *[F.col(c).alias(f"_o_{c}") for c in order_by]).select(
            *columns,
            F.struct(
                F.lit(1).alias("gen"),
                *[F.col(f"_o_{c}").alias(c) for c in order_by],
                *[F.col(c).alias(f"_v_{c}") for c in payload],
            ).alias("_rank"),
        )
        stored = current.select(
            *columns,
            F.struct(
                F.lit(0).alias("gen"),
                *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order_by],
                *[F.col(c).alias(f"_v_{c}") for c in payload],
            ).alias("_rank"),
        )
        merged = stored.unionByName(incoming)
        winners = merged.groupBy(*key).agg(
            F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("_rank")).alias("_row")
        )
        self._replace(winners.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload]))

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._replace(self.read().limit(0))

    def add_columns(self, columns: str) -> None:
        """Add nullable columns (DDL list); existing rows read NULL in them."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")
        self.spark.catalog.refreshTable(self.name)

    def update_columns(self, patch: DataFrame, columns: Sequence[str]) -> None:
        """Set only ``columns`` by key from ``patch`` (one row per key).

        Other columns keep their values.  A key not in the table becomes a new row
        holding only the key and the patched columns.  An explicit NULL in the
        patch is written as NULL.
        """
        key = self.key
        current = self.read()
        patched = patch.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
        joined = current.join(patched, on=key, how="full_outer")
        out = []
        for c in current.columns:
            if c in key:
                out.append(F.col(c))
            elif c in columns:
                out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        self._replace(joined.select(*out))


def lookup_by_key(table: DataFrame, **key) -> DataFrame:
    """Rows whose key columns equal the given values (pushed down as equality filters)."""
    cond = None
    for c, v in key.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return table.filter(cond) if cond is not None else table


def slice_predicate(tag: str | None = None, year: int | None = None, before: int | None = None) -> Column:
    """Rows of one tag (if given) in one year, or before a year (if given)."""
    cond = F.lit(True)
    if tag is not None:
        cond = cond & (F.col("tag") == F.lit(tag))
    if year is not None:
        cond = cond & (F.col("added_year") == F.lit(year))
    if before is not None:
        cond = cond & (F.col("added_year") < F.lit(before))
    return cond
