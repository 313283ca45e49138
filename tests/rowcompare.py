"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def lake_connection(lake: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each ``<lake>/<name>.parquet`` as view ``name``."""
    import os

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in sorted(os.listdir(lake)):
        if fname.endswith(".parquet"):
            name = fname[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{lake}/{fname}')")
    return con


def normalize(value, float_form=None):
    """A hashable, engine-neutral form of one value; floats go through ``float_form``."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float_form(value) if float_form else value + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple((k, normalize(v, float_form)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v, float_form)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, float_form) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _significant(x: float) -> str:
    return f"{x:.10g}"


def _shape(row):
    """The row with every float replaced by a marker: the part compared exactly."""
    return tuple(_shape(v) if isinstance(v, tuple) else ("<float>" if isinstance(v, float) else v) for v in row)


def _floats(row) -> list[float]:
    out = []
    for v in row:
        if isinstance(v, tuple):
            out.extend(_floats(v))
        elif isinstance(v, float):
            out.append(v)
    return out


def _tolerant_equal(left_rows, right_rows) -> bool:
    """Same rows up to float noise: grouped by their exact part, floats matched in order."""
    groups: dict = {}
    for side, rows in ((0, left_rows), (1, right_rows)):
        for r in rows:
            groups.setdefault(repr(_shape(r)), ([], []))[side].append(_floats(r))
    for left, right in groups.values():
        if len(left) != len(right):
            return False
        for a, b in zip(sorted(left), sorted(right)):
            if not all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)):
                return False
    return True


def diff(spark_rows, duck_rows) -> str:
    """Empty when both sides hold the same multiset of rows, else a short report.

    Floats are compared to 10 significant digits; rows that differ only in float
    noise beyond that (summation order) are matched pairwise with a tolerance.
    """
    a = Counter(tuple(normalize(v, _significant) for v in r) for r in spark_rows)
    b = Counter(tuple(normalize(v, _significant) for v in r) for r in duck_rows)
    if a == b:
        return ""
    left = [tuple(normalize(v) for v in r) for r in spark_rows]
    right = [tuple(normalize(v) for v in r) for r in duck_rows]
    if _tolerant_equal(left, right):
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"spark rows={sum(a.values())} sql rows={sum(b.values())}; "
        f"only in spark: {list(only_a.items())[:3]}; only in sql: {list(only_b.items())[:3]}"
    )
