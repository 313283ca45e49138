"""Intermediate tables of corpora, and rows picked from them by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.sources.lake import stored

__all__ = ["picked", "stored"]

# Up to so many keys go to every task, so that texts need no shuffle to be picked by them.
BROADCAST_KEYS = 2_000_000


def picked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Those of ``rows`` whose ``key`` is in ``keys``, a stored table that is cheap to count."""
    keys = keys.select(key)
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, key, "left_semi")
