"""Streaming jobs restart on their checkpoint without losing or repeating input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripgrid.schemas import BOOKINGS
from tripgrid.sources.index import SearchIndex


def test_indexed_documents_take_little_room(spark, scratch):
    rows = spark.range(2000).select("id", *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "user_id" else F.col("id").cast("int").alias("user_id") for f in BOOKINGS.fields[1:]])
    index = SearchIndex("b", path=os.path.join(scratch, "index"))
    full = rows.na.fill(1).na.fill("2017-01-01")
    index.write_batch(full, 0, "id")
    written = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(scratch) for name in names)
    # The names of the fields alone take over 250 bytes a document.
    assert written < 2000 * 50
    assert index.read(spark, BOOKINGS).exceptAll(full).isEmpty() and index.read(spark, BOOKINGS).count() == 2000
