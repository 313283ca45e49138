"""Keyed tables: upserts, idempotence, truncation, added columns and column patches."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import types as T

from tripgrid.plans import topics, videos
from tripgrid.tables.keyed import KeyedTable, create_namespace

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()), T.StructField("w", T.IntegerType())])


def fresh(spark, scratch, name="t"):
    create_namespace(spark, "testing")
    return KeyedTable.create(spark, f"testing.{name}_{uuid.uuid4().hex[:6]}", SCHEMA, ["k"], os.path.join(scratch, name))


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_upsert_newest_wins_and_is_idempotent(spark, scratch):
    table = fresh(spark, scratch)
    feed = spark.createDataFrame(
        [("a", "old", 1, 1, 1), ("a", "new", 2, 1, 2), ("b", None, 3, 2, 1), ("b", "x", 4, 1, 9), ("c", "c", 5, 1, 1)],
        "k string, v string, w int, load_id int, line_no int",
    )
    table.upsert(feed, ["load_id", "line_no"])
    first = rows_of(table)
    assert first == [("a", "new", 2), ("b", None, 3), ("c", "c", 5)]
    table.upsert(feed, ["load_id", "line_no"])
    assert rows_of(table) == first


def test_later_load_replaces_stored_rows_and_truncate_keeps_schema(spark, scratch):
    table = fresh(spark, scratch)
    table.upsert(spark.createDataFrame([("a", "1", 1, 1)], "k string, v string, w int, o int"), ["o"])
    table.upsert(spark.createDataFrame([("a", None, 2, 0), ("b", "2", 2, 0)], "k string, v string, w int, o int"), ["o"])
    assert rows_of(table) == [("a", None, 2), ("b", "2", 2)]
    table.truncate()
    assert table.read().count() == 0 and table.read().columns == ["k", "v", "w"]


def test_add_column_then_patch_only_that_column(spark, scratch):
    table = fresh(spark, scratch)
    table.upsert(spark.createDataFrame([("a", "1", 1, 1), ("b", "2", 2, 1)], "k string, v string, w int, o int"), ["o"])
    table.add_columns("tags STRING")
    assert rows_of(table) == [("a", "1", 1, None), ("b", "2", 2, None)]
    patch = spark.createDataFrame([("a", "x"), ("z", "new")], "k string, tags string")
    table.update_columns(patch, ["tags"])
    assert rows_of(table) == [("a", "1", 1, "x"), ("b", "2", 2, None), ("z", None, None, "new")]
    table.update_columns(spark.createDataFrame([("a", None)], "k string, tags string"), ["tags"])
    assert rows_of(table)[0] == ("a", "1", 1, None)


def test_tag_year_table_is_stored_per_tag_newest_year_first(spark, data_dir, scratch):
    lake = os.path.join(data_dir, "sf0.01")
    feed = spark.read.parquet(os.path.join(lake, "video_uploads.parquet"))
    table = videos.load_videos_by_tag_year_table(spark, feed, os.path.join(scratch, "tag_year"))
    # Files are written in key order: reading them in file order gives sorted rows.
    stored = spark.read.parquet(table.read().inputFiles()[0].rsplit("/", 1)[0])
    with_file = stored.selectExpr("tag", "added_year", videos.UUID_TIME_ORDER + " AS t", "input_file_name() AS f").collect()
    by_file = {}
    for r in with_file:
        by_file.setdefault(r.f, []).append((r.tag, -r.added_year, r.t))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_patch_video_encoding_sorts_rates_and_keeps_other_columns(spark, scratch):
    # Made-up feed and patch lines for the test.
    when = dt.datetime(2015, 1, 1)
    feed = spark.createDataFrame(
        [("v1", 1, 1, "tag", 2015, when, "T1", "D1", "u1"), ("v2", 1, 2, "tag", 2015, when, "T2", None, "u2")],
        "video_id string, load_id int, line_no bigint, tag string, added_year int, added_date timestamp, title string, "
        "description string, user_id string",
    )
    patches = spark.createDataFrame(
        [("v1", 1, (["3000 Kbps", "1500 Kbps", "3000 Kbps"], "MP4", 720, 1280)), ("v1", 2, (["6000 Kbps"], "FLV", 1, 2)),
         ("v2", 3, None), ("v9", 4, (None, "mp4 ", 1, 1))],
        "video_id string, line_no bigint, encoding struct<bit_rates: array<string>, encoding: string, height: int, width: int>",
    )
    latest = {r.video_id: r.encoding for r in videos.latest_encodings(patches).collect()}
    assert latest["v1"].bit_rates == ["6000 Kbps"] and latest["v2"] is None and latest["v9"].bit_rates is None
    first = {r.video_id: r.encoding for r in videos.latest_encodings(patches.filter("line_no = 1")).collect()}
    assert first["v1"].bit_rates == ["1500 Kbps", "3000 Kbps"]
    table = videos.load_videos_table(spark, feed, os.path.join(scratch, "enc"), name=f"enc_{uuid.uuid4().hex[:6]}")
    table.add_columns("encoding struct<bit_rates: array<string>, encoding: string, height: int, width: int>")
    table.update_columns(videos.latest_encodings(patches), ["encoding"])
    got = {r.video_id: r for r in table.read().collect()}
    assert got["v1"].title == "T1" and got["v1"].encoding.encoding == "FLV"
    assert got["v9"].title is None and got["v9"].encoding.encoding == "mp4 "


def test_upsert_hotels_from_topic_is_idempotent(spark, data_dir):
    lake = os.path.join(data_dir, "odd")
    first = sorted(map(tuple, topics.upsert_hotels_from_topic(spark, lake).collect()), key=repr)
    again = sorted(map(tuple, topics.upsert_hotels_from_topic(spark, lake).collect()), key=repr)
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
