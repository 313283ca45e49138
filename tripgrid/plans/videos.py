"""Video catalogue jobs: keyed tables loaded from the upload feed, patched and queried.

The feed has one line per video and tag, delivered in numbered loads; a later load
(then a later line) replaces earlier values of the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.operators.reports import first_rows
from tripgrid.schemas import VIDEO_ENCODING
from tripgrid.session import scratch_path
from tripgrid.sources.lake import read_table
from tripgrid.tables.catalog import new_name
from tripgrid.tables.keyed import KeyedTable, create_namespace, lookup_by_key, slice_predicate

NAMESPACE = "catalogue"
FEED_ORDER = ["load_id", "line_no"]

VIDEOS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("added_date", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)
VIDEOS_BY_TITLE_YEAR = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("added_year", T.IntegerType()),
        T.StructField("added_date", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("video_id", T.StringType()),
    ]
)
VIDEOS_BY_TAG_YEAR = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("added_year", T.IntegerType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("added_date", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

# Hex digits of a time-based UUID's timestamp, most significant first:
# time_hi (after the version digit), time_mid, time_low.
UUID_TIME_ORDER = "concat(substr(video_id, 16, 3), substr(video_id, 10, 4), substr(video_id, 1, 8))"


def _root(spark: SparkSession, location: str | None, purpose: str) -> str:
    return location or scratch_path(spark, purpose)


def load_videos_table(spark: SparkSession, feed: DataFrame, location: str | None = None, name: str = "videos") -> KeyedTable:
    """Create a table in ``catalogue`` keyed by video id and bulk-load ``feed`` into it.

    Tables get names of their own, so jobs that run at once don't replace each other's.
    """
    create_namespace(spark, NAMESPACE)
    table = KeyedTable.create(spark, f"{NAMESPACE}.{new_name(name)}", VIDEOS, ["video_id"], _root(spark, location, name))
    table.upsert(feed, FEED_ORDER)
    return table


def load_videos(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The videos table after loading the whole feed; one row per video id."""
    return load_videos_table(spark, read_table(spark, root, "video_uploads"), location).read()


def load_videos_by_title_year(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Videos keyed by (title, added_year), newest feed line winning."""
    create_namespace(spark, NAMESPACE)
    table = KeyedTable.create(
        spark,
        f"{NAMESPACE}.{new_name('videos_by_title_year')}",
        VIDEOS_BY_TITLE_YEAR,
        ["title", "added_year"],
        _root(spark, location, "videos_by_title_year"),
    )
    table.upsert(read_table(spark, root, "video_uploads"), FEED_ORDER)
    return table.read()


def load_videos_by_tag_year_table(spark: SparkSession, feed: DataFrame, location: str | None = None) -> KeyedTable:
    """Videos keyed by (tag, added_year, video_id), each tag stored newest year first."""
    create_namespace(spark, NAMESPACE)
    table = KeyedTable.create(
        spark,
        f"{NAMESPACE}.{new_name('videos_by_tag_year')}",
        VIDEOS_BY_TAG_YEAR,
        ["tag", "added_year", "video_id"],
        _root(spark, location, "videos_by_tag_year"),
        clustering=["added_year DESC", UUID_TIME_ORDER.replace(" ", "")],
        partition_key=["tag"],
    )
    table.upsert(feed, FEED_ORDER)
    return table


def load_videos_by_tag_year(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return load_videos_by_tag_year_table(spark, read_table(spark, root, "video_uploads"), location).read()


def video_tags(feed: DataFrame) -> DataFrame:
    """``(video_id, load_id, tags)``: distinct tags of a video's lines in one load, sorted, comma-joined."""
    return feed.groupBy("video_id", "load_id").agg(
        F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("tags")
    )


def reload_videos_with_tags(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Empty the videos table, add a ``tags`` column and reload the feed with each video's tags."""
    feed = read_table(spark, root, "video_uploads")
    table = load_videos_table(spark, feed, location)
    table.truncate()
    table.add_columns("tags STRING")
    # Tags of the load that holds each video's winning line.
    winning_load = feed.groupBy("video_id").agg(F.max("load_id").alias("load_id"))
    tagged = feed.join(winning_load, on=["video_id", "load_id"], how="left_semi").join(
        video_tags(feed), on=["video_id", "load_id"], how="inner"
    )
    table.upsert(tagged, FEED_ORDER)
    return table.read()


def latest_encodings(patches: DataFrame) -> DataFrame:
    """Per video id, the encoding of its last patch line; ``bit_rates`` sorted and distinct."""
    latest = patches.groupBy("video_id").agg(F.max_by("encoding", "line_no").alias("encoding"))
    enc = F.col("encoding")
    cleaned = F.when(
        enc.isNotNull(),
        F.struct(
            F.when(enc["bit_rates"].isNotNull(), F.array_sort(F.array_distinct(enc["bit_rates"]))).alias("bit_rates"),
            enc["encoding"].alias("encoding"),
            enc["height"].alias("height"),
            enc["width"].alias("width"),
        ),
    )
    return latest.select("video_id", cleaned.alias("encoding"))


def patch_video_encoding(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Add an ``encoding`` record to the videos table and set it by key from the patch lines."""
    table = load_videos_table(spark, read_table(spark, root, "video_uploads"), location)
    table.add_columns(f"encoding {VIDEO_ENCODING.simpleString()}")
    table.update_columns(latest_encodings(read_table(spark, root, "video_encodings")), ["encoding"])
    return table.read()


def _first_feed_line(feed: DataFrame, *tie_break: str):
    """The feed line with the smallest line number (a bounded top-1), ties by ``tie_break``."""
    return first_rows(feed, 1, [F.col("line_no").asc(), *[F.col(c).asc() for c in tie_break]]).first()


def lookup_video_by_id(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The video whose id is on the feed's first line, read by key."""
    feed = read_table(spark, root, "video_uploads")
    table = load_videos_table(spark, feed, location)
    first = _first_feed_line(feed, "video_id")
    return lookup_by_key(table.read(), video_id=first["video_id"])


def lookup_title_year(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The (title, added_year) row of the feed's first line, projected to the key."""
    feed = read_table(spark, root, "video_uploads")
    table = load_videos_by_title_year(spark, root, location)
    first = _first_feed_line(feed, "title", "added_year")
    return lookup_by_key(table, title=first["title"], added_year=first["added_year"]).select("title", "added_year")


# Fixed slices of the tag-year table: name, tag (None for any), year, before-year.
TAG_YEAR_SLICES = [
    ("all", None, None, None),
    ("teaser_2015", "teaser", 2015, None),
    ("howto_2014", "howto", 2014, None),
    ("review_2014", "review", 2014, None),
    ("howto_before_2015", "howto", None, 2015),
    ("before_2015", None, None, 2015),
]


def count_tag_year_slices(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Row counts of the tag-year table for the whole table and fixed slices, in one scan."""
    table = load_videos_by_tag_year(spark, root, location)
    wide = table.agg(
        *[F.count_if(slice_predicate(tag, year, before)).alias(name) for name, tag, year, before in TAG_YEAR_SLICES]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("slice"), F.col(name).alias("cnt")) for name, *_ in TAG_YEAR_SLICES])
    )
    return wide.select(stacked.alias("s")).select("s.slice", "s.cnt")


def first_videos(spark: SparkSession, root: str, location: str | None = None, n: int = 10) -> DataFrame:
    """Preview: the first ``n`` videos in key order."""
    table = load_videos(spark, root, location)
    return first_rows(table, n, [F.col("video_id").asc()])


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their own names.
# ---------------------------------------------------------------------------------

# Per key, the feed line with the highest load, then line number; lines that
# still tie are told apart by their stored values (greatest wins, NULL lowest).
LOAD_VIDEOS_SQL = """
SELECT video_id, added_date, description, title, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_id DESC, line_no DESC,
      added_date DESC NULLS LAST, description DESC NULLS LAST, title DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM video_uploads)
WHERE rn = 1
"""

LOAD_VIDEOS_BY_TITLE_YEAR_SQL = """
SELECT title, added_year, added_date, description, user_id, video_id FROM (
  SELECT *, row_number() OVER (PARTITION BY title, added_year ORDER BY load_id DESC, line_no DESC,
      added_date DESC NULLS LAST, description DESC NULLS LAST, user_id DESC NULLS LAST, video_id DESC NULLS LAST) AS rn
  FROM video_uploads)
WHERE rn = 1
"""

LOAD_VIDEOS_BY_TAG_YEAR_SQL = """
SELECT tag, added_year, video_id, added_date, description, title, user_id FROM (
  SELECT *, row_number() OVER (PARTITION BY tag, added_year, video_id ORDER BY load_id DESC, line_no DESC,
      added_date DESC NULLS LAST, description DESC NULLS LAST, title DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM video_uploads)
WHERE rn = 1
"""

RELOAD_VIDEOS_WITH_TAGS_SQL = """
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_id DESC, line_no DESC,
      added_date DESC NULLS LAST, description DESC NULLS LAST, title DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM video_uploads),
t AS (SELECT video_id, load_id, array_to_string(list_sort(list_distinct(list(tag))), ',') AS tags
      FROM video_uploads GROUP BY video_id, load_id)
SELECT w.video_id, w.added_date, w.description, w.title, w.user_id, t.tags
FROM w JOIN t ON t.video_id = w.video_id AND t.load_id = w.load_id
WHERE w.rn = 1
"""

PATCH_VIDEO_ENCODING_SQL = f"""
WITH v AS ({LOAD_VIDEOS_SQL}),
p AS (
  SELECT video_id,
         CASE WHEN encoding IS NOT NULL THEN {{
           'bit_rates': CASE WHEN encoding.bit_rates IS NOT NULL THEN list_sort(list_distinct(encoding.bit_rates)) END,
           'encoding': encoding.encoding, 'height': encoding.height, 'width': encoding.width}} END AS encoding
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY line_no DESC) AS rn FROM video_encodings)
  WHERE rn = 1)
SELECT coalesce(v.video_id, p.video_id) AS video_id, v.added_date, v.description, v.title, v.user_id, p.encoding
FROM v FULL OUTER JOIN p ON v.video_id = p.video_id
"""

LOOKUP_VIDEO_BY_ID_SQL = f"""
SELECT * FROM ({LOAD_VIDEOS_SQL})
WHERE video_id = (SELECT video_id FROM video_uploads ORDER BY line_no, video_id LIMIT 1)
"""

LOOKUP_TITLE_YEAR_SQL = f"""
SELECT title, added_year FROM ({LOAD_VIDEOS_BY_TITLE_YEAR_SQL})
WHERE (title, added_year) = (SELECT (title, added_year) FROM video_uploads ORDER BY line_no, title, added_year LIMIT 1)
"""

COUNT_TAG_YEAR_SLICES_SQL = f"""
WITH t AS ({LOAD_VIDEOS_BY_TAG_YEAR_SQL})
SELECT 'all' AS slice, count(*) AS cnt FROM t
UNION ALL SELECT 'teaser_2015', count(*) FROM t WHERE tag = 'teaser' AND added_year = 2015
UNION ALL SELECT 'howto_2014', count(*) FROM t WHERE tag = 'howto' AND added_year = 2014
UNION ALL SELECT 'review_2014', count(*) FROM t WHERE tag = 'review' AND added_year = 2014
UNION ALL SELECT 'howto_before_2015', count(*) FROM t WHERE tag = 'howto' AND added_year < 2015
UNION ALL SELECT 'before_2015', count(*) FROM t WHERE added_year < 2015
"""

FIRST_VIDEOS_SQL = f"SELECT * FROM ({LOAD_VIDEOS_SQL}) ORDER BY video_id LIMIT 10"
