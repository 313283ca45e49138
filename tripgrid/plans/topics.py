"""Jobs between tables and message topics: publishing, and merging a topic into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.schemas import HOTEL_COLUMNS, HOTEL_CSV_HEADER, HOTELS
from tripgrid.session import scratch_path
from tripgrid.sources import files
from tripgrid.sources.lake import read_table, table_path
from tripgrid.sources.topics import (
    TopicStore,
    decode_hotels,
    decode_weather,
    decode_weather_csv,
    hotel_csv_record,
    publish,
    read_topic,
)
from tripgrid.tables.catalog import new_name
from tripgrid.tables.keyed import KeyedTable, create_namespace

WEATHER_READING = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c")]
    + [T.StructField("wthr_date", T.DateType())]
)


def _published(spark: SparkSession, store: TopicStore, topic: str) -> DataFrame:
    return read_topic(spark, store, topic).select("topic", F.col("value").cast("string").alias("value"))


def publish_file_lines(spark: SparkSession, path: str, store: TopicStore, topic: str) -> None:
    """Publish every line of the text files at ``path`` as one keyless message."""
    publish(files.scan_text(spark, path), F.col("value"), store, topic)


def publish_hotels_to_topic(
    spark: SparkSession, root: str, store: TopicStore | None = None, topic: str = "hotels", out: str | None = None
) -> DataFrame:
    """Write hotels as CSV files with a header and publish each record, and the header once.

    A record is one message even if its text holds line breaks.  Returns the topic's
    messages as ``(topic, value)`` text.
    """
    out = out or scratch_path(spark, "hotels-csv")
    store = store or TopicStore(path=scratch_path(spark, "hotels-topic"))
    hotels = read_table(spark, root, "hotels").select(*HOTEL_COLUMNS)
    files.write_csv(hotels.toDF(*HOTEL_CSV_HEADER), out, header=True)
    header = spark.range(1).select(F.lit(",".join(HOTEL_CSV_HEADER)).alias("record"))
    records = files.read_csv(spark, out, HOTELS, header=True, multiline=True).select(hotel_csv_record().alias("record"))
    publish(header.union(records), F.col("record"), store, topic)
    return _published(spark, store, topic)


def export_weather_to_topic(
    spark: SparkSession, root: str, store: TopicStore | None = None, topic: str = "weather", out: str | None = None
) -> DataFrame:
    """Dump weather as tab-separated lines (NULL as ``NULL``) and publish each line."""
    out = out or scratch_path(spark, "weather-tsv")
    store = store or TopicStore(path=scratch_path(spark, "weather-topic"))
    files.export_tsv(read_table(spark, root, "weather"), out)
    publish_file_lines(spark, out, store, topic)
    return _published(spark, store, topic)


def merge_weather_feeds(
    spark: SparkSession, root: str, store: TopicStore | None = None, location: str | None = None
) -> DataFrame:
    """Both weather feeds in one table keyed by point and day, the newest reading winning.

    Newest is the latest timestamp, then the comma-separated feed, then the higher
    partition and offset.  Messages without a point or day, headers among them, are
    left out.  Loading the same messages again changes nothing.
    """
    store = store or TopicStore(path=table_path(root, "topic_messages"))
    carry = ("timestamp", "partition", "offset")
    feeds = [
        decode_weather(read_topic(spark, store, "weather"), carry=carry),
        decode_weather_csv(read_table(spark, root, "weather_csv_messages"), carry=carry),
    ]
    readings = feeds[0].withColumn("feed", F.lit(0)).union(feeds[1].withColumn("feed", F.lit(1)))
    create_namespace(spark, "weather")
    table = KeyedTable.create(
        spark, f"weather.{new_name('readings')}", WEATHER_READING, ["lng", "lat", "wthr_date"],
        location or scratch_path(spark, "weather-readings"),
    )
    table.upsert(readings.dropna(subset=table.key), ["timestamp", "feed", "partition", "offset"])
    return table.read()


def upsert_hotels_from_topic(
    spark: SparkSession, root: str, store: TopicStore | None = None, location: str | None = None
) -> DataFrame:
    """Merge the decoded hotels topic into the hotels table by id.

    Per id the newest message (latest timestamp, then higher partition, then
    higher offset) replaces the stored row entirely; unknown ids are inserted;
    hotels without messages keep their row.  The merged table replaces the old one.
    """
    store = store or TopicStore(path=table_path(root, "topic_messages"))
    create_namespace(spark, "lodging")
    table = KeyedTable.create(
        spark, f"lodging.{new_name('hotels')}", HOTELS, ["id"], location or scratch_path(spark, "hotels-table")
    )
    table.upsert(read_table(spark, root, "hotels"), [])
    messages = read_topic(spark, store, "hotels")
    decoded = decode_hotels(messages, carry=("timestamp", "partition", "offset"))
    table.upsert(decoded.filter(F.col("id").isNotNull()), ["timestamp", "partition", "offset"])
    return table.read()
