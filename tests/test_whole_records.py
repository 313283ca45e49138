"""Records stay whole and apart: line breaks in text, several lakes, repeated publishing, long logs."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripgrid.functions.dates import parse_day
from tripgrid.operators.log_events import log_events
from tripgrid.plans import exports, hotels, topics
from tripgrid.schemas import BOOKINGS, HOTELS, TOPIC
from tripgrid.session import checkpoint_root
from tripgrid.sources import files
from tripgrid.streaming import logs


@pytest.fixture()
def broken_lines(spark, scratch):
    """A made-up lake whose dates and addresses hold line breaks, as text may."""
    row = lambda i: tuple(
        {"id": i, "srch_ci": "2017-03-01\n", "srch_co": "\n2017-03-05", "hotel_id": i % 5}.get(f.name) for f in BOOKINGS
    )
    lake = os.path.join(scratch, "lake")
    spark.createDataFrame([row(i) for i in range(50)], BOOKINGS).write.parquet(f"{lake}/bookings.parquet")
    places = [(i, f"Inn {i}", "NL", "Town", f'{i} Mill "Rd",\nUnit 4', 1.5, 2.25) for i in range(5)]
    spark.createDataFrame(places, HOTELS).write.parquet(f"{lake}/hotels.parquet")
    return lake


def test_line_breaks_do_not_split_exported_bookings(spark, scratch, broken_lines):
    bookings = spark.read.parquet(f"{broken_lines}/bookings.parquet")
    avro = os.path.join(scratch, "avro")
    files.write_avro(bookings, avro)
    assert sorted(exports.export_bookings_csv(spark, avro).collect()) == sorted(bookings.collect())
    out = os.path.join(scratch, "valid")
    valid = exports.export_valid_bookings_by_year(spark, avro, out)
    assert valid.count() == 50 and {(row.nights, row.year) for row in valid.collect()} == {(4, 2017)}
    with pytest.raises(AnalysisException):
        exports.export_valid_bookings_by_year(spark, avro, out)


def test_two_lakes_keep_their_own_weather(spark, data_dir):
    small, odd = (os.path.join(data_dir, lake) for lake in ("sf0.001", "odd"))
    tables = [exports.register_weather_table(spark, lake) for lake in (small, odd)]
    for table, lake in zip(tables, (small, odd)):
        assert table.count() == spark.read.parquet(f"{lake}/weather.parquet").count()


def test_dates_must_end_in_a_digit(spark):
    texts = ["2017-02-03", "2017-02-3T", "2017-02-3 ", " 2017-02-03\n", "2017-02-31"]
    days = spark.createDataFrame([(text,) for text in texts], "d string")
    assert [row[0] for row in days.select(parse_day("d")).collect()] == [date(2017, 2, 3), None, None, date(2017, 2, 3), None]
    assert [row[0] for row in days.select(parse_day(F.col("d"), trim=False)).collect()] == [date(2017, 2, 3)] + [None] * 4


def test_csv_types_are_inferred_without_a_schema(spark, scratch):
    files.write_csv(spark.createDataFrame([(1, 2.5, "a"), (2, None, "b")], "i int, x double, t string"), f"{scratch}/c", header=True)
    assert [kind for _, kind in files.scan_csv(spark, f"{scratch}/c").dtypes] == ["int", "double", "string"]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(dict)

    class Session:
        sparkContext = Context

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session)


def test_log_events_take_the_lines_below_them(spark):
    # Made-up log lines.
    lines = ["lost line", "2017-10-01 00:00:01,250 ERROR [main] failed", "\tat a.b(C.java:1)", "", "2017-02-31 00:00:01,250 INFO [x] no day"]
    lines += ["2017-10-01 00:00:02,000  INFO  [t-1] "]
    table = spark.createDataFrame([("/f", i, line) for i, line in enumerate(lines, 49_997)] * 2, "file_path string, line_no long, line string")
    got = sorted(map(tuple, log_events(table).collect()))
    text = "failed\n\tat a.b(C.java:1)\n\n2017-02-31 00:00:01,250 INFO [x] no day"
    assert got == [
        ("/f", 49_998, datetime(2017, 10, 1, 0, 0, 1, 250_000), "ERROR", "main", text),
        ("/f", 50_002, datetime(2017, 10, 1, 0, 0, 2), "INFO", "t-1", ""),
    ]


def _messages(spark, path, topic, values):
    """A made-up message log; each value comes with its second."""
    rows = [(topic, 0, i, datetime(2020, 1, 1, 0, 0, second), None, value.encode()) for i, (second, value) in enumerate(values)]
    names = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
    df = spark.createDataFrame(rows, names)
    df.select(*(F.col(f.name).cast(f.dataType) for f in TOPIC)).write.mode("append").parquet(path)


def test_newest_hotel_message_replaces_the_stored_row(spark, broken_lines):
    log = f"{broken_lines}/topic_messages.parquet"
    _messages(spark, log, "hotels", [(9, "1,New,NL,Town,Road,1.0,2.0"), (3, "1,Old,NL,Town,Road,1.0,2.0"), (1, "8,Added,NL,Town,,NA,2.0")])
    merged = {row.id: row for row in topics.upsert_hotels_from_topic(spark, broken_lines).collect()}
    assert merged[1].name == "New" and merged[8].name == "Added" and merged[8].latitude is None and merged[2].name == "Inn 2"
    assert hotels.decode_hotel_topic(spark, broken_lines).count() == 3


def test_newest_weather_reading_wins_over_both_feeds(spark, scratch):
    _messages(spark, f"{scratch}/topic_messages.parquet", "weather", [(5, "1.0\t2.0\t50.0\t10.0\t2017-08-16"), (6, "1.0\t2.0\tNULL\tNULL\t2017-08-17")])
    _messages(spark, f"{scratch}/all.parquet", "csv", [(0, "lng,lat,avg_tmpr_f,avg_tmpr_c,wthr_date"), (5, '"1.0","2.0","60.0","",2017-08-16'), (5, "1.0,2.0,1,1,2017-08-17,x")])
    spark.read.parquet(f"{scratch}/all.parquet").drop("topic").write.parquet(f"{scratch}/weather_csv_messages.parquet")
    got = sorted(map(tuple, topics.merge_weather_feeds(spark, scratch).collect()), key=str)
    assert got == [(1.0, 2.0, 60.0, None, date(2017, 8, 16)), (1.0, 2.0, None, None, date(2017, 8, 17))]
