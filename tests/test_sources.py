"""Readers and writers: topic decoding, CSV and TSV round trips, publishing, Avro tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from tripgrid.plans import exports, topics
from tripgrid.schemas import BOOKINGS, HOTELS
from tripgrid.sources import files

# Made-up hotel messages for the test, including malformed ones.
HOTEL_MESSAGES = [
    "Id,Name,Country,City,Address,Latitude,Longitude",
    '1,"Inn, ""Old"" Town",US,Springs,"12 Mill Rd, Unit 4, 0100042",40.5,-3.25',
    "2,  Blank Edges ,FR,Paris,3 Rue X,NA,2.5",
    "3,Short,DE,Berlin,1 Weg",
    "4,Too,Many,Fields,here,1.0,2.0,extra,more",
    "5,Unquoted,ES,Madrid,1 Calle, Piso 2,40.1,-3.7",
    ",No Id,IT,Rome,1 Via,41.9,12.5",
    "x7,Bad Id,PT,Lisbon,,38.7,",
    "6,,GB,,,,",
]


def brute_force_hotel(line: str):
    fields = next(csv.reader(io.StringIO(line)))
    if fields and fields[0] == "Id":
        return None
    fields = (fields + [None] * 7)[:7]
    fields = [f if f not in ("", None) else None for f in fields]

    def num(v, kind):
        try:
            return kind(v) if v is not None else None
        except ValueError:
            return None

    return (num(fields[0], int), *fields[1:5], num(fields[5], float), num(fields[6], float))


def topic_frame(spark, topic, values):
    rows = [(None, v.encode("utf-8"), topic, 0, i, dt.datetime(2017, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")


def test_csv_round_trip_keeps_null_empty_and_blanks(spark, scratch):
    rows = [(1, None, " padded ", "a,b", 'q"uote', "\tTab", "x", 1.5), (2, "", "", "", "", "", "y", None)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string, e string, f string, g double")
    path = os.path.join(scratch, "csv")
    files.export_csv(df, path)
    assert len([p for p in os.listdir(path) if p.endswith(".csv")]) == 1
    back = files.read_csv(spark, path, df.schema, header=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("text", ["plain", "two\nlines"])
def test_one_csv_file_is_written_and_read_by_many_tasks(spark, scratch, text):
    df = spark.range(0, 3000, 1, 6).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'a,\"b\"' WHEN id % 3 = 1 THEN '' END AS a", "IF(id = 7, :text, ' x ') AS `b,c`".replace(":text", repr(text)))
    path = os.path.join(scratch, "one")
    line_breaks = files.export_one_csv(df, path)
    assert line_breaks == ("\n" in text) and len(os.listdir(path)) == 1
    with open(os.path.join(path, os.listdir(path)[0])) as whole:
        assert whole.readline() == 'id,a,"b,c"\n'
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = files.read_csv(spark, path, df.schema, header=True, multiline=line_breaks)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
        assert line_breaks or back.rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scan_csv_missing_file_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.scan_csv(spark, os.path.join(scratch, "absent.csv"), schema=HOTELS)


def test_avro_round_trip_and_table(spark, scratch):
    rows = [(1, "2017-01-01 00:00:00", None) + (None,) * 17]
    df = spark.createDataFrame(rows, BOOKINGS)
    path = os.path.join(scratch, "avro")
    files.write_avro(df, path)
    assert files.scan_avro(spark, path).collect() == df.collect()


def test_publish_hotels_lines_read_back_as_csv(spark, data_dir):
    lake = os.path.join(data_dir, "sf0.001")
    messages = topics.publish_hotels_to_topic(spark, lake).collect()
    hotels = spark.read.parquet(os.path.join(lake, "hotels.parquet")).collect()
    values = [m.value for m in messages]
    assert values.count("Id,Name,Country,City,Address,Latitude,Longitude") == 1
    assert len(values) == len(hotels) + 1
    decoded = sorted((brute_force_hotel(v) for v in values if not v.startswith("Id,")), key=repr)
    want = sorted((tuple(None if x == "" else x for x in h) for h in hotels), key=repr)
    assert decoded == want


def test_weather_topic_lines_split_back_to_rows(spark, data_dir):
    lake = os.path.join(data_dir, "sf0.001")
    messages = topics.export_weather_to_topic(spark, lake).collect()
    rows = spark.read.parquet(os.path.join(lake, "weather.parquet")).collect()

    def num(x):
        return None if x == "NULL" else float(x)

    def parse(v):
        f = v.split("\t")
        return (num(f[0]), num(f[1]), num(f[2]), num(f[3]), f[4], int(f[5]), int(f[6]), int(f[7]))

    assert all(m.topic == "weather" for m in messages)
    assert sorted((parse(m.value) for m in messages), key=repr) == sorted(map(tuple, rows), key=repr)


def test_register_weather_table_reads_only_month_partitions(spark, data_dir):
    lake = os.path.join(data_dir, "sf0.001")
    month = exports.weather_in_month(exports.register_weather_table(spark, lake), 2017, 8)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    assert month.filter("year != 2017 OR month != 8").count() == 0
