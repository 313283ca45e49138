"""Nearest-point weather, column types, guests, sessions and table refreshes on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random

import pytest

from tests.test_operators import booking
from tripgrid.operators import column_types, guests, nearest_weather
from tripgrid.operators.bookings import booking_faults
from tripgrid.operators.geo import match_misspelt
from tripgrid.plans import exports
from tripgrid.plans import bookings as booking_jobs
from tripgrid.schemas import BOOKINGS, HOTELS, WEATHER
from tripgrid.sources.files import scan_csv


def _km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = (map(math.radians, p) for p in (a, b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(chord)))


def test_nearest_points_all_over_the_globe_equal_brute_force(spark):
    # Made-up places, among them the poles, both sides of the date line and equal distances.
    rng = random.Random(3)
    anywhere = lambda n: [(round(math.degrees(math.asin(rng.uniform(-1, 1))), 3), round(rng.uniform(-180, 180), 3)) for _ in range(n)]
    points = anywhere(300) + [(90.0, 0.0), (-90.0, 10.0), (10.0, 179.9), (10.0, -179.9), (45.0, 8.0), (45.0, 12.0)]
    hotels = anywhere(60) + [(89.9, 100.0), (10.0, 180.0), (10.0, -180.0), (45.0, 10.0), (0.0, 0.0)]
    day = "2017-03-01"
    readings = [(lng, lat, None, float(i), day, 2017, 3, 1) for i, (lat, lng) in enumerate(points)]
    readings += [(0.0, 95.0, None, 1.0, day, 2017, 3, 1), (0.0, 0.0, None, None, day, 2017, 3, 1)]
    rows = [(i, None, None, None, None, lat, lng) for i, (lat, lng) in enumerate(hotels)] + [(900, None, None, None, None, None, 1.0)]
    got = nearest_weather.complete_hotel_day_weather(
        spark.createDataFrame(rows, HOTELS), spark.createDataFrame(readings, WEATHER), day, "2017-03-02"
    ).collect()
    assert len(got) == 2 * len(hotels)
    for row in got:
        if row.weatherdate.day == 2:
            assert (row.avgc, row.distance_km) == (None, None)
        elif row.distance_km is not None:
            km, lat, lng = min((round(_km(hotels[row.id], p), 6), *p) for p in points)
            assert row.avgc == points.index((lat, lng)) and row.distance_km == pytest.approx(km, abs=1e-5)


def test_one_odd_value_decides_a_column_type(spark):
    columns = {
        "int": ["1", "-2147483648", "", None], "bigint": ["1", "2147483648", None, "+5"], "double": ["1", "2.5E-3", "NaN", "-Infinity"],
        "date": ["2016-02-29", None, "", "2017-01-01"], "timestamp": ["2016-02-29", "2016-02-29 23:59:59", "", None],
        "string": ["1", "2", "n/a", "3"], "padded": ["1", " 2", None, None], "no_day": ["2017-02-31", None, None, None],
        "no_hour": ["2017-02-01 24:00:00", None, None, None], "huge": ["9223372036854775808", "1", None, None], "empty": ["", None, "", None],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{name}` string" for name in columns))
    got = {row.column_name: (row.type, row.filled) for row in column_types.column_types(table).collect()}
    kinds = {name: name for name in columns} | dict.fromkeys(("padded", "no_day", "no_hour", "empty"), "string") | {"huge": "double"}
    assert got == {name: (kinds[name], sum(bool(v) for v in values)) for name, values in columns.items()}
    assert {row.type for row in column_types.column_types(table.limit(0)).collect()} == {"string"}


def test_the_values_of_a_column_have_the_narrowest_type_that_holds_them_all(spark):
    columns = {
        "int_and_date": ("string", ["1", "2017-01-01"]), "double_and_timestamp": ("string", ["1.5", "2017-01-01 10:00:00"]),
        "numbers": ("double", ["1", "3000000000", "1e3"]), "int_and_bigint": ("bigint", ["-3000000000", "7", None]),
        "days": ("timestamp", ["2017-01-01 10:00:00", "2017-01-02", ""]), "blank": ("string", [" ", None]), "none": ("string", [None, ""]),
    }
    rows = [tuple(values[i] if i < len(values) else None for _, values in columns.values()) for i in range(3)]
    found = column_types.column_types(spark.createDataFrame(rows + rows, ", ".join(f"{name} string" for name in columns)))
    assert {row.column_name: row.type for row in found.collect()} == {name: kind for name, (kind, _) in columns.items()}
    assert {row.column_name: row.filled for row in found.collect()} == {name: 2 * sum(map(bool, values)) for name, (_, values) in columns.items()}


def test_each_value_is_read_as_a_whole_number_once(spark):
    found = column_types.column_types(spark.createDataFrame([("1", "a")], "a string, b string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Once for the table and once for the names that are added to it.
    assert plan.count(column_types.WHOLE_NUMBER) == plan.count(" as bigint)") == 2 and " as int)" not in plan


def test_a_missing_extract_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        scan_csv(spark, os.path.join(scratch, "none"), infer=False)


def test_guests_who_leave_and_arrive_on_one_day_do_not_meet(spark):
    stay = lambda id_, ci, co, adults, children=None: booking(id_, ci, co)[:14] + (adults, children) + booking(id_, ci, co)[16:]
    rows = [stay(1, "2017-01-01", "2017-01-03", 2), stay(1, "2017-01-01", "2017-01-03", 2), stay(2, " 2017-01-03", "2017-01-05", 1, 1),
            stay(2, "2017-01-04", "2017-01-05", 1), stay(3, "2017-01-01", "2017-03-05", 50), stay(4, "2017-01-09", "2017-01-09", 50)]
    got = guests.hotel_peak_guests(spark.createDataFrame(rows, BOOKINGS)).collect()
    assert [tuple(row) for row in got] == [(10, 3, dt.date(2017, 1, 4))]
    empty = guests.hotel_peak_guests(spark.createDataFrame([stay(5, "2017-01-02", "2017-01-04", None)], BOOKINGS)).collect()
    assert [tuple(row) for row in empty] == [(10, 0, dt.date(2017, 1, 2))]


def test_clean_bookings_stay_clean(spark, data_dir):
    lake = os.path.join(data_dir, "sf0.001")
    table = "checked_again"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    checked = booking_jobs.validate_bookings(spark, lake, table=table)
    clean = spark.table(table)
    assert clean.count() == checked.where("size(faults) = 0").count() == clean.select("id").distinct().count() > 0
    again = booking_faults(clean, spark.read.parquet(f"{lake}/hotels.parquet"))
    assert again.count() == clean.count() and again.where("size(faults) > 0").isEmpty()
    spark.sql(f"DROP TABLE {table}")


def test_checked_bookings_are_not_shuffled_again_for_their_conflicts(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    checked = booking_faults(read("bookings"), read("hotels"))
    assert checked.where("array_contains(faults, 'conflict')").count() > 0
    assert "Exchange hashpartitioning(id" not in checked._jdf.queryExecution().executedPlan().toString()


def test_checked_bookings_have_their_dates_parsed_once(spark):
    stays = {
        1: ("2017-01-01", "2017-01-31", []), 2: ("2017-01-01", "2017-02-01", ["bad_stay"]), 3: ("2017-01-01", "2017-01-01", ["bad_stay"]),
        4: (" 2017-01-01\t", "2017-01-02", []), 5: ("2017-02-31", "2017-03-02", ["undated"]), 6: (None, "2017-03-02", ["undated"]), 7: ("", "n/a", ["undated"]),
    }
    rows = [booking(id_, ci, co) for id_, (ci, co, _) in stays.items()]
    # An exact copy is no conflict, another version of the same id is one; hotels may be missing.
    rows += [rows[0], booking(8, "2017-01-01", "2017-01-02"), booking(8, "2017-01-01", "2017-01-03"), booking(9, "2017-01-02", "2017-01-01")[:19] + (None,)]
    checked = booking_faults(spark.createDataFrame(rows, BOOKINGS), spark.createDataFrame([(10,) + (None,) * 6], HOTELS))
    want = [(id_, faults) for id_, (_, _, faults) in stays.items()] + [(8, ["conflict"])] * 2 + [(9, ["bad_stay", "no_hotel"])]
    assert sorted((row.id, row.faults) for row in checked.collect()) == want
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("datediff(") == 1


def test_days_that_a_feed_lacks_keep_their_files(spark, data_dir, scratch):
    lake, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "table")
    first = exports.register_weather_table(spark, lake, out)
    files = lambda: set(glob.glob(f"{out}/year=*/month=*/day=*/*.parquet"))
    before, rows = files(), first.count()
    messages = spark.read.parquet(f"{lake}/weather_csv_messages.parquet")
    exports.load_weather_days(messages, out)
    loaded = files()
    days = lambda paths: {os.path.dirname(path) for path in paths}
    assert 0 < len(days(before - loaded)) < 40 and days(before - loaded) <= days(loaded - before)
    content = lambda: sorted(map(str, spark.read.parquet(out).collect()))
    once = content()
    exports.load_weather_days(messages, out)
    assert content() == once and rows > 0


def test_user_sketches_are_near_exact_counts(spark, data_dir):
    bookings = spark.read.parquet(os.path.join(data_dir, "sf0.01", "bookings.parquet"))
    got = {tuple(row)[:3]: row.users for row in guests.distinct_users(bookings).collect()}
    users: dict = {}
    for row in bookings.select("site_name", "date_time", "user_id").collect():
        if row.user_id is not None and row.date_time:
            year, month = map(int, row.date_time.strip()[:7].split("-"))
            for part in (month, None):
                users.setdefault((row.site_name, year, part), set()).add(row.user_id)
    assert got.keys() == users.keys()
    for key, found in users.items():
        assert abs(got[key] - len(found)) <= max(1, 0.06 * len(found)), key


def test_misspelt_addresses_find_the_nearest_one_that_is_known(spark):
    # Made-up addresses.
    streets = [f"{i} {street}, {code}" for i, (street, code) in enumerate([("Mill Rd", "0100042"), ("Mill Rd", "0100043"), ("Hill Way", "0200001")] * 20)]
    gazetteer = spark.createDataFrame([(f"{street},Ham,GB", 1, float(i), 0.0) for i, street in enumerate(streets)], "full_address string, candidate_rank int, lat double, lng double")
    asked = {1: streets[7], 2: streets[8].replace("Way", "Wya"), 3: streets[0].replace("Mill", "Mlil").replace("Rd", "R d"), 4: "9 Hill Way", 5: None, 6: streets[3][1:]}
    hotels = spark.createDataFrame([(i, "H", "GB", "Ham", address, None, None) for i, address in asked.items()], HOTELS)
    known = [f"{street},Ham,GB" for street in streets]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    got = {row.id: (row.full_address, row.edits) for row in match_misspelt(hotels, gazetteer).collect()}
    assert got.keys() == {2, 3, 4, 5, 6}
    for i in got:
        far, best = min((edits(f"{asked[i].strip()},Ham,GB", address), address) for address in known) if asked[i] else (9, None)
        assert got[i] == ((best, far) if far <= 2 else (None, None)), asked[i]
