"""Operators on small hand-built tables, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import os

from tripgrid.operators import bookings as bops
from tripgrid.operators import reports
from tripgrid.operators.joins import hotel_cells, join_hotels, join_weather_grid, near_cells, weather_cells
from tripgrid.schemas import BOOKINGS, HOTELS, WEATHER


def booking(id_, ci, co, site=1, hotel=10):
    row = {f.name: None for f in BOOKINGS.fields}
    row.update(id=id_, srch_ci=ci, srch_co=co, site_name=site, hotel_id=hotel)
    return tuple(row[f.name] for f in BOOKINGS.fields)


def test_stay_profile_counts_each_repeat_and_keeps_null_site(spark):
    rows = [
        booking(1, "2017-01-01", "2017-01-03", site=1),
        booking(1, "2017-01-01", "2017-01-03", site=1),  # exact repeat counts again
        booking(2, "2017-05-01", "2017-05-31", site=1),  # 30 nights: no type
        booking(3, "2017-02-31", "2017-03-05", site=None),  # impossible day: erroneous, 2017 filter drops it
        booking(4, " 2017-06-01 ", "2017-06-02", site=None),
        booking(5, "2016-06-01", "2016-06-02", site=2),  # other year
        booking(6, "2017-07-01", "2017-07-01", site=3),  # zero nights
        booking(7, "2017-07-01", "2017-07-30", site=4),  # 29 nights only
    ]
    df = spark.createDataFrame(rows, BOOKINGS)
    got = {r.site_name: r.asDict() for r in reports.stay_profile(bops.bookings_in_year(df, 2017)).collect()}
    assert set(got) == {1, None, 3, 4}
    assert got[1]["standard_stay_cnt"] == 2 and got[1]["most_popular_stay_type"] == "standard_stay"
    assert got[None]["short_stay_cnt"] == 1 and got[None]["most_popular_stay_type"] == "short_stay"
    assert got[3]["erroneous_stay_cnt"] == 1
    assert sum(got[4][c] for c in ("erroneous_stay_cnt", "short_stay_cnt", "standard_stay_cnt",
                                   "standard_extended_stay_cnt", "long_stay_cnt")) == 0
    assert got[4]["most_popular_stay_type"] == "erroneous_stay"


def test_invalid_stays_exclude_unknown_and_long_unless_asked(spark):
    rows = [booking(1, "2017-01-01", "2017-01-02"), booking(2, "2017-01-01", "2016-12-30"),
            booking(3, "2017-01-01", None), booking(4, "2017-01-01", "2017-03-01"), booking(5, "2017-01-01", "2017-01-10")]
    hotels = spark.createDataFrame([(10, "H", "US", "X", "a", 1.0, 2.0)], HOTELS)
    joined = join_hotels(spark.createDataFrame(rows, BOOKINGS), hotels)
    short = sorted(r.nights for r in bops.invalid_stay_hotels(joined).collect())
    both = sorted(r.nights for r in bops.invalid_stay_hotels(joined, include_long=True).collect())
    assert short == [-2, 1]
    assert both == [-2, 1, 59]


def test_repeated_ids_count_rows_and_versions(spark):
    rows = [booking(1, "2017-01-01", "2017-01-02"), booking(1, "2017-01-01", "2017-01-02"),
            booking(1, "2017-01-01", "2017-01-05"), booking(2, None, None), booking(2, None, None), booking(3, "x", "y")]
    got = {r.id: (r.cnt, r.versions) for r in bops.repeated_booking_ids(spark.createDataFrame(rows, BOOKINGS)).collect()}
    assert got == {1: (3, 2), 2: (2, 1)}


def test_top_sites_breaks_ties_by_site_then_month(spark):
    rows = [booking(i, f"2017-0{m}-01", f"2017-0{m}-03", site=s) for i, (s, m) in enumerate(
        [(5, 1), (5, 1), (2, 3), (2, 3), (2, 1), (2, 1), (9, 2)])]
    got = [(r.rank, r.site_name, r.cnt) for r in reports.top_sites(spark.createDataFrame(rows, BOOKINGS), k=3).collect()]
    assert got == [(1, 2, 2), (2, 2, 2), (3, 5, 2)]


def test_readings_far_from_all_hotels_are_dropped_before_the_grid_join(spark):
    # Also odd places: missing, not a number, off the globe, and copies.
    places = [(10.0, 20.0), (10.04, 20.04), (10.05, 20.0), (-0.04, 0.04), (-0.96, -179.96), (90.0, 180.0), (float("nan"), 5.0), (400.0, -1e300), (None, 20.0), (10.0, None)]
    hotels = spark.createDataFrame([(i, "H", None, None, None, *place) for i, place in enumerate(places)], HOTELS)
    w = spark.createDataFrame([(lng, lat, None, None, str(i), 2017, 8, 1) for i, (lat, lng) in enumerate(places + places[:3] + [(-50.0, 20.0)])], WEATHER)
    pairs = join_weather_grid(hotels, w)
    want = [(0, i) for i in (0, 1, 10, 11)] + [(1, i) for i in (0, 1, 10, 11)] + [(2, 2), (2, 12), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7)]
    assert sorted((r.id, int(r.wthr_date)) for r in pairs.collect()) == want
    near = near_cells(weather_cells(w), hotel_cells(hotels))
    assert near.where("lat = -50").isEmpty()
    assert "LeftSemi" in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_join_hotels_on_either_key(spark):
    hotels = spark.createDataFrame([(7, "H7", "US", "X", "a", 1.0, 2.0), (10, "H10", "FR", "Y", "b", 3.0, 4.0)], HOTELS)
    rows = [booking(7, "2017-01-01", "2017-01-02", hotel=10), booking(8, "2017-01-01", "2017-01-02", hotel=7),
            booking(9, "2017-01-01", "2017-01-02", hotel=None)]
    df = spark.createDataFrame(rows, BOOKINGS)
    by_hotel = sorted((r.id, r.name) for r in join_hotels(df, hotels).collect())
    by_booking = sorted((r.id, r.name) for r in join_hotels(df, hotels, key="id").collect())
    assert by_hotel == [(7, "H10"), (8, "H7")]
    assert by_booking == [(7, "H7")]


def test_dimension_join_broadcasts_and_scans_prune_columns(spark, data_dir):
    import os

    from tripgrid.plans import bookings as jobs

    lake = os.path.join(data_dir, "sf0.001")
    joined = jobs.join_bookings_hotels(spark, lake)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in joined and "hashpartitioning(hotel_id" not in joined
    by_city = jobs.bookings_by_city(spark, lake)._jdf.queryExecution().executedPlan().toString()
    booking_scan = [line for line in by_city.split("\n") if "bookings.parquet" in line][0]
    assert "ReadSchema: struct<hotel_id:bigint>" in booking_scan
