"""Column expressions: date parsing, nights, stay types, dominance, grid cells, geohash."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripgrid.functions.dates import month_of, nights_between, parse_day
from tripgrid.functions.geo import GEOHASH_ALPHABET, grid_cell, whole_degrees, with_geohash
from tripgrid.functions.stays import dominant_stay_type, stay_type
from tripgrid.schemas import STAY_TYPES


def bisect_geohash(lat: float, lng: float, precision: int) -> str:
    """Plain bisection encoder used as the brute-force check."""
    lat, lng = max(-90.0, min(90.0, lat)), max(-180.0, min(180.0, lng))
    lat_r, lng_r, bits, even = [-90.0, 90.0], [-180.0, 180.0], [], True
    while len(bits) < 5 * precision:
        rng, v = (lng_r, lng) if even else (lat_r, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


def test_parse_day_accepts_only_real_calendar_days(spark):
    rows = [
        ("2017-02-28", dt.date(2017, 2, 28)),
        ("  2017-03-01\t", dt.date(2017, 3, 1)),
        ("2017-02-31", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("2017-2-3", None),
        ("2016-02-29", dt.date(2016, 2, 29)),
        ("2017-02-28 10:00", None),
        ("2017-02- 3", None),
        ("+017-02-03", None),
        ("2017/02/03", None),
        ("\u000b2017-02-03\n", dt.date(2017, 2, 3)),
    ]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select(parse_day("s").alias("d"), "want").collect()
    assert [r.d for r in got] == [r.want for r in got]


def test_nights_between_is_null_when_either_side_is_unreadable(spark):
    rows = [("2017-01-01", "2017-01-05", 4), ("2017-01-05", "2017-01-01", -4), ("2017-01-01", "", None),
            (None, "2017-01-01", None), ("2017-01-01", "2017-01-01", 0), (" 2016-12-31 ", "2017-01-01", 1)]
    df = spark.createDataFrame(rows, "ci string, co string, want int")
    got = df.select(nights_between("ci", "co").alias("n"), "want").collect()
    assert [r.n for r in got] == [r.want for r in got]


def test_stay_type_boundaries(spark):
    expect = {None: "erroneous_stay_cnt", -3: "erroneous_stay_cnt", 0: "erroneous_stay_cnt", 1: "short_stay_cnt",
              2: "standard_stay_cnt", 7: "standard_stay_cnt", 8: "standard_extended_stay_cnt",
              14: "standard_extended_stay_cnt", 15: "long_stay_cnt", 28: "long_stay_cnt", 29: None, 30: None,
              31: "erroneous_stay_cnt", 400: "erroneous_stay_cnt"}
    df = spark.createDataFrame([(k,) for k in expect], "n int")
    got = {r.n: r.t for r in df.select("n", stay_type(F.col("n")).alias("t")).collect()}
    assert got == expect


@pytest.mark.parametrize(
    "counts, want",
    [
        ((0, 0, 0, 0, 0), "erroneous_stay"),
        ((1, 1, 1, 1, 1), "erroneous_stay"),
        ((0, 2, 0, 0, 2), "short_stay"),
        ((0, 0, 3, 3, 0), "standard_extended_stay"),
        ((0, 0, 4, 1, 4), "standard_stay"),
        ((0, 0, 0, 0, 1), "long_stay"),
        ((5, 0, 9, 2, 1), "standard_stay"),
    ],
)
def test_dominant_stay_type_tie_order(spark, counts, want):
    df = spark.createDataFrame([counts], ", ".join(f"{c} bigint" for c in STAY_TYPES))
    assert df.select(dominant_stay_type().alias("d")).first().d == want


def test_month_of_merges_years(spark):
    df = spark.createDataFrame([(dt.date(2016, 8, 1),), (dt.date(2017, 12, 31),), (None,)], "d date")
    assert [r.m for r in df.select(month_of(F.col("d")).alias("m")).collect()] == ["08", "12", None]


def test_grid_cell_equals_decimal_rounding_and_seldom_needs_it(spark):
    edges = [0.0, -0.0, -0.04, 0.15, 999999.95, 1e15 + 0.125, 1e300, 5e-324, float("nan"), float("inf"), float("-inf"), None]
    values = [k / 1000 for k in range(-3000, 3001)] + [180 - k / 7 for k in range(2000)] + edges
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (0, 1, 2):
        # As text, since 0.0 equals -0.0 as a number.
        cells = df.select(grid_cell("v", digits).cast("string").alias("cell"), F.round("v", digits).cast("string").alias("rounded"))
        assert cells.where("NOT cell <=> rounded").collect() == []
    plan = df.select(grid_cell("v").alias("cell"))._jdf.queryExecution().optimizedPlan().toString()
    assert "ELSE round(" in plan


def test_grid_cell_rounds_half_away_from_zero_and_whole_degrees_half_even(spark):
    df = spark.createDataFrame([(0.25, 2.5), (-0.25, -2.5), (0.35, 3.5), (-0.04, -0.4)], "a double, b double")
    got = df.select(grid_cell("a").alias("g"), whole_degrees("b").alias("w")).collect()
    assert [r.g for r in got] == [0.3, -0.3, 0.4, -0.0]
    assert [r.w for r in got] == [2.0, -2.0, 4.0, -0.0]


def test_geohash_known_vectors(spark):
    df = spark.createDataFrame([(100.0, 100.0), (0.0, 0.0), (57.64911, 10.40744), (None, 1.0)], "lat double, lng double")
    got = [r.geohash for r in with_geohash(df, "lat", "lng", 4).collect()]
    assert got == ["ypzp", "s000", "u4pr", None]


def test_geohash_matches_bisection_including_cell_edges(spark):
    rng = random.Random(7)
    points = [(rng.uniform(-95, 95), rng.uniform(-190, 190)) for _ in range(3000)]
    points += [(float(rng.randint(-90, 90)), float(rng.randint(-180, 180))) for _ in range(1000)]
    points += [(-90.0 + 180.0 * k / 1024, -180.0 + 360.0 * k / 1024) for k in range(0, 1025, 7)]
    df = spark.createDataFrame(points, "lat double, lng double")
    for precision in (1, 4, 6):
        for r in with_geohash(df, "lat", "lng", precision).collect():
            assert r.geohash == bisect_geohash(r.lat, r.lng, precision), (r.lat, r.lng, precision)


@settings(max_examples=25, deadline=None)
@given(st.floats(-90, 90), st.floats(-180, 180))
def test_shorter_geohash_is_prefix_of_longer(spark, lat, lng):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    row = with_geohash(with_geohash(df, "lat", "lng", 4, "g4"), "lat", "lng", 7, "g7").first()
    assert row.g7.startswith(row.g4)
