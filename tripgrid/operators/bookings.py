"""Booking-quality operators: stay length, valid and invalid stays, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.dates import nights_between, parse_day
from tripgrid.functions.stays import stay_type
from tripgrid.schemas import BOOKING_COLUMNS
from tripgrid.sources.lake import stored


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL."""
    return df.dropna(how="any", subset=columns)


def with_nights(bookings: DataFrame, name: str = "nights") -> DataFrame:
    """Add the number of nights of each stay (may be negative, zero or NULL)."""
    return bookings.withColumn(name, nights_between("srch_ci", "srch_co"))


def stay_length(bookings: DataFrame) -> DataFrame:
    """``(srch_ci, srch_co, nights)`` for every booking row, dates as stored."""
    return bookings.select("srch_ci", "srch_co", nights_between("srch_ci", "srch_co").alias("nights"))


def valid_stays(bookings: DataFrame, lo: int = 2, hi: int = 30) -> DataFrame:
    """Stay length restricted to ``lo``-``hi`` nights, both ends inclusive."""
    return stay_length(bookings).filter(F.col("nights").between(lo, hi))


def bookings_in_year(bookings: DataFrame, year: int) -> DataFrame:
    """Bookings whose check-in date falls in ``year``."""
    return bookings.filter(F.year(parse_day("srch_ci")) == F.lit(year))


def classify_stays(bookings: DataFrame) -> DataFrame:
    """``(site_name, stay_type)`` for every booking row."""
    nights = bookings.select("site_name", nights_between("srch_ci", "srch_co").alias("nights"))
    return nights.select("site_name", stay_type("nights").alias("stay_type"))


def long_stays(bookings: DataFrame, over: int = 7) -> DataFrame:
    """Bookings of more than ``over`` nights, with parsed dates."""
    return bookings.select("hotel_id", parse_day("srch_ci").alias("ci"), parse_day("srch_co").alias("co")).filter(
        F.datediff("co", "ci") > over
    )


def invalid_stay_hotels(joined: DataFrame, include_long: bool = False) -> DataFrame:
    """Hotel, place, dates and nights of short stays (under 2 nights).

    ``joined`` is bookings joined to hotels.  With ``include_long`` stays over 30
    nights are listed as well.  Stays with unknown length are never listed.
    """
    listed = joined.select("name", "country", "city", "srch_ci", "srch_co", nights_between("srch_ci", "srch_co").alias("nights"))
    cond = F.col("nights") < 2
    if include_long:
        cond = cond | (F.col("nights") > 30)
    return listed.filter(cond)


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """One copy of each distinct booking row (NULL equals NULL)."""
    return bookings.select(*BOOKING_COLUMNS).dropDuplicates()


def count_by_id(bookings: DataFrame) -> DataFrame:
    """Rows per booking id."""
    return bookings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def repeated_booking_ids(bookings: DataFrame) -> DataFrame:
    """Booking ids on two or more rows, with their row count and distinct versions.

    Rows per id are counted first over the id column alone (a map-side combined
    aggregate), and both uses of the counts share that shuffle.  Only the rows of
    repeated ids, a small share of the table, are then compared in full: they are
    picked with a semi join and counted per distinct row, then per id.
    Both aggregations combine map-side before their shuffle, so many copies of
    one row, or many versions of one id, never pile up in a single task.
    """
    counts = bookings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") >= 2)
    repeated_rows = bookings.select(*BOOKING_COLUMNS).join(counts.select("id"), on="id", how="left_semi")
    versions = (
        repeated_rows.groupBy(*BOOKING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return counts.join(versions, on="id", how="inner").select("id", "cnt", "versions")


def booking_faults(bookings: DataFrame, hotels: DataFrame, longest: int = 30) -> DataFrame:
    """Each distinct booking row with ``faults``, the list of what is wrong with it; empty for a clean row.

    ``undated``: a check-in or check-out that is no date; ``bad_stay``: under 1 or over
    ``longest`` nights; ``no_hotel``: a hotel that is not in ``hotels``; ``conflict``: another
    distinct row has the same id.  Ids are counted in a map-side combined aggregate, so an id
    with very many versions is never in one task whole.  The distinct rows and the ids in
    conflict are stored: whole rows are shuffled once only, as long as those ids are few.
    """
    rows = stored(distinct_bookings(bookings), "distinct-bookings")
    versions = rows.groupBy("id").agg(F.count("*").alias("versions"))
    conflicts = stored(versions.where("versions > 1").select("id"), "conflicting-ids").withColumn("in_conflict", F.lit(True))
    known = hotels.select(F.col("id").alias("hotel_id"), F.lit(True).alias("hotel_known")).dropDuplicates(["hotel_id"])
    nights = F.col("nights")
    faults = F.array_compact(F.array(
        F.when(nights.isNull(), "undated"),
        F.when(~nights.between(1, longest), "bad_stay"),
        F.when(F.col("hotel_known").isNull(), "no_hotel"),
        F.when(F.col("in_conflict"), "conflict"),
    ))
    joined = rows.join(known, "hotel_id", "left").join(conflicts, "id", "left")
    # As a column of its own, so that dates are parsed once and not for each test of the nights.
    return with_nights(joined).select(*BOOKING_COLUMNS, faults.alias("faults"))
