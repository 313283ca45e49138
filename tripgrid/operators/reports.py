"""Grouped booking reports: stay profiles, counts per place, site and hotel, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.dates import month_of, nights_between, parse_day
from tripgrid.functions.stays import dominant_stay_type, stay_type
from tripgrid.schemas import STAY_TYPES


def stay_type_counts(classified: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group with one count column per stay type (0 when absent).

    Uses ``count_if`` per type instead of ``pivot``: the five columns are fixed,
    no extra job discovers pivot values, and it also works on streams.
    """
    return classified.groupBy(*by).agg(*[F.expr(f"count_if(stay_type = '{t}')").alias(t) for t in STAY_TYPES])


def stay_profile(bookings: DataFrame, by: Sequence[str] = ("site_name",)) -> DataFrame:
    """Stay-type counts per group and the dominant stay type.

    ``by`` may name booking columns or the derived ``year`` of check-in.  Nights
    are computed once per row and the label derived from that column.
    """
    keys = [parse_day("srch_ci").alias("year") if c == "year" else F.col(c) for c in by]
    keyed = bookings.select(*keys, nights_between("srch_ci", "srch_co").alias("nights"))
    if "year" in by:
        keyed = keyed.withColumn("year", F.year("year"))
    typed = keyed.select(*by, stay_type("nights").alias("stay_type"))
    counts = stay_type_counts(typed, list(by))
    return counts.withColumn("most_popular_stay_type", dominant_stay_type())


def bookings_by_city(joined: DataFrame) -> DataFrame:
    """Joined booking rows per hotel country and city."""
    return joined.groupBy("country", "city").agg(F.count(F.lit(1)).alias("count"))


def checkin_month(col: str = "srch_ci") -> Column:
    """Two-digit month of the check-in date, years merged; NULL if unreadable."""
    return month_of(parse_day(col))


def site_month_counts(bookings: DataFrame) -> DataFrame:
    """Rows per non-NULL site and check-in month."""
    return (
        bookings.filter(F.col("site_name").isNotNull())
        .groupBy("site_name", checkin_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def hotel_month_counts(bookings: DataFrame) -> DataFrame:
    """``count(hotel_id)`` per hotel and check-in month; NULL hotels count 0."""
    return bookings.groupBy("hotel_id", checkin_month().alias("month")).agg(
        F.count("hotel_id").alias("max_visited")
    )


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by``, which should be a total order.

    Spark runs this as a per-partition top-n and a merge of those candidates.
    """
    return df.orderBy(*order_by).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, keep: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in a total ``order``, numbered 1..k as ``rank``.

    The limit runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; only those rows reach the numbering window.
    """
    top = first_rows(df, k, order)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *keep)


def top_sites(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest site-month groups overall, as ``(rank, site_name, cnt)``."""
    counts = site_month_counts(bookings)
    order = [F.col("cnt").desc(), F.col("site_name").asc(), F.col("month").asc_nulls_last()]
    return top_k(counts, order, k, ["site_name", "cnt"])


def top_hotels(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest hotel-month groups overall, as ``(rank, hotel_id, max_visited)``."""
    counts = hotel_month_counts(bookings)
    order = [
        F.col("max_visited").desc(),
        F.col("hotel_id").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
    ]
    return top_k(counts, order, k, ["hotel_id", "max_visited"])


def hotel_month_occupancy(bookings: DataFrame, longest: int = 30) -> DataFrame:
    """``(hotel_id, year, month, booked_nights, idle_days)`` from stays of 1 to ``longest`` nights.

    A stay covers its check-in day and each day before its check-out day.  Nights are summed
    per hotel and day before the months are, so a busy hotel costs one row per day and task.
    """
    last_night = F.date_sub("co", 1)
    nights = (
        bookings.select("hotel_id", parse_day("srch_ci").alias("ci"), parse_day("srch_co").alias("co"))
        .where(F.col("hotel_id").isNotNull() & F.datediff("co", "ci").between(1, longest))
        .select("hotel_id", F.explode(F.sequence("ci", last_night)).alias("day"))
        .groupBy("hotel_id", "day").agg(F.count("*").alias("nights"))
    )
    months = nights.groupBy("hotel_id", F.trunc("day", "month").alias("month_start")).agg(
        F.sum("nights").alias("booked_nights"), F.count("*").alias("days")
    )
    return months.select(
        "hotel_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"), "booked_nights",
        (F.dayofmonth(F.last_day("month_start")) - F.col("days")).cast("int").alias("idle_days"),
    )
