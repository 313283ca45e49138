"""Operators on the people behind bookings: guests in a hotel, users who return, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripgrid.functions.dates import nights_between, parse_day, parse_time
from tripgrid.operators.bookings import distinct_bookings

MINUTES_BETWEEN = 30


def hotel_peak_guests(bookings: DataFrame, longest: int = 30) -> DataFrame:
    """``(hotel_id, peak_guests, peak_day)``: the most guests at once in each hotel, and the first such day.

    Stays have 1 to ``longest`` nights; exact repeats of a row are one booking.  Guests stay
    from the check-in day to the day before check-out, so those who leave and arrive on one
    day don't meet.  Arrivals and departures are summed per hotel and day before they are
    shuffled, and a running total over a hotel's days gives its guests: a window holds at
    most the calendar's days however many bookings the hotel has.
    """
    stays = distinct_bookings(bookings.where("hotel_id IS NOT NULL").where(nights_between("srch_ci", "srch_co").between(1, longest)))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    guests = count("srch_adults_cnt") + count("srch_children_cnt")
    move = lambda c, sign: F.struct(parse_day(c).alias("day"), (sign * guests).alias("guests"), F.lit(sign).alias("stays"))
    moves = stays.select("hotel_id", F.inline(F.array(move("srch_ci", 1), move("srch_co", -1))))
    days = moves.groupBy("hotel_id", "day").agg(F.sum("guests").alias("guests"), F.sum("stays").alias("stays"))
    so_far = W.partitionBy("hotel_id").orderBy("day")
    there = days.select("hotel_id", "day", F.sum("guests").over(so_far).alias("guests"), F.sum("stays").over(so_far).alias("stays"))
    peak = F.min(F.struct(-F.col("guests"), "day", "guests")).alias("peak")
    return there.where("stays > 0").groupBy("hotel_id").agg(peak).select(
        "hotel_id", F.col("peak.guests").alias("peak_guests"), F.col("peak.day").alias("peak_day")
    )


def returning_users(bookings: DataFrame) -> DataFrame:
    """``(first_month, month, users, share)``: how many users who first booked in a month book in it and later ones.

    Rows without a user or a readable time are left out.  Each user is reduced to the months
    with a booking before anything is counted.
    """
    months = (
        bookings.select("user_id", F.trunc(parse_time("date_time"), "month").alias("month"))
        .dropna().groupBy("user_id").agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    )
    users = months.select("first_month", F.explode("months").alias("month")).groupBy("first_month", "month").agg(F.count("*").alias("users"))
    # All users of a first month book in it, and no later month has more of them.
    everyone = F.max("users").over(W.partitionBy("first_month"))
    return users.withColumn("share", F.col("users") / everyone)


def distinct_users(bookings: DataFrame, precision: int = 12) -> DataFrame:
    """``(site_name, year, month, users)``: about how many users booked per site and month, and per year (``month`` NULL).

    Users are counted in sketches of fixed size, off by 1 to 2 percent at ``precision`` 12.
    Sketches can be merged, which counts cannot: a year's is put together from its months', so
    the bookings are read once and no set of users is ever shuffled.  Rows without a user or a
    readable time are left out; a NULL site is one of its own.
    """
    time = parse_time("date_time")
    months = bookings.select("site_name", F.year(time).alias("year"), F.month(time).alias("month"), "user_id").dropna(subset=["year", "user_id"])
    sketches = months.groupBy("site_name", "year", "month").agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))
    both = sketches.select("site_name", "year", F.explode(F.array("month", F.lit(None))).alias("month"), "sketch")
    return both.groupBy("site_name", "year", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))


def _joined(spans: DataFrame, by: list[str], minutes: int) -> DataFrame:
    """``spans`` with those of equal ``by`` made one where at most ``minutes`` lie between them."""
    in_order = W.partitionBy(*by).orderBy("started", "ended").rowsBetween(W.unboundedPreceding, W.currentRow)
    before = in_order.rowsBetween(W.unboundedPreceding, -1)
    pause = F.unix_seconds("started") - F.unix_seconds(F.max("ended").over(before))
    numbered = spans.withColumn("pause", pause).withColumn("session", F.count_if(F.col("pause") > 60 * minutes).over(in_order))
    return numbered.groupBy(*by, "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("bookings").alias("bookings")
    ).drop("session")


def join_sessions(spans: DataFrame, minutes: int = MINUTES_BETWEEN) -> DataFrame:
    """``(user_id, started, ended, bookings)`` with spans of a user made one where no longer pause lies between.

    Spans may overlap and come in any order.  They are joined within each day first, so that
    of a user who books all the time only a few dozen spans a day remain to be put in order.
    """
    by_day = _joined(spans.withColumn("day", F.to_date("started")), ["user_id", "day"], minutes)
    return _joined(by_day, ["user_id"], minutes).select("user_id", "started", "ended", "bookings")


def booking_sessions(bookings: DataFrame, minutes: int = MINUTES_BETWEEN) -> DataFrame:
    """``(user_id, started, ended, bookings)``: each user's bookings with pauses of at most ``minutes`` between them.

    Rows without a user or a readable time are left out; repeated rows count each time.
    """
    times = bookings.select("user_id", parse_time("date_time").alias("started")).dropna()
    spans = times.groupBy("user_id", "started").agg(F.count("*").alias("bookings")).withColumn("ended", F.col("started"))
    return join_sessions(spans, minutes)
