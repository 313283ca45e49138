"""Booking-quality jobs over the bookings table (and hotels where named)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import bookings as ops
from tripgrid.operators import guests, reports
from tripgrid.operators.joins import join_hotels
from tripgrid.schemas import BOOKINGS
from tripgrid.session import scratch_path
from tripgrid.sources.lake import read_table
from tripgrid.tables import catalog


def stay_length(spark: SparkSession, root: str) -> DataFrame:
    """Each booking's nights between check-in and check-out."""
    return ops.stay_length(read_table(spark, root, "bookings"))


def valid_stays(spark: SparkSession, root: str) -> DataFrame:
    """Bookings of 2 to 30 nights with their dates and nights."""
    return ops.valid_stays(read_table(spark, root, "bookings"))


def classify_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every booking's site and stay type."""
    return ops.classify_stays(read_table(spark, root, "bookings"))


def stay_profile_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Stay-type counts and dominant type per check-in year and site."""
    return reports.stay_profile(read_table(spark, root, "bookings"), by=("year", "site_name"))


def repeated_booking_ids(spark: SparkSession, root: str) -> DataFrame:
    """Booking ids on several rows, with row and distinct-version counts."""
    return ops.repeated_booking_ids(read_table(spark, root, "bookings"))


def distinct_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings without exact repeats."""
    return ops.distinct_bookings(read_table(spark, root, "bookings"))


def count_by_booking_id(spark: SparkSession, root: str) -> DataFrame:
    """Rows per booking id."""
    return ops.count_by_id(read_table(spark, root, "bookings"))


def join_bookings_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with their hotel's attributes."""
    return join_hotels(read_table(spark, root, "bookings"), read_table(spark, root, "hotels"))


def invalid_stay_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Hotel and dates of every stay shorter than 2 nights."""
    joined = join_hotels(read_table(spark, root, "bookings"), read_table(spark, root, "hotels"))
    return ops.invalid_stay_hotels(joined)


def invalid_or_overlong_stay_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Hotel and dates of every stay under 2 or over 30 nights."""
    joined = join_hotels(read_table(spark, root, "bookings"), read_table(spark, root, "hotels"))
    return ops.invalid_stay_hotels(joined, include_long=True)


def bookings_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per hotel country and city."""
    joined = join_hotels(read_table(spark, root, "bookings").select("hotel_id"), read_table(spark, root, "hotels"))
    return reports.bookings_by_city(joined)


def site_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per site and check-in month."""
    return reports.site_month_counts(read_table(spark, root, "bookings"))


def hotel_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per hotel and check-in month."""
    return reports.hotel_month_counts(read_table(spark, root, "bookings"))


def top_sites(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest site-months."""
    return reports.top_sites(read_table(spark, root, "bookings"))


def top_hotels(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest hotel-months."""
    return reports.top_hotels(read_table(spark, root, "bookings"))


def join_bookings_by_booking_id(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with the hotel record that was sent for them, matched by booking id."""
    return join_hotels(read_table(spark, root, "bookings"), read_table(spark, root, "booking_hotels"), key="id")


def hotel_month_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Nights booked and days idle per hotel and month."""
    return reports.hotel_month_occupancy(read_table(spark, root, "bookings"))


def hotel_peak_guests(spark: SparkSession, root: str) -> DataFrame:
    """The most guests that each hotel has at once, and the first day on which it has them."""
    return guests.hotel_peak_guests(read_table(spark, root, "bookings"))


def returning_users_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first booked in a month book again in each later month."""
    return guests.returning_users(read_table(spark, root, "bookings"))


def distinct_users_by_site(spark: SparkSession, root: str) -> DataFrame:
    """About how many users booked on each site per month and year."""
    return guests.distinct_users(read_table(spark, root, "bookings"))


def validate_bookings(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Check all bookings before they enter the warehouse.

    Clean rows, one per booking id, become the external table ``table``; faulty ones go to
    quarantine with all their faults.  Both are written in one pass, under ``out``.  Returns
    all rows with their ``faults``.
    """
    out = out or scratch_path(spark, "checked-bookings")
    checked = ops.booking_faults(read_table(spark, root, "bookings"), read_table(spark, root, "hotels"))
    state = F.when(F.size("faults") == 0, "clean").otherwise("quarantine")
    checked.withColumn("state", state).write.partitionBy("state").parquet(out)
    catalog.register_parquet(spark, table or catalog.new_name("bookings"), BOOKINGS, f"{out}/state=clean")
    return spark.read.schema(checked.schema).parquet(out).drop("state")


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns, over tables
# registered as views under their own names.  Tests compare the jobs with them.
# ---------------------------------------------------------------------------------

# Bookings with strictly parsed dates (text trimmed, exactly YYYY-MM-DD) and nights.
BOOKINGS_WITH_NIGHTS_SQL = r"""
SELECT *, co - ci AS nights FROM (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(regexp_replace(srch_ci, '^\s+|\s+$', '', 'g') AS DATE) END AS ci,
    CASE WHEN regexp_full_match(regexp_replace(srch_co, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(regexp_replace(srch_co, '^\s+|\s+$', '', 'g') AS DATE) END AS co
  FROM bookings)
"""

STAY_TYPE_SQL = """
CASE WHEN nights IS NULL OR nights <= 0 OR nights > 30 THEN 'erroneous_stay_cnt'
     WHEN nights = 1 THEN 'short_stay_cnt'
     WHEN nights BETWEEN 2 AND 7 THEN 'standard_stay_cnt'
     WHEN nights BETWEEN 8 AND 14 THEN 'standard_extended_stay_cnt'
     WHEN nights BETWEEN 15 AND 28 THEN 'long_stay_cnt' END
"""

STAY_COUNTS_SQL = """
count(*) FILTER (WHERE stay_type = 'erroneous_stay_cnt') AS erroneous_stay_cnt,
count(*) FILTER (WHERE stay_type = 'short_stay_cnt') AS short_stay_cnt,
count(*) FILTER (WHERE stay_type = 'standard_stay_cnt') AS standard_stay_cnt,
count(*) FILTER (WHERE stay_type = 'standard_extended_stay_cnt') AS standard_extended_stay_cnt,
count(*) FILTER (WHERE stay_type = 'long_stay_cnt') AS long_stay_cnt
"""

DOMINANT_STAY_SQL = """
CASE greatest(erroneous_stay_cnt, short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt, long_stay_cnt)
  WHEN erroneous_stay_cnt THEN 'erroneous_stay'
  WHEN short_stay_cnt THEN 'short_stay'
  WHEN standard_extended_stay_cnt THEN 'standard_extended_stay'
  WHEN standard_stay_cnt THEN 'standard_stay'
  ELSE 'long_stay' END
"""

STAY_LENGTH_SQL = f"SELECT srch_ci, srch_co, nights FROM ({BOOKINGS_WITH_NIGHTS_SQL})"

VALID_STAYS_SQL = f"SELECT srch_ci, srch_co, nights FROM ({BOOKINGS_WITH_NIGHTS_SQL}) WHERE nights BETWEEN 2 AND 30"

CLASSIFY_STAYS_SQL = f"SELECT site_name, {STAY_TYPE_SQL} AS stay_type FROM ({BOOKINGS_WITH_NIGHTS_SQL})"

STAY_PROFILE_ALL_YEARS_SQL = f"""
SELECT *, {DOMINANT_STAY_SQL} AS most_popular_stay_type FROM (
  SELECT year, site_name, {STAY_COUNTS_SQL}
  FROM (SELECT year(ci) AS year, site_name, {STAY_TYPE_SQL} AS stay_type FROM ({BOOKINGS_WITH_NIGHTS_SQL}))
  GROUP BY year, site_name)
"""

REPEATED_BOOKING_IDS_SQL = """
SELECT c.id, c.cnt, v.versions
FROM (SELECT id, count(*) AS cnt FROM bookings GROUP BY id HAVING count(*) >= 2) c
JOIN (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM bookings) GROUP BY id) v USING (id)
"""

DISTINCT_BOOKINGS_SQL = "SELECT DISTINCT * FROM bookings"

COUNT_BY_BOOKING_ID_SQL = "SELECT id, count(*) AS cnt FROM bookings GROUP BY id"

JOIN_BOOKINGS_HOTELS_SQL = """
SELECT b.*, h.name, h.country, h.city, h.address, h.latitude, h.longitude
FROM bookings b JOIN hotels h ON b.hotel_id = h.id
"""

INVALID_STAY_HOTELS_SQL = f"""
SELECT h.name, h.country, h.city, b.srch_ci, b.srch_co, b.nights
FROM ({BOOKINGS_WITH_NIGHTS_SQL}) b JOIN hotels h ON b.hotel_id = h.id
WHERE b.nights < 2
"""

INVALID_OR_OVERLONG_STAY_HOTELS_SQL = f"""
SELECT h.name, h.country, h.city, b.srch_ci, b.srch_co, b.nights
FROM ({BOOKINGS_WITH_NIGHTS_SQL}) b JOIN hotels h ON b.hotel_id = h.id
WHERE b.nights < 2 OR b.nights > 30
"""

BOOKINGS_BY_CITY_SQL = """
SELECT h.country, h.city, count(*) AS count
FROM bookings b JOIN hotels h ON b.hotel_id = h.id
GROUP BY h.country, h.city
"""

SITE_MONTH_COUNTS_SQL = f"""
SELECT site_name, strftime(ci, '%m') AS month, count(*) AS cnt
FROM ({BOOKINGS_WITH_NIGHTS_SQL}) WHERE site_name IS NOT NULL
GROUP BY site_name, month
"""

HOTEL_MONTH_COUNTS_SQL = f"""
SELECT hotel_id, strftime(ci, '%m') AS month, count(hotel_id) AS max_visited
FROM ({BOOKINGS_WITH_NIGHTS_SQL})
GROUP BY hotel_id, month
"""

TOP_SITES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, site_name ASC, month ASC NULLS LAST) AS INTEGER) AS rank, site_name, cnt
FROM ({SITE_MONTH_COUNTS_SQL})
ORDER BY cnt DESC, site_name ASC, month ASC NULLS LAST
LIMIT 10
"""

TOP_HOTELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY max_visited DESC, hotel_id ASC NULLS LAST, month ASC NULLS LAST) AS INTEGER) AS rank,
       hotel_id, max_visited
FROM ({HOTEL_MONTH_COUNTS_SQL})
ORDER BY max_visited DESC, hotel_id ASC NULLS LAST, month ASC NULLS LAST
LIMIT 10
"""

JOIN_BOOKINGS_BY_BOOKING_ID_SQL = """
SELECT b.*, h.name, h.country, h.city, h.address, h.latitude, h.longitude
FROM bookings b JOIN booking_hotels h ON b.id = h.id
"""

HOTEL_MONTH_OCCUPANCY_SQL = f"""
SELECT hotel_id, year(d)::INT AS year, month(d)::INT AS month, count(*) AS booked_nights,
       (day(last_day(any_value(d))) - count(DISTINCT d))::INT AS idle_days
FROM (SELECT hotel_id, unnest(generate_series(ci, co - 1, INTERVAL 1 DAY))::DATE AS d
      FROM ({BOOKINGS_WITH_NIGHTS_SQL}) WHERE nights BETWEEN 1 AND 30 AND hotel_id IS NOT NULL)
GROUP BY hotel_id, year(d), month(d)
"""

VALIDATE_BOOKINGS_SQL = f"""
SELECT * EXCLUDE (ci, co, nights), list_filter([
    CASE WHEN nights IS NULL THEN 'undated' END,
    CASE WHEN nights < 1 OR nights > 30 THEN 'bad_stay' END,
    CASE WHEN hotel_id IS NULL OR hotel_id NOT IN (SELECT id FROM hotels) THEN 'no_hotel' END,
    CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'conflict' END], lambda x: x IS NOT NULL) AS faults
FROM (SELECT DISTINCT * FROM ({BOOKINGS_WITH_NIGHTS_SQL}))
"""

# Counted day by day: each stay is laid out over the days that it covers.
HOTEL_PEAK_GUESTS_SQL = f"""
SELECT hotel_id, guests AS peak_guests, day AS peak_day
FROM (SELECT hotel_id, day, sum(coalesce(srch_adults_cnt, 0) + coalesce(srch_children_cnt, 0))::BIGINT AS guests
      FROM (SELECT *, unnest(generate_series(ci, co - 1, INTERVAL 1 DAY))::DATE AS day
            FROM (SELECT DISTINCT * FROM ({BOOKINGS_WITH_NIGHTS_SQL}) WHERE nights BETWEEN 1 AND 30 AND hotel_id IS NOT NULL))
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY guests DESC, day) = 1
"""

# Booking times read strictly as YYYY-MM-DD HH:MM:SS.
BOOKING_TIMES_SQL = r"""
SELECT user_id, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(t AS TIMESTAMP) END AS booked_at
FROM (SELECT user_id, regexp_replace(date_time, '^\s+|\s+$', '', 'g') AS t FROM bookings)
WHERE user_id IS NOT NULL AND booked_at IS NOT NULL
"""

RETURNING_USERS_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT DISTINCT user_id, month, min(month) OVER (PARTITION BY user_id) AS first_month
  FROM (SELECT user_id, date_trunc('month', booked_at)::DATE AS month FROM ({BOOKING_TIMES_SQL})))
SELECT first_month, month, count(*) AS users, count(*) / (SELECT count(DISTINCT user_id) FROM months a WHERE a.first_month = m.first_month) AS share
FROM months m GROUP BY first_month, month
"""
