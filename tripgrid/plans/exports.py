"""Jobs that move bookings and weather between Avro, CSV, Parquet and catalog tables.

Each job takes explicit input and output locations.  When no output folder is
given, a new folder under the shared checkpoint folder is used.  Jobs that write
files return what they wrote, read back with the same schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.functions.dates import parse_day
from tripgrid.operators import reports
from tripgrid.operators.column_types import column_types
from tripgrid.operators.bookings import bookings_in_year, with_nights
from tripgrid.plans.weather import REGISTER_WEATHER_TABLE_SQL, WEATHER_DAY_SQL
from tripgrid.schemas import BOOKING_CORE_COLUMNS, BOOKINGS, BOOKINGS_CORE, STAY_TYPES, WEATHER
from tripgrid.session import scratch_path
from tripgrid.sources import files
from tripgrid.sources.lake import read_table
from tripgrid.sources.topics import decode_weather_csv
from tripgrid.tables import catalog

STAY_PROFILE = T.StructType(
    [T.StructField("site_name", T.IntegerType())]
    + [T.StructField(t, T.LongType()) for t in STAY_TYPES]
    + [T.StructField("most_popular_stay_type", T.StringType())]
)


def stay_profile_by_site(spark: SparkSession, bookings_avro: str, out: str | None = None, year: int = 2017) -> DataFrame:
    """The stay report: per site, stay-type counts of one check-in year and the dominant type.

    Reads the bookings as Avro with their embedded schema and writes the finished
    report as headerless CSV to ``out``.
    """
    out = out or scratch_path(spark, "stay-profile")
    bookings = files.scan_avro(spark, bookings_avro)
    report = reports.stay_profile(bookings_in_year(bookings, year), by=("site_name",))
    files.write_csv(report.select(*STAY_PROFILE.fieldNames()), out)
    return files.read_csv(spark, out, STAY_PROFILE)


def export_valid_bookings_by_year(spark: SparkSession, bookings_avro: str, out: str | None = None) -> DataFrame:
    """Bookings of 2-30 nights, first 15 columns plus nights, as headerless CSV per check-in year.

    Fails if ``out`` already exists.  Returns the written rows, year from the folder names.
    """
    out = out or scratch_path(spark, "valid-bookings")
    bookings = files.scan_avro(spark, bookings_avro)
    valid = (
        with_nights(bookings)
        .filter(F.col("nights").between(2, 30))
        .select(*BOOKING_CORE_COLUMNS, "nights", F.year(parse_day("srch_ci")).alias("year"))
    )
    files.write_csv_partitioned(valid, out, by=["year"])
    written = T.StructType(BOOKINGS_CORE.fields + [T.StructField("nights", T.IntegerType()), T.StructField("year", T.IntegerType())])
    return files.read_csv(spark, out, written, multiline=True)


def export_bookings_csv(spark: SparkSession, bookings_avro: str, out: str | None = None) -> DataFrame:
    """All Avro bookings, 20 columns, as one CSV file with a header; returns the file read back."""
    out = out or scratch_path(spark, "bookings-csv")
    bookings = files.scan_avro(spark, bookings_avro).select(*BOOKINGS.fieldNames())
    line_breaks = files.export_one_csv(bookings, out)
    return files.read_csv(spark, out, BOOKINGS, header=True, multiline=line_breaks)


def infer_csv_types(
    spark: SparkSession, root: str, tables: tuple[str, ...] = ("bookings", "hotels", "weather"), out: str | None = None
) -> DataFrame:
    """Write lake tables as CSV extracts and report the type that each column's values have in them.

    The files are read back without a schema.  Unlike a reader that guesses types to load a
    file, this looks at every value, and so finds the one ``n/a`` that makes a column text.
    """
    out = out or scratch_path(spark, "csv-extracts")
    reports_by_table = []
    for name in tables:
        files.write_csv(read_table(spark, root, name), f"{out}/{name}", header=True)
        extract = files.scan_csv(spark, f"{out}/{name}", multiline=True, infer=False)
        reports_by_table.append(column_types(extract).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports_by_table)


def refresh_weather_days(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Load the comma-separated weather feed into the date-partitioned table; only the feed's days change.

    The newest reading per point and day wins.  A day's partition is replaced whole, so points
    that the feed lacks disappear from it, while the files of all other days stay as they are.
    Loading the same feed again changes nothing.
    """
    table = table or catalog.new_name("weather_by_day")
    out = out or scratch_path(spark, "weather-by-day")
    register_weather_table(spark, root, out, table)
    load_weather_days(read_table(spark, root, "weather_csv_messages"), out)
    catalog.recover_partitions(spark, table)
    spark.catalog.refreshTable(table)
    return spark.table(f"{table}_typed")


def load_weather_days(messages: DataFrame, out: str) -> None:
    """Replace the day partitions under ``out`` for which ``messages`` of the comma-separated feed have readings."""
    readings = decode_weather_csv(messages, carry=("timestamp", "partition", "offset"))
    key = ["lng", "lat", "wthr_date"]
    newest = F.max_by(F.struct("avg_tmpr_f", "avg_tmpr_c"), F.struct("timestamp", "partition", "offset"))
    winners = readings.dropna(subset=key).groupBy(*key).agg(newest.alias("reading"))
    parts = {name: part("wthr_date").cast("int") for name, part in (("year", F.year), ("month", F.month), ("day", F.dayofmonth))}
    rows = winners.select("lng", "lat", "reading.*", F.col("wthr_date").cast("string").alias("wthr_date"), *(p.alias(n) for n, p in parts.items()))
    rows = rows.hint("rebalance", *parts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(out)


def register_bookings_avro_table(
    spark: SparkSession, root: str, out: str | None = None, table: str | None = None
) -> DataFrame:
    """Store all bookings as Avro files and declare a 15-column external table over them.

    Without a ``table`` name the table gets a new one.
    """
    table = table or catalog.new_name("bookings_avro")
    out = out or scratch_path(spark, "bookings-avro")
    files.write_avro(read_table(spark, root, "bookings"), out)
    catalog.register_avro(spark, table, BOOKINGS_CORE, out)
    return spark.table(table)


def register_weather_table(
    spark: SparkSession, root: str, out: str | None = None, table: str | None = None, view: str | None = None
) -> DataFrame:
    """Lay weather out as Parquet partitioned by year, month and day and expose it typed.

    Declares the external partitioned table, registers the partition folders, and
    exposes ``wthr_date`` as a DATE through a view (``<table>_typed`` by default).
    Without a ``table`` name the table gets a new one.
    """
    table = table or catalog.new_name("weather_by_day")
    out = out or scratch_path(spark, "weather-by-day")
    weather = read_table(spark, root, "weather").select(*WEATHER.fieldNames())
    # Rebalance by date: adaptive execution packs small days together (one file
    # per day folder) and splits an unusually large day over several tasks.
    weather.hint("rebalance", "year", "month", "day").write.partitionBy("year", "month", "day").parquet(out)
    catalog.register_parquet(spark, table, WEATHER, out, partition_by=["year", "month", "day"])
    catalog.recover_partitions(spark, table)
    return catalog.typed_view(spark, table, view or f"{table}_typed", {"wthr_date": "date"})


def weather_in_month(weather: DataFrame, year: int, month: int) -> DataFrame:
    """One month of the date-partitioned weather table; only its partitions are read."""
    return weather.filter((F.col("year") == year) & (F.col("month") == month))


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their own names.
# ---------------------------------------------------------------------------------

REGISTER_BOOKINGS_AVRO_TABLE_SQL = """
SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region, user_location_city,
       orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci, srch_co, srch_adults_cnt
FROM bookings
"""

# Every value of a table as text, held against what each type looks like.
_COLUMN_TYPES_SQL = """
SELECT '{table}' AS table_name, column_name, CASE
    WHEN count(v) = 0 THEN 'string'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) FILTER (v <> '') THEN 'int'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v <> '') THEN 'bigint'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9.]+([eE][+-]?[0-9]+)?|[+-]?(nan|inf|infinity)', 'i') AND TRY_CAST(v AS DOUBLE) IS NOT NULL) FILTER (v <> '') THEN 'double'
    WHEN bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(v AS DATE) IS NOT NULL) FILTER (v <> '') THEN 'date'
    WHEN bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL) FILTER (v <> '') THEN 'timestamp'
    ELSE 'string' END AS type,
  count(v) AS filled
FROM (SELECT column_name, nullif(v, '') AS v
      FROM (UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v))
GROUP BY column_name
"""
INFER_CSV_TYPES_SQL = " UNION ALL ".join(_COLUMN_TYPES_SQL.format(table=name) for name in ("bookings", "hotels", "weather"))

# The newest feed reading per point and day, and the table's rows of all days that the feed lacks.
REFRESH_WEATHER_DAYS_SQL = f"""
WITH feed AS (
  SELECT TRY_CAST(f[1] AS DOUBLE) AS lng, TRY_CAST(f[2] AS DOUBLE) AS lat, TRY_CAST(f[3] AS DOUBLE) AS avg_tmpr_f,
         TRY_CAST(f[4] AS DOUBLE) AS avg_tmpr_c, f[5] AS wthr_date, timestamp, "partition", "offset"
  FROM (SELECT *, string_split(replace(decode(value), '"', ''), ',') AS f FROM weather_csv_messages)),
winners AS (
  SELECT * REPLACE ({WEATHER_DAY_SQL} AS wthr_date) FROM feed
  WHERE lng IS NOT NULL AND lat IS NOT NULL AND {WEATHER_DAY_SQL} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lng, lat, wthr_date ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) = 1)
SELECT lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year(wthr_date)::INT AS year, month(wthr_date)::INT AS month, day(wthr_date)::INT AS day
FROM winners
UNION ALL
SELECT * FROM ({REGISTER_WEATHER_TABLE_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM winners n WHERE year(n.wthr_date) = w.year AND month(n.wthr_date) = w.month AND day(n.wthr_date) = w.day)
"""
