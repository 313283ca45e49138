"""Hotel coordinate jobs: geocoding, verification, geohash cells, topic decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.operators import geo
from tripgrid.schemas import HOTELS
from tripgrid.session import scratch_path
from tripgrid.sources.files import scan_csv
from tripgrid.sources.lake import read_table, table_path
from tripgrid.sources.topics import CSV_RECORD_OUT, TopicStore, decode_hotels, decode_weather, publish, read_topic


def geocode_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Each hotel's lookup address and best geocoder candidate."""
    found = geo.geocode_hotels(read_table(spark, root, "hotels"), read_table(spark, root, "gazetteer"))
    return found.select("id", "address", "found_lat", "found_lng", "candidate_rank")


def geocode_misspelt_hotels(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Hotels whose address the geocoder's answers lack, with the answer for the address that it was meant to be."""
    return geo.match_misspelt(hotels, gazetteer)


def hotel_geohash(spark: SparkSession, root: str) -> DataFrame:
    """4-character geohash of every hotel with coordinates."""
    return geo.hotel_geohash(read_table(spark, root, "hotels"))


def hotels_per_geohash_cell(spark: SparkSession, root: str) -> DataFrame:
    """Hotels per 4-character geohash cell."""
    return geo.hotels_per_geohash_cell(read_table(spark, root, "hotels"))


def hotel_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hotels per country and coordinate check result."""
    verified = geo.verify_coordinates(
        geo.geocode_hotels(read_table(spark, root, "hotels"), read_table(spark, root, "gazetteer"))
    )
    return geo.validation_summary(verified)


def decode_hotel_topic(spark: SparkSession, root: str) -> DataFrame:
    """The whole hotels topic decoded into typed hotel rows."""
    store = TopicStore(path=table_path(root, "topic_messages"))
    return decode_hotels(read_topic(spark, store, "hotels"))


def decode_weather_topic(spark: SparkSession, root: str) -> DataFrame:
    """The whole weather topic decoded into typed readings."""
    store = TopicStore(path=table_path(root, "topic_messages"))
    return decode_weather(read_topic(spark, store, "weather"))


def validate_hotel_coordinates(
    spark: SparkSession, hotels_csv: str, gazetteer: DataFrame, store: TopicStore | None = None, topic: str = "verified_hotels"
) -> DataFrame:
    """Check hotels' coordinates against their geocoded address and publish the valid ones.

    Reads the hotels CSV (a missing file is an error), geocodes each address from
    the gazetteer, rounds both coordinate pairs to whole degrees and compares
    them.  Valid hotels are published as one UTF-8 message each: a quoted CSV
    record of id, latitude, longitude, address and geohash.  The returned frame
    reports every hotel's status, so invalid and not-found hotels can be reviewed.
    """
    # Hotel text may hold quoted line breaks; the hotels file is a dimension.
    hotels = scan_csv(spark, hotels_csv, schema=HOTELS, header=True, multiline=True)
    verified = geo.verify_coordinates(geo.geocode_hotels(hotels, gazetteer)).select(
        "id", "status", "latitude", "longitude", "address", "geohash"
    )
    store = store or TopicStore(path=scratch_path(spark, "verified-hotels-topic"))
    valid = verified.filter(F.col("status") == "valid")
    record = F.to_csv(F.struct("id", "latitude", "longitude", "address", "geohash"), {**CSV_RECORD_OUT, "quoteAll": "true"})
    publish(valid, record, store, topic)
    return verified


VERIFIED_MESSAGE = "id bigint, latitude double, longitude double, address string, geohash string"


def verified_hotel_messages(
    spark: SparkSession, hotels_csv: str, gazetteer: DataFrame, store: TopicStore | None = None, topic: str = "verified_hotels"
) -> DataFrame:
    """Validate hotel coordinates, publish the valid hotels and read the messages back.

    Each message is decoded from its quoted CSV payload into id, whole-degree
    latitude and longitude, lookup address and geohash, so the published payload
    can be checked against the hotels it came from.
    """
    store = store or TopicStore(path=scratch_path(spark, "verified-hotels-topic"))
    validate_hotel_coordinates(spark, hotels_csv, gazetteer, store, topic)
    messages = read_topic(spark, store, topic)
    decoded = messages.select(F.from_csv(F.col("value").cast("string"), VERIFIED_MESSAGE, {"escape": '"'}).alias("m"))
    return decoded.select("m.*")


def undated_weather_messages(spark: SparkSession, root: str) -> DataFrame:
    """Weather topic messages whose date does not read: partition, offset and raw text.

    These are the lines a weather ingest sets aside instead of loading.
    """
    store = TopicStore(path=table_path(root, "topic_messages"))
    messages = read_topic(spark, store, "weather")
    decoded = decode_weather(messages, carry=("partition", "offset", "value"))
    return decoded.filter(F.col("wthr_date").isNull()).select(
        "partition", "offset", F.col("value").cast("string").alias("raw")
    )


# ---------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their own names.
# ---------------------------------------------------------------------------------

# Hotels with their lookup address and best gazetteer candidate (lowest rank, lat, lng).
GEOCODED_HOTELS_SQL = r"""
SELECT h.id, h.address, h.country, h.latitude, h.longitude, g.lat AS found_lat, g.lng AS found_lng, g.candidate_rank
FROM (SELECT id, country,
             regexp_replace(address, '^\s+|\s+$', '', 'g') || ',' || regexp_replace(city, '^\s+|\s+$', '', 'g')
             || ',' || regexp_replace(country, '^\s+|\s+$', '', 'g') AS address,
             latitude, longitude
      FROM hotels) h
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY full_address ORDER BY candidate_rank, lat, lng) AS rn
           FROM gazetteer) g
  ON g.full_address = h.address AND g.rn = 1
"""

GEOCODE_HOTELS_SQL = f"SELECT id, address, found_lat, found_lng, candidate_rank FROM ({GEOCODED_HOTELS_SQL})"

# 4-character geohash of (lat, lng) columns named glat, glng: 10 longitude and
# 10 latitude bits interleaved, longitude first, edges to the upper cell, clamped.
GEOHASH4_SQL = """
array_to_string(list_transform(range(4), lambda c: substr('0123456789bcdefghjkmnpqrstuvwxyz',
  CAST(((list_sum(list_transform(range(20), lambda p:
      CASE WHEN p % 2 = 0
           THEN (CAST(least(greatest(floor((glng + 180.0) / 360.0 * 1024), 0), 1023) AS BIGINT) >> (9 - p // 2)) & 1
           ELSE (CAST(least(greatest(floor((glat + 90.0) / 180.0 * 1024), 0), 1023) AS BIGINT) >> (9 - p // 2)) & 1
      END << (19 - p))) >> (5 * (3 - c))) & 31) AS INTEGER) + 1, 1)), '')
"""

HOTEL_GEOHASH_SQL = f"""
SELECT id, {GEOHASH4_SQL} AS geohash
FROM (SELECT id, latitude AS glat, longitude AS glng FROM hotels WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

HOTELS_PER_GEOHASH_CELL_SQL = f"SELECT geohash, count(*) AS hotels FROM ({HOTEL_GEOHASH_SQL}) GROUP BY geohash"

# Per hotel: status, whole-degree coordinates, lookup address and geohash when valid.
VERIFIED_HOTELS_SQL = f"""
SELECT id, status, glat AS latitude, glng AS longitude, address,
       CASE WHEN status = 'valid' THEN {GEOHASH4_SQL} END AS geohash, country
FROM (SELECT id, address, country, round_even(latitude, 0) AS glat, round_even(longitude, 0) AS glng,
             CASE WHEN candidate_rank IS NULL THEN 'not_found'
                  WHEN round_even(latitude, 0) = round_even(found_lat, 0)
                   AND round_even(longitude, 0) = round_even(found_lng, 0) THEN 'valid'
                  ELSE 'invalid' END AS status
      FROM ({GEOCODED_HOTELS_SQL}))
"""

HOTEL_VALIDATION_SUMMARY_SQL = rf"""
SELECT regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, status, count(*) AS hotels
FROM ({VERIFIED_HOTELS_SQL}) GROUP BY 1, 2
"""

DECODE_WEATHER_TOPIC_SQL = r"""
SELECT partition, "offset",
       TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS DOUBLE) AS lng,
       TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
       TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) AS avg_tmpr_f,
       TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) AS avg_tmpr_c,
       CASE WHEN regexp_full_match(regexp_replace(f[5], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DATE) END AS wthr_date
FROM (SELECT partition, "offset", string_split(decode(value), chr(9)) AS f FROM topic_messages WHERE topic = 'weather')
"""

UNDATED_WEATHER_MESSAGES_SQL = f"""
SELECT m.partition, m."offset", decode(m.value) AS raw
FROM topic_messages m JOIN ({DECODE_WEATHER_TOPIC_SQL}) d ON d.partition = m.partition AND d."offset" = m."offset"
WHERE m.topic = 'weather' AND d.wthr_date IS NULL
"""
