"""Fixed schemas of the tables the jobs read and write.

Types are fixed once, at the boundary: booking dates stay text in storage and are
parsed by ``functions.dates`` where a job needs them.
"""

from pyspark.sql import types as T

# The 20 booking columns in table order.
BOOKINGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("site_name", T.IntegerType()),
        T.StructField("posa_continent", T.IntegerType()),
        T.StructField("user_location_country", T.IntegerType()),
        T.StructField("user_location_region", T.IntegerType()),
        T.StructField("user_location_city", T.IntegerType()),
        T.StructField("orig_destination_distance", T.DoubleType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("is_mobile", T.IntegerType()),
        T.StructField("is_package", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("srch_ci", T.StringType()),
        T.StructField("srch_co", T.StringType()),
        T.StructField("srch_adults_cnt", T.IntegerType()),
        T.StructField("srch_children_cnt", T.IntegerType()),
        T.StructField("srch_rm_cnt", T.IntegerType()),
        T.StructField("srch_destination_id", T.IntegerType()),
        T.StructField("srch_destination_type_id", T.IntegerType()),
        T.StructField("hotel_id", T.LongType()),
    ]
)

BOOKING_COLUMNS = [f.name for f in BOOKINGS.fields]

# The warehouse's Avro table exposes only the first 15 booking columns.
BOOKINGS_CORE = T.StructType(BOOKINGS.fields[:15])
BOOKING_CORE_COLUMNS = [f.name for f in BOOKINGS_CORE.fields]

HOTELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
HOTEL_COLUMNS = [f.name for f in HOTELS.fields]

# Header line of the hotels CSV files and topic.
HOTEL_CSV_HEADER = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]

WEATHER_READING = T.StructType(
    [
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("wthr_date", T.StringType()),
    ]
)

WEATHER = T.StructType(
    WEATHER_READING.fields
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)
WEATHER_COLUMNS = [f.name for f in WEATHER.fields]

# A message log with the columns a Kafka source returns.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

VIDEO_ENCODING = T.StructType(
    [
        T.StructField("bit_rates", T.ArrayType(T.StringType())),
        T.StructField("encoding", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
    ]
)

# Stay-type labels, in the order of the report's columns.
STAY_TYPES = [
    "erroneous_stay_cnt",
    "short_stay_cnt",
    "standard_stay_cnt",
    "standard_extended_stay_cnt",
    "long_stay_cnt",
]

GAZETTEER = T.StructType(
    [
        T.StructField("full_address", T.StringType()),
        T.StructField("candidate_rank", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

TOPIC_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

APP_LOGS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

VIDEO_UPLOADS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("load_id", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("added_year", T.IntegerType()),
        T.StructField("added_date", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("user_id", T.StringType()),
    ]
)

VIDEO_ENCODINGS = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("encoding", VIDEO_ENCODING),
    ]
)

# Stored schema of each lake table, so scans need no schema inference.
LAKE_TABLES = {
    "bookings": BOOKINGS,
    "hotels": HOTELS,
    "gazetteer": GAZETTEER,
    "weather": WEATHER,
    "topic_messages": TOPIC_LOG,
    "app_logs": APP_LOGS,
    "video_uploads": VIDEO_UPLOADS,
    "video_encodings": VIDEO_ENCODINGS,
}
