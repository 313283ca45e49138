"""Hotel coordinate checks: geocoding by lookup table, verification, geohash cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripgrid.functions.dates import strip_ws
from tripgrid.functions.geo import whole_degrees, with_geohash

MOST_EDITS, RARE_WORDS = 2, 5


def lookup_address(address="address", city="city", country="country"):
    """Trimmed address, city and country joined by commas; NULL if any is NULL."""
    return F.concat(strip_ws(address), F.lit(","), strip_ws(city), F.lit(","), strip_ws(country))


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """One candidate per address: lowest rank, then smallest lat, then lng.

    ``min`` over a struct orders its fields left to right, so this is a plain
    partial-then-final aggregate per address.
    """
    best = gazetteer.groupBy("full_address").agg(F.min(F.struct("candidate_rank", "lat", "lng")).alias("c"))
    return best.select(
        "full_address",
        F.col("c.lat").alias("found_lat"),
        F.col("c.lng").alias("found_lng"),
        F.col("c.candidate_rank").alias("candidate_rank"),
    )


def geocode_hotels(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each hotel with its lookup address and the best candidate's coordinates."""
    keyed = hotels.select("id", lookup_address().alias("address"), "latitude", "longitude", "country")
    found = best_candidates(gazetteer)
    return keyed.join(found, keyed["address"] == found["full_address"], "left").drop("full_address")


def match_misspelt(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(id, address, full_address, edits, found_lat, found_lng)``: the gazetteer's address that a misspelt one means.

    For hotels whose lookup address the gazetteer lacks, this finds the address with the fewest
    edits, at most ``MOST_EDITS``, the first in alphabetical order among equals; without one the
    last columns are NULL.  An address is only compared with those that share one of its
    ``RARE_WORDS`` rarest words.  Two edits cannot touch so many words, so no match is lost,
    and a word that every address has, such as a country, brings no pairs about.
    """
    words = lambda c: F.explode(F.array_distinct(F.split(F.lower(c), r"[^\p{L}\p{N}]+"))).alias("word")
    best = best_candidates(gazetteer)
    known = best.select("full_address", words("full_address")).where("word != ''")
    keyed = hotels.select("id", lookup_address().alias("address"))
    open_ = keyed.join(best, keyed["address"] == best["full_address"], "left_anti")
    asked = open_.dropna(subset=["address"]).select("address").distinct().select("address", words("address"))
    rarity = F.row_number().over(W.partitionBy("address").orderBy("n", "word"))
    rare = asked.join(known.groupBy("word").agg(F.count("*").alias("n")), "word").withColumn("rarity", rarity).where(F.col("rarity") <= RARE_WORDS)
    edits = F.levenshtein("address", "full_address", MOST_EDITS)
    pairs = rare.join(known, "word").select("address", "full_address").distinct().withColumn("edits", edits).where("edits >= 0")
    nearest = pairs.groupBy("address").agg(F.min(F.struct("edits", "full_address")).alias("match")).select("address", "match.*")
    return open_.join(nearest, "address", "left").join(best, "full_address", "left").select(
        "id", "address", "full_address", "edits", "found_lat", "found_lng"
    )


def verify_coordinates(geocoded: DataFrame, precision: int = 4) -> DataFrame:
    """Status of each hotel's stored coordinates against its geocoded candidate.

    Both pairs are rounded to whole degrees (halves to even) and compared as
    numbers.  ``not_found`` when there is no candidate (checked first), ``valid``
    when the rounded pairs agree, otherwise ``invalid`` (NULL coordinates
    included).  Valid hotels get the geohash of their rounded coordinates.
    """
    lat, lng = whole_degrees("latitude"), whole_degrees("longitude")
    flat, flng = whole_degrees("found_lat"), whole_degrees("found_lng")
    status = (
        F.when(F.col("candidate_rank").isNull(), F.lit("not_found"))
        .when((lat == flat) & (lng == flng), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    checked = geocoded.select(
        "id",
        status.alias("status"),
        lat.alias("latitude"),
        lng.alias("longitude"),
        "address",
        *[c for c in ("country",) if c in geocoded.columns],
    )
    hashed = with_geohash(checked, "latitude", "longitude", precision, "cell")
    return hashed.withColumn("geohash", F.when(F.col("status") == "valid", F.col("cell"))).drop("cell")


def hotel_geohash(hotels: DataFrame, precision: int = 4) -> DataFrame:
    """``(id, geohash)`` of the stored coordinates for hotels with both coordinates."""
    located = hotels.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return with_geohash(located.select("id", "latitude", "longitude"), "latitude", "longitude", precision).select(
        "id", "geohash"
    )


def hotels_per_geohash_cell(hotels: DataFrame, precision: int = 4) -> DataFrame:
    """Hotels per geohash cell of the stored coordinates."""
    return hotel_geohash(hotels, precision).groupBy("geohash").agg(F.count(F.lit(1)).alias("hotels"))


def validation_summary(verified: DataFrame) -> DataFrame:
    """Hotels per trimmed country and check status."""
    return verified.groupBy(strip_ws("country").alias("country"), "status").agg(F.count(F.lit(1)).alias("hotels"))
