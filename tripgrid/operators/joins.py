"""Joins of bookings to hotels and of places to the weather grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import grid_cell
from tripgrid.schemas import BOOKING_COLUMNS

HOTEL_ATTRIBUTES = ["name", "country", "city", "address", "latitude", "longitude"]


def join_hotels(bookings: DataFrame, hotels: DataFrame, key: str = "hotel_id") -> DataFrame:
    """Inner equi-join of ``bookings[key]`` to the hotel id; the key appears once.

    Spark broadcasts hotels that are small in bytes; otherwise it shuffles, and
    adaptive execution splits the skewed partitions (one hotel holds a tenth of
    the bookings).
    """
    dim = hotels.select(F.col("id").alias(key), *HOTEL_ATTRIBUTES)
    joined = bookings.join(dim, on=key, how="inner")
    booking_cols = [c for c in BOOKING_COLUMNS if c in bookings.columns]
    return joined.select(*booking_cols, *HOTEL_ATTRIBUTES)


def hotels_with_bookings_key(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Bookings whose hotel exists in the hotel table (a semi join, no columns added)."""
    return bookings.join(hotels.select(F.col("id").alias("hotel_id")), on="hotel_id", how="left_semi")


def hotel_cells(hotels: DataFrame, digits: int = 1) -> DataFrame:
    """Hotels with their grid cell: coordinates rounded half-up to ``digits``.

    Hotels with a NULL coordinate have no cell and are left out.
    """
    return hotels.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id",
        "name",
        grid_cell("latitude", digits).alias("cell_lat"),
        grid_cell("longitude", digits).alias("cell_lng"),
    )


def weather_cells(weather: DataFrame, digits: int = 1) -> DataFrame:
    """Weather rows with their grid cell."""
    return weather.withColumn("cell_lat", grid_cell("lat", digits)).withColumn("cell_lng", grid_cell("lng", digits))


def _whole_degree(cell: str) -> Column:
    """The whole degree below a cell's coordinate; what lies off the globe counts to its edge."""
    return F.floor(F.greatest(F.least(F.col(cell), F.lit(180.0)), F.lit(-180.0))).cast("int")


def near_cells(readings: DataFrame, cells: DataFrame) -> DataFrame:
    """Readings in a one-degree square that holds any of ``cells``.

    A cheap filter ahead of a join by cell: readings far from all cells need not be shuffled.
    The globe has some 65,000 such squares, so they fit into every task however many cells there are.
    """
    squares = cells.select(_whole_degree("cell_lat").alias("square_lat"), _whole_degree("cell_lng").alias("square_lng")).distinct()
    same_square = (_whole_degree("cell_lat") == F.col("square_lat")) & (_whole_degree("cell_lng") == F.col("square_lng"))
    return readings.join(F.broadcast(squares), same_square, "left_semi")


def join_weather_grid(hotels: DataFrame, weather: DataFrame, digits: int = 1) -> DataFrame:
    """Every (hotel, weather row) pair in the same grid cell, with no date condition.

    The hotel's rounded coordinates replace its stored ones.  Points just across a
    cell edge do not match.  Hotel cells are the small side.
    """
    cells = hotel_cells(hotels, digits)
    readings = near_cells(weather_cells(weather, digits), cells)
    joined = readings.join(cells, on=["cell_lat", "cell_lng"], how="inner")
    return joined.select(
        "id",
        "name",
        F.col("cell_lat").alias("latitude"),
        F.col("cell_lng").alias("longitude"),
        "lng",
        "lat",
        "avg_tmpr_f",
        "avg_tmpr_c",
        "wthr_date",
    )
