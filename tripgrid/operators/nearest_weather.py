"""Hotel-day weather without gaps: what a hotel's own cell lacks comes from the nearest point.

The search for the nearest point works on the unit sphere in space, where neither poles nor the
date line are special.  Space is cut into boxes.  Starting from few large ones, each step looks
at the smaller boxes inside those still open and closes every box whose nearest corner is
farther away than some other box reaches.  A place is therefore only ever held against the
boxes around its nearest points, however far away these are, and never against all points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripgrid.functions.dates import parse_day
from tripgrid.functions.geo import grid_cell
from tripgrid.sources.lake import stored

EARTH_RADIUS_KM = 6371.0
# The smallest boxes have sides of 2 to the -9 Earth radii, about 12 km; a step cuts a side in four.
FINEST, STEP = 10, 2
AXES = ("x", "y", "z")
# Distances count as equal up to a millimetre, and squares of them on the unit sphere up to this.
SLACK = 1e-9


def on_earth(lat: str, lng: str) -> Column:
    """Whether both coordinates are given and within range."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def _place(lat: str, lng: str) -> dict[str, Column]:
    """A point's place on the unit sphere, per axis."""
    level = F.cos(F.radians(lat))
    return {"x": level * F.cos(F.radians(lng)), "y": level * F.sin(F.radians(lng)), "z": F.sin(F.radians(lat))}


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance between two points."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def point_days(weather: DataFrame) -> DataFrame:
    """``(lat, lng, day, sum_c, n_c, x, y, z)``: readings per point and day, with the point's smallest box."""
    readings = weather.where(on_earth("lat", "lng")).select("lat", "lng", parse_day("wthr_date", trim=False).alias("day"), "avg_tmpr_c")
    box = lambda place: F.least(F.floor((place + 1) * 2 ** (FINEST - 1)), F.lit(2**FINEST - 1)).cast("int")
    return (
        readings.dropna(subset=["day", "avg_tmpr_c"])
        .groupBy("lat", "lng", "day").agg(F.sum("avg_tmpr_c").alias("sum_c"), F.count("*").alias("n_c"))
        .withColumns({axis: box(place) for axis, place in _place("lat", "lng").items()})
    )


def nearest_readings(places: DataFrame, points: DataFrame) -> DataFrame:
    """``(latitude, longitude, day, near_c, distance_km)``: the nearest point's mean Celsius that day.

    ``places`` are distinct ``(latitude, longitude, day)`` and ``points`` a result of
    :func:`point_days`.  Equal distances go to the smaller latitude, then longitude.  Days on
    which no point has a reading are left out.
    """
    key = ["latitude", "longitude", "day"]
    box = lambda level: [F.shiftright(axis, FINEST - level).alias(axis) for axis in AXES]
    inside = [F.col(f"in_{axis}") for axis in AXES]
    still_open = places.select(*key, *(F.lit(0).alias(axis) for axis in AXES))
    for level in range(STEP, FINEST + 1, STEP):
        outer = [column.alias(f"in_{axis}") for column, axis in zip(box(level - STEP), AXES)]
        boxes = points.select("day", *outer, *box(level)).distinct()
        found = still_open.toDF(*key, *(f"in_{axis}" for axis in AXES)).join(boxes, ["day", *(f"in_{axis}" for axis in AXES)])
        # Squares of the distances to the nearest and the farthest place in each box.
        side, nearest, farthest = 2.0 ** (1 - level), F.lit(0.0), F.lit(0.0)
        for axis, place in _place("latitude", "longitude").items():
            low = F.col(axis) * side - 1
            nearest += F.pow(F.greatest(low - place, place - low - side, F.lit(0.0)), 2)
            farthest += F.pow(F.greatest(F.abs(place - low), F.abs(place - low - side)), 2)
        found = found.select(*key, *AXES, nearest.alias("nearest"), farthest.alias("farthest"))
        reach = F.min("farthest").over(W.partitionBy(*key))
        still_open = found.withColumn("reach", reach).where(F.col("nearest") <= F.col("reach") + SLACK).select(*key, *AXES)
    km = distance_km("latitude", "longitude", "lat", "lng")
    candidate = F.struct(F.round("km", 6), "lat", "lng", "km", (F.col("sum_c") / F.col("n_c")).alias("near_c"))
    best = still_open.join(points, ["day", *AXES]).withColumn("km", km).groupBy(*key).agg(F.min(candidate).alias("best"))
    return best.select(*key, "best.near_c", F.col("best.km").alias("distance_km"))


def complete_hotel_day_weather(hotels: DataFrame, weather: DataFrame, first: str, last: str) -> DataFrame:
    """``(id, weatherdate, avgc, distance_km)`` for every hotel with coordinates and day from ``first`` to ``last``.

    ``avgc`` is the mean Celsius reading in the hotel's 0.1-degree cell, with ``distance_km``
    NULL.  Where the cell has none that day, it is the mean at the nearest point with a
    reading, and ``distance_km`` says how far off that is.  Both are NULL on days without any
    reading.  Repeated readings count each time.
    """
    points = stored(point_days(weather), "point-days")
    cell = {"cell_lat": "latitude", "cell_lng": "longitude"}
    days = F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    wanted = hotels.where(on_earth("latitude", "longitude")).select(
        "id", "latitude", "longitude", *(grid_cell(c).alias(name) for name, c in cell.items()), days.alias("day")
    )
    own = points.groupBy(grid_cell("lat").alias("cell_lat"), grid_cell("lng").alias("cell_lng"), "day").agg(
        (F.sum("sum_c") / F.sum("n_c")).alias("avgc")
    )
    known = wanted.join(own, [*cell, "day"], "left")
    gaps = known.where("avgc IS NULL").select("latitude", "longitude", "day").distinct()
    return known.join(nearest_readings(gaps, points), ["latitude", "longitude", "day"], "left").select(
        "id", F.col("day").alias("weatherdate"), F.coalesce("avgc", "near_c").alias("avgc"), "distance_km"
    )
