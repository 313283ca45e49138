"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from tripgrid.functions.dates import month_of, nights_between, parse_day, strip_ws
from tripgrid.functions.geo import grid_cell, whole_degrees, with_geohash
from tripgrid.functions.stays import dominant_stay_type, stay_type

__all__ = [
    "dominant_stay_type",
    "grid_cell",
    "month_of",
    "nights_between",
    "parse_day",
    "stay_type",
    "strip_ws",
    "whole_degrees",
    "with_geohash",
]
