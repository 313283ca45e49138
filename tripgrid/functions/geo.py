"""Coordinate expressions: grid cells, whole-degree rounding and geohash cells.

The geohash is computed with integer arithmetic on Spark columns (no UDF), so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grid_cell(c, digits: int = 1) -> Column:
    """Round a coordinate to ``digits`` decimals, halves away from zero.

    ``round`` goes by a number's decimal text, which costs more than all else in a join by cell.
    It is left to the values near a half, where the text decides; elsewhere the nearest
    multiple is the same number.
    """
    value, scale = _col(c), float(10**digits)
    scaled = value * scale
    nearest = F.rint(scaled)
    clear = (F.abs(scaled) < 1e9) & (F.abs(scaled - nearest) < 0.499)
    # Adding 0.0 turns a negative zero into the plain one that ``round`` gives.
    return F.when(clear, (nearest + 0.0) / scale).otherwise(F.round(value, digits))


def whole_degrees(c) -> Column:
    """Round a coordinate to whole degrees, halves to even."""
    return F.bround(_col(c), 0)


def _cell_index_sql(value: str, low: float, span: float, bits: int) -> str:
    """SQL text of the index of the cell holding ``value`` when [low, low+span] is cut into 2**bits.

    A value on a cell edge belongs to the upper cell and values outside the range
    are clamped to the first or last cell.  The floating estimate is corrected by
    one step against the exact edges (edges are dyadic fractions of the span, so
    they are exact doubles).
    """
    cells = 1 << bits
    width = repr(span / cells)
    est = f"least(greatest(CAST(floor(({value} - ({low!r})) / {width}) AS BIGINT), 0), {cells - 1})"
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN {value} >= {low + span!r} THEN {cells - 1} "
        f"WHEN {value} < {low!r} THEN 0 "
        f"WHEN {value} < ({low!r}) + {est} * {width} AND {est} > 0 THEN {est} - 1 "
        f"WHEN {value} >= ({low!r}) + ({est} + 1) * {width} AND {est} < {cells - 1} THEN {est} + 1 "
        f"ELSE {est} END"
    )


def with_geohash(df: DataFrame, lat, lng, precision: int = 4, out: str = "geohash") -> DataFrame:
    """Add the standard base-32 geohash of (lat, lng) with ``precision`` characters.

    Bits alternate starting with longitude over [-180, 180] and latitude over
    [-90, 90].  NULL if either coordinate is NULL.  The two cell indexes are
    computed once as columns so the bit interleaving stays a small expression.
    """
    total = 5 * precision
    lng_bits = (total + 1) // 2
    lat_bits = total // 2
    lng_tmp, lat_tmp = f"__{out}_lng_cell", f"__{out}_lat_cell"
    staged = df.withColumn(lng_tmp, _col(lng).cast("double")).withColumn(lat_tmp, _col(lat).cast("double"))
    staged = staged.withColumns(
        {
            lng_tmp: F.expr(_cell_index_sql(f"`{lng_tmp}`", -180.0, 360.0, lng_bits)),
            lat_tmp: F.expr(_cell_index_sql(f"`{lat_tmp}`", -90.0, 180.0, lat_bits)),
        }
    )
    terms = []
    for position in range(total):
        # Even positions (from the most significant end) carry longitude bits.
        source, width = (lng_tmp, lng_bits) if position % 2 == 0 else (lat_tmp, lat_bits)
        k = position // 2
        terms.append(f"shiftleft(shiftright(`{source}`, {width - 1 - k}) & 1, {total - 1 - position})")
    code = " + ".join(terms)
    hashed = (
        f"CASE WHEN `{lng_tmp}` IS NOT NULL AND `{lat_tmp}` IS NOT NULL THEN "
        f"translate(lpad(lower(conv(CAST({code} AS STRING), 10, 32)), {precision}, '0'), "
        f"'{_CONV_DIGITS}', '{GEOHASH_ALPHABET}') END"
    )
    return staged.withColumn(out, F.expr(hashed)).drop(lng_tmp, lat_tmp)


# Digits ``conv`` produces for base 32 (lower-cased), mapped onto the geohash alphabet.
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"
