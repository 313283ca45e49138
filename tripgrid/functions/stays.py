"""Stay-type classification by number of nights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.dates import ident
from tripgrid.schemas import STAY_TYPES


def stay_type_sql(nights: str) -> str:
    """SQL text labelling a stay by its nights; the first matching rule wins.

    NULL, zero or negative, or over 30 nights is erroneous; 1 is short; 2-7 standard;
    8-14 standard extended; 15-28 long.  Stays of 29 and 30 nights get no label.
    """
    erroneous, short, standard, extended, long_ = STAY_TYPES
    n = nights
    return (
        f"CASE WHEN {n} IS NULL OR {n} <= 0 OR {n} > 30 THEN '{erroneous}' "
        f"WHEN {n} = 1 THEN '{short}' "
        f"WHEN {n} BETWEEN 2 AND 7 THEN '{standard}' "
        f"WHEN {n} BETWEEN 8 AND 14 THEN '{extended}' "
        f"WHEN {n} BETWEEN 15 AND 28 THEN '{long_}' END"
    )


def stay_type(nights) -> Column:
    """Stay type of a nights column (name or Column); see ``stay_type_sql``."""
    if isinstance(nights, str):
        return F.expr(stay_type_sql(ident(nights)))
    erroneous, short, standard, extended, long_ = STAY_TYPES
    return (
        F.when(nights.isNull() | (nights <= 0) | (nights > 30), F.lit(erroneous))
        .when(nights == 1, F.lit(short))
        .when(nights.between(2, 7), F.lit(standard))
        .when(nights.between(8, 14), F.lit(extended))
        .when(nights.between(15, 28), F.lit(long_))
    )


# Order in which equal counts are resolved: standard extended wins over standard.
DOMINANCE_ORDER = [
    "erroneous_stay_cnt",
    "short_stay_cnt",
    "standard_extended_stay_cnt",
    "standard_stay_cnt",
    "long_stay_cnt",
]


def dominant_stay_type(prefix: str = "") -> Column:
    """Name of the largest of the five count columns, without its ``_cnt`` suffix.

    Ties go to the earlier name in ``DOMINANCE_ORDER``, so all zeros give
    ``erroneous_stay``.  Counts are expected to be non-NULL.
    """
    top = "greatest(" + ", ".join(ident(prefix + c) for c in STAY_TYPES) + ")"
    branches = " ".join(
        f"WHEN {ident(prefix + name)} = {top} THEN '{name[: -len('_cnt')]}'" for name in DOMINANCE_ORDER
    )
    return F.expr(f"CASE {branches} END")
