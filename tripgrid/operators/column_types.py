"""The types that the values of text columns have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.dates import parse_day

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"(?i)^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$|^[+-]?(nan|inf|infinity)$"
CLOCK = r"^ ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


# From the narrowest to the widest: each number type holds the ones before it, and a timestamp the dates.
TYPES = ["int", "bigint", "double", "date", "timestamp", "string"]
INT, BIGINT, DOUBLE, DATE, TIMESTAMP, STRING = range(len(TYPES))


def _narrowest_type(text: Column, whole: Column) -> Column:
    """The place in ``TYPES`` of the first type that a text reads as; blanks around it are part of it.

    ``whole`` is the text's value if it is a whole number of up to 64 bits.
    """
    first_day = parse_day(F.substring(text, 1, 10), trim=False).isNotNull()
    return (
        F.when(whole.between(-(2**31), 2**31 - 1), INT)
        .when(whole.isNotNull(), BIGINT)
        .when(text.rlike(NUMBER), DOUBLE)
        .when(parse_day(text, trim=False).isNotNull(), DATE)
        .when((F.length(text) == 19) & first_day & F.substring(text, 11, 20).rlike(CLOCK), TIMESTAMP)
        .when(text.isNotNull(), STRING)
    )


def column_types(table: DataFrame) -> DataFrame:
    """``(column_name, type, filled)`` for each of the text columns of ``table``.

    ``filled`` counts the values that are neither NULL nor empty, and ``type`` is the first of
    int, bigint, double, date and timestamp as which all of them read, or else string: a single
    odd value decides.  A column without values is string.  All columns are counted in one
    pass over the table, and each value is tested only up to the first type that it reads as.
    """
    names = table.sparkSession.createDataFrame([(name, None) for name in table.columns], "column_name string, text string")
    values = [F.struct(F.lit(name).alias("column_name"), F.col("`" + name.replace("`", "``") + "`").alias("text")) for name in table.columns]
    # The names alone make sure that columns of an empty table are reported too.
    cells = table.select(F.inline(F.array(*values))).union(names).where("coalesce(text, ' ') != ''")
    text = F.col("text")
    # Read once as 64 bits: a cast to 32 bits raises, and catches, an error for each larger number.
    numbers = cells.withColumn("whole", F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint")))
    kinds = numbers.select("column_name", _narrowest_type(text, F.col("whole")).alias("kind"))
    found = kinds.groupBy("column_name").agg(F.min("kind").alias("least"), F.max("kind").alias("most"), F.count("kind").alias("filled"))
    # Numbers and dates have only text in common.
    mixed = (F.col("least") <= DOUBLE) & (F.col("most") > DOUBLE)
    kind = F.when(mixed | F.col("most").isNull(), "string").otherwise(F.get(F.array(*map(F.lit, TYPES)), F.col("most")))
    return found.select("column_name", kind.alias("type"), "filled")
