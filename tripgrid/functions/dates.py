"""Reading text dates at the boundary.

Booking dates arrive as text that may be padded, empty, ``n/a`` or an impossible
day.  They are parsed strictly as ``YYYY-MM-DD`` after removing surrounding white
space; anything else becomes NULL instead of failing the job.

Each expression is also available as SQL text (``*_sql``) so that a whole
expression reaches the JVM in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around text values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
_WHITE_SPACE_SQL = "concat(' ', char(9), char(10), char(13), char(12), char(11))"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws_sql(sql: str) -> str:
    return f"btrim({sql}, {_WHITE_SPACE_SQL})"


def _strict_day_sql(t: str) -> str:
    """SQL text of the date that ``t`` is without any white space around it.

    The shape test (ten characters, dashes in place, a digit at the end) rules out
    the other forms a cast accepts, such as ``2017-2-3`` or ``2017-02-3T``; the cast
    then rejects other non-digits and impossible days.  Both are cheap compared with a regular expression.
    """
    return (
        f"CASE WHEN length({t}) = 10 AND substr({t}, 5, 1) = '-' AND substr({t}, 8, 1) = '-' "
        f"AND substr({t}, 10, 1) BETWEEN '0' AND '9' "
        f"THEN try_cast({t} AS DATE) END"
    )


def parse_day_sql(sql: str, trim: bool = True) -> str:
    """SQL text of ``parse_day`` applied to the SQL expression ``sql``.

    Only longer text than a date can hold one between white space, so nearly all values are
    read without trimming them.
    """
    if not trim:
        return _strict_day_sql(sql)
    return f"CASE WHEN length({sql}) > 10 THEN {_strict_day_sql(strip_ws_sql(sql))} ELSE {_strict_day_sql(sql)} END"


def nights_sql(check_in: str, check_out: str) -> str:
    """SQL text of the nights between two text date columns."""
    return f"datediff({parse_day_sql(ident(check_out))}, {parse_day_sql(ident(check_in))})"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(ident(c)))
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_day(c, trim: bool = True) -> Column:
    """Text to DATE: exactly ``YYYY-MM-DD`` and a real calendar day, else NULL."""
    if isinstance(c, str):
        return F.expr(parse_day_sql(ident(c), trim))
    text = strip_ws(c) if trim else c
    at = lambda place: F.substring(text, place, 1)
    shaped = (F.length(text) == 10) & (at(5) == "-") & (at(8) == "-") & at(10).between("0", "9")
    return F.when(shaped, text.try_cast("date"))


def parse_time(c: str) -> Column:
    """Text to a UTC timestamp: exactly ``YYYY-MM-DD HH:MM:SS`` and a real time, else NULL.

    Surrounding white space is removed first.  The session's time zone plays no part.
    """
    text = strip_ws(c)
    day = parse_day(F.substring(text, 1, 10), trim=False)
    clock = F.substring(text, 11, 20)
    part = lambda start: F.substring(clock, start, 2).cast("int")
    seconds = F.unix_date(day) * F.lit(86400).cast("long") + part(2) * 3600 + part(5) * 60 + part(8)
    return F.when(day.isNotNull() & clock.rlike("^ ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), F.timestamp_seconds(seconds))


def nights_between(check_in: str, check_out: str) -> Column:
    """Nights of a stay: check-out day minus check-in day, NULL if either is NULL."""
    return F.expr(nights_sql(check_in, check_out))


def month_of(day: Column) -> Column:
    """Two-digit calendar month ``'01'``-``'12'`` of a date; years are merged."""
    return F.lpad(F.month(_col(day)).cast("string"), 2, "0")
