"""Date and calendar expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column, literal_array


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def quarter_label(date: ColumnOrName) -> Column:
    """Return the quarter as ``q1`` to ``q4``."""
    return F.concat(F.lit("q"), F.quarter(date).cast("string"))


def month_name(date: ColumnOrName, names: Sequence[str]) -> Column:
    """Look up the month in twelve ``names``, starting with January. Spark's date formats only support English."""
    return F.element_at(literal_array(names, "string"), F.month(date))


def weekday_name(date: ColumnOrName, names: Sequence[str]) -> Column:
    """Look up the weekday in seven ``names``, starting with Monday."""
    return F.get(literal_array(names, "string"), F.weekday(date))


def is_inverted(start: ColumnOrName, end: ColumnOrName) -> Column:
    """True if the start is after the end; null if either is null."""
    return as_column(start) > as_column(end)


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return end minus start in days: 0 for the same day, null if either is null or the start is after the end."""
    return F.when(~is_inverted(start, end), F.datediff(end, start))
