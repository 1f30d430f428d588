"""Exact arithmetic on monetary amounts. Precision and scale are always explicit, as a bare ``decimal`` has scale 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column

TOTAL_TYPE = "decimal(28,2)"


def to_amount(value: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Cast to an exact decimal, rounding half away from zero. Malformed text fails the job in ANSI mode."""
    return as_column(value).cast(f"decimal({precision},{scale})")


def try_to_amount(value: ColumnOrName) -> Column:
    """Cast a string or any numeric type to ``decimal(18,2)``; null if it is malformed, non-finite or out of range.

    Strings must be ASCII digits with an optional sign, decimal point and exponent. ASCII whitespace is trimmed first.
    """
    text = F.btrim(as_column(value).cast("string"), F.lit(" \t\n\v\f\r"))
    # Spark rejects extreme exponents, or casts them slowly, even when the value rounds to zero.
    is_zero = text.rlike(r"\A[^1-9eE]*+[eE]|[eE]-0*+[1-9][0-9]{6}")
    amount = F.when(is_zero, "0").otherwise(text).try_cast("decimal(18,2)")
    return F.when(
        text.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"),
        amount,
    )


def total(amount: ColumnOrName) -> Column:
    """Sum amounts or subtotals as ``TOTAL_TYPE``; null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Like ``total``, but 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
