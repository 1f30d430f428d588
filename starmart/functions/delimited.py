"""Strict parsing of delimited records.

Spark's CSV reader tolerates misplaced quotes, padded numbers and thousands separators, so ``1,5`` can be parsed as 15.
These expressions reject such input instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

from starmart.functions.columns import ColumnOrName, as_column

# The accepted text format for each data type.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: ColumnOrName, delimiter: str) -> Column:
    """Split a line into fields, preserving quotes. Splitting stops at a misplaced or unclosed quote."""
    escaped_delimiter = re.escape(delimiter)
    field_pattern = (
        rf'\G((?>[^"{escaped_delimiter}]*)|(?:"(?>[^"]*)")++){escaped_delimiter}'
    )
    return F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), F.lit(field_pattern), 1
    )


def is_well_formed_record(
    line: ColumnOrName, fields: ColumnOrName, delimiter: str, field_count: int
) -> Column:
    """True if ``split_fields`` found the expected number of fields and consumed the whole line."""
    return (F.size(fields) == field_count) & (
        F.array_join(fields, delimiter) == as_column(line)
    )


def field_text(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted and ``''`` if quoted."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_typed_value(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as a number or date; null if it is malformed, overflows the type or is not a valid date."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type(data_type)]}\z"), text.try_cast(data_type)
    )
