"""Strictly parse JSON with an unknown schema into variants, returning null instead of raising on invalid input.

``from_json`` would accept single quotes and trailing text, and coerce any value in a string field to a string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column, evaluate_once


def parse_strict(text: ColumnOrName) -> Column:
    """Parse text that is exactly one JSON value; null otherwise. Duplicate keys require ``session.apply_defaults``.

    Spark's parser ignores anything after the first value. To detect trailing text, the input is wrapped in an array
    with its own hash appended as a sentinel. The input is a single value only if the sentinel is parsed at index 1.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return evaluate_once(
        wrapped,
        lambda array: F.when(
            F.try_variant_get(array, "$[1]", "string") == sentinel,
            value_at(array, "$[0]"),
        ),
    )


def parse_object(text: ColumnOrName) -> Column:
    """Like ``parse_strict``, but null for non-objects. A regex pre-check skips the expensive parser for plain text."""
    return F.when(as_column(text).rlike(r"\A\s*\{"), parse_strict(text))


def extract_braced_span(text: ColumnOrName) -> Column:
    """Return the substring from the first ``{`` to the last ``}``, or ``''`` if there is none."""
    return F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a path: SQL null if the path is missing, a variant null if the value is a JSON null."""
    return F.try_variant_get(value, path, "variant")


def as_object(value: ColumnOrName) -> Column:
    """Return a JSON object as a map of variants; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string; null for any other value."""
    return _extract_if_type(value, "STRING")


def as_integer(value: ColumnOrName) -> Column:
    """Return the value of a JSON integer (no fraction or exponent); null for any other value."""
    return _extract_if_type(value, "BIGINT")


def as_string_array(value: ColumnOrName) -> Column:
    """Return a JSON array whose elements are all strings; null for any other value."""
    return evaluate_once(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda items: F.when(
            F.forall(items, lambda item: F.schema_of_variant(item) == "STRING"),
            items.cast("array<string>"),
        ),
    )


def _extract_if_type(value: ColumnOrName, sql_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == sql_type, F.try_variant_get(value, "$", sql_type)
    )
