"""Validate delimited lines against a schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.functions.delimited import (
    field_text,
    is_well_formed_record,
    split_fields,
    parse_typed_value,
)


def read_records(
    lines: DataFrame, text_col: str, schema: StructType, delimiter: str = ";"
) -> DataFrame:
    """Parse ``text_col`` as one record per row, adding the schema's columns and the validation results.

    ``well_shaped`` is false if a quote is misplaced or the number of fields is wrong. Otherwise ``bad_fields`` lists,
    in column order, each ``column`` and ``value`` that is not a valid number or date. Bad lines never fail the job.
    """
    split = lines.withColumn("_fields", split_fields(text_col, delimiter)).withColumn(
        "well_shaped",
        is_well_formed_record(text_col, "_fields", delimiter, len(schema)),
    )
    unquoted = split.withColumn(
        "_texts", F.when(F.col("well_shaped"), F.transform("_fields", field_text))
    )

    raw = {field.name: F.get("_texts", index) for index, field in enumerate(schema)}
    typed = {
        field.name: parse_typed_value(raw[field.name], field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    parse_errors = [
        F.when(
            F.isnull(name) & F.isnotnull(raw[name]),
            F.struct(F.lit(name).alias("column"), raw[name].alias("value")),
        )
        for name in typed
    ]
    records = unquoted.withColumns(raw | typed).withColumn(
        "bad_fields", F.array_compact(F.array(*parse_errors))
    )
    return records.drop("_fields", "_texts")
