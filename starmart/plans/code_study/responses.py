"""Parse raw model responses into typed analyses.

Model output has no guaranteed format, so each response goes through a fallback chain. The first matching step sets
its ``status``:

``request_failed``  the call itself failed
``no_choices``      the body is not a JSON object with at least one choice
``function_call``   the first choice calls the analysis function with a non-empty JSON object
``content_json``    its entire content is a JSON object with an explanation
``headings``        its content is prose from which an explanation or a list can be extracted
``raw``             none of the above; the text is kept unchanged

Every step is a column expression that yields null on malformed input, so no response can fail a job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import outline
from starmart.functions import strict_json as J
from starmart.functions.text import strip_white_space
from starmart.operators.rows import filter_without_pushdown, latest_per_key
from starmart.plans.code_study.prompts import (
    EXERCISES,
    EXPLANATION,
    LIST_LENGTHS,
    READING,
)
from starmart.session import apply_defaults
from starmart.sources.layers import replace_table
from starmart.sources.tables import MODEL_RESPONSES

ANALYSES_TABLE = "analyses"
RESPONSE_ORDER = ("received_at", "response_id")
ANSWER_FIELDS = (EXPLANATION, EXERCISES, READING)

FAILED_STATUSES = ("request_failed", "no_choices")
STRUCTURED_STATUSES = ("function_call", "content_json")
UNSTRUCTURED_STATUSES = ("headings", "raw")

# Heading prefixes that identify each list in a prose answer.
HEADINGS = {
    EXERCISES: ("2.", "exercises", "suggested exercises"),
    READING: ("3.", "documentation", "recommended documentation"),
}


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each file, even if an earlier one was better."""
    return latest_per_key(responses, ["file_id"], RESPONSE_ORDER)


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """Parse each body and add its first ``choice``, its reported ``tokens`` and, for failures, a ``status``."""
    apply_defaults(responses.sparkSession)
    prompt_tokens, completion_tokens = (
        F.zeroifnull(J.as_integer(J.value_at("body", f"$.usage.{kind}_tokens")))
        for kind in ("prompt", "completion")
    )
    return (
        responses.withColumn("body", J.parse_strict("response"))
        .withColumns(
            {
                "choice": J.value_at("body", "$.choices[0]"),
                "tokens": F.try_add(prompt_tokens, completion_tokens),
            }
        )
        .withColumn(
            "status",
            F.when(F.isnotnull("error"), "request_failed").when(
                F.isnull("choice"), "no_choices"
            ),
        )
    )


def extract_structured_answers(responses: DataFrame) -> DataFrame:
    """Add the first choice's ``content`` and, for structured responses, the parsed ``answer`` and its ``status``."""
    has_message_call = ~F.to_json(J.value_at("choice", "$.message.function_call")).isin(
        "null", "{}", "[]", '""'
    )
    arguments = F.coalesce(
        J.value_at("choice", "$.message.function_call.arguments"),
        F.when(has_message_call, None).otherwise(
            J.value_at("choice", "$.function_call.arguments")
        ),
    )
    text_columns = {
        "message_content": J.value_at("choice", "$.message.content"),
        "text": J.value_at("choice", "$.text"),
    }
    content = F.coalesce(*[F.nullif(name, F.lit("")) for name in text_columns])
    parsed_arguments = F.coalesce(
        J.parse_strict("arguments"), J.parse_object(J.extract_braced_span("arguments"))
    )
    status = F.when(F.size("called") > 0, "function_call").when(
        F.map_contains_key("said", EXPLANATION), "content_json"
    )
    answer = F.when(F.col("status") == "function_call", F.col("called")).when(
        F.col("status") == "content_json", F.col("said")
    )
    return (
        parse_response_bodies(responses)
        .withColumns({"arguments": arguments, **text_columns})
        .withColumns({name: J.as_string(name) for name in ("arguments", *text_columns)})
        .withColumn("content", content)
        .withColumns(
            {
                "called": J.as_object(parsed_arguments),
                "said": J.as_object(J.parse_object("content")),
            }
        )
        .withColumn("status", F.coalesce("status", status))
        .withColumn("answer", answer)
    )


def parse_analyses(responses: DataFrame) -> DataFrame:
    """Run the full fallback chain, adding ``status`` and the three answer fields, all non-null."""
    explanation, exercises, reading = (F.col(field) for field in ANSWER_FIELDS)
    has_parsed_content = (
        (explanation != "") | (F.size(exercises) > 0) | (F.size(reading) > 0)
    )
    status = F.col("status")
    fallback_message = (
        F.when(status == "request_failed", F.concat(F.lit("Request failed: "), "error"))
        .when(
            status == "no_choices",
            F.concat_ws("", F.lit("No choices returned: "), "response"),
        )
        .when(
            status == "raw",
            F.concat(F.lit("Raw response:\n"), F.coalesce("content", "response")),
        )
    )
    return (
        _with_answer_fields(responses)
        .withColumn(
            "status",
            F.coalesce(status, F.when(has_parsed_content, "headings").otherwise("raw")),
        )
        .withColumn(EXPLANATION, F.coalesce(fallback_message, explanation))
        .select(
            "response_id", "file_id", "received_at", "tokens", "status", *ANSWER_FIELDS
        )
    )


def _with_answer_fields(responses: DataFrame) -> DataFrame:
    """Add the answer fields from the structured answer, falling back to prose ``sections``, then to empty values."""
    prose = F.when(F.isnull("status"), F.col("content"))
    is_structured = F.isnotnull("answer")
    json_explanation = strip_white_space(J.as_string(_get_answer_field(EXPLANATION)))
    list_columns = {
        field: F.when(
            is_structured,
            F.coalesce(J.as_string_array(_get_answer_field(field)), F.array()),
        ).otherwise(outline.extract_section_items("sections", prefixes))
        for field, prefixes in HEADINGS.items()
    }
    return (
        extract_structured_answers(responses)
        .withColumn(
            "sections",
            outline.split_sections(prose, HEADINGS[EXERCISES] + HEADINGS[READING]),
        )
        .withColumns(
            {
                EXPLANATION: F.coalesce(
                    json_explanation,
                    outline.extract_introduction("sections"),
                    F.lit(""),
                ),
                **list_columns,
            }
        )
    )


def _get_answer_field(field: str) -> Column:
    return F.try_element_at("answer", F.lit(field))


def response_analyses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed analysis for every response."""
    analyses = parse_analyses(
        _deduplicate_responses(MODEL_RESPONSES.read(spark, data_dir))
    ).drop("received_at", "tokens")
    return replace_table(analyses, out_dir, ANALYSES_TABLE)


def response_json_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the structured answers, recovering JSON arguments that are wrapped in other text."""
    structured = filter_without_pushdown(
        _with_answer_fields(_read_successful_responses(spark, data_dir)),
        F.isnotnull("answer"),
    )
    return structured.select("response_id", "file_id", "status", *ANSWER_FIELDS)


def response_heading_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the prose answers at their headings into explanation, exercises and reading list."""
    prose = filter_without_pushdown(
        _with_answer_fields(_read_successful_responses(spark, data_dir)),
        F.isnotnull("sections"),
    )
    return prose.select("response_id", *ANSWER_FIELDS)


def response_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of structured answers that violate the requested schema or list length limits."""
    lengths = {
        f"{field}_length": F.array_size(J.as_string_array(_get_answer_field(field)))
        for field in LIST_LENGTHS
    }
    answers = extract_structured_answers(
        _read_successful_responses(spark, data_dir)
    ).withColumns(lengths)
    checks = F.when(
        F.isnotnull("answer"), F.array(*map(_validate_field, ANSWER_FIELDS))
    )
    return answers.select("response_id", "file_id", F.inline(checks)).filter(
        F.isnotnull("problem")
    )


def _validate_field(field: str) -> Column:
    value = _get_answer_field(field)
    violation = F.when(F.isnull(value), "missing").when(
        F.is_variant_null(value), "null"
    )
    if field in LIST_LENGTHS:
        item_count, (min_items, max_items) = (
            F.col(f"{field}_length"),
            LIST_LENGTHS[field],
        )
        violation = violation.when(F.isnull(item_count), "wrong_type")
        violation = violation.when(item_count < min_items, "too_few").when(
            item_count > max_items, "too_many"
        )
    else:
        item_count = F.lit(None).cast("int")
        violation = violation.when(F.isnull(J.as_string(value)), "wrong_type")
    return F.struct(
        F.lit(field).alias("field"),
        violation.alias("problem"),
        item_count.alias("items"),
    )


def _read_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _deduplicate_responses(
        MODEL_RESPONSES.read(spark, data_dir).filter(F.isnull("error"))
    )


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate on ``response_id``. Rows sharing an id are identical redeliveries, so bodies are not compared."""
    return responses.dropDuplicates(["response_id"])
