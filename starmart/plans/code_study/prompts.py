"""Build requests that ask a hosted language model to explain a code file."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.code_study.corpus import corpus_scan, filter_readable
from starmart.sources.layers import Snapshot, output_layer

REQUESTS_FOLDER = "requests"
PROMPT_LAYER = "prompt"

EXPLANATION = "code_explanation"
EXERCISES = "suggested_exercises"
READING = "recommended_documentation"

# The (min, max) number of items requested from the model for each list.
LIST_LENGTHS = {EXERCISES: (2, 3), READING: (2, 4)}


def _build_array_schema(field: str, item_description: str) -> dict[str, object]:
    min_items, max_items = LIST_LENGTHS[field]
    return {
        "type": "array",
        "items": {"type": "string"},
        "description": f"{min_items} to {max_items} {item_description}.",
    }


# Function-calling schema that defines the structure of the model's answer.
ANALYSIS_FUNCTION_SCHEMA = {
    "name": "return_analysis",
    "description": "Hand back the study notes for one file.",
    "parameters": {
        "type": "object",
        "properties": {
            EXPLANATION: {
                "type": "string",
                "description": "What the file does, in plain words.",
            },
            EXERCISES: _build_array_schema(
                EXERCISES, "tasks that practise its techniques, without solutions"
            ),
            READING: _build_array_schema(READING, "titles or links to read next"),
        },
        "required": [EXPLANATION, EXERCISES, READING],
    },
}


@dataclass(frozen=True)
class Prompt:
    """Model name, prompt text and sampling parameters for a request."""

    model: str = "review-model"
    system_message: str = "You teach programming by explaining real code, in English."
    instruction: str = "Answer by calling return_analysis."
    temperature: float = 0.2
    max_tokens: int = 1200


DEFAULT_PROMPT = Prompt()


def resolve_prompt(
    spark: SparkSession, out_dir: str | None, **overrides: str | None
) -> Prompt:
    """Return the prompt for the study in ``out_dir``, applying non-None overrides and saving them for later jobs."""
    layer = output_layer(spark, out_dir, PROMPT_LAYER)
    stored = Prompt(**layer.current().settings) if layer.is_loaded() else DEFAULT_PROMPT
    prompt = replace(
        stored,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    if prompt != stored:
        with layer.replace() as snapshot:
            snapshot.settings = asdict(prompt)
    return prompt


def build_requests(code_files: DataFrame, prompt: Prompt = DEFAULT_PROMPT) -> DataFrame:
    """Build the ``user_message`` (with the full file text) and JSON ``request`` body for each readable code file."""
    user_message = F.concat(
        F.lit("Please analyze the file named "),
        "name",
        F.lit(f". {prompt.instruction}\n\n---\n\n"),
        "text",
        F.lit("\n\n---"),
    )
    content_by_role = {
        "system": F.lit(prompt.system_message),
        "user": F.col("user_message"),
    }
    messages = [
        F.struct(F.lit(role).alias("role"), content.alias("content"))
        for role, content in content_by_role.items()
    ]
    request = F.struct(
        F.lit(prompt.model).alias("model"),
        F.array(*messages).alias("messages"),
        F.parse_json(F.lit(json.dumps([ANALYSIS_FUNCTION_SCHEMA]))).alias("functions"),
        F.lit(prompt.temperature).alias("temperature"),
        F.lit(prompt.max_tokens).alias("max_tokens"),
        F.lit(False).alias("stream"),
    )
    file_messages = filter_readable(code_files).select(
        "file_id", user_message.alias("user_message")
    )
    return file_messages.withColumn("request", F.to_json(request))


def write_requests(requests: DataFrame, snapshot: Snapshot) -> None:
    """Write requests as JSON Lines, one record ``{"file_id": ..., "request": {...}}`` per file."""
    record = F.concat(
        F.lit('{"file_id":'), "file_id", F.lit(',"request":'), "request", F.lit("}")
    )
    requests.select(record).write.text(snapshot.path_of(REQUESTS_FOLDER))


def read_requests(snapshot: Snapshot) -> DataFrame:
    """Read the output of ``write_requests``, with each ``request`` as a JSON string."""
    reader = snapshot.spark.read.schema("file_id bigint, request string")
    return reader.json(snapshot.path_of(REQUESTS_FOLDER), mode="FAILFAST")


def analysis_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_dir: str | None = None,
    model: str | None = None,
    system_message: str | None = None,
    instruction: str | None = None,
) -> DataFrame:
    """Write and return one model request per readable code file, overwriting previous requests.

    The model name and prompt text are saved in ``out_dir`` so that later jobs in the study reuse them.
    """
    prompt = resolve_prompt(
        spark,
        out_dir,
        model=model,
        system_message=system_message,
        instruction=instruction,
    )
    requests = build_requests(corpus_scan(spark, data_dir, tree_dir), prompt)
    with output_layer(spark, out_dir, REQUESTS_FOLDER).replace() as snapshot:
        write_requests(requests, snapshot)
    return requests
