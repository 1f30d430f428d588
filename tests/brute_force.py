"""Brute-force Python reference implementations for the jobs that have no SQL definition."""

import contextlib
import json
import re
from collections import Counter
from collections.abc import Mapping
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.types import StructType

LIST_FIELDS = ("suggested_exercises", "recommended_documentation")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return len(left + right) <= max_edits
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 0), (0, 1), (1, 1))
    )


def pagerank(
    edge_weights: Mapping[tuple[str, str], int], iterations: int
) -> list[tuple]:
    edges = [
        (("unit", unit), ("contractor", contractor), weight)
        for (unit, contractor), weight in edge_weights.items()
    ]
    edges += [(dst, src, weight) for src, dst, weight in edges]
    out_weights = Counter()
    for node, _, weight in edges:
        out_weights[node] += weight
    scores = {node: 1 / len(out_weights) for node in out_weights}
    for _ in range(iterations):
        next_scores = {node: 0.15 / len(out_weights) for node in out_weights}
        for src, dst, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return [(*node, out_weights[node], score) for node, score in scores.items()]


def split_export_line(line: str) -> list[str | None] | None:
    """Split a semicolon-delimited line into fields, or return None if its quoting is malformed."""
    fields, state = [None], "start"
    for character in line:
        if character == ";" and state != "quoted":
            fields.append(None)
            state = "start"
        elif character == '"' and state in ("start", "quoted"):
            fields[-1] = fields[-1] or ""
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] = (fields[-1] or "") + character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else fields


def parse_export_value(text: str | None, type_name: str) -> object:
    if text is None or type_name == "string":
        return text
    if type_name == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if type_name == "decimal" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
        )
        if abs(amount) < 10**16:
            return amount
    if type_name in ("integer", "long") and re.fullmatch("-?[0-9]+", text):
        limit = 2**31 if type_name == "integer" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)


def parse_export_record(
    line: str, schema: StructType
) -> tuple[list | None, tuple | None]:
    """Parse a line into ``(values, None)``, or ``(None, (reason, bad_column, bad_value))`` if it is invalid."""
    fields = split_export_line(line)
    if fields is None or len(fields) != len(schema):
        return None, ("shape", None, None)
    values = []
    for text, column in zip(fields, schema, strict=True):
        try:
            values.append(parse_export_value(text, column.dataType.typeName()))
        except ValueError:
            return None, ("value", column.name, text)
    return values, None


def code_files(files: list[dict]) -> list[dict]:
    code_files = []
    for file in files:
        directory, _, name = file["path"].rpartition("/")
        is_excluded = (
            re.search(r"\.github|venv|__pycache__", directory)
            or file["path"] == "explain_code.py"
        )
        if name.endswith((".py", ".sql")) and not is_excluded:
            text = re.sub(
                "\r\n?", "\n", (file["content"] or b"").decode(errors="ignore")
            )
            code_files.append(
                file
                | {"name": name, "text": text if file["read_error"] is None else None}
            )
    return code_files


def _parse_json_values(*texts: object) -> list:
    """Parse each input as strict JSON, skipping those that are invalid."""
    values = []
    for text in texts:
        with contextlib.suppress(TypeError, ValueError):
            values.append(json.loads(text, parse_constant=int))
    return values


def _get_nested_value(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_string_list(value: object) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def _parse_outline(content: str) -> list:
    heading_patterns = {
        1: r"2\.|(suggested )?exercises",
        2: r"3\.|(recommended )?documentation",
    }
    sections = [(0, [])]
    for line in re.sub("\r\n?", "\n", content).removesuffix("\n").split("\n"):
        matched_kinds = [
            kind
            for kind, pattern in heading_patterns.items()
            if re.match(pattern, line.strip().lower())
        ]
        if matched_kinds:
            sections.append((matched_kinds[0], []))
        else:
            sections[-1][1].append(line)
    lines_by_kind = {0: [], 1: [], 2: []} | {
        kind: lines for kind, lines in sections if lines
    }
    return [
        "\n".join(lines_by_kind[0]).strip(),
        *(
            [x.strip("-* ").strip() for x in lines_by_kind[kind] if x.strip()]
            for kind in heading_patterns
        ),
    ]


def parse_response(row: dict) -> dict:
    """Return the response row with its parse status, three answer fields, token count, and JSON answer or outline."""
    body = next(iter(_parse_json_values(row["response"])), None)
    token_counts = [
        _get_nested_value(body, "usage", f"{token_type}_tokens")
        for token_type in ("prompt", "completion")
    ]
    row = row | {
        "tokens": sum(n for n in token_counts if type(n) is int),
        "answer": None,
        "outline": None,
    }
    match row["error"], _get_nested_value(body, "choices"):
        case None, [choice, *_]:
            return row | _parse_choice(choice, row["response"])
        case None, _:
            return row | {
                "status": "no_choices",
                "fields": ["No choices returned: " + (row["response"] or ""), [], []],
            }
    return row | {
        "status": "request_failed",
        "fields": ["Request failed: " + row["error"], [], []],
    }


def _parse_choice(choice: object, response: str) -> dict:
    arguments = _get_nested_value(
        _get_nested_value(choice, "message", "function_call")
        or _get_nested_value(choice, "function_call"),
        "arguments",
    )
    json_candidates = (
        re.findall(r"(?s)\{.*\}", arguments) if isinstance(arguments, str) else []
    )
    texts = [
        _get_nested_value(choice, "message", "content"),
        _get_nested_value(choice, "text"),
    ]
    content = next((text for text in texts if isinstance(text, str) and text), None)
    match _parse_json_values(arguments, *json_candidates), _parse_json_values(content):
        case [dict(answer), *_], _ if answer:
            status = "function_call"
        case _, [{"code_explanation": _} as answer]:
            status = "content_json"
        case _:
            outline = content and _parse_outline(content)
            if outline and any(outline):
                return {"status": "headings", "fields": outline, "outline": outline}
            return {
                "status": "raw",
                "fields": [f"Raw response:\n{content or response}", [], []],
                "outline": outline,
            }
    explanation = answer.get("code_explanation")
    list_values = [
        answer[name] if is_string_list(answer.get(name)) else [] for name in LIST_FIELDS
    ]
    fields = [explanation.strip() if type(explanation) is str else "", *list_values]
    return {"status": status, "answer": answer, "fields": fields}


def parse_responses(responses: list[dict]) -> list[dict]:
    """Deduplicate and parse responses, ordered from earliest to latest."""
    deduplicated = {(row["received_at"], row["response_id"]): row for row in responses}
    return [parse_response(deduplicated[key]) for key in sorted(deduplicated)]


def get_latest_analyses(responses: list[dict]) -> dict[int, dict]:
    return {row["file_id"]: row for row in parse_responses(responses)}
