"""Tests for the code study jobs against a pure-Python reference. The files, responses and API key are synthetic."""

import io
import json
import os
import time
import urllib.request
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from urllib.parse import unquote

import pytest

from starmart.plans import code_study as jobs
from starmart.plans.code_study import calls, progress, report, services, study
from starmart.plans.code_study.prompts import REQUESTS_FOLDER, read_requests
from starmart.sources import file_tree
from starmart.sources.layers import Layer
from tests import brute_force
from tests.awkward_rows import NEW_YEAR
from tests.support import assert_same_rows, create_df, read_rows, setting, write_tables


def read_written_requests(spark, layer_dir):
    parts = Path(Layer(spark, str(layer_dir)).current().path_of(REQUESTS_FOLDER)).glob(
        "part-*"
    )
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def read_written_reports(out_dir):
    reports = defaultdict(list)
    for part in sorted(out_dir.rglob("repo_name=*/part-*")):
        reports[unquote(part.parent.name.removeprefix("repo_name="))].append(
            part.read_bytes().decode()
        )
    return reports


def section(file, latest):
    if file["read_error"] is not None:
        return f"## {file['name']}\nError reading file: {file['read_error']}\n"
    explanation, *list_fields = latest.get(file["file_id"], {"fields": ["", [], []]})[
        "fields"
    ]
    exercises, documentation = (
        "\n".join(f"{n}. {item}" for n, item in enumerate(items, 1))
        for items in list_fields
    )
    return (
        f"## {file['name']}\n\n### Code Explanation\n{explanation.strip() or 'No explanation provided.'}\n\n"
        f"### Suggested Exercises\n{exercises or 'No exercises suggested.'}\n\n"
        f"### Recommended Documentation\n{documentation or 'No documentation suggested.'}\n\n---\n"
    )


@pytest.fixture
def code(data_dir):
    return brute_force.code_files(read_rows(data_dir, "files"))


@pytest.fixture
def readable(code):
    return [file for file in code if file["read_error"] is None]


@pytest.fixture
def analyses(data_dir):
    return brute_force.parse_responses(read_rows(data_dir, "responses"))


@pytest.fixture
def latest(data_dir):
    return brute_force.get_latest_analyses(read_rows(data_dir, "responses"))


def test_corpus_scan_matches_reference(spark, data_dir, code):
    scanned_df = jobs.corpus_scan(spark, data_dir)
    assert_same_rows(
        scanned_df, [[file[column] for column in scanned_df.columns] for file in code]
    )


def test_corpus_scan_includes_hidden_empty_and_unreadable_files(spark, tmp_path):
    contents = {"one/__init__.py": b"", "one/.q/b.sql": b"a\xff\r\n", "top.py": b"1"}
    contents |= {"one/venv/e.py": b"", "two/c.txt": b""}
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "one/dangling.py").symlink_to(tmp_path / "nowhere")
    (tmp_path / "one/loop").symlink_to(tmp_path)
    (tmp_path / os.fsdecode(b"two/\xff.py")).touch()
    (tmp_path / os.fsdecode(b"two/\xfe")).mkdir()
    (tmp_path / os.fsdecode(b"two/\xfe/below.py")).write_text("2")

    scanned_df = jobs.corpus_scan(spark, "unused", tree_dir=str(tmp_path))
    assert_same_rows(
        scanned_df.selectExpr("repo_name", "path", "text", "read_error IS NOT NULL"),
        [
            ("one", "__init__.py", "", False),
            ("one", ".q/b.sql", "a\n", False),
            ("one", "dangling.py", None, True),
            ("two", "\N{REPLACEMENT CHARACTER}.py", "", False),
            ("two", "\N{REPLACEMENT CHARACTER}/below.py", "2", False),
            (".", "top.py", "1", False),
        ],
    )


def test_corpus_scan_reports_directory_listing_errors(spark, tmp_path, monkeypatch):
    def fake_children(file_system, folder, list_folder=file_tree._children):
        if folder.endswith(b"locked/"):
            raise PermissionError("forbidden")
        return list_folder(file_system, folder)

    monkeypatch.setattr(file_tree, "_children", fake_children)
    for folder in ("one/locked", "one/venv/locked", "locked"):
        (tmp_path / folder).mkdir(parents=True)
    scanned_df = jobs.corpus_scan(spark, "unused", tree_dir=str(tmp_path)).select(
        "repo_name", "path", "read_error"
    )
    assert_same_rows(
        scanned_df, [("one", "locked/", "forbidden"), ("locked", "", "forbidden")]
    )


def test_corpus_scan_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        jobs.corpus_scan(spark, "unused", tree_dir=str(tmp_path / "absent"))


def test_requests_include_full_file_text(spark, data_dir, readable, tmp_path):
    template = "Please analyze the file named {name}. Answer by calling return_analysis.\n\n---\n\n{text}\n\n---"
    requests = jobs.analysis_requests(
        spark, data_dir, str(tmp_path), model="tutor"
    ).collect()
    written = sorted(
        read_written_requests(spark, tmp_path / REQUESTS_FOLDER),
        key=lambda record: record["file_id"],
    )
    assert written == [
        {"file_id": row.file_id, "request": json.loads(row.request)}
        for row in sorted(requests)
    ]
    assert_same_rows(
        [row[:2] for row in requests],
        [(file["file_id"], template.format(**file)) for file in readable],
    )
    for row in requests:
        request = json.loads(row.request)
        (function,), (system, user) = request.pop("functions"), request.pop("messages")
        assert request == {
            "model": "tutor",
            "temperature": 0.2,
            "max_tokens": 1200,
            "stream": False,
        }
        assert system["role"] == "system" and user == {
            "role": "user",
            "content": row.user_message,
        }
        assert function["name"] == "return_analysis"
        assert function["parameters"]["required"] == [
            "code_explanation",
            *brute_force.LIST_FIELDS,
        ]


def test_large_files_and_responses_are_not_truncated(spark, tmp_path):
    text = 'print("è")\n' * 2_000_000
    items = [f"task {n}" for n in range(100_000)]
    completions = [
        "Exercises\n- " + "\n- ".join(items),
        json.dumps({"code_explanation": "", "suggested_exercises": items}),
    ]
    bodies = [
        json.dumps({"choices": [{"text": completion}]}) for completion in completions
    ]
    data_dir = write_tables(
        tmp_path,
        files=[
            {
                "file_id": 1,
                "repo_name": "one",
                "path": "long.py",
                "content": text.encode(),
            }
        ],
        responses=[
            {"response_id": n, "file_id": 1, "response": body}
            for n, body in enumerate(bodies)
        ],
    )
    assert [
        row.suggested_exercises
        for row in jobs.response_analyses(spark, data_dir).collect()
    ] == [items, items]

    jobs.analysis_requests(spark, data_dir, str(tmp_path))
    (stored_row,) = read_requests(
        Layer(spark, str(tmp_path / REQUESTS_FOLDER)).current()
    ).collect()
    assert json.loads(stored_row.request)["messages"][1]["content"].endswith(
        f"---\n\n{text}\n\n---"
    )


def test_response_exceeding_spark_json_string_limit_has_no_choices_status(
    spark, tmp_path
):
    bodies = [
        json.dumps({"choices": [{"text": "x" * millions * 10**6}]})
        for millions in (19, 21)
    ]
    responses = [
        {"response_id": n, "file_id": n, "response": body}
        for n, body in enumerate(bodies)
    ]
    analyses_df = jobs.response_analyses(
        spark, write_tables(tmp_path, responses=responses)
    )
    assert_same_rows(
        analyses_df.select("response_id", "status"),
        [(0, "headings"), (1, "no_choices")],
    )


def test_failed_call_is_recorded_without_aborting_other_calls(spark, tmp_path):
    def fake_model(request):
        if request == "refused":
            raise ConnectionError("no")
        time.sleep(20 if request == "slow" else 0)
        return request.upper()

    requests_df = create_df(
        spark, enumerate(["a", "slow", "refused"]), "file_id bigint, request string"
    )
    responses_df = calls.send_requests(
        requests_df, services.Service(fake_model, time_limit=2), str(tmp_path)
    )
    assert sorted(row.response_id for row in responses_df.collect()) == [1, 2, 3]
    assert_same_rows(
        responses_df.select("file_id", "response", "error"),
        [
            (0, "A", None),
            (1, None, "TimeoutError: no complete answer within 2 seconds"),
            (2, None, "ConnectionError: no"),
        ],
    )


def test_completed_waves_persist_after_worker_crash(spark, tmp_path):
    def fake_model(request):
        if request == "4":
            os._exit(1)
        return request

    requests_df = spark.range(6, numPartitions=1).selectExpr(
        "id AS file_id", "string(id) AS request"
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        calls.send_requests(
            requests_df,
            services.Service(fake_model),
            str(tmp_path),
            concurrency=1,
            wave_size=2,
        )
    assert_same_rows(
        calls.read_responses(spark, str(tmp_path)).select("response"), zip("0123")
    )


def test_send_requests_respects_concurrency_limit(spark, tmp_path):
    def fake_model(request):
        start_time = time.time()
        time.sleep(0.2)
        return f"{start_time} {time.time()}"

    requests_df = spark.range(20).selectExpr("id AS file_id", "'' AS request")
    responses = calls.send_requests(
        requests_df, services.Service(fake_model), str(tmp_path), concurrency=6
    ).collect()
    intervals = [tuple(map(float, row.response.split())) for row in responses]
    assert (
        1
        < max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 6
    )


def test_http_model_times_out_on_slow_response_stream(monkeypatch):
    class SlowResponse(io.BytesIO):
        def read1(self, size):
            time.sleep(0.02)
            return b"x"

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: SlowResponse()
    )
    monkeypatch.setenv(services.API_KEY_VARIABLE, "made-up-key")
    with pytest.raises(TimeoutError):
        services.HttpModel("https://model.invalid/chat", timeout_seconds=0.1)("{}")


def test_http_model_posts_with_api_key_and_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(
            f"{request.full_url} {request.data} {request.get_header('Authorization')} {timeout}".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.delenv(services.API_KEY_VARIABLE, raising=False)
    model = services.HttpModel("https://model.invalid/chat")
    with pytest.raises(RuntimeError, match=services.API_KEY_VARIABLE):
        model("{}")
    monkeypatch.setenv(services.API_KEY_VARIABLE, "made-up-key")
    assert model("{}") == "https://model.invalid/chat b'{}' Bearer made-up-key 60"


def test_all_calls_are_recorded_as_failed_without_endpoint(spark, data_dir, readable):
    responses_df = jobs.model_call_batch(spark, data_dir).select(
        "file_id", "response", "error"
    )
    error = "RuntimeError: no model endpoint is configured"
    assert_same_rows(
        responses_df, [(file["file_id"], None, error) for file in readable]
    )


def test_rerun_retries_only_failed_calls_and_report_includes_results(
    spark, tmp_path, monkeypatch
):
    def make_failing_model_factory(fail_on):
        def fake_model(request):
            if fail_on in request:
                raise TimeoutError("timed out")
            return json.dumps({"choices": [{"text": "It prints."}]})

        return lambda endpoint: fake_model

    files = [
        {"file_id": n, "repo_name": "one", "path": path}
        for n, path in enumerate(["easy.py", "hard.py"])
    ]
    data_dir = write_tables(tmp_path / "data", files=files)
    out_dir = str(tmp_path / "out")
    for failing_file, expected_file_ids in (
        ("hard.py", [0, 1]),
        ("easy.py", [1]),
        ("easy.py", []),
    ):
        monkeypatch.setattr(
            calls, "HttpModel", make_failing_model_factory(failing_file)
        )
        assert (
            sorted(
                row.file_id
                for row in jobs.model_call_batch(spark, data_dir, out_dir).collect()
            )
            == expected_file_ids
        )

    assert sorted(row["response_id"] for row in read_rows(out_dir, "responses")) == [
        1,
        2,
        3,
    ]
    sections = jobs.code_report_build(spark, data_dir, responses_dir=out_dir).collect()
    assert ["It prints." in row.section for row in sections] == [True, True]


def test_resume_reuses_original_prompt(spark, awkward_dir, tmp_path):
    jobs.analysis_requests(
        spark, awkward_dir, str(tmp_path), model="mine", system_message="Be brief."
    )
    jobs.code_report_resume(spark, awkward_dir, str(tmp_path))
    requests = [
        record["request"]
        for record in read_written_requests(spark, tmp_path / progress.PENDING_LAYER)
    ]
    assert {
        (request["model"], request["messages"][0]["content"]) for request in requests
    } == {("mine", "Be brief.")}


def test_replay_reports_earliest_response_per_file_without_repeating_calls(
    spark, data_dir, code, tmp_path
):
    recorded = sorted(
        read_rows(data_dir, "responses"),
        key=lambda row: (row["received_at"], row["response_id"]),
    )
    earliest = {row["file_id"]: row for row in reversed(recorded)}
    missing_response = {
        "response_id": 0,
        "received_at": NEW_YEAR,
        "response": None,
        "error": "no recorded answer",
    }
    requested_ids = [file["file_id"] for file in code if file["read_error"] is None]
    outcomes = [
        earliest.get(file_id, missing_response)
        | {"file_id": file_id, "response_id": file_id}
        for file_id in requested_ids
    ]
    latest = brute_force.get_latest_analyses(outcomes)
    expected = [
        (
            file["file_id"],
            file["repo_name"],
            file["path"],
            int(file["file_id"] in latest),
        )
        + (
            latest.get(file["file_id"], {"status": "unreadable"})["status"],
            section(file, latest),
        )
        for file in code
    ]
    for _ in range(2):
        assert_same_rows(
            jobs.code_report_from_calls(spark, data_dir, str(tmp_path)), expected
        )
    responses_df = calls.read_responses(
        spark, str(tmp_path / study.CALLS_FOLDER)
    ).select("file_id", "response", "error")
    bodies = [row["response"] if row["error"] is None else None for row in outcomes]
    assert_same_rows(
        responses_df,
        [(row["file_id"], body, row["error"]) for row, body in zip(outcomes, bodies)],
    )


def test_prepared_requests_are_sent_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(calls, "HttpModel", lambda endpoint: str)
    requests_df = jobs.analysis_requests(
        spark, awkward_dir, str(tmp_path), system_message="Be brief."
    )
    echoed_df = jobs.model_call_batch(
        spark, "unused", requests_dir=str(tmp_path / REQUESTS_FOLDER)
    )
    assert_same_rows(
        echoed_df.select("file_id", "response"),
        requests_df.select("file_id", "request"),
    )


def test_response_parsing_fallback_chain(spark, tmp_path):
    payload = '{"code_explanation":" x ","suggested_exercises":["a"]}'
    cases = [
        (
            {"function_call": {"arguments": f"see {payload} done"}},
            "function_call",
            "x",
            ["a"],
            [],
        ),
        (
            {"function_call": {"arguments": '{"code_explanation":null}'}},
            "function_call",
            "",
            [],
            [],
        ),
        (
            {"function_call": {"arguments": "{}"}, "text": payload},
            "content_json",
            "x",
            ["a"],
            [],
        ),
        ({"text": f"{payload} thanks"}, "headings", f"{payload} thanks", [], []),
        (
            {"text": "Intro\nExercises\n- a\n* b\nDocumentation\n- d"},
            "headings",
            "Intro",
            ["a", "b"],
            ["d"],
        ),
        (
            {"text": "Intro\nExercises\n1. a\n2. b\n3. c"},
            "headings",
            "Intro",
            ["1. a"],
            [],
        ),
        ({"text": "Exercises"}, "raw", "Raw response:\nExercises", [], []),
    ]
    responses = [
        {
            "response_id": n,
            "file_id": n,
            "received_at": NEW_YEAR,
            "response": json.dumps({"choices": [case[0]]}),
        }
        for n, case in enumerate(cases)
    ]
    analyses_df = jobs.response_analyses(
        spark, write_tables(tmp_path, responses=responses)
    )
    assert_same_rows(analyses_df, [(n, n, *case[1:]) for n, case in enumerate(cases)])


def test_response_analyses_match_reference(spark, data_dir, analyses):
    expected = [
        (row["response_id"], row["file_id"], row["status"], *row["fields"])
        for row in analyses
    ]
    assert_same_rows(jobs.response_analyses(spark, data_dir), expected)


def test_json_analyses_match_reference(spark, data_dir, analyses):
    structured = [row for row in analyses if row["answer"]]
    expected = [
        (row["response_id"], row["file_id"], row["status"], *row["fields"])
        for row in structured
    ]
    assert_same_rows(jobs.response_json_analyses(spark, data_dir), expected)


def test_heading_sections_match_reference(spark, data_dir, analyses):
    expected = [
        (row["response_id"], *row["outline"]) for row in analyses if row["outline"]
    ]
    assert_same_rows(jobs.response_heading_sections(spark, data_dir), expected)


def test_schema_violations_match_reference(spark, data_dir, analyses):
    def find_violation(payload, field, max_items):
        value = payload.get(field)
        if value is None:
            return "null" if field in payload else "missing", None
        if not (
            brute_force.is_string_list(value) if max_items else isinstance(value, str)
        ):
            return "wrong_type", None
        if max_items and not 2 <= len(value) <= max_items:
            return "too_few" if len(value) < 2 else "too_many", len(value)
        return None

    expected = [
        (row["response_id"], row["file_id"], field, *violation)
        for row in analyses
        for field, max_items in {
            "code_explanation": None,
            "suggested_exercises": 3,
            "recommended_documentation": 4,
        }.items()
        if row["answer"]
        and (violation := find_violation(row["answer"], field, max_items))
    ]
    assert_same_rows(jobs.response_schema_check(spark, data_dir), expected)


def test_report_sections_are_sorted_by_path(
    spark, data_dir, code, readable, latest, tmp_path
):
    sections_df = jobs.code_report_build(spark, data_dir, str(tmp_path))
    expected = [
        (file["file_id"], file["repo_name"], file["path"], section(file, latest))
        for file in code
    ]
    assert_same_rows(sections_df, expected)

    assert len(read_written_requests(spark, tmp_path / report.REPORT_LAYER)) == len(
        readable
    )
    sorted_rows = sorted(expected, key=lambda row: (row[2], row[0]))
    assert {
        name: "".join(parts) for name, parts in read_written_reports(tmp_path).items()
    } == {
        name: "\n".join(row[3] for row in sorted_rows if row[1] == name)
        or f"{report.EMPTY_REPORT}\n"
        for name in {file["repo_name"] for file in read_rows(data_dir, "files")}
    }


def test_report_preserves_order_across_part_files(spark, no_broadcast, tmp_path):
    rows = [
        (n, "large" if n % 10 else "small", f"{n % 7}.py", f"section {n}\n")
        for n in range(200)
    ]
    sections_df = create_df(
        spark, rows, "file_id bigint, repo_name string, path string, section string"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        report.write_reports(sections_df, sections_df, str(tmp_path / "reports"))

    written = read_written_reports(tmp_path)
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    assert len(written["large"]) > 1
    for name, parts in written.items():
        assert "".join(parts) == "\n".join(
            row[3] for row in sorted_rows if row[1] == name
        )


def test_writes_report_for_every_repository_and_hashes_invalid_names(spark, tmp_path):
    valid_names = ["..", "_x", "r" * 245]
    invalid_names = ["", "a\0b", "r" * 246, "é" * 200, "*" * 100]
    files = [
        {"file_id": n, "repo_name": name, "path": "a.py"}
        for n, name in enumerate(valid_names + invalid_names)
    ]
    jobs.code_report_build(spark, write_tables(tmp_path, files=files), str(tmp_path))
    folder_by_repo = dict(
        Layer(spark, str(tmp_path / report.REPORT_LAYER))
        .current()
        .read(report.FOLDERS_TABLE)
        .collect()
    )
    assert folder_by_repo == dict(zip(valid_names, valid_names)) | {
        name: sha256(name.encode()).hexdigest() for name in invalid_names
    }
    assert read_written_reports(tmp_path).keys() == set(folder_by_repo.values())


def test_resume_prepares_only_pending_requests(
    spark, data_dir, readable, analyses, latest, tmp_path
):
    attempts = Counter(row["file_id"] for row in analyses)
    expected = []
    for file in readable:
        last_attempt = latest.get(
            file["file_id"],
            {"status": "never_sent", "received_at": None, "error": None},
        )
        if last_attempt["status"] in ("never_sent", "request_failed", "no_choices"):
            history = (
                last_attempt["status"],
                attempts[file["file_id"]],
                last_attempt["received_at"],
                last_attempt["error"],
            )
            expected.append(
                (file["file_id"], file["repo_name"], file["path"], *history)
            )

    for _ in range(2):
        assert_same_rows(
            jobs.code_report_resume(spark, data_dir, str(tmp_path)), expected
        )
    requests = read_written_requests(spark, tmp_path / progress.PENDING_LAYER)
    assert sorted(record["file_id"] for record in requests) == sorted(
        row[0] for row in expected
    )


def test_analysis_coverage_matches_reference(spark, data_dir, code, analyses, latest):
    outcome_by_status = {
        "function_call": "structured",
        "content_json": "structured",
        "headings": "unstructured",
    }
    outcome_by_status |= {
        "raw": "unstructured",
        "request_failed": "failed",
        "no_choices": "failed",
        None: "unanswered",
    }
    repo_by_file_id = {
        file["file_id"]: file["repo_name"] for file in read_rows(data_dir, "files")
    }
    counts = {
        name: Counter(files=file_count)
        for name, file_count in Counter(repo_by_file_id.values()).items()
    }
    for file in code:
        status = latest.get(file["file_id"], {}).get("status")
        outcome = (
            outcome_by_status[status] if file["read_error"] is None else "unreadable"
        )
        counts[file["repo_name"]].update(["code_files", outcome])
    for row in analyses:
        if row["file_id"] in repo_by_file_id:
            counts[repo_by_file_id[row["file_id"]]].update(
                calls=1, tokens=row["tokens"]
            )

    coverage_df = jobs.repository_analysis_coverage(spark, data_dir)
    assert_same_rows(
        coverage_df,
        [
            (name, *(repo_counts[c] for c in coverage_df.columns[1:]))
            for name, repo_counts in counts.items()
        ],
    )


def test_recommended_reading_ranking_matches_reference(
    spark, data_dir, readable, latest
):
    counts = defaultdict(Counter)
    for file in readable:
        items = (
            latest[file["file_id"]]["fields"][2] if file["file_id"] in latest else []
        )
        counts[file["repo_name"]].update(
            {item.strip().lower() for item in items} - {""}
        )
    expected = [
        (name, rank, *entry)
        for name, repo_counts in counts.items()
        for rank, entry in enumerate(
            sorted(repo_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10], 1
        )
    ]
    assert_same_rows(jobs.recommended_reading_ranking(spark, data_dir), expected)
