"""End-to-end code study tests against a low-latency stub service. The files and responses are synthetic."""

import threading

from starmart.plans.code_study import calls, services, study
from starmart.sources.tables import SOURCE_FILES
from tests.support import assert_same_rows, write_tables


def test_study_batches_fast_responses_and_sends_one_request_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(calls, "WAVE_SECONDS", 3600)
    num_files = 4 * calls.WAVE_SIZE
    out_dir = tmp_path / "out"
    rows = [
        {"file_id": n, "repo_name": "one", "path": f"{n}.py"} for n in range(num_files)
    ]
    files_df = SOURCE_FILES.read(spark, write_tables(tmp_path / "data", files=rows))
    service = services.Service(lambda request: '{"choices": [{"text": "It prints."}]}')

    study_df = study.run_study(files_df, service, str(out_dir), concurrency=4)
    actual_df = study_df.selectExpr(
        "file_id", "calls", "contains(section, 'It prints.')"
    )
    assert_same_rows(actual_df, [(n, 1, True) for n in range(num_files)])
    assert (
        len(calls.read_responses(spark, str(out_dir / study.CALLS_FOLDER)).inputFiles())
        == 2
    )


def test_worker_thread_is_reused_and_replaced_after_timeout(spark, tmp_path):
    def stub_model(request):
        threading.Event().wait(20 if request == "hangs" else 0)
        return threading.current_thread().name

    requests_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS file_id", "IF(id = 50, 'hangs', '') AS request"
    )
    responses_df = calls.send_requests(
        requests_df,
        services.Service(stub_model, time_limit=2),
        str(tmp_path),
        concurrency=1,
    )
    timeout_error = "TimeoutError: no complete answer within 2 seconds"
    assert_same_rows(
        responses_df.select("file_id", "error"),
        [(n, timeout_error if n == 50 else None) for n in range(200)],
    )
    assert responses_df.select("response").dropna().distinct().count() == 2
