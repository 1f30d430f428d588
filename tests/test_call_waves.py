"""Tests that the number of requests sent per wave adapts to service latency. All requests are synthetic."""

import pytest

from starmart.plans.code_study import calls, services
from tests.support import assert_same_rows


def test_wave_size_grows_for_fast_service(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls, "WAVE_SECONDS", 3600)
    num_requests = 5 * calls.WAVE_SIZE
    requests_df = spark.range(num_requests).selectExpr(
        "id AS file_id", "string(id) AS request"
    )
    responses_df = calls.send_requests(
        requests_df, services.Service(str), str(tmp_path), concurrency=4
    )
    assert len(responses_df.inputFiles()) == 2
    assert_same_rows(
        responses_df.select("response_id", "file_id", "response"),
        [(n + 1, n, str(n)) for n in range(num_requests)],
    )


@pytest.mark.parametrize(
    ("lots", "seconds", "expected"), [(1, 300, 1), (1, 1, 4), (16, 60, 8), (64, 1, 64)]
)
def test_wave_size_adapts_to_latency_within_bounds(lots, seconds, expected):
    assert calls.estimate_next_wave_batches(lots, seconds) == expected
