"""Send prepared requests to a model service from the executors, and persist every response or error."""

import logging
import math
import sys
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.numbering import next_number, number_rows
from starmart.operators.rows import filter_without_pushdown
from starmart.plans.code_study.corpus import corpus_scan
from starmart.plans.code_study.prompts import (
    build_requests,
    read_requests,
    resolve_prompt,
)
from starmart.plans.code_study.responses import (
    get_latest_responses,
    parse_response_bodies,
)
from starmart.plans.code_study.services import (
    HttpModel,
    Service,
    ServiceError,
    map_with_timeout,
)
from starmart.sources import folders
from starmart.sources.layers import Layer
from starmart.sources.scratch import scratch_path
from starmart.sources.tables import MODEL_RESPONSES

# Pickle the task functions below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

CONCURRENCY = 32
WAVE_SIZE = 2000
WAVE_SECONDS = 30

_CALLS_PER_TASK = 4
_MAX_WAVE_GROWTH = 4
_MAX_BATCHES_PER_WAVE = 64
_RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "file_id": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "response": pa.string(),
        "error": pa.string(),
    }
)


def send_requests(
    requests: DataFrame,
    service: Service,
    out_dir: str,
    concurrency: int = CONCURRENCY,
    wave_size: int | None = None,
) -> DataFrame:
    """Send every request to ``service``, append the results to the response table in ``out_dir`` and return them.

    At most ``concurrency`` calls are in flight. A failed call becomes a row with an ``error``. Results are written
    after each wave of calls, so an interruption loses at most one wave, and only a task retry resends a request.

    A wave has ``wave_size`` calls if given. Otherwise it has as many batches of ``WAVE_SIZE`` calls (at least one) as
    fit into ``WAVE_SECONDS`` at the previous wave's throughput, so job startup does not bottleneck a fast service.
    """
    spark = requests.sparkSession
    table_path = MODEL_RESPONSES.path_in(out_dir)
    first_id = next_number(read_responses(spark, out_dir), "response_id")
    calls = requests.select("file_id", "request")
    calls = (
        calls
        if service.context is None
        else calls.join(service.context, "file_id", "left")
    )
    calls = number_rows(calls, "response_id", start=first_id)

    staging_dir = scratch_path(spark, "lots")
    batch_size = wave_size or WAVE_SIZE
    batched = calls.withColumn(
        "lot", F.expr(f"(response_id - {first_id}) DIV {batch_size}")
    )
    batched.write.parquet(staging_dir, partitionBy="lot")
    batch_paths = (
        f"{staging_dir}/lot={batch_id}"
        for batch_id in range(math.ceil(calls.count() / batch_size))
    )
    num_tasks = math.ceil(concurrency / _CALLS_PER_TASK)
    send_partition = partial(
        _send_request_batches,
        service.answer,
        service.time_limit,
        concurrency // num_tasks,
    )
    batches_per_wave = 1
    while wave_paths := list(islice(batch_paths, batches_per_wave)):
        start_time = time.monotonic()
        wave_df = (
            spark.read.schema(calls.schema)
            .parquet(*wave_paths)
            .repartition(num_tasks, "response_id")
        )
        wave_df.mapInArrow(send_partition, MODEL_RESPONSES.schema).write.mode(
            "append"
        ).parquet(table_path)
        if not wave_size:
            batches_per_wave = estimate_next_wave_batches(
                len(wave_paths), time.monotonic() - start_time
            )
    return read_responses(spark, out_dir).filter(F.col("response_id") >= first_id)


def estimate_next_wave_batches(num_batches: int, seconds: float) -> int:
    """Return the next wave's batch count from the last wave's throughput. Growth is capped, as throughput may drop."""
    return max(
        min(
            int(num_batches * WAVE_SECONDS / seconds),
            num_batches * _MAX_WAVE_GROWTH,
            _MAX_BATCHES_PER_WAVE,
        ),
        1,
    )


def _send_request_batches(
    answer: Callable, time_limit: float, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    on_timeout = partial(
        _build_response_row,
        error=f"TimeoutError: no complete answer within {time_limit:g} seconds",
    )
    for batch in batches:
        results = map_with_timeout(
            partial(_send_request, answer),
            on_timeout,
            time_limit,
            threads,
            batch.to_pylist(),
        )
        yield pa.RecordBatch.from_pylist(results, _RESPONSE_SCHEMA)


def _send_request(answer: Callable, row: dict) -> dict:
    context = {
        name: value
        for name, value in row.items()
        if name not in ("response_id", "file_id", "request")
    }
    try:
        return _build_response_row(row, response=answer(row["request"], **context))
    except ServiceError as error:
        return _build_response_row(row, error=str(error))
    except Exception as error:
        return _build_response_row(row, error=f"{type(error).__name__}: {error}")


def _build_response_row(row: dict, **result: str | None) -> dict:
    return {
        "response_id": row["response_id"],
        "file_id": row["file_id"],
        "received_at": datetime.now(UTC),
        **result,
    }


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the response table in ``out_dir``, creating an empty one if it does not exist."""
    folders.create_folder(spark, MODEL_RESPONSES.path_in(out_dir))
    return MODEL_RESPONSES.read(spark, out_dir)


def unanswered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests for files that have no response yet, or whose latest response failed."""
    answered = filter_without_pushdown(
        parse_response_bodies(get_latest_responses(responses)), F.isnull("status")
    )
    return requests.join(answered, "file_id", "left_anti")


def model_call_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests_dir: str | None = None,
    endpoint: str | None = None,
    model: str | None = None,
    concurrency: int = CONCURRENCY,
    wave_size: int | None = None,
) -> DataFrame:
    """Send requests to the model at ``endpoint`` with a 60-second timeout, and return each response body or error.

    ``requests_dir`` is a layer of prepared requests, as written by ``analysis_requests``. Without it, a request is
    built for every readable code file. Results are appended to the response table in ``out_dir``. Files that already
    have a successful response there are skipped, so a rerun sends only failed or unsent requests.

    Without an endpoint no request is sent, and every call is recorded as failed for that reason.
    """
    if not endpoint:
        logger.warning(
            "no endpoint was given, so no request is sent and every call is stored as failed"
        )
    if requests_dir:
        requests = read_requests(Layer(spark, requests_dir).current())
    else:
        requests = build_requests(
            corpus_scan(spark, data_dir), resolve_prompt(spark, out_dir, model=model)
        )

    out_dir = out_dir or scratch_path(spark, "calls")
    pending = unanswered(requests, read_responses(spark, out_dir))
    return send_requests(
        pending, Service(HttpModel(endpoint)), out_dir, concurrency, wave_size
    )
