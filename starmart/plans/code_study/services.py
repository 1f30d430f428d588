"""Model services: an HTTP client for a hosted model, and an offline replay of recorded responses."""

import os
import sys
import threading
import time
import urllib.request
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY_VARIABLE = "STARMART_MODEL_API_KEY"
TIME_LIMIT_SECONDS = 60

_CHUNK_BYTES = 1 << 16


class ServiceError(Exception):
    """An error whose message is stored verbatim. Other exceptions are stored with their type name."""


@dataclass(frozen=True)
class Service:
    """A backend that handles model requests.

    Attributes:
        answer: Takes the request text and returns the response body. Runs on the executors.
        context: At most one row per ``file_id``. Its other columns are passed to ``answer`` as keyword arguments.
        time_limit: Overall timeout per call in seconds, regardless of what the call is blocked on.
    """

    answer: Callable[..., str | None]
    context: DataFrame | None = None
    time_limit: float = TIME_LIMIT_SECONDS


def map_with_timeout(
    func: Callable[[dict], dict],
    on_timeout: Callable[[dict], dict],
    timeout_seconds: float,
    num_threads: int,
    rows: Sequence[dict],
) -> list[dict]:
    """Apply ``func`` to each row, falling back to ``on_timeout`` when a call exceeds ``timeout_seconds``.

    The ``num_threads`` workers share one queue. A worker that times out is replaced and left to exit on its own.
    """
    pending = deque(range(len(rows)))
    deadlines = {}
    results = {}
    condition = threading.Condition()

    def run_worker() -> None:
        while True:
            with condition:
                if not pending:
                    condition.notify()
                    return
                index = pending.popleft()
                deadlines[index] = time.monotonic() + timeout_seconds
            result = func(rows[index])
            with condition:
                if deadlines.pop(index, None) is None:
                    return
                results[index] = result

    with condition:
        for _ in range(num_threads):
            threading.Thread(target=run_worker, daemon=True).start()
        while len(results) < len(rows):
            now = time.monotonic()
            condition.wait(min(deadlines.values(), default=now + timeout_seconds) - now)
            for expired_index in [
                index
                for index, deadline in deadlines.items()
                if deadline <= time.monotonic()
            ]:
                del deadlines[expired_index]
                results[expired_index] = on_timeout(rows[expired_index])
                threading.Thread(target=run_worker, daemon=True).start()
    return [results[index] for index in range(len(rows))]


@dataclass(frozen=True)
class HttpModel:
    """HTTP client that posts a request and returns the response body, aborting if it is incomplete at the deadline.

    The API key is read from the executor's environment, so it never appears in a query plan, log or table.
    """

    endpoint: str | None
    timeout_seconds: float = TIME_LIMIT_SECONDS

    def __call__(self, request: str) -> str:
        if not self.endpoint:
            raise RuntimeError("no model endpoint is configured")
        if not os.environ.get(API_KEY_VARIABLE):
            raise RuntimeError(f"{API_KEY_VARIABLE} is not set on the executor")
        http_request = urllib.request.Request(
            self.endpoint, request.encode(), {"Content-Type": "application/json"}
        )
        http_request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[API_KEY_VARIABLE].strip()}"
        )
        deadline = time.monotonic() + self.timeout_seconds
        body = bytearray()
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"no complete answer within {self.timeout_seconds:g} seconds"
                    )
                body += chunk
        return body.decode(errors="replace")


def create_replay_service(responses: DataFrame) -> Service:
    """Return an offline service that replays the earliest recorded response for each file."""
    earliest = F.min_by(
        F.struct("response", "error"), F.struct("received_at", "response_id")
    )
    return Service(
        _replay_response,
        context=responses.groupBy("file_id").agg(earliest.alias("recording")),
    )


def _replay_response(request: str, recording: dict | None) -> str | None:
    if recording is None:
        raise ServiceError("no recorded answer")
    if recording["error"] is not None:
        raise ServiceError(recording["error"])
    return recording["response"]
