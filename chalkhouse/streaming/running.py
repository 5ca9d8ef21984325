"""Run flows and shut them down gracefully between micro-batches."""

from __future__ import annotations

import signal
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from chalkhouse.streaming.consumer import Consumer, Flow
from chalkhouse.tables.files import Location

BATCH_SECONDS = 3

# Maximum read rate per topic partition for a rate-limited job.
MESSAGES_PER_SECOND = 100

SHUTDOWN_SIGNALS = (signal.SIGTERM, signal.SIGINT)

_STOP_REQUESTS_FOLDER = "_stop_requests"
_POLL_SECONDS = 0.02


def drain(flows: Sequence[Flow]) -> None:
    """Run the flows concurrently until they have processed all currently available messages.

    A shutdown signal is deferred until the current batch has finished, then handled as usual.
    """
    with _capture_shutdown_signals() as signals, _start_queries(
        [flow.trigger(availableNow=True) for flow in flows]
    ) as queries:
        _wait_until(lambda: signals or not any(query.isActive for query in queries))


def catch_up(flows: Sequence[Flow], trigger_seconds: float = BATCH_SECONDS) -> None:
    """Like ``drain``, but trigger at most one batch every ``trigger_seconds``. The topics limit the batch size."""
    with _capture_shutdown_signals() as signals, ThreadPoolExecutor(
        len(flows)
    ) as pool, running(flows, trigger_seconds) as queries:
        futures = [pool.submit(query.processAllAvailable) for query in queries]
        _wait_until(lambda: signals or all(future.done() for future in futures))


def run_until_stopped(consumer: Consumer, flows: Sequence[Flow]) -> None:
    """Run the flows until one fails, the process receives a shutdown signal, or ``request_stop`` is called."""
    stop_requests = Location(
        consumer.spark, f"{consumer.folder}/{_STOP_REQUESTS_FOLDER}"
    )
    existing_requests = stop_requests.names()
    with _capture_shutdown_signals(passed_on=False) as signals, running(
        flows
    ) as queries:
        while (
            not signals
            and all(query.isActive for query in queries)
            and stop_requests.names() == existing_requests
        ):
            time.sleep(1)


def request_stop(spark: SparkSession, folder: str) -> None:
    """Write a marker file that tells the job using ``folder``, on any machine, to stop after its current batch."""
    Location(spark, f"{folder}/{_STOP_REQUESTS_FOLDER}/{uuid.uuid4().hex}").write_text(
        ""
    )


@contextmanager
def running(
    flows: Sequence[Flow], trigger_seconds: float = BATCH_SECONDS
) -> Iterator[list[StreamingQuery]]:
    """Run the flows for the duration of a ``with`` block. On exit, each stops after its current batch.

    A batch starts only after the previous one completes, which provides backpressure under load.
    """
    with _start_queries(
        [flow.trigger(processingTime=f"{trigger_seconds} seconds") for flow in flows]
    ) as queries:
        yield queries


@contextmanager
def _capture_shutdown_signals(passed_on: bool = True) -> Iterator[list[int]]:
    """Collect the shutdown signals received during a ``with`` block. Only the main thread receives signals."""
    received: list[int] = []
    with ExitStack() as stack:
        for signum in (
            SHUTDOWN_SIGNALS
            if threading.current_thread() is threading.main_thread()
            else ()
        ):
            previous_handler = signal.signal(
                signum, lambda received_signum, _: received.append(received_signum)
            )
            stack.callback(signal.signal, signum, previous_handler or signal.SIG_DFL)
        yield received
    if received and passed_on:
        signal.raise_signal(received[0])


@contextmanager
def _start_queries(flows: Sequence[Flow]) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for flow in flows:
            queries.append(flow.start())
            stack.callback(_stop_after_batch, queries[-1])
        yield queries
    for query in queries:
        if error := query.exception():
            raise error


def _wait_until(condition: Callable[[], object]) -> None:
    while not condition():
        time.sleep(_POLL_SECONDS)


def _stop_after_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    if query.isActive:
        initial_timestamp = get_progress_timestamp()
        _wait_until(
            lambda: not query.isActive
            or not query.status["isTriggerActive"]
            or get_progress_timestamp() != initial_timestamp
        )
        query.stop()
