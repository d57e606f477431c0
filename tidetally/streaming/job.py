"""Base class for streaming jobs, providing checkpointing, two run modes and graceful shutdown."""

from __future__ import annotations

import json
import signal
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import count
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidetally.storage import SharedPath
from tidetally.streaming.frontier import Frontier
from tidetally.streaming.settings import INITIAL_STATE_FORMAT, pin_settings

_POLL_SECONDS = 0.25
_POLLS_PER_TICK = 4
_STOP_REQUESTS_DIR = "stop_requests"


@dataclass(frozen=True)
class JobIdentity:
    """A job's ID and start time, assigned when its folder is first used and stable across restarts."""

    job_id: str
    started_ms: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> JobIdentity:
        file = SharedPath(spark, folder) / "job.json"
        if not file.exists():
            file.write_text(
                json.dumps(asdict(cls(uuid.uuid4().hex[:12], time.time_ns() // 10**6)))
            )
        return cls(**json.loads(file.read_text()))

    def release(self, step: int) -> str:
        """Return a release ID for a step's output that is unique across jobs and sorts by step."""
        return f"{self.job_id}-{step:012d}"


def ask_to_stop(spark: SparkSession, folder: str) -> None:
    """Request a graceful shutdown of the job running in ``folder`` from another process.

    Cluster managers send signals to the JVM, where they cannot trigger a graceful shutdown.
    """
    job_folder = SharedPath(spark, folder)
    if not (job_folder / "checkpoint").exists():
        raise ValueError(f"no job has run in {folder}")
    (job_folder / _STOP_REQUESTS_DIR / uuid.uuid4().hex).make()


class StreamJob(ABC):
    """Base class for jobs that process a streaming DataFrame with ``foreachBatch``.

    ``folder`` holds the checkpoint along with the job's state and tables. A job started on an existing
    folder resumes where the previous run ended. After a crash, Spark replays the last micro-batch with
    the same ID, so ``process`` must be idempotent.

    Resuming fails before any output is written if the folder belongs to a different job type, has a
    different ``state_format``, or was written with different values of the attributes in ``shaped_by``.
    """

    state_format = INITIAL_STATE_FORMAT
    shaped_by: tuple[str, ...] = ()

    def __init__(
        self, source: DataFrame, folder: str, frontier: Frontier | None = None
    ):
        self.source = source
        self.frontier = frontier
        # ID of the last fully processed micro-batch.
        self.last_batch_id = -1
        self.spark = source.sparkSession
        self.folder = SharedPath(self.spark, folder)
        self._busy = threading.Lock()
        self._stop_requested = threading.Event()
        self._failure: Exception | None = None
        self._after_batch: Callable[[int], object] | None = None
        self._when_caught_up: Callable[[], object] | None = None

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def tick(self) -> None:
        """Run time-based work. Called after each micro-batch and once per second between micro-batches."""
        return

    def finish(self) -> None:
        """Flush any buffered output. Called only on normal completion or graceful shutdown."""
        return

    def run_available(self) -> Self:
        """Process all currently available input, then stop."""
        self._wait(self._start(availableNow=True))
        self.finish()
        return self

    def run_until_stopped(
        self,
        trigger_seconds: float,
        after_batch: Callable[[int], object] | None = None,
        when_caught_up: Callable[[], object] | None = None,
    ) -> Self:
        """Process new rows as they arrive, until SIGTERM, SIGINT, ``request_stop`` or ``ask_to_stop``.

        The in-flight micro-batch completes before the job stops. ``after_batch`` is called with the ID
        of each processed micro-batch, for example to send a heartbeat. ``when_caught_up`` is called on
        each ``tick`` where the job's frontier reports no unread input.
        """
        if when_caught_up and not self.frontier:
            raise ValueError("only a job with a frontier knows when it has caught up")
        self._after_batch, self._when_caught_up = after_batch, when_caught_up
        stale_stop_requests = (self.folder / _STOP_REQUESTS_DIR).names()
        query = self._start(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
        with self._stopping_on_signals():
            try:
                self._watch(query, stale_stop_requests)
            finally:
                with self._busy:
                    self._stop_requested.set()
                query.stop()
            self._wait(query)
            self.finish()
        return self

    def request_stop(self) -> None:
        self._stop_requested.set()

    def _watch(self, query: StreamingQuery, stale_stop_requests: list[str]) -> None:
        poll_counter = count(1)
        while query.isActive and not self._stop_requested.wait(_POLL_SECONDS):
            if (self.folder / _STOP_REQUESTS_DIR).names() != stale_stop_requests:
                self.request_stop()
            elif next(poll_counter) % _POLLS_PER_TICK == 0 and not self._busy.locked():
                with self._busy:
                    self._between_batches()

    def _between_batches(self) -> None:
        if self._failure is not None:
            return
        self.tick()
        if self.frontier:
            self.frontier.advance(self.last_batch_id)
        if (
            self._when_caught_up
            and self.frontier.unread_since(self.last_batch_id) is None
        ):
            self._when_caught_up()

    def _start(self, **trigger_options) -> StreamingQuery:
        # A subclass defined outside this package is recorded as the built-in job type it extends.
        job_class = next(
            base
            for base in type(self).__mro__
            if base.__module__.startswith(__package__)
        )
        settings = {name: getattr(self, name) for name in self.shaped_by}
        pin_settings(
            self.folder, "job", self.state_format, kind=job_class.__name__, **settings
        )
        self.last_batch_id = max(
            map(int, (self.folder / "checkpoint/commits").names()), default=-1
        )
        if self.frontier:
            self.frontier.advance(self.last_batch_id)
        return (
            self.source.writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(**trigger_options)
            .start()
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._busy:
            if self._stop_requested.is_set():
                # Returning would commit the micro-batch. Raise instead so that the next run replays it.
                self._failure = _Stopping()
                raise self._failure
            try:
                self.process(batch_df, batch_id)
                self.last_batch_id = batch_id
                if self._after_batch:
                    self._after_batch(batch_id)
                self._between_batches()
            except Exception as error:
                self._failure = error
                raise

    def _wait(self, query: StreamingQuery) -> None:
        """Await termination, re-raising the original exception from ``process`` instead of Spark's wrapper."""
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if self._failure is None:
                raise
        if self._failure is not None and not isinstance(self._failure, _Stopping):
            raise self._failure

    @contextmanager
    def _stopping_on_signals(self) -> Iterator[None]:
        if threading.current_thread() is not threading.main_thread():
            yield
            return
        prev_handlers = {
            signum: signal.signal(signum, lambda *_: self.request_stop())
            for signum in (signal.SIGTERM, signal.SIGINT)
        }
        try:
            yield
        finally:
            for signum, handler in prev_handlers.items():
                signal.signal(signum, handler)


class _Stopping(Exception):
    """Raised when a micro-batch starts after a stop was requested."""
