"""A cross-process lease that gives one run at a time exclusive write access to a lake or warehouse."""

import threading
import time
from types import TracebackType

from pyspark.sql import SparkSession

from reelmart.sinks.journal import ConcurrentWriteError, Journal

DEFAULT_LEASE_SECONDS = 120.0

_RUNNING = "running"
_STOPPED = "stopped"
_FINISHED = "finished"


class RunActiveError(RuntimeError):
    """Raised when another run holds the lease on the lake or warehouse."""


class RunLease:
    """Context manager that holds an exclusive lease, persisted in `folder`.

    A heartbeat thread renews the lease. If the holder is killed, renewals stop and the next run can start once the
    lease expires. If a stalled holder resumes after another run has taken over, its next `renew` fails.
    """

    def __init__(
        self, spark: SparkSession, folder: str, seconds: float = DEFAULT_LEASE_SECONDS
    ):
        self._journal = Journal(spark, folder)
        self._seconds = seconds
        self._writing = threading.Lock()
        self._released = threading.Event()
        self._heartbeat = threading.Thread(target=self._keep_alive, daemon=True)

        last_entry = self._journal.last or {"run": 0, "state": _FINISHED}
        if (
            last_entry["state"] == _RUNNING
            and (ttl := last_entry["expires"] - time.time()) > 0
        ):
            raise RunActiveError(
                f"run {last_entry['run']} holds {folder}; if it has died, retry in {ttl:.0f} s"
            )
        self.run: int = last_entry["run"] + 1
        # The run that started the current work: this run, unless it is resuming an unfinished one.
        self.first_run: int = (
            self.run if last_entry["state"] == _FINISHED else last_entry["first_run"]
        )

    def __enter__(self) -> "RunLease":
        self.renew()
        self._heartbeat.start()
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._released.set()
        self._heartbeat.join()
        self._record(_FINISHED if error is None else _STOPPED)

    def renew(self) -> None:
        """Extend the lease, or raise `RunActiveError` if another run has acquired it."""
        self._record(_RUNNING)

    def _keep_alive(self) -> None:
        while not self._released.wait(self._seconds / 3):
            try:
                self.renew()
            except RunActiveError:
                return

    def _record(self, state: str) -> None:
        entry = {
            "run": self.run,
            "first_run": self.first_run,
            "state": state,
            "expires": time.time() + self._seconds,
        }
        with self._writing:
            try:
                self._journal.append(entry)
            except ConcurrentWriteError as error:
                raise RunActiveError(
                    f"run {self.run} has lost its lease to another run"
                ) from error
