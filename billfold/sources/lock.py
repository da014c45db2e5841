"""A distributed lock that allows only one job at a time to write to a set of directories."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from billfold.sources.folders import Folder

LEASE_SECONDS = 120.0

_RENEWALS_PER_LEASE = 8
_MAX_BACKOFF_SECONDS = 0.5


class LockLostError(RuntimeError):
    """Raised when a job stalls until its lease expires, so another job may have acquired the lock."""


class WriterLock:
    """A lease-based lock that works across processes and machines, on any file system with list-after-write consistency.

    A job creates a lock file and then lists the directory. It acquires the lock if its file is the only unexpired one;
    otherwise it deletes the file and retries. A heartbeat renews the holder's lease, so a crashed job's lease expires.
    """

    def __init__(self, folder: Folder, lease_seconds: float = LEASE_SECONDS) -> None:
        self._folder = folder
        self._lease_seconds = lease_seconds
        self._in_process = threading.RLock()
        self._renewed_at: float | None = None

    @contextmanager
    def held(self) -> Iterator[None]:
        """Block until the lock is acquired and hold it for the duration of the context. The lock is reentrant."""
        with self._in_process:
            if self._renewed_at is not None:
                self.confirm()
                yield
                return
            with self._claimed() as lock_file:
                released = threading.Event()
                heartbeat_thread = threading.Thread(
                    target=self._keep_fresh, args=(lock_file, released), daemon=True
                )
                heartbeat_thread.start()
                try:
                    yield
                finally:
                    released.set()
                    heartbeat_thread.join()
                    self._renewed_at = None

    def confirm(self) -> None:
        """Raise `LockLostError` unless the lease is still valid."""
        if self._has_lapsed():
            raise LockLostError(
                f"The lease on {self._folder.path} has run out. Run the job again."
            )

    @contextmanager
    def _claimed(self) -> Iterator[str]:
        while True:
            lock_file, requested_at = uuid.uuid4().hex, time.time()
            with self._folder.marked(lock_file):
                # Measure ages relative to this job's lock file, so only the file system's clock matters.
                mtimes = self._folder.modification_times()
                if (
                    sum(
                        mtimes[lock_file] - mtime < self._lease_seconds
                        for mtime in mtimes.values()
                    )
                    == 1
                ):
                    self._renewed_at = requested_at
                    yield lock_file
                    return
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))

    def _keep_fresh(self, lock_file: str, released: threading.Event) -> None:
        while (
            not released.wait(self._lease_seconds / _RENEWALS_PER_LEASE)
            and not self._has_lapsed()
        ):
            requested_at = time.time()
            self._folder.mark(lock_file)
            if not self._has_lapsed():
                self._renewed_at = requested_at

    def _has_lapsed(self) -> bool:
        return (
            self._renewed_at is None
            or time.time() - self._renewed_at >= self._lease_seconds
        )
