"""Tests for the lease-based lock that allows only one writer at a time."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from billfold.sources.folders import Folder
from billfold.sources.lock import LockLostError, WriterLock


def test_lock_stays_exclusive_when_held_beyond_lease_duration(spark, tmp_path):
    events = []

    def hold_lock(job_name):
        with WriterLock(Folder(spark, str(tmp_path)), lease_seconds=3).held():
            events.append(job_name)
            time.sleep(4 if len(events) == 1 else 0.1)
            events.append(job_name)

    with ThreadPoolExecutor() as pool:
        list(pool.map(hold_lock, "abc"))
    assert (
        events[::2] == events[1::2] and len(events) == 6 and not any(tmp_path.iterdir())
    )


def test_stale_lock_expires(spark, tmp_path):
    lock_file = tmp_path / "dead"
    lock_file.touch()
    with WriterLock(Folder(spark, str(tmp_path)), lease_seconds=1).held():
        assert time.time() - lock_file.stat().st_mtime > 0.9


def test_confirm_raises_after_lease_expires(spark, tmp_path, monkeypatch):
    lock = WriterLock(Folder(spark, str(tmp_path)))
    future_time = time.time() + 1_000
    with lock.held(), lock.held():
        lock.confirm()
        monkeypatch.setattr(time, "time", lambda: future_time)
        with pytest.raises(LockLostError):
            lock.confirm()
