"""Fault injection helpers for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash in tests."""


@contextmanager
def stopping_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` instead of running whenever its positional arguments satisfy `when`."""
    original = getattr(owner, method)

    def wrapper(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, wrapper):
        yield
