"""Fault injection for failing a job at a specific point."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1, after: bool = False):
    """Inject a failure on the n-th call to a method and assert that the block raises it.

    The error is raised before the method runs, or after it returns if ``after`` is true.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
