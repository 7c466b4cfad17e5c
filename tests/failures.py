"""Fault injection for simulating a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_after(
    owner: object, name: str, when: Callable[..., bool]
) -> Iterator[None]:
    """Raise after a call to ``owner.name`` that satisfies ``when``, and assert the block fails."""
    original = getattr(owner, name)

    def call_then_fail(*args):
        result = original(*args)
        if when(*args):
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield
