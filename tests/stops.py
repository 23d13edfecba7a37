"""Fault injection helper that simulates a job crash at a given table write."""

from __future__ import annotations

import contextlib
from unittest import mock

import pytest

from daymark import Table


@contextlib.contextmanager
def stopping(method: str, table: str, after: bool = False):
    """Inject a failure before or just after a table write, and assert that the block raises it."""
    original_write = getattr(Table, method)

    def failing_write(self, df, **options):
        if self.layout.name != table:
            return original_write(self, df, **options)
        if after:
            original_write(self, df, **options)
        raise InterruptedError("made-up stop")

    with mock.patch.object(Table, method, failing_write), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield
