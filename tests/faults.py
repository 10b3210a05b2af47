"""Helpers for injecting failures into a job and reopening its lake to simulate an application restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

import pytest

from somnolake.sources.lake import Lake
from somnolake.sources.tables import Table

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(table: Table, method: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after ``method`` runs on ``table``, and assert that the enclosed job raises it."""
    original_method = getattr(Table, method)

    def failing_method(self: Table, *args, **kwargs):
        if self.name != table.name:
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with patch.object(Table, method, failing_method), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def reopen_with_empty_catalog(lake: Lake) -> Lake:
    """Return a lake over the same files with none of its tables registered in the catalog."""
    return Lake(lake.spark, lake.root, f"again_{uuid4().hex[:8]}_")
