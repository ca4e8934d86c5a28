"""Inject a failure at a chosen write to simulate a process crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from velotally.storage.batches import BatchTable

_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(folder_ending: str, after_writing: bool = False) -> Iterator[None]:
    """Fail the first batch write to the table whose path ends with ``folder_ending``, and expect the block to raise."""
    original_write = BatchTable.write

    def write_or_fail(table: BatchTable, rows, batch_no: int):
        if not table.path.endswith(folder_ending):
            return original_write(table, rows, batch_no)
        if after_writing:
            original_write(table, rows, batch_no)
        raise InterruptedError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(BatchTable, "write", write_or_fail)
        yield
