"""Fault injection that simulates a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    folder: str, write_no: int = 1, once_written: bool = False
) -> Iterator[None]:
    """Fail the ``write_no``-th write to a path containing ``folder``; expect the block to raise."""
    original_save = DataFrameWriter.save
    write_counter = count(1)

    def failing_save(writer: DataFrameWriter, path: str) -> None:
        should_fail = folder in path and next(write_counter) == write_no
        if once_written or not should_fail:
            original_save(writer, path)
        if should_fail:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "save", failing_save)
        yield
