"""Fault injection helpers that simulate a job crashing at a specific write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from epitally.sinks.tables import PartitionedTable
from epitally.storage import Folder


@contextmanager
def stopped_at_write(table_name: str) -> Iterator[None]:
    """Fail the next write to the table with this folder name and assert that the job raises."""
    path_suffix = f"/{table_name}"
    with _inject_failure(
        PartitionedTable, "_write", lambda table, _: table.path.endswith(path_suffix)
    ):
        yield


@contextmanager
def stopped_at_move(path_part: str) -> Iterator[None]:
    """Fail the next move to a path containing ``path_part`` and assert that the job raises."""
    with _inject_failure(
        Folder, "move_to", lambda _, target, name: path_part in f"{target.path}/{name}"
    ):
        yield


@contextmanager
def _inject_failure(
    owner: type, name: str, stops: Callable[..., bool]
) -> Iterator[None]:
    original_method = getattr(owner, name)

    def call_or_raise(*args: object) -> None:
        if stops(*args):
            raise OSError("stopped by the test")
        original_method(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, call_or_raise)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
