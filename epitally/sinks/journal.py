"""Exactly-once appends to multiple tables, without rewriting existing files."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from epitally.sinks.tables import PartitionedTable
from epitally.storage import Folder

PREPARED_MARKER = "_PREPARED"
FINISHED_MARKER = "_FINISHED"


class AppendJournal:
    """Journal that appends to multiple tables using a two-phase commit.

    The prepare phase writes all new files to a journal entry, and the commit phase moves them into
    their tables. A failure during prepare leaves the tables unchanged. An interrupted commit is
    completed when the journal is next opened. ``on_commit`` runs as part of the commit phase: it
    receives the dates appended to each table, and may be called again during recovery.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, PartitionedTable],
        on_commit: Callable[[dict[str, list[date]]], None] = lambda dates: None,
    ) -> None:
        self._folder = folder
        self._tables = tables
        self._afterwards = on_commit
        for entry_id in self._entries(PREPARED_MARKER) - self._entries(FINISHED_MARKER):
            self._finish(entry_id)

    def append(
        self, rows_by_table: Mapping[str, DataFrame], sources: Iterable[str] = ()
    ) -> None:
        """Append rows to each table and record the names of their ``sources``."""
        entry_id = uuid.uuid4().hex
        for name in self._tables:
            self._prepared(entry_id, name).append(rows_by_table[name])
        for source in sources:
            self._folder.mark(f"{entry_id}/source={source}")
        self._folder.mark(f"{entry_id}/{PREPARED_MARKER}")
        self._finish(entry_id)

    def sources(self) -> set[str]:
        """Return the names of all sources whose rows have been committed."""
        committed_ids = self._entries(FINISHED_MARKER)
        markers = (
            path.partition("/source=")
            for path in self._folder.relative_paths("*/source=*")
        )
        return {source for entry_id, _, source in markers if entry_id in committed_ids}

    def _finish(self, entry_id: str) -> None:
        for name, table in self._tables.items():
            table.take_files_of(self._prepared(entry_id, name))
        self._afterwards(
            {name: self._prepared(entry_id, name).dates() for name in self._tables}
        )
        self._folder.mark(f"{entry_id}/{FINISHED_MARKER}")

    def _prepared(self, entry_id: str, name: str) -> PartitionedTable:
        return self._tables[name].empty_copy(f"{self._folder.path}/{entry_id}/{name}")

    def _entries(self, marker: str) -> set[str]:
        return set(self._folder.parent_names(f"*/{marker}"))
