"""The three user-facing warehouse tables and the logic that keeps them in sync."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.formats import PARQUET
from epitally.functions.values import is_in_dates
from epitally.operators.calendar import ReportingCalendar
from epitally.operators.indices import (
    DEFAULT_SETTINGS,
    IndexSettings,
    compute_rolling_indices,
)
from epitally.schemas import STATE_DAILY, STATE_GEO, STATE_INDICES
from epitally.session import checkpoint_dataframe
from epitally.sinks.tables import PartitionedTable, create_empty_dataframe
from epitally.storage import Folder


class Warehouse:
    """State-level ``history``, its derived ``indices`` and the area dimension, under one root.

    History is always written first and the indices are computed from it. The two writes are not
    atomic, but rerunning a job that failed between them restores consistency.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: IndexSettings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.root = root
        self.settings = settings
        self.history = PartitionedTable(spark, f"{root}/state_daily", STATE_DAILY)
        self.indices = PartitionedTable(spark, f"{root}/state_indices", STATE_INDICES)
        self._areas = Folder(spark, f"{root}/state_geo")

    def create(self) -> None:
        """Create the history and index tables if they do not exist."""
        self.history.create()
        self.indices.create()

    def areas(self) -> DataFrame:
        """Read the area dimension, or return an empty DataFrame if it has not been loaded."""
        if not self._areas.exists():
            return create_empty_dataframe(self.spark, STATE_GEO)
        return PARQUET.reader(self.spark, STATE_GEO).load(self._areas.path)

    def load_areas(self, areas_df: DataFrame) -> None:
        """Overwrite the area dimension with the distinct rows of ``areas_df``."""
        # Checkpoint first so that unreadable input fails before the existing data is overwritten.
        distinct_df = checkpoint_dataframe(areas_df.to(STATE_GEO).distinct())
        PARQUET.writer(distinct_df).mode("overwrite").save(self._areas.path)

    def calendar(self) -> ReportingCalendar:
        """Build a reporting calendar from the dates in the history table."""
        return ReportingCalendar(self.history.dates())

    def load_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the history for ``days`` with ``df`` and refresh the affected indices."""
        self.history.replace(df, days)
        self.refresh_indices(days)

    def refresh_indices(self, changed_dates: Collection[date]) -> None:
        """Recompute indices for the changed dates and later dates whose windows include them.

        Only the history in those windows is read, so the cost does not grow with the table's age.
        """
        calendar = self.calendar()
        window_size = self.settings.window_dates
        affected_dates = calendar.affected_by(changed_dates, window_size)
        history_df = self.history.read(calendar.needed_for(affected_dates, window_size))
        indices_df = compute_rolling_indices(
            history_df, self.areas(), self.settings, calendar
        )
        self.indices.replace(
            indices_df.filter(is_in_dates(affected_dates)), affected_dates
        )

    def rebuild_indices(self) -> None:
        """Rebuild the whole index table from the history table."""
        history_df = self.history.read()
        self.indices.overwrite(
            compute_rolling_indices(
                history_df, self.areas(), self.settings, self.calendar()
            )
        )

    def adopt(self, history_df: DataFrame) -> None:
        """Bootstrap the history and index tables from existing history, unless already loaded."""
        self.history.create_from(history_df)
        if not self.indices.is_loaded():
            self.rebuild_indices()
